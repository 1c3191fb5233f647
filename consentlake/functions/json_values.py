"""Expressions that look inside raw JSON lines without leaving the JVM.

A line is parsed once as ``[`` + line + ``]`` into an array of maps from key to
VARIANT.  The wrapper makes Jackson reject anything but a comma-separated list
of JSON values, so a cut-off line or two objects written side by side come back
NULL, and several comma-separated objects come back as an array longer than
one.  Map entries keep the keys in line order with their exact spelling, and
each VARIANT value keeps the JSON kind of what was written.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

OBJECTS_SCHEMA = "array<map<string,variant>>"
#: JSON as its standard has it: no bare or quoted NaN for a number, no single quotes.
STRICT = {"allowNonNumericNumbers": "false", "allowSingleQuotes": "false"}
JSON_SPACE = " \t\r\n"


def parse_objects(line: Column | str) -> Column:
    """The line's top-level JSON values as ``array<map<string,variant>>``, NULL if broken."""
    line = F.col(line) if isinstance(line, str) else line
    return F.from_json(F.concat(F.lit("["), line, F.lit("]")), OBJECTS_SCHEMA, STRICT)


def holds_objects(line: Column | str) -> Column:
    """Whether a line is one complete JSON object, or several in a row, and nothing else."""
    line = F.col(line) if isinstance(line, str) else line
    # Objects side by side get a comma between them; within strings that harms nothing, as no value is read here.
    parted = F.regexp_replace(line, r"\}[ \t\r\n]*\{", "},{")
    objects = F.from_json(F.concat(F.lit("["), parted, F.lit("]")), "array<map<string,string>>", STRICT)
    return F.coalesce(F.get(objects, F.lit(0)).isNotNull() & ends_object(line), F.lit(False))


def ends_object(line: Column) -> Column:
    """Whether the last character but for JSON white space is a closing brace."""
    return F.rtrim(line, F.lit(JSON_SPACE)).endswith("}")


def single_object(objects: Column, line: Column) -> Column:
    """The entries of a line that is exactly one complete JSON object, else NULL."""
    ok = (
        objects.isNotNull()
        & (F.size(objects) == 1)
        & F.get(objects, F.lit(0)).isNotNull()
        & ends_object(line)
    )
    return F.when(ok, F.get(objects, F.lit(0)))


def json_kind(value: Column) -> Column:
    """Kind of a JSON value held in a VARIANT.

    One of ``null``, ``string``, ``integer`` (an integer in 64-bit range),
    ``number`` (any other number: a fraction, exponent form or a huge integer),
    ``boolean`` and ``nested`` (object or array).
    """
    t = F.schema_of_variant(value)
    return (
        F.when(value.isNull(), F.lit(None))
        .when(t == "VOID", "null")
        .when(t == "STRING", "string")
        .when(t.isin("TINYINT", "SMALLINT", "INT", "BIGINT"), "integer")
        .when(t.startswith("DECIMAL") | t.isin("DOUBLE", "FLOAT"), "number")
        .when(t == "BOOLEAN", "boolean")
        .otherwise("nested")
    )
