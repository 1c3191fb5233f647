"""Raw landing lines: parsing, validation, schema discovery and file statistics.

Input is a DataFrame of raw lines with columns (source, file_name, arrived_at,
line_no, line) -- either the stored ``landing_lines`` table or the output of
:func:`consentlake.sources.json_files.read_landing_files`.  All parsing is done
by Spark's JSON functions inside the JVM; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from consentlake import schemas
from consentlake.functions.columns import ascii_lower, is_blank
from consentlake.functions.json_values import STRICT, holds_objects, parse_objects, single_object
from consentlake.sources.tables import drop_relation, spread

LINE_KEY = ["file_name", "line_no"]


def _source_schema(source: str) -> T.StructType:
    if source not in schemas.LANDING_SOURCES:
        raise ValueError(f"unknown landing source {source!r}")
    return schemas.LANDING_SOURCES[source][1]


def records(lines: DataFrame, source: str | None = None) -> DataFrame:
    """Non-blank lines, optionally of one source."""
    kept = lines.where(~is_blank("line"))
    if source is not None:
        kept = kept.where(F.col("source") == source)
    return kept


def parse_json_lines(lines: DataFrame, source: str, keep: tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
    """Parse one source's non-blank lines into its typed columns.

    Keys bind to columns by exact name.  A missing, null or mistyped value, a
    fraction in an integer column and an out-of-range integer all read as NULL
    without touching the other columns; a broken line is NULL throughout, and
    of two objects on one line the first is read.
    """
    schema = _source_schema(source)
    parsed = records(lines, source).select(
        *keep, F.when(holds_objects("line"), F.from_json("line", schema, STRICT)).alias("r")
    )
    return parsed.select(*keep, *[F.col("r").getField(f.name).alias(f.name) for f in schema.fields])


def parse_customer_json(lines: DataFrame) -> DataFrame:
    """Customer lines as (file_name, line_no) plus the ten customer columns."""
    return parse_json_lines(lines, "customer")


def parse_accelerometer_json(lines: DataFrame) -> DataFrame:
    """Accelerometer lines as (file_name, line_no, user, timestamp, x, y, z)."""
    return parse_json_lines(lines, "accelerometer")


def parse_step_trainer_json(lines: DataFrame) -> DataFrame:
    """Step-trainer lines as (file_name, line_no, sensorReadingTime, serialNumber, distanceFromObject)."""
    return parse_json_lines(lines, "step_trainer")


_JSON_INTEGER = r"^-?[0-9]+$"
_JSON_NUMBER = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?$"


def _bind_any_case(entries: Column, name: str) -> Column:
    """Value text of the key matching ``name`` ignoring ASCII case.

    An exact-case match wins (the last one, as the exact-name reader does),
    otherwise the first case-insensitive match in line order.
    """
    lowered = name.lower()
    matches = F.filter(entries, lambda e: ascii_lower(e["key"]) == F.lit(lowered))
    exact = F.filter(matches, lambda e: e["key"] == F.lit(name))
    return F.when(F.size(exact) > 0, F.try_element_at(exact, F.lit(-1))["value"]).otherwise(
        F.try_element_at(matches, F.lit(1))["value"]
    )


def _typed_text(text: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        return text
    if isinstance(dtype, (T.LongType, T.IntegerType)):
        return F.when(text.rlike(_JSON_INTEGER), text.try_cast(dtype))
    if isinstance(dtype, T.DoubleType):
        return F.when(text.rlike(_JSON_NUMBER), text.try_cast(dtype))
    raise TypeError(f"unsupported column type {dtype}")


def read_json_any_case(lines: DataFrame, source: str = "customer") -> DataFrame:
    """Parse lines binding keys to columns whatever their letter case.

    Integer columns also accept a JSON string holding a decimal integer in
    range, as a lenient reader for feeds that quote their numbers.
    """
    schema = _source_schema(source)
    parsed = records(lines, source).select(
        "file_name", "line_no",
        F.map_entries(F.when(holds_objects("line"), F.from_json("line", "map<string,string>", STRICT))).alias("entries"),
    )
    return parsed.select(
        "file_name",
        "line_no",
        *[_typed_text(_bind_any_case(F.col("entries"), f.name), f.dataType).alias(f.name) for f in schema.fields],
    )


def _kind_of_type(type_name: Column) -> Column:
    """Kind of a JSON value from the type name ``schema_of_variant`` gives it."""
    return (
        F.when(type_name == "VOID", "null")
        .when(type_name == "STRING", "string")
        .when(type_name.isin("TINYINT", "SMALLINT", "INT", "BIGINT"), "integer")
        .when(type_name.startswith("DECIMAL") | type_name.isin("DOUBLE", "FLOAT"), "number")
        .when(type_name == "BOOLEAN", "boolean")
        .otherwise("nested")
    )


def _entry_kinds(obj: Column) -> Column:
    """Per key of a parsed object, in line order: (k, kind, n) with n the value as bigint if it is one."""
    typed = F.transform(
        F.map_entries(obj),
        lambda e: F.struct(e["key"].alias("k"), F.schema_of_variant(e["value"]).alias("s"), e["value"].alias("v")),
    )
    kinds = F.transform(typed, lambda e: F.struct(e["k"].alias("k"), _kind_of_type(e["s"]).alias("t"), e["v"].alias("v")))
    return F.transform(
        kinds,
        lambda e: F.struct(
            e["k"].alias("k"), e["t"].alias("t"),
            F.when(e["t"] == "integer", F.try_variant_get(e["v"], "$", "bigint")).alias("n"),
        ),
    )


def _fits(entry: Column, dtype: T.DataType) -> Column:
    """True when a non-null JSON value (an entry of :func:`_entry_kinds`) fits the declared type."""
    t = entry["t"]
    if isinstance(dtype, T.StringType):
        return t == "string"
    if isinstance(dtype, T.DoubleType):
        return t.isin("integer", "number")
    if isinstance(dtype, T.LongType):
        return t == "integer"
    if isinstance(dtype, T.IntegerType):
        return (t == "integer") & entry["n"].between(-(2**31), 2**31 - 1)
    raise TypeError(f"unsupported column type {dtype}")


def _key_is(name: str):
    return lambda e: e["k"] == F.lit(name)


def _reason(kinds: Column, schema: T.StructType) -> Column:
    missing = F.lit(False)
    bad = F.lit(False)
    for f in schema.fields:
        found = F.filter(kinds, _key_is(f.name))
        first = F.try_element_at(found, F.lit(1))
        missing = missing | (F.size(found) == 0)
        bad = bad | ((F.size(found) > 0) & (first["t"] != "null") & ~_fits(first, f.dataType))
    return F.when(kinds.isNull(), "malformed").when(missing, "missing_key").when(bad, "bad_type")


def quarantine_bad_lines(lines: DataFrame) -> DataFrame:
    """Non-blank lines that fail their source's declared schema, with the first reason.

    Reasons, in order: ``malformed`` (not exactly one complete JSON object),
    ``missing_key`` (a declared key absent under its exact name) and
    ``bad_type`` (a declared key holding a non-null value of the wrong kind).
    Each key's kind is worked out once per line, and each source is checked
    by its own small expression.
    """
    lines = spread(lines)
    parts = []
    for source, (_, schema) in schemas.LANDING_SOURCES.items():
        rec = records(lines, source).select("source", "file_name", "line_no", "line")
        kinds = rec.select(
            "source", "file_name", "line_no", "line",
            _entry_kinds(single_object(parse_objects("line"), F.col("line"))).alias("kinds"),
        )
        # Exploding the (possibly empty) reason keeps only bad lines without a
        # Filter node, which the optimizer would otherwise push below the
        # projection by copying the whole validation expression into it.
        reason = F.explode(F.array_compact(F.array(_reason(F.col("kinds"), schema))))
        parts.append(kinds.select("source", "file_name", "line_no", reason.alias("reason"), "line"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _objects(lines: DataFrame) -> DataFrame:
    """Lines that are exactly one JSON object, with their (key -> VARIANT) map."""
    rec = records(spread(lines)).select("source", "file_name", "line_no", "line")
    objs = single_object(parse_objects("line"), F.col("line"))
    return rec.select("source", "file_name", "line_no", F.explode(F.array_compact(F.array(objs))).alias("obj"))


def infer_landing_schema(lines: DataFrame) -> DataFrame:
    """Discover each source's keys and the narrowest type that holds all their values.

    ``bigint`` when every non-null value is an integer in 64-bit range, else
    ``double`` when all are numbers, else ``boolean`` when all are booleans,
    else ``string``.  ``line_count`` counts the lines holding the key.
    """
    entries = _objects(lines).select(
        "source",
        F.map_keys("obj").alias("keys"),
        F.posexplode(_entry_kinds(F.col("obj"))).alias("pos", "e"),
    )
    entries = entries.select(
        "source",
        F.col("e")["k"].alias("column_name"),
        F.col("e")["t"].alias("kind"),
        # A key written twice in one line counts its line once.
        (F.array_position("keys", F.col("e")["k"]) == F.col("pos") + 1).alias("first"),
    )
    agg = entries.groupBy("source", "column_name").agg(
        F.count_if("first").alias("line_count"),
        F.count_if(F.col("kind") != "null").alias("values"),
        F.count_if(F.col("kind") == "integer").alias("integers"),
        F.count_if(F.col("kind").isin("integer", "number")).alias("numbers"),
        F.count_if(F.col("kind") == "boolean").alias("booleans"),
    )
    data_type = (
        F.when(F.col("values") == 0, "string")
        .when(F.col("integers") == F.col("values"), "bigint")
        .when(F.col("numbers") == F.col("values"), "double")
        .when(F.col("booleans") == F.col("values"), "boolean")
        .otherwise("string")
    )
    return agg.select("source", "column_name", data_type.alias("data_type"), "line_count")


def unknown_json_keys(lines: DataFrame) -> DataFrame:
    """Keys that a source's declared schema lacks (exact spelling), with their spread."""
    keyed = _objects(lines).select(
        "source", "file_name", F.explode(F.array_distinct(F.map_keys("obj"))).alias("key_name")
    )
    declared = F.lit(False)
    variant_of = F.lit(None).cast("string")
    for source, (_, schema) in schemas.LANDING_SOURCES.items():
        names = schema.fieldNames()
        is_source = F.col("source") == source
        declared = declared | (is_source & F.col("key_name").isin(*names))
        for name in names:
            variant_of = F.when(
                is_source & (ascii_lower(F.col("key_name")) == F.lit(name.lower())), F.lit(name)
            ).otherwise(variant_of)
    return (
        keyed.where(~declared)
        .groupBy("source", "key_name")
        .agg(F.count("*").alias("lines"), F.count_distinct("file_name").alias("files"))
        .select("source", "key_name", "lines", "files", variant_of.alias("case_variant_of"))
    )


def landing_stats(lines: DataFrame) -> DataFrame:
    """Files, records, bytes, mean record size and arrival span per source.

    Bytes count the UTF-8 length of every line plus its line end, blank lines
    included; records count non-blank lines only.
    """
    stats = lines.groupBy("source").agg(
        F.count_distinct("file_name").alias("files"),
        F.count_if(~is_blank("line")).alias("records"),
        F.sum(F.octet_length("line") + 1).cast("bigint").alias("bytes"),
        F.min("arrived_at").alias("first_arrival"),
        F.max("arrived_at").alias("last_arrival"),
    )
    return stats.select(
        "source", "files", "records", "bytes",
        F.try_divide(F.col("bytes").cast("double"), F.col("records")).alias("mean_record_size"),
        "first_arrival", "last_arrival",
    )


def duplicate_landing_files(lines: DataFrame) -> DataFrame:
    """Files whose source and full content repeat an earlier file's.

    Files are fingerprinted by two order-aware 64-bit hash sums over their
    (line_no, line) pairs, so no file is ever gathered into one row.
    Candidates with equal fingerprints are then confirmed line by line with a
    join against the earliest file of their group.
    """
    # Lines count by their order in the file, so a copy numbered with gaps is still one.
    order = F.row_number().over(Window.partitionBy("source", "file_name").orderBy("line_no", "line"))
    per_line = lines.withColumn("line_no", order).select(
        "source", "file_name", "arrived_at", "line_no", "line",
        F.xxhash64("line_no", "line").cast("decimal(38,0)").alias("h1"),
        F.xxhash64("line", "line_no", F.lit("\u0001")).cast("decimal(38,0)").alias("h2"),
    )
    files = per_line.groupBy("source", "file_name").agg(
        F.min("arrived_at").alias("arrived_at"),
        F.count("*").alias("lines"),
        F.sum("h1").alias("s1"),
        F.sum("h2").alias("s2"),
    )
    group = Window.partitionBy("source", "lines", "s1", "s2").orderBy("arrived_at", "file_name")
    ranked = files.withColumn("original_file", F.first("file_name").over(group)).withColumn(
        "rank", F.row_number().over(group)
    )
    candidates = ranked.where(F.col("rank") > 1)
    a = per_line.select(F.col("file_name").alias("dup"), "line_no", F.col("line").alias("l1"))
    b = per_line.select(F.col("file_name").alias("orig"), "line_no", F.col("line").alias("l2"))
    pairs = candidates.select(F.col("file_name").alias("dup"), F.col("original_file").alias("orig"), "lines")
    matched = (
        pairs.join(a, "dup")
        .join(b, ["orig", "line_no"])
        .where(F.col("l1") == F.col("l2"))
        .groupBy("dup", "orig")
        .agg(F.count("*").alias("same"))
    )
    confirmed = pairs.join(matched, ["dup", "orig"]).where(F.col("same") == F.col("lines"))
    return candidates.join(
        confirmed.select(F.col("dup").alias("file_name")), "file_name", "left_semi"
    ).select("file_name", "source", "arrived_at", "lines", "original_file")


def landing_view_sql(lines_path: str, source: str) -> str:
    """SQL of a view reading one source of a stored lines table as its typed table.

    Reads each line as :func:`parse_json_lines` does.
    """
    schema = _source_schema(source)
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    cols = ", ".join(f"r.`{f.name}`" for f in schema.fields)
    path = lines_path.replace("`", "``")
    strict = "map(" + ", ".join(f"'{k}', '{v}'" for k, v in STRICT.items()) + ")"
    parted = r"regexp_replace(line, r'\}[ \t\r\n]*\{', '},{')"
    objects = f"from_json(concat('[', {parted}, ']'), 'array<map<string,string>>', {strict})"
    whole = rf"get({objects}, 0) IS NOT NULL AND line RLIKE r'\}}[ \t\r\n]*\z'"
    return (
        f"SELECT {cols} FROM (SELECT CASE WHEN {whole} THEN from_json(line, '{ddl}', {strict}) END AS r "
        f"FROM parquet.`{path}` WHERE source = '{source}' AND NOT line RLIKE '^\\\\s*$')"
    )


def register_landing_tables(spark: SparkSession, lines_path: str) -> DataFrame:
    """Register each source of a stored lines table as a named typed table.

    Each name becomes a catalog view that parses its source's lines on read,
    with the JSON key spelling as column names.  Returns the registered
    schemas as (table_name, position, column_name, data_type).
    """
    described = []
    for source, (table, _schema) in schemas.LANDING_SOURCES.items():
        drop_relation(spark, table)
        spark.sql(f"CREATE VIEW `{table}` AS {landing_view_sql(lines_path, source)}")
        described.append(
            spark.sql(f"DESCRIBE TABLE `{table}`")
            .select(F.lit(table).alias("table_name"), "col_name", "data_type")
            .withColumn("seq", F.monotonically_increasing_id())
        )
    out = described[0]
    for d in described[1:]:
        out = out.unionByName(d)
    pos = Window.partitionBy("table_name").orderBy("seq")
    return out.select(
        "table_name",
        F.row_number().over(pos).cast("int").alias("position"),
        F.col("col_name").alias("column_name"),
        "data_type",
    )
