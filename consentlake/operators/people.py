"""Finds people who signed up more than once under different emails."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Names this many inserted, deleted or replaced characters apart still count as one.
NAME_EDITS = 2


def plain_name(name: str) -> Column:
    """Lower case with single spaces; NULL if nothing is left."""
    return F.nullif(F.trim(F.regexp_replace(F.lower(name), r"(?U)\s+", " ")), F.lit(""))


def digits(phone: str) -> Column:
    """The digits 0-9 alone; NULL if there are none."""
    return F.nullif(F.regexp_replace(phone, "[^0-9]", ""), F.lit(""))


def birth_date(text: str) -> Column:
    """Date of YYYY-MM-DD or MM/DD/YYYY; NULL for anything else."""
    iso = F.regexp_replace(text, r"\A([0-9]{2})/([0-9]{2})/([0-9]{4})\z", "$3-$1-$2")
    return F.when(iso.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), iso.try_cast("date"))


def _pieces(people: DataFrame, length: Column) -> DataFrame:
    """NAME_EDITS + 1 rows per person: where each piece of a name of ``length`` characters starts, and its size."""
    count = NAME_EDITS + 1
    cut = people.withColumn("length", length).withColumn("piece", F.explode(F.sequence(F.lit(0), F.lit(NAME_EDITS))))
    start = F.floor(F.col("piece") * F.col("length") / count)
    end = F.floor((F.col("piece") + 1) * F.col("length") / count)
    return cut.withColumn("start", start.cast("int")).withColumn("size", (end - start).cast("int"))


def _keyed(pieces: DataFrame, start: Column) -> DataFrame:
    text = F.substring(F.col("person.name"), start + 1, F.col("size"))
    return pieces.select("person", F.xxhash64("shared", "length", "piece", text).alias("key"))


def similar_names(people: DataFrame) -> DataFrame:
    """Pairs that share a phone or birthday and have similar names, some of them more than once.

    Two edits leave one of three pieces of the shorter name whole, moved by two
    characters at most.  So only people who share such a piece as well are
    compared, not everybody born on one day.
    """
    shared = F.array_compact(F.array(F.concat(F.lit("p"), "phone"), F.concat(F.lit("b"), F.col("birthday").cast("string"))))
    named = people.where(F.col("name").isNotNull()).select(F.struct(*people.columns).alias("person"), F.explode(shared).alias("shared"))
    size = F.length("person.name")
    shorter = _keyed(_pieces(named, size), F.col("start"))
    longer = named.withColumn("try", F.explode(F.sequence(F.greatest(size - NAME_EDITS, F.lit(1)), size)))
    moved = F.sequence(
        F.greatest(F.col("start") - NAME_EDITS, F.lit(0)), F.least(F.col("start") + NAME_EDITS, size - F.col("size")))
    longer = _keyed(_pieces(longer, F.col("try")).withColumn("at", F.explode(moved)), F.col("at"))
    pairs = shorter.withColumnRenamed("person", "a").join(longer.withColumnRenamed("person", "b"), "key")
    return pairs.where((F.col("a.email") != F.col("b.email")) & (F.levenshtein("a.name", "b.name", NAME_EDITS) >= 0)).select("a", "b")


def match_people(sign_ups: DataFrame) -> DataFrame:
    """Pairs of emails whose sign-ups agree in at least two of name, phone and birthday.

    Takes one row per email with customerName, phone and birthDay; rows without
    email are left out, and a missing value never agrees.  ``email`` is the
    smaller of the two.
    """
    people = sign_ups.where(F.col("email").isNotNull()).select(
        "email", plain_name("customerName").alias("name"), digits("phone").alias("phone"), birth_date("birthDay").alias("birthday"))
    person = F.struct(*people.columns)
    both = people.where(F.col("phone").isNotNull() & F.col("birthday").isNotNull())
    exact = both.select("phone", "birthday", person.alias("a")).join(
        both.select("phone", "birthday", person.alias("b")), ["phone", "birthday"]).where(F.col("a.email") < F.col("b.email"))
    found = exact.select("a", "b").unionByName(similar_names(people))
    a, b = F.least("a", "b"), F.greatest("a", "b")
    pairs = found.select(a.alias("a"), b.alias("b")).distinct()
    return pairs.select(
        F.col("a.email").alias("email"), F.col("b.email").alias("other_email"),
        F.coalesce(F.levenshtein("a.name", "b.name", NAME_EDITS) >= 0, F.lit(False)).alias("same_name"),
        F.coalesce(F.col("a.phone") == F.col("b.phone"), F.lit(False)).alias("same_phone"),
        F.coalesce(F.col("a.birthday") == F.col("b.birthday"), F.lit(False)).alias("same_birthday"))
