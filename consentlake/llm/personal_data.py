"""Finds personal data in texts, and the words that would still give it away once it is masked.

Addresses and numbers are found by their form.  For other words the corpus
decides: a word that nearly always stands in one text with the same address or
number reveals it.  How much it reveals is the pointwise mutual information of
the two, as a share of all the information in the protected value; words beyond
a limit are masked too.  Everything runs as Spark SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from consentlake.llm.staging import stored
from consentlake.sources.tables import table_path

#: Kinds in the order in which those that start at the same place are listed.
#: The patterns never give back what they have read, so that long runs neither
#: overflow the stack nor take quadratic time; a run is tried at its start only,
#: or where the last match ended.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9]){13,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
WORD = r"\p{L}[\p{L}\p{M}]++"
#: Characters on either side of a protected value that count as its surroundings.
REACH = 60
#: Different surroundings of a value with which a word must be found before it is judged.
LEAST_CONTEXTS = 3
#: Share of a value's information from which on a word is masked.
DISCLOSURE = 0.95

SPAN = "struct<start: int, rank: int, end: int, kind: string>"


def places(text: Column, pattern: Column, kind: str, rank: int) -> Column:
    """Start and end, in characters, of all matches, left to right without overlap, each with its text."""
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    between = F.split(text, pattern, -1)
    begin = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<struct<span: {SPAN}, value: string>>").alias("out"))

    def add(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        end = start + F.length(pair["value"])
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"))
        item = F.struct(span.alias("span"), pair["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["out"], F.array(item)).alias("out"))

    pairs = F.zip_with(F.slice(between, 1, F.size(found)), found, lambda gap, value: F.struct(gap.alias("gap"), value.alias("value")))
    return F.aggregate(pairs, begin, add, lambda state: state["out"])


def passes_luhn(digits: Column) -> Column:
    def add(total: Column, i: Column) -> Column:
        digit = F.substr(digits, F.length(digits) - i, F.lit(1)).cast("int")
        return total + F.when(i % 2 == 0, digit).otherwise(2 * digit - F.when(digit > 4, 9).otherwise(0))

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add) % 10 == 0


def holds(kind: str, value: Column) -> Column:
    """Whether a match is what its form suggests."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        part = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
        return value.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "card":
        return F.length(digits).between(14, 19) & passes_luhn(digits)
    return F.length(digits).between(10, 15) if kind == "phone" else F.lit(True)


def protected_values(documents: DataFrame) -> DataFrame:
    """doc_id, text, ``row`` (all other columns) and ``found``: every address and number with its span, in order."""
    rest = F.struct(*[F.col(f"`{name}`") for name in documents.columns if name != "text"])
    out = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), rest.alias("row"))
    for rank, (kind, pattern) in enumerate(PATTERNS.items()):
        # Most texts hold nothing of the kind: one look decides whether to take places at all.
        matches = F.when(F.col("text").rlike(pattern), places(F.col("text"), F.lit(pattern), kind, rank)).otherwise(F.array())
        out = out.withColumn(kind, F.filter(matches, lambda x: holds(kind, x["value"])))
    return out.select("doc_id", "text", "row", F.array_sort(F.concat(*PATTERNS)).alias("found"))


def free_words(text: Column) -> Column:
    """The different words of a text, without those that are part of an address."""
    free = F.when(F.contains(text, F.lit("@")), F.regexp_replace(text, PATTERNS["email"], " ")).otherwise(text)
    return F.array_distinct(F.regexp_extract_all(free, F.lit(WORD), F.lit(0)))


def surroundings(values: DataFrame) -> DataFrame:
    """Each place of a value: doc_id, value, start, a hash of what stands around it, and the words there."""
    start, end = F.col("hit.span.start"), F.col("hit.span.end")
    # One character more than counts shows whether the outermost word is whole.
    left = F.substring("text", F.greatest(start - REACH, F.lit(1)), F.least(start, F.lit(REACH + 1)))
    right = F.substring("text", end + 1, F.lit(REACH + 1))
    whole_left = F.when(start > REACH, F.regexp_replace(left, r"^\S*", "")).otherwise(left)
    whole_right = F.when(F.length("text") - end > REACH, F.regexp_replace(right, r"\S*$", "")).otherwise(right)
    hits = values.select("doc_id", "text", F.explode("found").alias("hit"))
    return hits.select(
        "doc_id", F.col("hit.value").alias("value"), start.alias("start"), F.xxhash64(left, right).alias("context"),
        free_words(F.concat_ws(" ", whole_left, whole_right)).alias("beside"),
    )


def revealing_words(documents: DataFrame, values: DataFrame, least: float) -> DataFrame:
    """Words that give a protected value away: word, value and disclosure, from ``least`` up.

    Word and value are counted over whole texts, alone as well as together.  A
    word found with a value in fewer than LEAST_CONTEXTS different surroundings of
    the value is no evidence; so copies of one document prove nothing.  A document
    shows one of them to all its words, and each to the words that stand there.
    """
    hits = stored(surroundings(values), "value_surroundings")
    several = hits.select("value", "context").distinct().groupBy("value").count().where(F.col("count") >= LEAST_CONTEXTS)
    holders = hits.join(several.select("value"), "value").groupBy("doc_id", "value").agg(F.min_by("context", "start").alias("context"))
    holders = stored(holders, "value_holders")
    spread = stored(holders.groupBy("value").agg(F.count("*").alias("with_value")), "shared_values")
    most = spread.agg(F.max("with_value")).first()[0]
    if most is None:
        return spread.select(F.lit("").alias("word"), "value", F.lit(0.0).alias("disclosure"))
    total = documents.count()
    information = lambda n: F.log(F.lit(total) / n)
    # A word says no more about a value than about itself, so one much more common than all values reveals none.
    known = documents.select(F.explode(free_words(F.col("text"))).alias("word")).groupBy("word").agg(F.count("*").alias("with_word"))
    known = stored(known.where(information(F.col("with_word")) >= least * information(F.lit(most)) - 1e-9), "rare_words")
    words = values.join(holders.select("doc_id").distinct(), "doc_id").select("doc_id", F.explode(free_words(F.col("text"))).alias("word"))
    within = words.join(known.select("word"), "word").join(holders, "doc_id").select("word", "value", "context", F.lit(1).alias("n"))
    beside = hits.select(F.explode("beside").alias("word"), "value", "context", F.lit(0).alias("n"))
    seen = within.union(beside).groupBy("word", "value", "context").agg(F.sum("n").alias("n"))
    together = seen.groupBy("word", "value").agg(F.sum("n").alias("together"), F.count("*").alias("contexts")).where(F.col("contexts") >= LEAST_CONTEXTS)
    mutual = F.log(F.col("together") * total / (F.col("with_word") * F.col("with_value")))
    disclosure = F.when(information(F.col("with_value")) > 0, mutual / information(F.col("with_value"))).otherwise(0.0)
    return together.join(known, "word").join(spread, "value").select("word", "value", disclosure.alias("disclosure")).where(F.col("disclosure") >= least)


def find_personal_data(documents: DataFrame, disclosure: float = DISCLOSURE) -> DataFrame:
    """Per document: ``found`` (protected values) and ``terms`` (words that reveal one), each with its span.

    Beside them stand doc_id, text, and in ``row`` all columns but the text.

    ``documents`` needs doc_id and text; NULL and empty texts hold nothing.
    Spans are in characters from 0, the end exclusive.
    """
    values = protected_values(documents)
    small = stored(values.where(F.size("found") > 0).drop("row"), "protected_values")
    revealing = stored(revealing_words(documents, small, disclosure).select("word").distinct(), "revealing_words")
    if revealing.isEmpty():
        return values.withColumn("terms", F.expr(f"cast(array() as array<struct<span: {SPAN}, value: string>>)"))
    words = documents.select("doc_id", F.explode(F.array_distinct(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)))).alias("word"))
    held = stored(words.join(revealing, "word").groupBy("doc_id").agg(F.array_join(F.collect_list("word"), "|").alias("words")), "held_words")
    pattern = F.concat(F.lit(r"(?<![\p{L}\p{M}])(?:"), "words", F.lit(r")(?![\p{L}\p{M}])"))
    terms = F.when(F.col("words").isNotNull(), places(F.col("text"), pattern, "term", len(PATTERNS))).otherwise(F.array())
    return values.join(held, "doc_id", "left").select("doc_id", "text", "row", "found", terms.alias("terms"))


def masked(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; overlapping spans become the first one's kind."""
    def join(out: Column, span: Column) -> Column:
        last = F.element_at(out, -1)
        longer = F.struct(last["start"].alias("start"), last["rank"].alias("rank"), F.greatest(last["end"], span["end"]).alias("end"), last["kind"].alias("kind"))
        return F.when((F.size(out) > 0) & (F.try_element_at(out, F.lit(-1))["end"] > span["start"]), F.concat(F.slice(out, 1, F.size(out) - 1), F.array(longer))).otherwise(F.concat(out, F.array(span)))

    apart = F.aggregate(F.array_sort(spans), F.array().cast(f"array<{SPAN}>"), join)
    ends = F.concat(F.array(F.lit(0)), F.transform(apart, lambda x: x["end"]))
    pieces = F.zip_with(F.slice(ends, 1, F.size(apart)), apart, lambda end, x: F.concat(F.substr(text, end + 1, x["start"] - end), F.lit("["), F.upper(x["kind"]), F.lit("]")))
    rest = F.substr(text, F.element_at(ends, -1) + 1, F.length(text))
    return F.when(F.size(spans) > 0, F.concat(F.array_join(pieces, ""), rest)).otherwise(text)


def personal_data_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: counts, digest and list of the places that hold personal data."""
    found = find_personal_data(spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    count = lambda kind: F.size(F.filter("found.span.kind", lambda x: x == kind)).cast("long").alias(f"n_{kind}")
    every = F.array_sort(F.concat("found.span", "terms.span"))
    return found.select("doc_id", *map(count, PATTERNS), F.sha2(listed(F.col("found.span")), 256).alias("base_sha256"), listed(every).alias("spans"))
