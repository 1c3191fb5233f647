"""Column statistics of the landing files that grow file by file.

Each file gets one stored summary per column: counts, extremes and two sketches,
of its distinct values and of their order.  Summaries add up, so a new file is
the only one that has to be read.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from consentlake import schemas
from consentlake.sources.landing_lines import parse_json_lines
from consentlake.sources.tables import read_landing_table, write_parquet
from consentlake.streaming.source import path_exists
from consentlake.workspace import job_folder

#: Binary logarithm of the buckets that estimate distinct values: a standard error of 0.8 %.
DISTINCT_BUCKETS = 14
#: Size of the sketch behind the median, which is off by 0.5 % of the ranks at most, with 99 % confidence.
MEDIAN_SIZE = 1000

SUMMARY = "column_name string, nulls long, smallest double, largest double, distinct_sketch binary, median_sketch binary"
STORED = f"source string, file_name string, records long, {SUMMARY}"


def _summary(field: T.StructField) -> Column:
    value = F.col(f"`{field.name}`")
    if isinstance(field.dataType, T.DoubleType):
        value = value + F.lit(0.0)  # makes -0.0 the same text as 0.0
    number = None if isinstance(field.dataType, T.StringType) else value.cast("double")
    ordered = [F.lit(None)] * 3 if number is None else [
        F.min(number), F.max(number), F.when(F.count(number) > 0, F.kll_sketch_agg_double(number, MEDIAN_SIZE))]
    distinct = F.hll_sketch_agg(value.cast("string"), DISTINCT_BUCKETS)
    return F.struct(F.lit(field.name), F.count_if(value.isNull()), ordered[0], ordered[1], distinct, ordered[2]).cast(f"struct<{SUMMARY}>")


def file_summaries(lines: DataFrame) -> DataFrame:
    """One row per landing file and column of its source's records."""
    parts = []
    for source, (_, schema) in schemas.LANDING_SOURCES.items():
        files = parse_json_lines(lines, source).groupBy("file_name").agg(
            F.count("*").alias("records"), F.array(*[_summary(f) for f in schema]).alias("columns"))
        parts.append(files.select(F.lit(source).alias("source"), "file_name", "records", F.inline("columns")))
    return reduce(DataFrame.unionByName, parts)


def add_files(lines: DataFrame, path: str) -> DataFrame:
    """Adds summaries of the files that ``path`` has none of yet, and returns all summaries.

    A file counts once, however often it is given, so it must be complete when it first is.
    """
    spark = lines.sparkSession
    if path_exists(spark, path):
        known = spark.read.schema(STORED).parquet(path).select(F.col("source").alias("s"), F.col("file_name").alias("f")).distinct()
        lines = lines.join(known, F.col("source").eqNullSafe(F.col("s")) & F.col("file_name").eqNullSafe(F.col("f")), "left_anti")
    write_parquet(file_summaries(lines), path, mode="append")
    return spark.read.schema(STORED).parquet(path)


def column_statistics(summaries: DataFrame) -> DataFrame:
    """Statistics per source and column over all summarised files; a source without files has no records."""
    fields = [(source, f.name) for source, (_, schema) in schemas.LANDING_SOURCES.items() for f in schema]
    columns = summaries.sparkSession.createDataFrame(fields, "source string, column_name string")
    merged = summaries.groupBy("source", "column_name").agg(
        F.sum("records").alias("records"), F.sum("nulls").alias("nulls"),
        F.min("smallest").alias("smallest"), F.max("largest").alias("largest"),
        F.hll_sketch_estimate(F.hll_union_agg("distinct_sketch")).alias("distinct_values"),
        F.count("median_sketch").alias("numeric"), F.kll_merge_agg_double("median_sketch").alias("order"))
    median = F.when(F.col("numeric") > 0, F.kll_sketch_get_quantile_double("order", F.lit(0.5)))
    none = F.lit(0).cast("long")
    return columns.join(merged, ["source", "column_name"], "left").select(
        "source", "column_name", *[F.coalesce(c, none).alias(c) for c in ("records", "nulls")], "smallest", "largest",
        F.coalesce("distinct_values", none).alias("distinct_values"), median.alias("median"))


def landing_column_statistics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics of all landing columns; a later call reads only the files that landed since."""
    lines = read_landing_table(spark, tables_dir, "landing_lines")
    return column_statistics(add_files(lines, f"{job_folder(spark, 'landing_column_statistics', tables_dir)}/summaries"))
