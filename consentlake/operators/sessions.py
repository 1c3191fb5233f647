"""Gap-based sessions per entity: a new session starts where readings pause longer than a gap.

Sessions are found without putting all of an entity's rows in one task.  Rows
are cut into time buckets; a window inside each (entity, bucket) finds the
previous reading and marks session starts, and a small per-entity table of
buckets carries the last reading time and the last session start across
bucket borders.  Only that table -- at most (time span / bucket) rows per
entity -- is ever ordered per entity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_MS = 3_600_000


def session_starts(
    df: DataFrame, key: str, time: str, gap_ms: int, bucket_ms: int = DEFAULT_BUCKET_MS
) -> DataFrame:
    """Each row with non-NULL time, plus ``session_start``: the first time of its session."""
    rows = df.where(F.col(time).isNotNull()).withColumn("__b", F.floor(F.col(time) / F.lit(bucket_ms)))

    bucket_max = rows.groupBy(key, "__b").agg(F.max(time).alias("__bmax"))
    by_key = Window.partitionBy(key).orderBy("__b")
    bucket_max = bucket_max.select(key, "__b", F.lag("__bmax").over(by_key).alias("__prev_bucket_max"))

    in_bucket = Window.partitionBy(key, "__b").orderBy(time)
    marked = rows.join(bucket_max, [key, "__b"], "inner")
    prev = F.coalesce(F.lag(time).over(in_bucket), F.col("__prev_bucket_max"))
    marked = marked.withColumn("__start", prev.isNull() | ((F.col(time) - prev) > F.lit(gap_ms)))
    marked = marked.withColumn(
        "__start_in",
        F.last(F.when(F.col("__start"), F.col(time)), ignorenulls=True).over(
            in_bucket.rowsBetween(Window.unboundedPreceding, 0)
        ),
    )

    carried = marked.groupBy(key, "__b").agg(F.max(F.when(F.col("__start"), F.col(time))).alias("__last_start"))
    carried = carried.select(
        key, "__b",
        F.last("__last_start", ignorenulls=True).over(by_key.rowsBetween(Window.unboundedPreceding, -1)).alias("__carry"),
    )
    out = marked.join(carried, [key, "__b"], "inner")
    return out.withColumn("session_start", F.coalesce("__start_in", "__carry")).drop(
        "__b", "__prev_bucket_max", "__start", "__start_in", "__carry"
    )


def sessions(df: DataFrame, key: str, time: str, gap_ms: int, bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """One row per (key, session): session_start, session_end, readings."""
    return (
        session_starts(df.select(key, time), key, time, gap_ms, bucket_ms)
        .groupBy(key, "session_start")
        .agg(F.max(time).alias("session_end"), F.count("*").alias("readings"))
    )


def merge_intervals(
    df: DataFrame, key: str, start: str, end: str, count: str, gap_ms: int, bucket_ms: int = DEFAULT_BUCKET_MS
) -> DataFrame:
    """Merge partial sessions (start, end, count) whose spans lie within ``gap_ms`` of each other.

    Partial sessions are internally gap-free, so merging them by span gives
    the sessions of all their readings together.  As for :func:`session_starts`,
    the ordering runs inside (key, bucket of start) partitions; a per-key
    table of buckets carries the furthest end reached and the last session
    start across bucket borders.
    """
    rows = df.withColumn("__b", F.floor(F.col(start) / F.lit(bucket_ms)))
    by_key = Window.partitionBy(key).orderBy("__b")
    in_bucket = Window.partitionBy(key, "__b").orderBy(start, end)

    reach_before = rows.groupBy(key, "__b").agg(F.max(end).alias("__bmax")).select(
        key, "__b",
        F.max("__bmax").over(by_key.rowsBetween(Window.unboundedPreceding, -1)).alias("__carried_reach"),
    )
    marked = rows.join(reach_before, [key, "__b"], "inner")
    reach = F.greatest(
        F.max(end).over(in_bucket.rowsBetween(Window.unboundedPreceding, -1)), F.col("__carried_reach")
    )
    marked = marked.withColumn("__new", reach.isNull() | ((F.col(start) - reach) > F.lit(gap_ms)))
    marked = marked.withColumn(
        "__start_in",
        F.last(F.when(F.col("__new"), F.col(start)), ignorenulls=True).over(
            in_bucket.rowsBetween(Window.unboundedPreceding, 0)
        ),
    )
    carried = marked.groupBy(key, "__b").agg(F.max(F.when(F.col("__new"), F.col(start))).alias("__last"))
    carried = carried.select(
        key, "__b",
        F.last("__last", ignorenulls=True).over(by_key.rowsBetween(Window.unboundedPreceding, -1)).alias("__carry"),
    )
    labelled = marked.join(carried, [key, "__b"], "inner").withColumn(
        "__sid", F.coalesce("__start_in", "__carry"))
    return labelled.groupBy(key, "__sid").agg(
        F.min(start).alias("session_start"), F.max(end).alias("session_end"), F.sum(count).alias("readings")
    ).drop("__sid")
