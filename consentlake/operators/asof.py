"""Nearest-time lookup between two tables keyed by an entity (an as-of join in both directions).

For every (key, time) query, find the greatest point time <= the query time
and the smallest point time >= it, among the points of the same key, however
far away they are -- without pairing queries with all points of their key.

Times are cut into buckets.  Inside a (key, bucket) partition a window over
the merged, time-ordered queries and points finds neighbours within the
bucket; a small per-key table of non-empty buckets supplies the nearest point
of an earlier or later bucket when the bucket itself has none.  Partitions
are (key, bucket), so one key holding a third of all rows still spreads over
many tasks, and the bucket table has at most (time span / bucket) rows per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_MS = 3_600_000


def nearest_times(
    queries: DataFrame,
    points: DataFrame,
    keys: Sequence[str],
    query_time: str,
    point_time: str,
    bucket_ms: int = DEFAULT_BUCKET_MS,
) -> DataFrame:
    """Distinct (keys..., query_time) rows with ``prev_time`` and ``next_time``.

    ``prev_time`` is the greatest point time <= the query time and
    ``next_time`` the smallest >= it, within the same key; NULL where none
    exists.  NULL query times and NULL keys are dropped.
    """
    keys = list(keys)
    not_null = [F.col(k).isNotNull() for k in keys]
    q = queries.select(*keys, F.col(query_time).alias("__t")).where(F.col("__t").isNotNull())
    p = points.select(*keys, F.col(point_time).alias("__t")).where(F.col("__t").isNotNull())
    for cond in not_null:
        q, p = q.where(cond), p.where(cond)
    q = q.distinct().withColumn("__side", F.lit(1))
    p = p.distinct().withColumn("__side", F.lit(0))
    rows = q.unionByName(p).withColumn("__b", F.floor(F.col("__t") / F.lit(bucket_ms)))

    # Nearest point outside each bucket, from the per-key list of buckets.
    per_bucket = rows.groupBy(*keys, "__b").agg(
        F.min(F.when(F.col("__side") == 0, F.col("__t"))).alias("__pmin"),
        F.max(F.when(F.col("__side") == 0, F.col("__t"))).alias("__pmax"),
    )
    by_key = Window.partitionBy(*keys).orderBy("__b")
    per_bucket = per_bucket.select(
        *keys, "__b",
        F.last("__pmax", ignorenulls=True).over(by_key.rowsBetween(Window.unboundedPreceding, -1)).alias("__before"),
        F.first("__pmin", ignorenulls=True).over(by_key.rowsBetween(1, Window.unboundedFollowing)).alias("__after"),
    )

    # Points sort before queries at equal times, so an exact match is "before or at".
    in_bucket = Window.partitionBy(*keys, "__b").orderBy("__t", "__side")
    point_t = F.when(F.col("__side") == 0, F.col("__t"))
    scanned = rows.select(
        *keys, "__b", "__t", "__side",
        F.last(point_t, ignorenulls=True).over(in_bucket.rowsBetween(Window.unboundedPreceding, 0)).alias("__prev"),
        F.first(point_t, ignorenulls=True).over(in_bucket.rowsBetween(0, Window.unboundedFollowing)).alias("__next"),
    ).where(F.col("__side") == 1)
    out = scanned.join(per_bucket, [*keys, "__b"], "inner")
    return out.select(
        *keys,
        F.col("__t").alias(query_time),
        F.coalesce("__prev", "__before").alias("prev_time"),
        F.coalesce("__next", "__after").alias("next_time"),
    )
