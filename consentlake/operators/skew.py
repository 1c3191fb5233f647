"""Joins that spread a hot key's rows over many tasks.

A key is hot when it holds at least ``min_share`` of all rows, so there are
never more than ``1 / min_share`` hot keys: that list has a proven size bound
and is broadcast.  Rows of a hot key get one of SALTS numbers, and the single
row that they join to is repeated once per number; all other rows keep the
number 0.  The large side is read once, and the plan is the same at every size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from consentlake.workspace import run_folder

HOT_KEY, SALT, SIDE_SALT = "__hot_key", "__salt", "__side_salt"
DEFAULT_MIN_SHARE = 1e-4
SALTS = 16


def heavy_keys(df: DataFrame, key: str, min_share: float = DEFAULT_MIN_SHARE) -> DataFrame:
    """Key values holding at least ``min_share`` of all rows: at most 1/min_share values.

    One partially aggregated pass over the key column; the short list is stored
    on shared storage, so joins that use it never count again.
    """
    counts = df.select(F.col(f"`{key}`").alias(HOT_KEY)).groupBy(HOT_KEY).agg(F.count("*").alias("__rows"))
    # The total comes from the per-key counts, not from a second scan of the rows.
    floor = F.lit(min_share) * counts.agg(F.sum("__rows")).scalar()
    path = run_folder(df.sparkSession, "hot-keys", key)
    counts.where(F.col(HOT_KEY).isNotNull() & (F.col("__rows") >= floor)).select(HOT_KEY).write.parquet(path)
    return df.sparkSession.read.schema(df.select(F.col(f"`{key}`").alias(HOT_KEY)).schema).parquet(path)


def numbered(big: DataFrame, key: str, hot: DataFrame) -> DataFrame:
    """``big`` with the number that spreads the rows of each hot key, in SALT.

    Joins of such rows on ``key`` use that number and keep it, so several joins
    in a row shuffle the rows once.
    """
    number = F.when(F.col(HOT_KEY).isNotNull(), F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in big.columns]), F.lit(SALTS))).otherwise(0)
    return big.join(F.broadcast(hot), F.col(f"`{key}`") == F.col(HOT_KEY), "left").withColumn(SALT, number.cast("int")).drop(HOT_KEY)


def salted_join(
    big: DataFrame,
    unique_side: DataFrame,
    big_key: str,
    side_key: str,
    how: str,
    hot: DataFrame | None,
) -> DataFrame:
    """``big`` joined to ``unique_side`` (at most one row per key) on big_key = side_key.

    ``how`` is ``inner`` or ``left_semi``.  Without a list of ``hot`` keys the
    join is a plain one.  Rows that come from :func:`numbered` keep their number.
    """
    same = F.col(f"`{big_key}`") == F.col(f"`{side_key}`")
    if hot is None:
        return big.join(unique_side, same, how)
    numbers = F.when(F.col(HOT_KEY).isNotNull(), F.sequence(F.lit(0), F.lit(SALTS - 1))).otherwise(F.array(F.lit(0)))
    rows = big if SALT in big.columns else numbered(big, big_key, hot)
    side = unique_side.join(F.broadcast(hot), F.col(f"`{side_key}`") == F.col(HOT_KEY), "left").withColumn(SIDE_SALT, F.explode(numbers)).drop(HOT_KEY)
    joined = rows.join(side, same & (F.col(SALT) == F.col(SIDE_SALT)), how).drop(SIDE_SALT)
    return joined if SALT in big.columns else joined.drop(SALT)
