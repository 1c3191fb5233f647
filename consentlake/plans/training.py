"""The training table made ready for model training and for sharing."""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from consentlake import schemas
from consentlake.functions.columns import magnitude
from consentlake.operators.sessions import DEFAULT_BUCKET_MS, session_starts
from consentlake.plans.zones import zones_from
from consentlake.sources.tables import write_parquet
from consentlake.streaming.source import path_exists
from consentlake.workspace import run_folder, shared_root

WINDOW_MS = 5_000
BAND = 50
#: The time grid of uniform series, and the longest pause within one.
GRID_MS, PAUSE_MS = 100, 2_000


def training_windows(training: DataFrame) -> DataFrame:
    """Motion and distance features per person, device and five seconds; repeated rows count once."""
    d = F.col("distanceFromObject")
    valid = F.when(d >= 0, d)
    start = (F.floor(F.col("sensorReadingTime") / WINDOW_MS) * WINDOW_MS).alias("window_start")
    return training.distinct().groupBy("accelerometer_user", "step_trainer_serialNumber", start).agg(
        F.count("*").alias("samples"),
        *[F.avg(a).alias(f"mean_{a}") for a in "xyz"],
        *[F.stddev_samp(a).alias(f"stddev_{a}") for a in "xyz"],
        F.avg(magnitude("x", "y", "z")).alias("mean_magnitude"),
        F.avg(valid).alias("mean_distance"), F.min(valid).alias("min_distance"), F.max(valid).alias("max_distance"),
    )


def training_split_by_person(training: DataFrame) -> DataFrame:
    """Training rows with ``split``: 80 % of the people train, 10 % validate and 10 % test.

    A person's part follows from a hash of their email alone, so it never
    changes when other people come or go.
    """
    tenth = F.pmod(F.xxhash64("accelerometer_user"), F.lit(10))
    return training.withColumn("split", F.when(tenth < 8, "train").when(tenth == 8, "validation").otherwise("test"))


def training_label_balance(training: DataFrame, staging: str) -> DataFrame:
    """Training rows per distance band and user, with their shares of the band and of all rows.

    Rows without a valid distance form the band NULL.  The counts are stored
    once below ``staging``; all shares come from them.
    """
    d = F.col("distanceFromObject")
    band = F.when(d >= 0, F.floor(d / BAND) * BAND).cast("int").alias("band_start")
    write_parquet(training.groupBy(band, "accelerometer_user").agg(F.count("*").alias("rows")), staging)
    counts = training.sparkSession.read.parquet(staging)
    bands = counts.groupBy(F.col("band_start").alias("band")).agg(F.sum("rows").alias("in_band"))
    users = counts.groupBy("accelerometer_user").agg(F.sum("rows").alias("of_user"))
    total = counts.agg(F.sum("rows")).scalar()
    return counts.join(bands, F.col("band_start").eqNullSafe(F.col("band"))).join(users, "accelerometer_user").select(
        "band_start", "accelerometer_user", "rows",
        (F.col("rows") / F.col("in_band")).alias("user_share"),
        (F.col("in_band") / total).alias("band_share"),
        (F.col("of_user") / total).alias("total_user_share"),
    )


def pseudonym_key(spark: SparkSession, path: str) -> DataFrame:
    """The secret behind the pseudonyms, as one stored row; made on first use.

    Keep the folder apart from shared tables: whoever reads it can test guesses.
    """
    if not path_exists(spark, f"{path}/_SUCCESS"):
        key = secrets.token_bytes(64)
        pads = [bytearray(b ^ pad for b in key) for pad in (0x36, 0x5C)]
        write_parquet(spark.createDataFrame([tuple(pads)], "inner binary, outer binary"), path)
    return spark.read.schema("inner binary, outer binary").parquet(path)


def _pseudonym(kind: str, value: str, key: DataFrame) -> Column:
    # HMAC-SHA256.  The key comes from a subquery, so no query plan or log shows it.
    inner, outer = key.select("inner").scalar(), key.select("outer").scalar()
    message = F.encode(F.concat(F.lit(f"{kind}:"), F.col(value)), "UTF-8")
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, message), 256))), 256)


def pseudonymous_training_table(training: DataFrame, key: DataFrame) -> DataFrame:
    """The training table with keyed pseudonyms in place of emails and device serials."""
    names = {"accelerometer_user": ("person_id", "person"), "step_trainer_serialNumber": ("device_id", "device")}
    return training.select(*[
        _pseudonym(names[c][1], c, key).alias(names[c][0]) if c in names else F.col(c)
        for c in schemas.MACHINE_LEARNING_CURATED_COLUMNS
    ])


def uniform_training_series(training: DataFrame, bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """The training table on an even time grid, each value changing linearly between neighbouring readings.

    Readings of one moment count as one, with their means; repeated rows, those
    with a missing value and those with a sensor error (negative distance) don't
    count.  A pause above PAUSE_MS starts a new series.

    Neighbours are found within time buckets, so that a long recording spreads
    over many tasks.  The first readings of a bucket also go to the one before
    it, to be the neighbours of its last.
    """
    values = ["x", "y", "z", "distance"]
    device = ["accelerometer_user", "step_trainer_serialNumber"]
    rows = training.distinct().withColumnRenamed("distanceFromObject", "distance")
    complete = rows.where("x IS NOT NULL AND y IS NOT NULL AND z IS NOT NULL AND distance >= 0")
    # Grouped by plain columns, the rows stay where the join on device and time has put them.
    points = complete.groupBy(*device, "sensorReadingTime").agg(*[F.avg(v).alias(v) for v in values]).select(
        F.struct(*device).alias("device"), F.col("sensorReadingTime").alias("time"), *values)
    points = session_starts(points, "device", "time", PAUSE_MS, bucket_ms).withColumnRenamed("session_start", "series_start")

    own = F.floor(F.col("time") / bucket_ms)
    before = F.floor((F.col("time") - PAUSE_MS) / bucket_ms)
    order = Window.partitionBy("device", "bucket").orderBy("time")
    pairs = points.withColumn("bucket", F.explode(F.array_distinct(F.array(own, before)))).withColumn(
        "next", F.lead(F.struct("series_start", "time", *values)).over(order))
    pairs = pairs.where(F.col("bucket") == own).withColumn(
        "next", F.when(F.col("next.series_start") == F.col("series_start"), F.col("next")))

    first = F.col("time") + F.pmod(-F.col("time"), F.lit(GRID_MS))
    last = F.coalesce(F.col("next.time") - 1, "time")
    grid = pairs.withColumn("grid_time", F.explode(F.when(first <= last, F.sequence(first, last, F.lit(GRID_MS).cast("long")))))
    passed = (F.col("grid_time") - F.col("time")) / (F.col("next.time") - F.col("time"))
    return grid.select(
        *[F.col(f"device.{c}").alias(c) for c in device], "series_start", "grid_time",
        *[F.coalesce(F.col(v) + (F.col(f"next.{v}") - F.col(v)) * passed, v).alias(v) for v in values])


# -- jobs over a folder of landing tables ------------------------------------------------


def training_windows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-second training features; the table without fan-out has the same distinct rows."""
    return training_windows(zones_from(spark, tables_dir).machine_learning_curated_once)


def training_split_by_person_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training rows in three parts that share no person."""
    return training_split_by_person(zones_from(spark, tables_dir).machine_learning_curated_once)


def training_label_balance_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How training rows spread over distance bands and users."""
    staging = run_folder(spark, "training_label_balance", tables_dir)
    return training_label_balance(zones_from(spark, tables_dir).machine_learning_curated, staging)


def uniform_training_series_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training series with a row every 100 ms, for models that learn from sequences."""
    return uniform_training_series(zones_from(spark, tables_dir).machine_learning_curated_once)


def pseudonymous_training_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the training table without emails and serials, and returns it as stored."""
    key = pseudonym_key(spark, f"{shared_root(spark)}/consentlake/secrets/pseudonyms")
    path = run_folder(spark, "pseudonymous_training_table", tables_dir)
    write_parquet(pseudonymous_training_table(zones_from(spark, tables_dir).machine_learning_curated, key), path)
    return spark.read.parquet(path)
