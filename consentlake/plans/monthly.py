"""Publishes the training table in monthly parts, so that a run for some months reads only those."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from consentlake import schemas
from consentlake.functions.columns import epoch_ms_to_date
from consentlake.plans.consent import CALENDAR
from consentlake.plans.zones import zones_from
from consentlake.sources.tables import register_external_table, write_parquet
from consentlake.workspace import run_folder

TABLE = "training_by_month"
SCHEMA = T.StructType([*schemas.MACHINE_LEARNING_CURATED, T.StructField("month", T.StringType())])


def utc_month(ms: str) -> Column:
    """YYYY-MM of epoch milliseconds in any session time zone; NULL outside the years 1 to 9999."""
    return F.when(F.col(ms).between(*CALENDAR), F.substring(epoch_ms_to_date(ms).cast("string"), 1, 7))


def publish_months(training: DataFrame, path: str) -> DataFrame:
    """Writes the training table to a new folder by month and points the table name at it.

    A rerun with a new folder so replaces all parts.  Large months are spread
    over several files, small ones get one.
    """
    rows = training.withColumn("month", utc_month("sensorReadingTime"))
    write_parquet(rows.hint("rebalance", F.col("month")), path, ["month"])
    spark = training.sparkSession
    register_external_table(spark, TABLE, SCHEMA, path, partitioned_by=["month"])
    return spark.read.schema(SCHEMA).parquet(path)


def read_months(spark: SparkSession, path: str, months: Iterable[str]) -> DataFrame:
    """The training rows of the given months under their declared columns; other parts are not read."""
    stored = spark.read.schema(SCHEMA).parquet(path)
    return stored.where(F.col("month").isin(*months)).select(schemas.MACHINE_LEARNING_CURATED_COLUMNS)


def month_report(parts: DataFrame) -> DataFrame:
    """Rows, people, devices and time span of each stored month."""
    return parts.groupBy("month").agg(
        F.count("*").alias("row_count"), F.count_distinct("accelerometer_user").alias("people"),
        F.count_distinct("step_trainer_serialNumber").alias("devices"),
        F.min("sensorReadingTime").alias("first_time"), F.max("sensorReadingTime").alias("last_time"))


def monthly_training_parts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores the training table by month and describes each part."""
    training = zones_from(spark, tables_dir).machine_learning_curated_once
    return month_report(publish_months(training, run_folder(spark, "monthly_training_parts", tables_dir)))
