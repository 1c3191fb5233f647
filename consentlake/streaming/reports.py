"""Streaming reports over landing lines read as a stream.

Windowed counts and sessions must include late rows, so they are not kept
as ever-growing aggregation state.  Each micro-batch is reduced to mergeable
partial results -- sums, counts, minima, maxima, or gap-free partial sessions
-- written into its own ``batch_id`` partition (replaced on replay), and the
report merges the partials.  A late reading simply adds to an old window.
Row-level results compare each micro-batch with the stored rows of the same
weeks, so no operator keeps the whole stream as its state.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from consentlake import schemas
from consentlake.operators.relational import gate_by_key
from consentlake.operators.sessions import merge_intervals, sessions
from consentlake.plans.consent import CALENDAR
from consentlake.plans.zones import customer_trusted, zones_from
from consentlake.sources import landing_lines as L
from consentlake.sources.tables import read_landing_table, table_path, write_parquet
from consentlake.streaming.incremental import align_landing_stream
from consentlake.streaming.source import (
    DEFAULT_FILES_PER_TRIGGER,
    foreach_batch,
    line_stream,
    read_batches,
    run_available,
    weeks_of,
    with_week,
    write_batch_partition,
)
from consentlake.workspace import job_folder, new_run_id

MINUTE_MS = 60_000
SLIDE_MS = 300_000
WINDOW_MS = 600_000
SESSION_GAP_MS = 30_000
WATERMARK_DELAY_MS = 600_000


def _dated(ms: str) -> Column:
    """Epoch milliseconds, or NULL for times outside the years 1 to 9999, which no window can show."""
    return F.when(F.col(ms).between(*CALENDAR), F.col(ms))


def _fixed(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    # Each run stores its own copy under a fresh folder (see new_run_id).
    write_parquet(df, path)
    return spark.read.parquet(path)


def _trusted_readings(batch: DataFrame, emails: DataFrame) -> DataFrame:
    readings = L.parse_accelerometer_json(batch).where(F.col("timestamp").isNotNull())
    return gate_by_key(readings, emails, "user", "email")


_MINUTE_PARTIALS = T.StructType([
    T.StructField("user", T.StringType()), T.StructField("start_ms", T.LongType()),
    T.StructField("readings", T.LongType()),
    *[T.StructField(f"{k}_{a}", T.DoubleType() if k == "sum" else T.LongType()) for a in "xyz" for k in ("sum", "n")],
])


def stream_readings_per_minute(
    spark: SparkSession,
    lines_path: str,
    trusted_emails: DataFrame,
    root: str,
    files_per_trigger: int = DEFAULT_FILES_PER_TRIGGER,
) -> DataFrame:
    """Per trusted user and one-minute window: readings and mean axes, late rows included.

    Readings dated outside the years 1 to 9999 share one row with a NULL window.
    """
    emails = _fixed(spark, trusted_emails.select("email"), f"{root}/fixed/{new_run_id()}/emails")
    partials = f"{root}/minute_partials"

    def add(batch: DataFrame, batch_id: int) -> None:
        rows = _trusted_readings(batch, emails)
        part = rows.groupBy("user", (F.floor(_dated("timestamp") / MINUTE_MS) * MINUTE_MS).alias("start_ms")).agg(
            F.count("*").alias("readings"),
            *[e for a in "xyz" for e in (F.sum(a).alias(f"sum_{a}"), F.count(a).alias(f"n_{a}"))],
        )
        write_batch_partition(part, partials, batch_id)

    run_available(line_stream(spark, lines_path, files_per_trigger).writeStream.foreachBatch(foreach_batch(add)), f"{root}/_checkpoint")
    merged = read_batches(spark, partials, _MINUTE_PARTIALS).groupBy("user", _dated("start_ms").alias("start_ms")).agg(
        F.sum("readings").alias("readings"),
        *[F.try_divide(F.sum(f"sum_{a}"), F.sum(f"n_{a}")).alias(f"avg_{a}") for a in "xyz"],
    )
    return merged.select(
        "user",
        F.timestamp_millis("start_ms").alias("window_start"),
        F.timestamp_millis(F.col("start_ms") + MINUTE_MS).alias("window_end"),
        F.col("readings").cast("bigint").alias("readings"),
        "avg_x", "avg_y", "avg_z",
    )


_SESSION_PARTIALS = "user string, session_start bigint, session_end bigint, readings bigint"


def stream_user_sessions(
    spark: SparkSession,
    lines_path: str,
    trusted_emails: DataFrame,
    root: str,
    files_per_trigger: int = DEFAULT_FILES_PER_TRIGGER,
) -> DataFrame:
    """Per trusted user, sessions split at 30-second pauses over the whole stream, late rows included."""
    emails = _fixed(spark, trusted_emails.select("email"), f"{root}/fixed/{new_run_id()}/emails")
    partials = f"{root}/session_partials"

    def add(batch: DataFrame, batch_id: int) -> None:
        rows = _trusted_readings(batch, emails)
        write_batch_partition(sessions(rows, "user", "timestamp", SESSION_GAP_MS), partials, batch_id)

    run_available(line_stream(spark, lines_path, files_per_trigger).writeStream.foreachBatch(foreach_batch(add)), f"{root}/_checkpoint")
    parts = read_batches(spark, partials, T._parse_datatype_string(_SESSION_PARTIALS))
    return merge_intervals(parts, "user", "session_start", "session_end", "readings", SESSION_GAP_MS).select(
        "user", "session_start", "session_end", F.col("readings").cast("bigint").alias("readings"))


_DISTINCT = "timestamp bigint, user string, x double, y double, z double, week int"


def stream_dedup_readings(
    spark: SparkSession, lines_path: str, root: str, files_per_trigger: int = DEFAULT_FILES_PER_TRIGGER
) -> DataFrame:
    """Each distinct reading once, across files, repeats and replayed files.

    A micro-batch is compared with the stored readings of its own weeks, so no
    stream state grows with the stream.
    """
    sink, columns = f"{root}/distinct_readings", schemas.ACCELEROMETER_TRUSTED_COLUMNS

    def add(batch: DataFrame, batch_id: int) -> None:
        rows = L.parse_accelerometer_json(batch).where(F.col("user").isNotNull() & F.col("timestamp").isNotNull())
        new = with_week(rows.select(*columns).distinct(), "timestamp")
        seen = read_batches(spark, sink, _DISTINCT, before=batch_id, weeks=weeks_of(new)).alias("seen")
        same = reduce(and_, [F.col(f"new.{c}").eqNullSafe(F.col(f"seen.{c}")) for c in columns])
        write_batch_partition(new.alias("new").join(seen, same, "left_anti"), sink, batch_id)

    run_available(line_stream(spark, lines_path, files_per_trigger).writeStream.foreachBatch(foreach_batch(add)), f"{root}/_checkpoint")
    return read_batches(spark, sink, _DISTINCT).select(*columns)


def stream_sensor_alignment(spark: SparkSession, lines_path: str, curated: DataFrame, root: str) -> DataFrame:
    """Streamed device readings joined to streamed phone readings of the device's curated owner at equal time."""
    owners = _fixed(spark, curated.select("serialNumber", "email"), f"{root}/fixed/{new_run_id()}/owners")
    return align_landing_stream(spark, lines_path, owners, root)


_READINGS = "file_name string, line_no int, user string, timestamp bigint"
_FILES = "file_name string, arrived_at timestamp, high bigint"


def file_watermarks(files: DataFrame, delay_ms: int) -> DataFrame:
    """Per landing file, the greatest reading time of all files that arrived before it, less ``delay_ms``.

    Files are ordered within their day of arrival; only one row per day is
    ever ordered as a whole.
    """
    files = files.withColumn("day", F.to_date("arrived_at"))
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    days = files.groupBy("day").agg(F.max("high").alias("day_high"))
    days = days.select("day", F.max("day_high").over(earlier.orderBy("day")).alias("before_day"))
    in_day = F.max("high").over(earlier.partitionBy("day").orderBy("arrived_at", "file_name"))
    return files.withColumn("in_day", in_day).join(days, "day").select(
        "file_name", (F.greatest("in_day", "before_day") - F.lit(delay_ms)).alias("watermark"))


def stream_late_readings(
    spark: SparkSession,
    lines_path: str,
    root: str,
    delay_ms: int = WATERMARK_DELAY_MS,
    files_per_trigger: int = DEFAULT_FILES_PER_TRIGGER,
) -> DataFrame:
    """Readings below their file's event-time watermark, written to a side table instead of dropped.

    Each micro-batch adds its readings and one row per landing file to stored
    tables.  Watermarks follow from the arrival of all files, so the result is
    the same however files are cut into micro-batches.
    """
    readings_path, files_path = f"{root}/readings", f"{root}/files"

    def add(batch: DataFrame, batch_id: int) -> None:
        rows = L.parse_json_lines(batch, "accelerometer", keep=("file_name", "line_no", "arrived_at"))
        files = rows.groupBy("file_name").agg(F.min("arrived_at").alias("arrived_at"), F.max("timestamp").alias("high"))
        write_batch_partition(files, files_path, batch_id)
        dated = rows.where(F.col("timestamp").isNotNull())
        write_batch_partition(dated.select("file_name", "line_no", "user", "timestamp"), readings_path, batch_id)

    run_available(line_stream(spark, lines_path, files_per_trigger).writeStream.foreachBatch(foreach_batch(add)), f"{root}/_checkpoint")
    # A landing file may have come in several micro-batches.
    files = read_batches(spark, files_path, _FILES).groupBy("file_name").agg(
        F.min("arrived_at").alias("arrived_at"), F.max("high").alias("high"))
    late = read_batches(spark, readings_path, _READINGS).join(file_watermarks(files, delay_ms), "file_name").where(
        F.col("timestamp") < F.col("watermark"))
    return _fixed(spark, late, f"{root}/late_readings/{new_run_id()}")


_SLIDING_PARTIALS = T.StructType([
    T.StructField("serialNumber", T.StringType()), T.StructField("start_ms", T.LongType()),
    T.StructField("readings", T.LongType()), T.StructField("valid_readings", T.LongType()),
    T.StructField("sum_distance", T.LongType()), T.StructField("min_distance", T.IntegerType()),
    T.StructField("max_distance", T.IntegerType()),
])


def stream_device_distance_sliding(
    spark: SparkSession,
    lines_path: str,
    curated: DataFrame,
    root: str,
    files_per_trigger: int = DEFAULT_FILES_PER_TRIGGER,
) -> DataFrame:
    """Per curated device, ten-minute windows sliding every five minutes: readings and distance statistics.

    Readings dated outside the years 1 to 9999 share one row with a NULL window.
    """
    serials = _fixed(spark, curated.select("serialNumber"), f"{root}/fixed/{new_run_id()}/serials")
    partials = f"{root}/sliding_partials"

    def add(batch: DataFrame, batch_id: int) -> None:
        rows = L.parse_step_trainer_json(batch).where(F.col("sensorReadingTime").isNotNull())
        rows = gate_by_key(rows, serials, "serialNumber", "serialNumber")
        first = F.floor(_dated("sensorReadingTime") / SLIDE_MS) * SLIDE_MS
        rows = rows.withColumn("start_ms", F.explode(F.array_distinct(F.array(first - F.lit(WINDOW_MS - SLIDE_MS), first))))
        d = F.col("distanceFromObject")
        valid = F.when(d >= 0, d)
        part = rows.groupBy("serialNumber", "start_ms").agg(
            F.count("*").alias("readings"), F.count(valid).alias("valid_readings"),
            F.sum(valid).cast("bigint").alias("sum_distance"), F.min(valid).alias("min_distance"),
            F.max(valid).alias("max_distance"),
        )
        write_batch_partition(part, partials, batch_id)

    run_available(line_stream(spark, lines_path, files_per_trigger).writeStream.foreachBatch(foreach_batch(add)), f"{root}/_checkpoint")
    merged = read_batches(spark, partials, _SLIDING_PARTIALS).groupBy("serialNumber", _dated("start_ms").alias("start_ms")).agg(
        F.sum("readings").cast("bigint").alias("readings"),
        F.sum("valid_readings").cast("bigint").alias("valid_readings"),
        F.try_divide(F.sum("sum_distance").cast("double"), F.sum("valid_readings")).alias("avg_distance"),
        F.min("min_distance").alias("min_distance"), F.max("max_distance").alias("max_distance"),
    )
    return merged.select(
        "serialNumber", F.timestamp_millis("start_ms").alias("window_start"),
        F.timestamp_millis(F.col("start_ms") + WINDOW_MS).alias("window_end"),
        "readings", "valid_readings", "avg_distance", "min_distance", "max_distance",
    )


# -- jobs over a folder holding the landing tables and landing_lines ---------------------

def _lines_path(tables_dir: str) -> str:
    return table_path(tables_dir, "landing_lines")


def _trusted_emails(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_trusted(read_landing_table(spark, tables_dir, "customer_landing")).where(F.col("email").isNotNull())


def stream_readings_per_minute_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-minute reading counts and mean axes per trusted user, from the line stream."""
    return stream_readings_per_minute(spark, _lines_path(tables_dir), _trusted_emails(spark, tables_dir),
                                      job_folder(spark, "stream_readings_per_minute", tables_dir))


def stream_user_sessions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions per trusted user from the line stream."""
    return stream_user_sessions(spark, _lines_path(tables_dir), _trusted_emails(spark, tables_dir),
                                job_folder(spark, "stream_user_sessions", tables_dir))


def stream_dedup_readings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct phone readings from the line stream."""
    return stream_dedup_readings(spark, _lines_path(tables_dir), job_folder(spark, "stream_dedup_readings", tables_dir))


def stream_sensor_alignment_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streamed device and phone readings aligned through curated owners."""
    return stream_sensor_alignment(spark, _lines_path(tables_dir), zones_from(spark, tables_dir).customers_curated,
                                   job_folder(spark, "stream_sensor_alignment", tables_dir))


def stream_late_readings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Phone readings that arrive behind the stream's watermark."""
    return stream_late_readings(spark, _lines_path(tables_dir), job_folder(spark, "stream_late_readings", tables_dir))


def stream_device_distance_sliding_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sliding ten-minute distance statistics per curated device, from the line stream."""
    return stream_device_distance_sliding(spark, _lines_path(tables_dir), zones_from(spark, tables_dir).customers_curated,
                                          job_folder(spark, "stream_device_distance_sliding", tables_dir))
