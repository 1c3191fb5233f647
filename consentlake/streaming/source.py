"""Streaming sources and sinks shared by the incremental jobs.

Landing lines arrive as Parquet files of (source, file_name, arrived_at,
line_no, line); each new file is picked up once by Spark's file source, whose
progress lives in the query's checkpoint.  Sinks are either Spark's Parquet
file sink (exactly-once through its commit log) or tables written per
micro-batch into a ``batch_id`` partition, overwritten on replay, so a
restarted query neither loses nor repeats rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from consentlake import schemas


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the cluster's file system."""
    p, fs = _fs_path(spark, path)
    return bool(fs.exists(p))


def is_directory(spark: SparkSession, path: str) -> bool:
    p, fs = _fs_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


# Files per micro-batch: a large backlog is worked off in bounded batches.
DEFAULT_FILES_PER_TRIGGER = 1000


def line_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = DEFAULT_FILES_PER_TRIGGER
) -> DataFrame:
    """Landing lines as a stream from a folder of Parquet files (or one Parquet file)."""
    reader = spark.readStream.schema(schemas.LANDING_LINES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if not is_directory(spark, path):
        parent, name = path.rstrip("/").rsplit("/", 1)
        reader, path = reader.option("pathGlobFilter", name), parent
    return reader.parquet(path)


def run_available(writer: DataStreamWriter, checkpoint: str, path: str | None = None) -> None:
    """Process everything available now, then stop; progress is kept in ``checkpoint``."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    handle = query.start(path) if path else query.start()
    handle.awaitTermination()
    error = handle.exception()
    if error is not None:
        raise error


WEEK_MS = 604_800_000
# The end of the year 2099; readings dated later, or before 1970, share week -1.
DATED_UNTIL_MS = 4_102_444_800_000


def with_week(df: DataFrame, time: str) -> DataFrame:
    """Adds the week since 1970 of an epoch-millisecond column, by which history is stored.

    Times outside 1970 to 2099, and NULL, share the number -1, so wrong clocks
    can never make more than 6,784 weeks.
    """
    known = F.col(time).between(0, DATED_UNTIL_MS - 1)
    return df.withColumn("week", F.when(known, F.floor(F.col(time) / WEEK_MS)).otherwise(-1).cast("int"))


def write_batch_partition(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows into its own partition, replacing a replayed batch.

    Rows with a ``week`` are stored by week below that, in files of even size.
    """
    keys = ["batch_id"]
    if "week" in df.columns:
        keys, df = ["batch_id", "week"], df.hint("rebalance", "week")
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*keys)
        .parquet(path)
    )


def weeks_of(df: DataFrame) -> list[int]:
    """The weeks that a micro-batch touches: a short list, see :func:`with_week`."""
    return [r["week"] for r in df.select("week").distinct().collect()]


def read_batches(
    spark: SparkSession,
    path: str,
    schema: T.StructType | str,
    before: int | None = None,
    only: int | None = None,
    weeks: list[int] | None = None,
) -> DataFrame:
    """Rows written by :func:`write_batch_partition`, optionally only of earlier batches, of one, or of some weeks."""
    if isinstance(schema, str):
        schema = T._parse_datatype_string(schema)
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    with_batch = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
    df = spark.read.schema(with_batch).parquet(path)
    if before is not None:
        df = df.where(F.col("batch_id") < before)
    if only is not None:
        df = df.where(F.col("batch_id") == only)
    if weeks is not None:
        df = df.where(F.col("week").isin(weeks))
    return df.drop("batch_id")


def foreach_batch(fn: Callable[[DataFrame, int], None]):
    """Adapter so micro-batch handlers read as plain functions of (rows, batch id)."""
    def handler(df: DataFrame, batch_id: int) -> None:
        fn(df, int(batch_id))
    return handler
