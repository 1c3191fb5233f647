"""Landing folders of raw JSON files, one object per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from consentlake import schemas
from consentlake.functions.json_values import STRICT


def scan_json(
    spark: SparkSession, path: str, schema: T.StructType, mode: str = "PERMISSIVE"
) -> DataFrame:
    """Read a folder of JSON lines under a declared schema.

    Keys bind to columns by exact name; a mistyped field reads as NULL in
    PERMISSIVE mode and fails the job in FAILFAST mode.
    """
    return spark.read.schema(schema).options(mode=mode, **STRICT).json(path)


def scan_customer_landing(spark: SparkSession, path: str, mode: str = "PERMISSIVE") -> DataFrame:
    """Customer registration records: ten typed columns."""
    return scan_json(spark, path, schemas.CUSTOMER_LANDING, mode)


def scan_accelerometer_landing(spark: SparkSession, path: str, mode: str = "PERMISSIVE") -> DataFrame:
    """Phone accelerometer readings: user, timestamp and three axes."""
    return scan_json(spark, path, schemas.ACCELEROMETER_LANDING, mode)


def scan_step_trainer_landing(spark: SparkSession, path: str, mode: str = "PERMISSIVE") -> DataFrame:
    """Step-trainer device readings: time, serial and distance."""
    return scan_json(spark, path, schemas.STEP_TRAINER_LANDING, mode)


def read_landing_files(spark: SparkSession, path: str, source: str) -> DataFrame:
    """A landing folder as raw lines: (source, file_name, arrived_at, line_no, line).

    Each file is read whole so that line numbers are exact; the file's
    modification time stands for its arrival.  Landing files are small drops,
    so one file per row is cheap, and files spread over all tasks.
    """
    raw = (
        spark.read.format("text").option("wholetext", "true").load(path)
        .select(
            F.col("value"),
            F.col("_metadata.file_path").alias("file_name"),
            F.col("_metadata.file_modification_time").alias("arrived_at"),
        )
    )
    lines = raw.select(
        "file_name",
        "arrived_at",
        F.posexplode(F.split(F.regexp_replace("value", r"\r?\n\z", ""), r"\r?\n")).alias("pos", "line"),
    )
    return lines.select(
        F.lit(source).alias("source"),
        "file_name",
        "arrived_at",
        (F.col("pos") + 1).cast("int").alias("line_no"),
        "line",
    )


def infer_json_schema(spark: SparkSession, path: str) -> DataFrame:
    """Keys and types found in a JSON folder: (column_name, data_type, line_count).

    Keys are compared exactly, so two keys differing only in letter case stay
    apart (Spark's own inference would refuse them as duplicate columns).
    Types follow :func:`consentlake.sources.landing_lines.infer_landing_schema`.
    """
    from consentlake.sources.landing_lines import infer_landing_schema

    # Line numbers play no part here, so large files are read in splits.
    lines = spark.read.text(path).select(
        F.lit("folder").alias("source"), F.lit("").alias("file_name"), F.lit(0).alias("line_no"), F.col("value").alias("line"))
    inferred = infer_landing_schema(lines)
    return inferred.select("column_name", "data_type", "line_count")


def landing_folder_stats(spark: SparkSession, path: str) -> DataFrame:
    """Files, records (non-blank lines), bytes and mean record size of a landing folder."""
    text = spark.read.text(path)
    records = text.where(~F.col("value").rlike(r"^\s*$")).agg(F.count("*"))
    files = spark.read.format("binaryFile").load(path).select("length")
    return files.agg(F.count("*").alias("files"), F.sum("length").cast("bigint").alias("bytes")).select(
        "files",
        records.scalar().alias("records"),
        "bytes",
        F.try_divide(F.col("bytes").cast("double"), records.scalar()).alias("mean_record_size"),
    )
