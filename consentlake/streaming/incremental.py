"""Incremental zone maintenance: new landing files are processed once each and appended.

* accelerometer and step-trainer readings of newly landed files are gated
  against a fixed customer table and appended through Spark's exactly-once
  Parquet file sink;
* the training table is extended by joining each micro-batch's new device
  and phone readings with earlier ones of the same weeks (and with each
  other), so it is never rebuilt and a micro-batch never reads all history;
* the trusted customer table takes new registration records by recomputing
  only its winners against the new records and swapping in a new version
  when anything changed.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from consentlake import schemas
from consentlake.plans.zones import (
    CUSTOMER_COLUMNS,
    _align_on_serial_and_time,
    accelerometer_trusted,
    customer_trusted,
    owned_phone_readings,
    step_trainer_trusted,
    zones_from,
)
from consentlake.sources import landing_lines as L
from consentlake.sources.tables import (
    drop_relation,
    read_landing_table,
    register_external_table,
    table_path,
    write_parquet,
)
from consentlake.streaming.source import (
    foreach_batch,
    line_stream,
    path_exists,
    read_batches,
    run_available,
    weeks_of,
    with_week,
    write_batch_partition,
)
from consentlake.workspace import job_folder, new_run_id


def _fixed(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    # Each run stores its own copy under a fresh folder (see new_run_id).
    """Store a static side once per run so every micro-batch and restart sees the same rows."""
    write_parquet(df, path)
    return spark.read.parquet(path)


def incremental_accelerometer_trusted(
    spark: SparkSession, lines_path: str, trusted_customers: DataFrame, root: str
) -> DataFrame:
    """Append phone readings of newly landed files whose user is a trusted email."""
    customers = _fixed(spark, trusted_customers.select("email"), f"{root}/fixed/{new_run_id()}/customer_emails")
    readings = L.parse_accelerometer_json(line_stream(spark, lines_path)).drop("file_name", "line_no")
    kept = accelerometer_trusted(readings, customers)
    sink = f"{root}/accelerometer_trusted"
    run_available(kept.writeStream.format("parquet").outputMode("append"), f"{root}/_checkpoint", sink)
    register_external_table(spark, "accelerometer_trusted", schemas.ACCELEROMETER_TRUSTED, sink, "parquet")
    return spark.read.parquet(sink)


def incremental_step_trainer_trusted(
    spark: SparkSession, lines_path: str, curated: DataFrame, root: str
) -> DataFrame:
    """Append device readings of newly landed files, once per curated owner of their serial."""
    owners = _fixed(spark, curated.select("serialNumber", "email"), f"{root}/fixed/{new_run_id()}/owners")
    readings = L.parse_step_trainer_json(line_stream(spark, lines_path)).drop("file_name", "line_no")
    kept = step_trainer_trusted(readings, owners)
    sink = f"{root}/step_trainer_trusted"
    run_available(kept.writeStream.format("parquet").outputMode("append"), f"{root}/_checkpoint", sink)
    register_external_table(spark, "step_trainer_trusted", schemas.STEP_TRAINER_SCHEMA, sink, "parquet")
    return spark.read.parquet(sink)


def incremental_machine_learning_curated(
    spark: SparkSession,
    lines_path: str,
    step_trainer_landing: DataFrame,
    trusted_readings: DataFrame,
    curated: DataFrame,
    root: str,
    hot_users: DataFrame | None = None,
) -> DataFrame:
    """Extend the training table over the given readings as device and phone files land."""
    owners = _fixed(spark, curated.select("serialNumber", "email"), f"{root}/fixed/{new_run_id()}/owners")
    if not path_exists(spark, f"{root}/machine_learning_curated/batch_id=-1"):
        steps = step_trainer_trusted(step_trainer_landing, owners, "left_semi")
        _add_readings(spark, steps, owned_phone_readings(trusted_readings, owners, hot_users), root, -1)
    return align_landing_stream(spark, lines_path, owners, root)


def align_landing_stream(spark: SparkSession, lines_path: str, owners: DataFrame, root: str) -> DataFrame:
    """Training rows from newly landed device and phone files, appended below ``root``.

    ``owners`` are the (serialNumber, email) of curated customers.  Readings of
    other people and devices are left out before anything is stored.
    """
    def add(batch: DataFrame, batch_id: int) -> None:
        steps = step_trainer_trusted(L.parse_step_trainer_json(batch), owners, "left_semi")
        phones = owned_phone_readings(L.parse_accelerometer_json(batch), owners)
        _add_readings(spark, steps, phones, root, batch_id)

    run_available(line_stream(spark, lines_path).writeStream.foreachBatch(foreach_batch(add)), f"{root}/_checkpoint")
    # The training table by name: every micro-batch's rows, without the batch bookkeeping column.
    out = f"{root}/machine_learning_curated"
    if not path_exists(spark, out):
        write_batch_partition(spark.createDataFrame([], schemas.MACHINE_LEARNING_CURATED), out, -1)
    drop_relation(spark, "machine_learning_curated")
    register_external_table(
        spark, "machine_learning_batches", _with_batch(schemas.MACHINE_LEARNING_CURATED), out, "parquet", partitioned_by=["batch_id"])
    columns = ", ".join(f"`{c}`" for c in schemas.MACHINE_LEARNING_CURATED_COLUMNS)
    spark.sql(f"CREATE VIEW machine_learning_curated AS SELECT {columns} FROM machine_learning_batches")
    return read_batches(spark, out, schemas.MACHINE_LEARNING_CURATED)


def _with_batch(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])


_STEP_SCHEMA = "sensorReadingTime bigint, serialNumber string, distanceFromObject int, week int"
_PHONE_SCHEMA = (
    "owner_serial string, accelerometer_timeStamp bigint, accelerometer_user string, x double, y double, z double, week int")


def _add_readings(spark: SparkSession, steps: DataFrame, phones: DataFrame, root: str, batch_id: int) -> None:
    """Store one batch of readings and the training rows that it completes.

    New devices meet new and earlier phones, and earlier devices meet new
    phones; of the earlier readings only the weeks of the new ones are read.
    """
    steps_seen, phones_seen = f"{root}/seen_steps", f"{root}/seen_phones"
    write_batch_partition(with_week(steps, "sensorReadingTime"), steps_seen, batch_id)
    write_batch_partition(with_week(phones, "accelerometer_timeStamp"), phones_seen, batch_id)
    new_steps = read_batches(spark, steps_seen, _STEP_SCHEMA, only=batch_id)
    new_phones = read_batches(spark, phones_seen, _PHONE_SCHEMA, only=batch_id)
    if batch_id == -1:  # the first batch: nothing is earlier
        write_batch_partition(_align_on_serial_and_time(new_steps, new_phones), f"{root}/machine_learning_curated", batch_id)
        return
    old_steps = read_batches(spark, steps_seen, _STEP_SCHEMA, before=batch_id, weeks=weeks_of(new_phones))
    old_phones = read_batches(spark, phones_seen, _PHONE_SCHEMA, before=batch_id, weeks=weeks_of(new_steps))
    added = _align_on_serial_and_time(new_steps, old_phones.unionByName(new_phones)).unionByName(
        _align_on_serial_and_time(old_steps, new_phones))
    write_batch_partition(added, f"{root}/machine_learning_curated", batch_id)


def upsert_customer_trusted(spark: SparkSession, existing: DataFrame, new_records: DataFrame, root: str) -> DataFrame:
    """Merge new registration records into the trusted customer table.

    The earliest-record rule is a minimum per email, so the merged table is
    the rule applied to (current winners + new records).  Only when some
    winner differs is a new version written; the registered table then points
    at it.  Applying the same records again changes nothing.
    """
    merged = customer_trusted(existing.select(*CUSTOMER_COLUMNS).unionByName(new_records.select(*CUSTOMER_COLUMNS)))
    m, e = merged.alias("m"), existing.alias("e")
    same = None
    for c in CUSTOMER_COLUMNS:
        cond = F.col(f"m.`{c}`").eqNullSafe(F.col(f"e.`{c}`"))
        same = cond if same is None else same & cond
    changed = m.join(e, same, "left_anti").limit(1).count()
    removed = e.join(m, same, "left_anti").limit(1).count()
    if changed or removed:
        version = f"{root}/customer_trusted/v{int(time.time() * 1000)}"
        write_parquet(merged, version)
        register_external_table(spark, "customer_trusted", schemas.CUSTOMER_LANDING, version, "parquet")
    return spark.table("customer_trusted")


def current_customer_trusted(spark: SparkSession, customer_landing: DataFrame, root: str) -> DataFrame:
    """The trusted customer table of this workspace, created from the landing table on first use.

    Only versions whose write finished count, so a job that broke off leaves
    the version before it in place.
    """
    base = f"{root}/customer_trusted"
    if not path_exists(spark, base):
        write_parquet(customer_trusted(customer_landing), f"{base}/v0")
    jvm_fs_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(base)
    fs = jvm_fs_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = sorted(
        (s.getPath().getName() for s in fs.listStatus(jvm_fs_path)
         if s.getPath().getName().startswith("v") and path_exists(spark, f"{s.getPath()}/_SUCCESS")),
        key=lambda n: int(n[1:]),
    )
    if not names:
        names = [f"v{int(time.time() * 1000)}"]
        write_parquet(customer_trusted(customer_landing), f"{base}/{names[0]}")
    latest = f"{base}/{names[-1]}"
    register_external_table(spark, "customer_trusted", schemas.CUSTOMER_LANDING, latest, "parquet")
    return spark.table("customer_trusted")


# -- jobs over a folder holding the landing tables and landing_lines ---------------------


def incremental_accelerometer_trusted_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Phone readings of trusted customers from newly landed files, each file once."""
    customers = customer_trusted(read_landing_table(spark, tables_dir, "customer_landing"))
    return incremental_accelerometer_trusted(
        spark, table_path(tables_dir, "landing_lines"), customers,
        job_folder(spark, "incremental_accelerometer_trusted", tables_dir))


def incremental_step_trainer_trusted_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Device readings of curated serials from newly landed files, each file once."""
    curated = zones_from(spark, tables_dir).customers_curated
    return incremental_step_trainer_trusted(
        spark, table_path(tables_dir, "landing_lines"), curated,
        job_folder(spark, "incremental_step_trainer_trusted", tables_dir))


def incremental_machine_learning_curated_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training table extended by newly landed device and phone files."""
    z = zones_from(spark, tables_dir)
    return incremental_machine_learning_curated(
        spark, table_path(tables_dir, "landing_lines"), z.step_trainer_landing, z.numbered_readings,
        z.customers_curated, job_folder(spark, "incremental_machine_learning_curated", tables_dir), z.hot_users)


def customer_trusted_upsert_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trusted customers after merging the customer records of the raw landing lines."""
    root = job_folder(spark, "customer_trusted_upsert", tables_dir)
    existing = current_customer_trusted(spark, read_landing_table(spark, tables_dir, "customer_landing"), root)
    new = L.parse_customer_json(read_landing_table(spark, tables_dir, "landing_lines"))
    return upsert_customer_trusted(spark, existing, new, root)


def incremental_ingest(
    spark: SparkSession,
    lines_path: str,
    transform,
    target: str,
    checkpoint: str,
) -> DataFrame:
    """Process each newly landed lines file once: ``transform`` maps the line stream to rows appended to ``target``.

    Progress lives in ``checkpoint``; a restart resumes after the last
    committed micro-batch and Spark's file sink never writes a batch twice.
    """
    rows = transform(line_stream(spark, lines_path))
    run_available(rows.writeStream.format("parquet").outputMode("append"), checkpoint, target)
    return spark.read.parquet(target)
