"""Jobs over tables that the caller names: the zone jobs for any lake, and free queries over raw JSON."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from consentlake import schemas
from consentlake.functions.json_values import STRICT, holds_objects
from consentlake.operators.skew import heavy_keys
from consentlake.plans import zones
from consentlake.sources.landing_lines import records
from consentlake.sources.tables import (
    conform,
    read_landing_table,
    read_table,
    register_external_table,
    table_path,
    write_and_register,
)
from consentlake.workspace import run_folder


def customer_trusted(spark: SparkSession, database: str, customers: str, output: str) -> DataFrame:
    """Writes and registers ``customer_trusted`` from the named customer table."""
    table = zones.customer_trusted(conform(read_table(spark, customers, database), schemas.CUSTOMER_LANDING))
    return write_and_register(table, spark, "customer_trusted", output, database)


def accelerometer_trusted(spark: SparkSession, database: str, readings: str, trusted: str, output: str) -> DataFrame:
    """Writes and registers ``accelerometer_trusted`` from named phone readings and trusted customers."""
    phones = conform(read_table(spark, readings, database), schemas.ACCELEROMETER_LANDING)
    table = zones.accelerometer_trusted(phones, read_table(spark, trusted, database), heavy_keys(phones, "user"))
    return write_and_register(table, spark, "accelerometer_trusted", output, database)


def customers_curated(spark: SparkSession, database: str, trusted: str, readings: str, output: str) -> DataFrame:
    """Writes and registers ``customers_curated`` from named trusted customers and readings."""
    table = zones.customers_curated(read_table(spark, trusted, database), read_table(spark, readings, database))
    return write_and_register(table, spark, "customers_curated", output, database)


def step_trainer_trusted(spark: SparkSession, database: str, readings: str, curated: str, output: str) -> DataFrame:
    """Writes and registers ``step_trainer_trusted`` from named device readings and curated customers."""
    steps = conform(read_table(spark, readings, database), schemas.STEP_TRAINER_LANDING)
    table = zones.step_trainer_trusted(
        steps, read_table(spark, curated, database), "inner", heavy_keys(steps, "serialNumber"))
    return write_and_register(table, spark, "step_trainer_trusted", output, database)


def machine_learning_curated(
    spark: SparkSession, database: str, steps: str, readings: str, curated: str, output: str
) -> DataFrame:
    """Writes and registers the training table from named trusted readings and curated customers."""
    phones = read_table(spark, readings, database)
    table = zones.machine_learning_curated(
        read_table(spark, steps, database), phones, read_table(spark, curated, database), heavy_keys(phones, "user"))
    return write_and_register(table, spark, "machine_learning_curated", output, database)


#: The order in which one lake's zone jobs run, each with its input tables.
SENSOR_LAKE = [
    (customer_trusted, ["raw_customers"]),
    (accelerometer_trusted, ["raw_phone", "customer_trusted"]),
    (customers_curated, ["customer_trusted", "accelerometer_trusted"]),
    (step_trainer_trusted, ["raw_device", "customers_curated"]),
    (machine_learning_curated, ["step_trainer_trusted", "accelerometer_trusted", "customers_curated"]),
]


def zone_jobs_by_table_name_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs the zone jobs in the database ``sensor_lake``, whose landing tables have names of their own."""
    database, root = "sensor_lake", run_folder(spark, "zone_jobs_by_table_name", tables_dir)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for name, table in {"raw_customers": "customer_landing", "raw_phone": "accelerometer_landing",
                        "raw_device": "step_trainer_landing"}.items():
        register_external_table(spark, name, None, table_path(tables_dir, table), database=database)
    done = {job.__name__: job(spark, database, *inputs, f"{root}/{job.__name__}") for job, inputs in SENSOR_LAKE}
    inputs = F.create_map(*[
        c for job, names in SENSOR_LAKE for c in (F.lit(job.__name__), F.array(*[F.lit(n) for n in sorted(names)]))])
    return zones.row_counts(done).select(
        F.col("table_name").alias("job_name"), F.lit(database).alias("database_name"),
        inputs[F.col("table_name")].alias("input_tables"), "row_count")


def query_json_folders(spark: SparkSession, lines: DataFrame, query: str, root: str) -> DataFrame:
    """Lays raw lines out as one folder of JSON files per source, names the folders as tables, and runs a query.

    The tables are ``customer_landing``, ``accelerometer_landing`` and
    ``step_trainer_landing`` with their declared schemas.  A broken line
    becomes an empty object, which reads as NULL in every column.
    """
    for source, (table, schema) in schemas.LANDING_SOURCES.items():
        text = F.when(holds_objects("line"), F.translate("line", "\r\n", "  ")).otherwise("{}")
        records(lines, source).select(text.alias("value")).write.text(f"{root}/{table}")
        register_external_table(spark, table, schema, f"{root}/{table}", "json", options=STRICT)
    return spark.sql(query)


#: People whose phone sends readings while a device of theirs never does.
SILENT_DEVICES = """
SELECT c.email, c.serialNumber, p.phone_readings, p.last_reading
FROM (SELECT DISTINCT email, serialNumber FROM customer_landing) c
JOIN (SELECT user, count(*) AS phone_readings, max(timestamp) AS last_reading
      FROM accelerometer_landing GROUP BY user) p ON p.user = c.email
LEFT ANTI JOIN step_trainer_landing s ON s.serialNumber = c.serialNumber
"""


def silent_devices_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answers the question for silent devices over raw JSON folders."""
    root = run_folder(spark, "silent_devices", tables_dir)
    return query_json_folders(spark, read_landing_table(spark, tables_dir, "landing_lines"), SILENT_DEVICES, root)
