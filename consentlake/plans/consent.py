"""Consent over time: its history, its age at each reading, withdrawals and late arrivals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from consentlake.functions.columns import epoch_ms_to_date
from consentlake.operators.skew import heavy_keys, salted_join
from consentlake.plans.checks import consent_revocations
from consentlake.plans.zone_changes import ZoneTable, backfill_readings, build_zones, purge_people
from consentlake.plans.zones import (
    Zones,
    accelerometer_trusted,
    customer_trusted,
    landing_tables,
    machine_learning_curated_once,
    zones_from,
)
from consentlake.sources import landing_lines as L
from consentlake.sources.tables import read_landing_table, write_and_register, write_parquet
from consentlake.workspace import run_folder

CONSENT = "shareWithResearchAsOfDate"
#: Epoch milliseconds of the years 1 to 9999, UTC.
CALENDAR = (-62_135_596_800_000, 253_402_300_799_999)


def consent_history(customer_landing: DataFrame) -> DataFrame:
    """Per email, the periods with and without research consent, by the dates of its records.

    Of several records with one date, a consenting one decides.
    """
    dated = customer_landing.where(F.col("email").isNotNull() & F.col("lastUpdateDate").isNotNull())
    dates = dated.groupBy("email", "lastUpdateDate").agg(
        F.bool_or(F.col(CONSENT).isNotNull()).alias("consenting"), F.count("*").alias("n"))
    order = Window.partitionBy("email").orderBy("lastUpdateDate")
    changed = ~F.col("consenting").eqNullSafe(F.lag("consenting").over(order))
    periods = dates.withColumn("changed", changed.cast("int")).withColumn("period", F.sum("changed").over(order))
    periods = periods.groupBy("email", "period").agg(
        F.min("lastUpdateDate").alias("valid_from"), F.first("consenting").alias("consenting"), F.sum("n").alias("records"))
    return periods.select(
        "email", "valid_from", F.lead("valid_from").over(Window.partitionBy("email").orderBy("valid_from")).alias("valid_to"),
        "consenting", "records")


def consent_age_at_reading(z: Zones) -> DataFrame:
    """Per trusted user and day: days since consent, readings, and those taken before consent.

    Readings dated outside the years 1 to 9999 are left out.
    """
    consent = z.customer_trusted.where(F.col("email").isNotNull()).select("email", F.col(CONSENT).alias("consent_date"))
    readings = z.accelerometer_landing.where(F.col("timestamp").between(*CALENDAR))
    given = F.when(F.col("consent_date").between(*CALENDAR), epoch_ms_to_date("consent_date"))
    return salted_join(readings, consent, "user", "email", "inner", z.hot_users).groupBy(
        "user", epoch_ms_to_date("timestamp").alias("day"), "consent_date"
    ).agg(
        F.count("*").alias("readings"), F.count_if(F.col("timestamp") < F.col("consent_date")).alias("readings_before")
    ).select("user", "day", "consent_date", F.date_diff("day", given).alias("age_days"), "readings", "readings_before")


def under_consent(readings: DataFrame, history: DataFrame, hot_users: DataFrame | None = None) -> DataFrame:
    """Phone readings taken while their user's research consent was in force, by :func:`consent_history`.

    A period holds from its first moment until just before the next one.  Its
    periods go to a person's readings as one row, so no reading is repeated.
    """
    periods = history.where("consenting").groupBy("email").agg(
        F.collect_list(F.struct("valid_from", "valid_to")).alias("__periods"))
    time = F.col("timestamp")
    in_force = F.exists("__periods", lambda p: (p["valid_from"] <= time) & (p["valid_to"].isNull() | (p["valid_to"] > time)))
    return salted_join(readings, periods, "user", "email", "inner", hot_users).where(in_force).select(readings.columns)


# -- jobs over a folder of landing tables ------------------------------------------------


def consent_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods with and without research consent per person."""
    return consent_history(read_landing_table(spark, tables_dir, "customer_landing"))


def consent_age_at_reading_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How old consent was on each day of readings."""
    return consent_age_at_reading(zones_from(spark, tables_dir))


def purge_revoked_consent_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Builds the zone tables, removes who withdrew consent from them, and compares the row counts."""
    landing = landing_tables(spark, tables_dir)
    root = run_folder(spark, "purge_revoked_consent", tables_dir)
    tables = build_zones(spark, landing, root)
    revoked = consent_revocations(Zones(*landing)).select("email")
    done = purge_people(tables, landing[1:], revoked, f"{root}/purge")
    return done.select("table_name", "rows_before", "rows_after", (F.col("rows_before") - F.col("rows_after")).alias("rows_removed"))


def backfill_new_consents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earlier readings of people whose consent came with the raw landing lines."""
    customers, readings, _ = landing_tables(spark, tables_dir)
    records = L.parse_customer_json(read_landing_table(spark, tables_dir, "landing_lines")).select(customers.columns)
    root = run_folder(spark, "backfill_new_consents", tables_dir)
    write_parquet(customer_trusted(customers), f"{root}/known_customers")
    known = spark.read.schema(customers.schema).parquet(f"{root}/known_customers")
    trusted = ZoneTable(spark, "accelerometer_trusted", f"{root}/accelerometer_trusted").create()
    trusted.prepare(accelerometer_trusted(readings, known, heavy_keys(readings, "user"))).show()
    return backfill_readings(trusted, known, customer_trusted(known.unionByName(records)), readings)


def training_rows_under_consent_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the training table with only the readings that consent covered when they were taken.

    Both readings of a training row have the same time, so the phone readings
    are sorted out before they meet the device readings.
    """
    z = zones_from(spark, tables_dir)
    readings = under_consent(z.numbered_readings, consent_history(z.customer_landing), z.hot_users)
    training = machine_learning_curated_once(z.step_trainer_landing, readings, z.customers_curated, z.hot_users)
    name = "training_rows_under_consent"
    return write_and_register(training, spark, name, f"{run_folder(spark, name, tables_dir)}/{name}")
