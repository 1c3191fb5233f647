"""The lakehouse zones: trusted and curated tables built from the landing tables.

customer_trusted        consenting customers, the earliest record per email
accelerometer_trusted   phone readings of trusted customers
customers_curated       trusted customers with at least one phone reading
step_trainer_trusted    device readings of curated customers' serials, once per owner
machine_learning_curated device readings aligned with the owner's phone readings

Each builder is a pure DataFrame function; the ``*_job`` functions read the
landing tables from a folder, and :func:`build_lakehouse` writes every zone
table, registers it by name and feeds the next job from the stored copy.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from consentlake import schemas
from consentlake.operators.skew import DEFAULT_MIN_SHARE, SALT, heavy_keys, numbered, salted_join
from consentlake.operators.relational import (
    attach_owner,
    consent_filter,
    customers_with_readings,
    gate_by_serial,
    gate_by_user,
    keep_earliest,
    select_fields,
)
from consentlake.sources.tables import (
    read_landing_table,
    read_table,
    read_with_schema,
    write_and_register,
)
from consentlake.workspace import job_folder as job_folder_of, new_run_id, run_folder

CUSTOMER_COLUMNS = schemas.CUSTOMER_LANDING.fieldNames()
# Dedup order: earliest registration, then earliest update, then every other
# column in table order, all ascending with NULLs first.
CUSTOMER_DEDUP_ORDER = ["registrationDate", "lastUpdateDate"] + [
    c for c in CUSTOMER_COLUMNS if c not in ("registrationDate", "lastUpdateDate")
]


def customer_trusted(customer_landing: DataFrame) -> DataFrame:
    """Consenting customers, one row per email value (NULL emails form one group).

    The consent filter runs before the dedup, so the survivor is the earliest
    consenting record and a later record without consent revokes nothing.
    """
    consenting = consent_filter(customer_landing, "shareWithResearchAsOfDate")
    return select_fields(keep_earliest(consenting, ["email"], CUSTOMER_DEDUP_ORDER), CUSTOMER_COLUMNS)


def accelerometer_trusted(
    accelerometer_landing: DataFrame, trusted_customers: DataFrame, hot_users: DataFrame | None = None
) -> DataFrame:
    """Readings whose user is a trusted email exactly; repeats stay, readings before consent stay.

    Readings numbered for further joins on the user keep their number.
    """
    gated = gate_by_user(accelerometer_landing, trusted_customers, hot_users)
    return select_fields(gated, schemas.ACCELEROMETER_TRUSTED_COLUMNS + [c for c in gated.columns if c == SALT])


def customers_curated(trusted_customers: DataFrame, readings: DataFrame) -> DataFrame:
    """Trusted customers with at least one reading, once each, in curated column order."""
    return select_fields(customers_with_readings(trusted_customers, readings), schemas.CUSTOMERS_CURATED_COLUMNS)


def step_trainer_trusted(
    step_trainer_landing: DataFrame, curated: DataFrame, how: str = "inner", hot_serials: DataFrame | None = None
) -> DataFrame:
    """Device readings of curated serials.

    ``how="inner"`` keeps the pipeline's fan-out (one copy per curated owner of
    the serial); ``how="left_semi"`` keeps each landing row once.
    """
    gated = gate_by_serial(step_trainer_landing, curated, how, hot_serials)
    return select_fields(gated, schemas.STEP_TRAINER_TRUSTED_COLUMNS)


def device_owner_bridge(trusted_steps: DataFrame, curated: DataFrame) -> DataFrame:
    """Each trusted device reading paired with the email of every curated owner of its serial."""
    return attach_owner(trusted_steps, curated)


def owned_phone_readings(
    trusted_readings: DataFrame, curated: DataFrame, hot_users: DataFrame | None = None
) -> DataFrame:
    """Phone readings of curated customers, each tagged with its owner's device serial.

    Emails are unique among curated customers, so every reading gets exactly
    one serial and this join never multiplies rows; readings of hot users
    are tagged by broadcast.
    """
    owners = curated.select(F.col("email").alias("__owner"), F.col("serialNumber").alias("__serial")).where(
        F.col("__owner").isNotNull() & F.col("__serial").isNotNull()
    )
    joined = salted_join(trusted_readings, owners, "user", "__owner", "inner", hot_users)
    return joined.select(
        F.col("__serial").alias("owner_serial"),
        F.col("timestamp").alias("accelerometer_timeStamp"),
        F.col("user").alias("accelerometer_user"),
        "x", "y", "z",
    )


def _align_on_serial_and_time(steps: DataFrame, phones: DataFrame) -> DataFrame:
    joined = steps.join(
        phones,
        (F.col("serialNumber") == F.col("owner_serial"))
        & (F.col("sensorReadingTime") == F.col("accelerometer_timeStamp")),
        "inner",
    )
    return joined.select(
        "sensorReadingTime",
        F.col("serialNumber").alias("step_trainer_serialNumber"),
        "distanceFromObject",
        "accelerometer_timeStamp", "accelerometer_user", "x", "y", "z",
    )


def machine_learning_curated(
    trusted_steps: DataFrame, trusted_readings: DataFrame, curated: DataFrame, hot_users: DataFrame | None = None
) -> DataFrame:
    """Training table: trusted device readings aligned with owners' phone readings at equal time.

    Equal to joining the device-to-owner bridge with the phone readings on
    email and time -- every matched pair appears once per trusted copy of the
    device reading, i.e. k times for a serial with k curated owners -- but it
    tags each phone reading with its owner's serial first and joins on
    (serial, time), so the k-squared bridge is never materialised.
    """
    return _align_on_serial_and_time(trusted_steps, owned_phone_readings(trusted_readings, curated, hot_users))


def machine_learning_curated_once(
    step_trainer_landing: DataFrame, trusted_readings: DataFrame, curated: DataFrame, hot_users: DataFrame | None = None
) -> DataFrame:
    """Training table with one row per (device reading, curated owner, phone reading) at equal time."""
    return _align_on_serial_and_time(step_trainer_landing, owned_phone_readings(trusted_readings, curated, hot_users))


class Zones:
    """The five zone tables defined lazily over three landing tables.

    Hot users and hot serials (see :mod:`consentlake.operators.skew`) are
    found once from the landing tables and shared by every join on those keys.
    """

    def __init__(
        self,
        customer_landing: DataFrame,
        accelerometer_landing: DataFrame,
        step_trainer_landing: DataFrame,
        min_share: float = DEFAULT_MIN_SHARE,
    ):
        self.customer_landing = customer_landing
        self.accelerometer_landing = accelerometer_landing
        self.step_trainer_landing = step_trainer_landing
        self.min_share = min_share
        self.customer_trusted = customer_trusted(customer_landing)
        # Gating by landing readings equals gating by trusted ones: only trusted emails survive either way.
        self.customers_curated = customers_curated(self.customer_trusted, accelerometer_landing)

    @cached_property
    def hot_users(self) -> DataFrame:
        return heavy_keys(self.accelerometer_landing, "user", self.min_share)

    @cached_property
    def hot_serials(self) -> DataFrame:
        return heavy_keys(self.step_trainer_landing, "serialNumber", self.min_share)

    @cached_property
    def accelerometer_trusted(self) -> DataFrame:
        return accelerometer_trusted(self.accelerometer_landing, self.customer_trusted, self.hot_users)

    @cached_property
    def numbered_readings(self) -> DataFrame:
        """accelerometer_trusted for further joins on the user, which then need no new shuffle."""
        landing = numbered(self.accelerometer_landing, "user", self.hot_users)
        return accelerometer_trusted(landing, self.customer_trusted, self.hot_users)

    @cached_property
    def step_trainer_trusted(self) -> DataFrame:
        return step_trainer_trusted(self.step_trainer_landing, self.customers_curated, "inner", self.hot_serials)

    @cached_property
    def step_trainer_trusted_once(self) -> DataFrame:
        return step_trainer_trusted(self.step_trainer_landing, self.customers_curated, "left_semi", self.hot_serials)

    @property
    def device_owner_bridge(self) -> DataFrame:
        return device_owner_bridge(self.step_trainer_trusted, self.customers_curated)

    @property
    def machine_learning_curated(self) -> DataFrame:
        return machine_learning_curated(
            self.step_trainer_trusted, self.numbered_readings, self.customers_curated, self.hot_users)

    @property
    def machine_learning_curated_once(self) -> DataFrame:
        return machine_learning_curated_once(
            self.step_trainer_landing, self.numbered_readings, self.customers_curated, self.hot_users)

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)


def landing_tables(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The three typed landing tables stored in a folder."""
    return (
        read_landing_table(spark, tables_dir, "customer_landing"),
        read_landing_table(spark, tables_dir, "accelerometer_landing"),
        read_landing_table(spark, tables_dir, "step_trainer_landing"),
    )


def zones_from(spark: SparkSession, tables_dir: str) -> Zones:
    """Zone tables over the landing tables of a folder, not yet computed."""
    return Zones(*landing_tables(spark, tables_dir))


def _write_zone(spark: SparkSession, df: DataFrame, name: str, root: str, database: str | None) -> DataFrame:
    return write_and_register(df, spark, name, f"{root}/{name}", database)


def build_lakehouse_tables(
    spark: SparkSession,
    customer_landing: DataFrame,
    accelerometer_landing: DataFrame,
    step_trainer_landing: DataFrame,
    output_root: str,
    database: str | None = None,
) -> dict[str, DataFrame]:
    """Build the five zone tables in dependency order.

    Each table is written as Parquet under ``output_root/<run>/<name>`` -- a
    folder of its own per run, so a rerun never deletes an earlier run's files
    -- registered by name (replacing what the name showed before), and read
    back by name for the jobs after it, so no job recomputes another's plan.
    The training table's phone input is schema-checked before use.
    """
    root = f"{output_root.rstrip('/')}/{new_run_id()}"
    hot_users = heavy_keys(accelerometer_landing, "user")
    hot_serials = heavy_keys(step_trainer_landing, "serialNumber")

    def by_name(name: str) -> DataFrame:
        return read_table(spark, name, database)

    _write_zone(spark, customer_trusted(customer_landing), "customer_trusted", root, database)
    _write_zone(spark, accelerometer_trusted(accelerometer_landing, by_name("customer_trusted"), hot_users),
                "accelerometer_trusted", root, database)
    _write_zone(spark, customers_curated(by_name("customer_trusted"), by_name("accelerometer_trusted")),
                "customers_curated", root, database)
    _write_zone(spark, step_trainer_trusted(step_trainer_landing, by_name("customers_curated"), "inner", hot_serials),
                "step_trainer_trusted", root, database)
    phones = read_with_schema(spark, f"{root}/accelerometer_trusted", schemas.ACCELEROMETER_TRUSTED)
    _write_zone(spark, machine_learning_curated(by_name("step_trainer_trusted"), phones, by_name("customers_curated"),
                                                heavy_keys(phones, "user")),
                "machine_learning_curated", root, database)
    return {name: by_name(name) for name in schemas.ZONE_TABLES}


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, row_count) for named frames, as one DataFrame."""
    parts = [df.agg(F.count("*").alias("row_count")).select(F.lit(n).alias("table_name"), "row_count")
             for n, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# -- jobs over a folder of landing tables ------------------------------------------------


def _zone_job(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    zones = zones_from(spark, tables_dir)
    return _write_zone(spark, zones.table(name), name, run_folder(spark, "zones", tables_dir), None)


def customer_trusted_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write and register customer_trusted from the folder's landing tables."""
    return _zone_job(spark, tables_dir, "customer_trusted")


def accelerometer_trusted_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write and register accelerometer_trusted from the folder's landing tables."""
    return _zone_job(spark, tables_dir, "accelerometer_trusted")


def customers_curated_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write and register customers_curated from the folder's landing tables."""
    return _zone_job(spark, tables_dir, "customers_curated")


def step_trainer_trusted_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write and register step_trainer_trusted from the folder's landing tables."""
    return _zone_job(spark, tables_dir, "step_trainer_trusted")


def machine_learning_curated_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write and register the training table, schema-checking its phone input first."""
    zones = zones_from(spark, tables_dir)
    root = run_folder(spark, "zones", tables_dir)
    _write_zone(spark, zones.accelerometer_trusted, "accelerometer_trusted", root, None)
    phones = read_with_schema(spark, f"{root}/accelerometer_trusted", schemas.ACCELEROMETER_TRUSTED)
    table = machine_learning_curated(zones.step_trainer_trusted, phones, zones.customers_curated, zones.hot_users)
    return _write_zone(spark, table, "machine_learning_curated", root, None)


def step_trainer_trusted_once_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curated-device readings, each landing row once."""
    return zones_from(spark, tables_dir).step_trainer_trusted_once


def device_owner_bridge_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trusted device readings with each curated owner's email."""
    return zones_from(spark, tables_dir).device_owner_bridge


def machine_learning_curated_once_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training table without the squared fan-out."""
    return zones_from(spark, tables_dir).machine_learning_curated_once


def build_lakehouse_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build all five zone tables from the folder's landing tables; (table_name, row_count)."""
    tables = build_lakehouse_tables(
        spark, *landing_tables(spark, tables_dir), output_root=job_folder_of(spark, "lakehouse", tables_dir)
    )
    return row_counts(tables)
