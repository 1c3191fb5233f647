"""Devices and clients: who used a shared device, and what changed with a new version."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from consentlake.functions.columns import epoch_ms_to_date
from consentlake.functions.json_values import STRICT, holds_objects, parse_objects, single_object
from consentlake.operators.sessions import session_starts
from consentlake.operators.skew import salted_join
from consentlake.plans.consent import CALENDAR
from consentlake.plans.zones import Zones, zones_from
from consentlake.sources.landing_lines import records
from consentlake.sources.tables import spread, table_path, write_parquet
from consentlake.workspace import run_folder

GAP_MS = 30_000


def attribute_shared_device_sessions(z: Zones) -> DataFrame:
    """Per session of a device that several people registered, whose phone sent readings at the same times.

    The owner is who matches most of the session's times, of equals the first
    by email; NULL if nobody's phone matches.
    """
    pairs = z.customer_landing.where(F.col("email").isNotNull() & F.col("serialNumber").isNotNull()).select(
        "serialNumber", "email").distinct()
    shared = pairs.groupBy(F.col("serialNumber").alias("shared")).agg(F.count("*").alias("people")).where("people > 1")
    steps = salted_join(z.step_trainer_landing, shared, "serialNumber", "shared", "left_semi", z.hot_serials)
    timed = session_starts(steps.select("serialNumber", "sensorReadingTime"), "serialNumber", "sensorReadingTime", GAP_MS)
    found = timed.groupBy("serialNumber", "session_start").agg(
        F.max("sensorReadingTime").alias("session_end"), F.count("*").alias("readings"))

    devices = pairs.join(shared, F.col("serialNumber") == F.col("shared"), "left_semi").groupBy("email").agg(
        F.collect_set("serialNumber").alias("serials"))
    phones = salted_join(z.accelerometer_landing.select("user", "timestamp"), devices, "user", "email", "inner", z.hot_users)
    phones = phones.select("user", F.col("timestamp").alias("sensorReadingTime"), "serials").distinct().withColumn(
        "serialNumber", F.explode("serials")).drop("serials")
    matches = timed.distinct().join(phones, ["serialNumber", "sensorReadingTime"]).groupBy(
        "serialNumber", "session_start", "user").agg(F.count("*").alias("times"))
    owners = matches.groupBy("serialNumber", "session_start").agg(
        F.min(F.struct((-F.col("times")).alias("times"), "user")).alias("best"), (F.count("*") - 1).alias("rivals"))
    trusted = z.customer_trusted.where(F.col("email").isNotNull()).select(F.col("email").alias("trusted"))
    return found.join(owners, ["serialNumber", "session_start"], "left").withColumn("owner", F.col("best.user")).join(
        trusted, F.col("owner") == F.col("trusted"), "left"
    ).select(
        "serialNumber", "session_start", "session_end", "readings", "owner",
        F.coalesce(-F.col("best.times"), F.lit(0)).alias("matched_times"), F.coalesce("rivals", F.lit(0)).alias("rivals"),
        F.when(F.col("owner").isNotNull(), F.col("trusted").isNotNull()).alias("owner_trusted"))


_FIRMWARE = "sensorReadingTime bigint, serialNumber string, firmwareVersion variant"


def _string(value: Column) -> Column:
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))


def device_firmware_drift(lines: DataFrame) -> DataFrame:
    """Days on which a device's usual gap between readings changed, with the firmware versions then and before.

    Gaps over 30 seconds are pauses; days with no other gap are left out.
    """
    parsed = records(spread(lines), "step_trainer").select(
        F.when(holds_objects("line"), F.from_json("line", _FIRMWARE, STRICT)).alias("r"))
    rows = parsed.select("r.serialNumber", F.col("r.sensorReadingTime").alias("time"), _string(F.col("r.firmwareVersion")).alias("version"))
    rows = rows.where(F.col("serialNumber").isNotNull() & F.col("time").between(*CALENDAR)).distinct().withColumn(
        "day", epoch_ms_to_date("time"))
    in_day = Window.partitionBy("serialNumber", "day").orderBy("time")
    gaps = rows.select("serialNumber", "day", "time").distinct().withColumn("gap", F.col("time") - F.lag("time").over(in_day))
    usual = gaps.where(F.col("gap") <= GAP_MS).groupBy("serialNumber", "day", "gap").agg((-F.count("*")).alias("n")).groupBy(
        "serialNumber", "day").agg(F.min(F.struct("n", "gap"))["gap"].alias("cadence_ms"))
    versions = rows.groupBy("serialNumber", "day").agg(F.sort_array(F.collect_set("version")).alias("versions"))
    days = Window.partitionBy("serialNumber").orderBy("day")
    return usual.join(versions, ["serialNumber", "day"]).select(
        "serialNumber", "day", F.lag("day").over(days).alias("previous_day"),
        F.lag("cadence_ms").over(days).alias("previous_cadence_ms"), "cadence_ms",
        F.lag("versions").over(days).alias("previous_versions"), "versions",
    ).where(F.col("cadence_ms") != F.col("previous_cadence_ms")).withColumn(
        "version_changed", F.col("versions") != F.col("previous_versions"))


VERSION_KEYS = {"accelerometer": "appVersion", "step_trainer": "firmwareVersion"}


def _kind(value: Column) -> Column:
    t = F.schema_of_variant(value)
    return (
        F.when(t == "VOID", "null").when(t == "STRING", "string").when(t == "BOOLEAN", "boolean")
        .when(t.startswith("OBJECT"), "object").when(t.startswith("ARRAY"), "array").otherwise("number"))


def schema_drift_by_version(lines: DataFrame, staging: str) -> DataFrame:
    """Per source and client version, how many lines hold each of the source's keys and with which kinds of value.

    Lines that are not exactly one JSON object are left out.  The counts are
    stored below ``staging`` before versions are paired with keys.
    """
    spark = lines.sparkSession
    parsed = records(spread(lines)).select("source", single_object(parse_objects("line"), F.col("line")).alias("o"))
    version = F.coalesce(*[
        F.when(F.col("source") == source, _string(F.try_element_at("o", F.lit(key)))) for source, key in VERSION_KEYS.items()])
    # A key written twice in one line counts its line once.
    entries = F.transform(F.map_entries("o"), lambda e, i: F.struct(
        e["key"].alias("key"), _kind(e["value"]).alias("kind"),
        (F.array_position(F.map_keys("o"), e["key"]) == i + 1).alias("first")))
    # One entry without a key stands for the line itself.
    keys = F.concat(F.array(F.struct(F.lit(None).cast("string").alias("key"), F.lit("").alias("kind"), F.lit(True).alias("first"))), entries)
    counts = parsed.where(F.col("o").isNotNull()).select("source", version.alias("version"), F.explode(keys).alias("e")).groupBy(
        "source", "version", F.col("e.key").alias("key_name")
    ).agg(F.count_if("e.first").alias("lines"), F.sort_array(F.collect_set("e.kind")).alias("value_kinds"))
    write_parquet(counts, staging)
    counts = spark.read.parquet(staging)
    versions = counts.where("key_name IS NULL").select("source", "version", F.col("lines").alias("version_lines"))
    names = counts.where("key_name IS NOT NULL").select("source", "key_name").distinct()
    c, g = counts.alias("c"), versions.join(names, "source").alias("g")
    same = (F.col("c.source") == F.col("g.source")) & F.col("c.version").eqNullSafe(F.col("g.version")) & (
        F.col("c.key_name") == F.col("g.key_name"))
    held = F.coalesce("c.lines", F.lit(0))
    return g.join(c, same, "left").select(
        "g.source", "g.version", "g.key_name", "version_lines", held.alias("lines"),
        (held / F.col("version_lines")).alias("share"),
        F.coalesce("value_kinds", F.array().cast("array<string>")).alias("value_kinds"))


# -- jobs over a folder of tables ------------------------------------------------------------


def attribute_shared_device_sessions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Who really used each shared device, session by session."""
    return attribute_shared_device_sessions(zones_from(spark, tables_dir))


def device_firmware_drift_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changes of reading cadence per device."""
    return device_firmware_drift(spark.read.parquet(table_path(tables_dir, "versioned_lines")))


def schema_drift_by_version_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys and value kinds per client version."""
    staging = run_folder(spark, "schema_drift_by_version", tables_dir)
    return schema_drift_by_version(spark.read.parquet(table_path(tables_dir, "versioned_lines")), staging)
