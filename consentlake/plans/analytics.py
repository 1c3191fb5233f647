"""Analytics over the zone tables: activity, motion, sessions, sketches and graph reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from consentlake.functions.columns import epoch_ms_to_date, magnitude
from consentlake.operators.components import bipartite_components
from consentlake.operators.sessions import sessions
from consentlake.operators.skew import salted_join
from consentlake.plans.zones import Zones, zones_from

SESSION_GAP_MS = 30_000
OUTLIER_SIGMAS = 4.0
ALIGN_TOLERANCE_MS = 50


def user_activity_daily(trusted_readings: DataFrame) -> DataFrame:
    """Per user and UTC day: readings, distinct times and mean acceleration magnitude."""
    rows = trusted_readings.where(F.col("timestamp").isNotNull())
    return rows.groupBy("user", epoch_ms_to_date("timestamp").alias("day")).agg(
        F.count("*").alias("readings"),
        F.count_distinct("timestamp").alias("distinct_times"),
        F.avg(magnitude("x", "y", "z")).alias("mean_magnitude"),
    )


def device_daily_distance_stats(device_readings: DataFrame) -> DataFrame:
    """Per serial and UTC day: readings, sensor errors and distance statistics of valid readings."""
    d = F.col("distanceFromObject")
    valid = F.when(d >= 0, d)
    rows = device_readings.where(F.col("sensorReadingTime").isNotNull())
    return rows.groupBy("serialNumber", epoch_ms_to_date("sensorReadingTime").alias("day")).agg(
        F.count("*").alias("readings"),
        F.count_if(d < 0).alias("errors"),
        F.count(valid).alias("valid_readings"),
        F.avg(valid).alias("avg_distance"),
        F.min(valid).alias("min_distance"),
        F.max(valid).alias("max_distance"),
    )


def user_motion_stats(trusted_readings: DataFrame) -> DataFrame:
    """Per user: readings, and mean and sample standard deviation of each axis."""
    return trusted_readings.groupBy("user").agg(
        F.count("*").alias("readings"),
        *[F.avg(a).alias(f"mean_{a}") for a in "xyz"],
        *[F.stddev_samp(a).alias(f"stddev_{a}") for a in "xyz"],
    )


def user_reading_span(trusted_readings: DataFrame) -> DataFrame:
    """Per user: readings, first and last reading time and active UTC days."""
    return trusted_readings.groupBy("user").agg(
        F.count("*").alias("readings"),
        F.min("timestamp").alias("first_reading"),
        F.max("timestamp").alias("last_reading"),
        F.count_distinct(epoch_ms_to_date("timestamp")).alias("active_days"),
    )


def training_rows_per_user(training: DataFrame) -> DataFrame:
    """Per phone user of the training table: rows, distinct rows, serials and aligned times."""
    cols = training.columns
    per_row = training.groupBy(*cols).agg(F.count("*").alias("__copies"))
    return per_row.groupBy("accelerometer_user").agg(
        F.sum("__copies").alias("rows"),
        F.count("*").alias("distinct_rows"),
        F.count_distinct("step_trainer_serialNumber").alias("serials"),
        F.count_distinct("sensorReadingTime").alias("aligned_times"),
    )


def top_users_by_readings(trusted_readings: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` users with most readings (ties by user), ranked from 1."""
    counts = trusted_readings.groupBy("user").agg(F.count("*").alias("readings"))
    top = counts.orderBy(F.col("readings").desc(), F.col("user").asc()).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("readings").desc(), F.col("user").asc()))
    return top.select(rank.cast("int").alias("rank"), "user", "readings")


def consent_flags_cube(trusted_customers: DataFrame) -> DataFrame:
    """Trusted customers by public and friends consent, with subtotals and a total."""
    flags = trusted_customers.select(
        F.col("shareWithPublicAsOfDate").isNotNull().alias("has_public"),
        F.col("shareWithFriendsAsOfDate").isNotNull().alias("has_friends"),
    )
    return flags.cube("has_public", "has_friends").agg(F.count("*").alias("customers"))


def registrations_by_month(customer_landing: DataFrame) -> DataFrame:
    """New customers per UTC month of first registration, and how many consented."""
    per_email = (
        customer_landing.where(F.col("email").isNotNull())
        .groupBy("email")
        .agg(
            F.min("registrationDate").alias("first_registration"),
            F.max(F.col("shareWithResearchAsOfDate").isNotNull()).alias("consents"),
        )
        .where(F.col("first_registration").isNotNull())
    )
    month = F.trunc(epoch_ms_to_date("first_registration"), "month")
    return per_email.groupBy(month.alias("month")).agg(
        F.count("*").alias("new_customers"), F.count_if("consents").alias("consenting_customers")
    )


def reading_sessions(trusted_readings: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Per user, sessions of readings split where they pause longer than ``gap_ms``."""
    s = sessions(trusted_readings, "user", "timestamp", gap_ms)
    return s.select(
        "user", "session_start", "session_end", "readings",
        (F.col("session_end") - F.col("session_start")).alias("duration_ms"),
    )


def device_sessions(device_readings: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Per curated device, recording sessions split where readings pause longer than ``gap_ms``.

    The device-side counterpart of :func:`reading_sessions`: how long each
    device was in use, and how often its sessions break off.
    """
    s = sessions(device_readings, "serialNumber", "sensorReadingTime", gap_ms)
    return s.select(
        "serialNumber", "session_start", "session_end", "readings",
        (F.col("session_end") - F.col("session_start")).alias("duration_ms"),
    )


def daily_consent_coverage(z: Zones) -> DataFrame:
    """Per UTC day: phone readings landed, readings that pass the consent gate, and their share.

    A falling share flags days when readings arrive from people without a
    consenting customer record (new app users, changed spellings of emails).
    """
    day = epoch_ms_to_date("timestamp").alias("day")
    landed = z.accelerometer_landing.where(F.col("timestamp").isNotNull()).groupBy(day).agg(
        F.count("*").alias("landing_readings"))
    trusted = z.accelerometer_trusted.where(F.col("timestamp").isNotNull()).groupBy(day).agg(
        F.count("*").alias("trusted_readings"))
    out = landed.join(trusted, "day", "left").select(
        "day", "landing_readings", F.coalesce("trusted_readings", F.lit(0)).alias("trusted_readings"))
    return out.withColumn("trusted_share", F.col("trusted_readings") / F.col("landing_readings"))


def motion_outliers(
    trusted_readings: DataFrame, sigmas: float = OUTLIER_SIGMAS, hot_users: DataFrame | None = None
) -> DataFrame:
    """Readings whose magnitude is more than ``sigmas`` sample deviations from the user's mean.

    Per-user statistics are one row per user, so readings of hot users meet
    them by broadcast (see :mod:`consentlake.operators.skew`).
    """
    rows = trusted_readings.where(
        F.col("x").isNotNull() & F.col("y").isNotNull() & F.col("z").isNotNull()
    ).withColumn("magnitude", magnitude("x", "y", "z"))
    stats = rows.groupBy(F.col("user").alias("__user")).agg(
        F.avg("magnitude").alias("__mean"), F.stddev_samp("magnitude").alias("__sd"))
    joined = salted_join(rows, stats.where(F.col("__sd") > 0), "user", "__user", "inner", hot_users)
    z = (F.col("magnitude") - F.col("__mean")) / F.col("__sd")
    return joined.where(F.abs(F.col("magnitude") - F.col("__mean")) > F.lit(sigmas) * F.col("__sd")).select(
        "user", "timestamp", "x", "y", "z", "magnitude", z.alias("z_score")
    )


def approx_daily_distinct_users(readings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC day: exact readings and a HyperLogLog++ estimate of distinct users."""
    rows = readings.where(F.col("user").isNotNull() & F.col("timestamp").isNotNull())
    return rows.groupBy(epoch_ms_to_date("timestamp").alias("day")).agg(
        F.count("*").alias("readings"),
        F.approx_count_distinct("user", rsd).alias("approx_users"),
    )


def approx_distance_quantiles(device_readings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per serial: valid readings and approximate 50th, 90th and 99th distance percentiles."""
    d = F.col("distanceFromObject")
    rows = device_readings.where(d.isNotNull() & (d >= 0))
    q = F.percentile_approx(d, [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy("serialNumber").agg(F.count("*").alias("readings"), q.alias("__q")).select(
        "serialNumber", "readings",
        F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p90"), F.col("__q")[2].alias("p99"),
    )


def approx_heavy_users(readings: DataFrame, share: float = 0.01) -> DataFrame:
    """Users holding at least ``share`` of all readings with a user, with their counts.

    Counts are exact: a partial aggregation per user is as cheap as a sketch
    here and carries no error, and the total arrives as a scalar subquery.
    """
    rows = readings.where(F.col("user").isNotNull())
    total = rows.agg(F.count("*"))
    counts = rows.groupBy("user").agg(F.count("*").alias("est_readings"))
    return counts.where(F.col("est_readings") >= F.lit(share) * total.scalar())


def tolerant_sensor_alignment(z: Zones, tolerance_ms: int = ALIGN_TOLERANCE_MS) -> DataFrame:
    """Align each curated device reading with the owner's nearest phone reading within a tolerance.

    Candidates come from an equi-join on (owner, time bucket) over the three
    buckets a tolerance window can touch; the nearest time (earlier on a
    tie) is chosen per distinct (owner, device time), and every phone
    reading at that time is emitted.
    """
    width = 2 * tolerance_ms + 1
    owners = z.customers_curated.where(F.col("serialNumber").isNotNull() & F.col("email").isNotNull()).select(
        F.col("serialNumber").alias("__serial"), F.col("email").alias("__owner"))
    steps = z.step_trainer_trusted_once.where(F.col("sensorReadingTime").isNotNull())
    owned = steps.join(owners, F.col("serialNumber") == F.col("__serial")).drop("__serial")
    queries = owned.select("__owner", "sensorReadingTime").distinct()
    queries = queries.withColumn("__b", F.explode(F.array(*[
        F.floor(F.col("sensorReadingTime") / F.lit(width)) + F.lit(d) for d in (-1, 0, 1)])))
    phones = z.accelerometer_trusted.where(F.col("timestamp").isNotNull())
    times = phones.select(F.col("user").alias("__owner"), F.col("timestamp").alias("__t")).distinct().withColumn(
        "__b", F.floor(F.col("__t") / F.lit(width)))
    cand = queries.join(times, ["__owner", "__b"]).where(
        F.abs(F.col("__t") - F.col("sensorReadingTime")) <= F.lit(tolerance_ms))
    best = cand.groupBy("__owner", "sensorReadingTime").agg(
        F.min(F.struct(F.abs(F.col("__t") - F.col("sensorReadingTime")).alias("d"), F.col("__t").alias("t"))).alias("__m")
    ).select("__owner", "sensorReadingTime", F.col("__m")["t"].alias("__best"))
    matched = owned.join(best, ["__owner", "sensorReadingTime"])
    a = phones.select(F.col("user").alias("accelerometer_user"), F.col("timestamp").alias("accelerometer_timeStamp"), "x", "y", "z")
    out = matched.join(a, (F.col("__owner") == F.col("accelerometer_user")) & (F.col("__best") == F.col("accelerometer_timeStamp")))
    return out.select(
        "sensorReadingTime", F.col("serialNumber").alias("step_trainer_serialNumber"), "distanceFromObject",
        "accelerometer_timeStamp", "accelerometer_user", "x", "y", "z",
        (F.col("accelerometer_timeStamp") - F.col("sensorReadingTime")).alias("offset_ms"),
    )


def serial_owner_components(customer_landing: DataFrame) -> DataFrame:
    """Emails grouped into components linked through shared device serials."""
    edges = customer_landing.where(F.col("email").isNotNull() & F.col("serialNumber").isNotNull()).select(
        "email", "serialNumber").distinct()
    labels = bipartite_components(edges, "email", "serialNumber")
    sizes = labels.groupBy("component").agg(F.count("*").alias("component_size"))
    serials = edges.join(labels, "email").groupBy("component").agg(F.count_distinct("serialNumber").alias("serials"))
    return labels.join(sizes, "component").join(serials, "component").select(
        "email", "component", "component_size", "serials")


# -- jobs over a folder of landing tables ------------------------------------------------

def user_activity_daily_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily reading volume and mean magnitude per trusted user."""
    return user_activity_daily(zones_from(spark, tables_dir).accelerometer_trusted)


def device_daily_distance_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily distance statistics per curated device."""
    return device_daily_distance_stats(zones_from(spark, tables_dir).step_trainer_trusted_once)


def user_motion_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-axis mean and spread per trusted user."""
    return user_motion_stats(zones_from(spark, tables_dir).accelerometer_trusted)


def user_reading_span_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last reading and active days per trusted user."""
    return user_reading_span(zones_from(spark, tables_dir).accelerometer_trusted)


def training_rows_per_user_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training rows per person and their fan-out repetition."""
    return training_rows_per_user(zones_from(spark, tables_dir).machine_learning_curated)


def top_users_by_readings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten trusted users with most readings."""
    return top_users_by_readings(zones_from(spark, tables_dir).accelerometer_trusted)


def consent_flags_cube_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trusted customers by sharing consents, with subtotals."""
    return consent_flags_cube(zones_from(spark, tables_dir).customer_trusted)


def registrations_by_month_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New customers per month and how many consented."""
    return registrations_by_month(zones_from(spark, tables_dir).customer_landing)


def reading_sessions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recording sessions per trusted user, split at 30-second pauses."""
    return reading_sessions(zones_from(spark, tables_dir).accelerometer_trusted)


def device_sessions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recording sessions per curated device, split at 30-second pauses."""
    return device_sessions(zones_from(spark, tables_dir).step_trainer_trusted_once)


def daily_consent_coverage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily share of phone readings that pass the consent gate."""
    return daily_consent_coverage(zones_from(spark, tables_dir))


def motion_outliers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trusted readings far from the user's usual magnitude."""
    z = zones_from(spark, tables_dir)
    return motion_outliers(z.accelerometer_trusted, hot_users=z.hot_users)


def approx_daily_distinct_users_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct phone users per day."""
    return approx_daily_distinct_users(zones_from(spark, tables_dir).accelerometer_landing)


def approx_distance_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distance percentiles per curated device."""
    return approx_distance_quantiles(zones_from(spark, tables_dir).step_trainer_trusted_once)


def approx_heavy_users_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users holding at least one percent of readings."""
    return approx_heavy_users(zones_from(spark, tables_dir).accelerometer_landing)


def tolerant_sensor_alignment_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Device readings aligned with the nearest owner phone reading within 50 ms."""
    return tolerant_sensor_alignment(zones_from(spark, tables_dir))


def serial_owner_components_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected components of people sharing device serials."""
    return serial_owner_components(zones_from(spark, tables_dir).customer_landing)
