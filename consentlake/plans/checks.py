"""Verification and data-quality reports over the landing and zone tables.

Every report is an aggregation that Spark pre-aggregates on the map side
before shuffling, so hot keys (one user or serial holding a large share of
readings) cost one partial row per task.  Each ``*_job`` takes a folder of
landing tables; the plain functions take a :class:`Zones` and can equally be
fed stored zone tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from consentlake import schemas
from consentlake.functions.columns import unicode_blank
from consentlake.operators.asof import nearest_times
from consentlake.operators.skew import salted_join
from consentlake.plans.zones import Zones, owned_phone_readings, row_counts, zones_from

CONSENT = "shareWithResearchAsOfDate"


def _count_by(df: DataFrame, key: str, name: str) -> DataFrame:
    return df.groupBy(key).agg(F.count("*").alias(name))


def _consenting_emails(customer_landing: DataFrame) -> DataFrame:
    return customer_landing.where(F.col(CONSENT).isNotNull() & F.col("email").isNotNull()).select("email").distinct()


def zone_row_counts(z: Zones) -> DataFrame:
    """Row count of each landing table and each zone table."""
    return row_counts({
        "customer_landing": z.customer_landing,
        "accelerometer_landing": z.accelerometer_landing,
        "step_trainer_landing": z.step_trainer_landing,
        "customer_trusted": z.customer_trusted,
        "accelerometer_trusted": z.accelerometer_trusted,
        "customers_curated": z.customers_curated,
        "step_trainer_trusted": z.step_trainer_trusted,
        "machine_learning_curated": z.machine_learning_curated,
    })


def duplicate_emails(customer_landing: DataFrame) -> DataFrame:
    """Emails on two or more landing records, with consenting records and distinct serials."""
    return (
        customer_landing.where(F.col("email").isNotNull())
        .groupBy("email")
        .agg(
            F.count("*").alias("records"),
            F.count_if(F.col(CONSENT).isNotNull()).alias("consenting_records"),
            F.count_distinct("serialNumber").alias("serials"),
        )
        .where(F.col("records") >= 2)
    )


def shared_serials(z: Zones) -> DataFrame:
    """Serials carried by two or more distinct emails, with consent, curation and reading counts."""
    cl = z.customer_landing
    pairs = cl.where(F.col("serialNumber").isNotNull() & F.col("email").isNotNull()).select("serialNumber", "email").distinct()
    consenting = _consenting_emails(cl).withColumn("__consents", F.lit(True))
    owners = (
        pairs.join(consenting, "email", "left")
        .groupBy("serialNumber")
        .agg(F.count("*").alias("owners"), F.count_if(F.col("__consents").isNotNull()).alias("consenting_owners"))
        .where(F.col("owners") >= 2)
    )
    curated = _count_by(z.customers_curated.where(F.col("serialNumber").isNotNull()), "serialNumber", "curated_owners")
    steps = _count_by(z.step_trainer_landing.where(F.col("serialNumber").isNotNull()), "serialNumber", "step_readings")
    return owners.join(curated, "serialNumber", "left").join(steps, "serialNumber", "left").select(
        "serialNumber", "owners", "consenting_owners",
        F.coalesce("curated_owners", F.lit(0)).alias("curated_owners"),
        F.coalesce("step_readings", F.lit(0)).alias("step_readings"),
    )


def join_fanout(z: Zones) -> DataFrame:
    """Rows the serial joins produce per serial, from per-serial counts alone."""
    steps = _count_by(z.step_trainer_landing.where(F.col("serialNumber").isNotNull()), "serialNumber", "step_rows")
    owners = _count_by(z.customers_curated.where(F.col("serialNumber").isNotNull()), "serialNumber", "curated_owners")
    k = F.col("curated_owners")
    return steps.join(owners, "serialNumber").select(
        "serialNumber", "step_rows", "curated_owners",
        (F.col("step_rows") * k).alias("trusted_rows"),
        (F.col("step_rows") * k * k).alias("bridge_rows"),
    )


def consent_violations_accelerometer(z: Zones) -> DataFrame:
    """Readings per user value (NULL included) that no consenting customer owns."""
    per_user = _count_by(z.accelerometer_landing, "user", "readings")
    consenting = _consenting_emails(z.customer_landing)
    return per_user.join(consenting, per_user["user"] == consenting["email"], "left_anti").select("user", "readings")


def consent_violations_step_trainer(z: Zones) -> DataFrame:
    """Readings per serial value (NULL included) that is on no trusted customer record."""
    per_serial = _count_by(z.step_trainer_landing, "serialNumber", "readings")
    trusted = z.customer_trusted.where(F.col("serialNumber").isNotNull()).select(F.col("serialNumber").alias("__s")).distinct()
    return per_serial.join(trusted, per_serial["serialNumber"] == trusted["__s"], "left_anti").select("serialNumber", "readings")


def serial_consent_leak(z: Zones) -> DataFrame:
    """Curated serials also carried by an email that never consented."""
    cl = z.customer_landing
    emails = cl.where(F.col("email").isNotNull()).select("email").distinct()
    never = emails.join(_consenting_emails(cl), "email", "left_anti")
    carriers = (
        cl.where(F.col("serialNumber").isNotNull()).select("serialNumber", "email").distinct()
        .join(never, "email")
        .groupBy("serialNumber").agg(F.count("*").alias("non_consenting_emails"))
    )
    owners = _count_by(z.customers_curated.where(F.col("serialNumber").isNotNull()), "serialNumber", "curated_owners")
    steps = _count_by(z.step_trainer_landing.where(F.col("serialNumber").isNotNull()), "serialNumber", "__steps")
    return owners.join(carriers, "serialNumber").join(steps, "serialNumber", "left").select(
        "serialNumber", "curated_owners", "non_consenting_emails",
        (F.coalesce("__steps", F.lit(0)) * F.col("curated_owners")).alias("trusted_readings"),
    )


def pre_consent_readings(z: Zones) -> DataFrame:
    """Per user, trusted readings taken before the research consent date."""
    consent = z.customer_trusted.where(F.col("email").isNotNull()).select(
        F.col("email").alias("__email"), F.col(CONSENT).alias("consent_date")
    )
    # Emails are unique among trusted customers: hot users' readings meet them by broadcast.
    before = salted_join(z.accelerometer_trusted, consent, "user", "__email", "inner", z.hot_users).where(
        F.col("timestamp").isNotNull() & (F.col("timestamp") < F.col("consent_date"))
    )
    return before.groupBy("user", "consent_date").agg(
        F.count("*").alias("readings_before"),
        F.min("timestamp").alias("first_reading"),
        F.max("timestamp").alias("last_reading"),
    )


def dedup_ties(customer_landing: DataFrame) -> DataFrame:
    """Emails whose earliest consenting records (NULL date earliest) are two or more distinct rows."""
    consenting = customer_landing.where(F.col(CONSENT).isNotNull())
    # (date is not NULL, date) orders a NULL date first.
    first = consenting.groupBy("email").agg(
        F.min(F.struct(F.col("registrationDate").isNotNull().alias("k"), F.col("registrationDate").alias("d"))).alias("__m")
    )
    first = first.withColumnRenamed("email", "__email")
    at_first = consenting.join(
        first,
        F.col("email").eqNullSafe(F.col("__email"))
        & F.col("registrationDate").eqNullSafe(F.col("__m")["d"]),
    ).drop("__email", "__m").distinct()
    return at_first.groupBy("email").agg(
        F.first("registrationDate").alias("registration_date"), F.count("*").alias("tied_records")
    ).where(F.col("tied_records") >= 2)


def lost_serials(z: Zones) -> DataFrame:
    """Serials of consenting records that the per-email dedup dropped, with their device readings."""
    consenting = z.customer_landing.where(F.col(CONSENT).isNotNull() & F.col("serialNumber").isNotNull()).select("serialNumber").distinct()
    kept = z.customer_trusted.where(F.col("serialNumber").isNotNull()).select("serialNumber").distinct()
    lost = consenting.join(kept, "serialNumber", "left_anti")
    steps = _count_by(z.step_trainer_landing.where(F.col("serialNumber").isNotNull()), "serialNumber", "step_readings")
    return lost.join(steps, "serialNumber", "left").select(
        "serialNumber", F.coalesce("step_readings", F.lit(0)).alias("step_readings")
    )


def _duplicate_rows(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.groupBy(*columns).agg(F.count("*").alias("copies")).where(F.col("copies") >= 2)


def duplicate_accelerometer_rows(accelerometer_landing: DataFrame) -> DataFrame:
    """Readings occurring more than once (NULLs equal), with copy counts."""
    return _duplicate_rows(accelerometer_landing, ["timestamp", "user", "x", "y", "z"])


def duplicate_step_rows(step_trainer_landing: DataFrame) -> DataFrame:
    """Device readings occurring more than once (NULLs equal), with copy counts."""
    return _duplicate_rows(step_trainer_landing, ["sensorReadingTime", "serialNumber", "distanceFromObject"])


def normalize_email(c) -> F.Column:
    """Trim surrounding Unicode white space and lower-case."""
    return F.lower(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))


def email_case_variants(z: Zones) -> DataFrame:
    """Normalised emails spelt two or more ways across customers and readings."""
    cust = _count_by(z.customer_landing.where(F.col("email").isNotNull()), "email", "c").select(
        F.col("email").alias("v"), "c", F.lit(0).cast("bigint").alias("r"))
    reads = _count_by(z.accelerometer_landing.where(F.col("user").isNotNull()), "user", "r").select(
        F.col("user").alias("v"), F.lit(0).cast("bigint").alias("c"), "r")
    both = cust.unionByName(reads).withColumn("normalized_email", normalize_email(F.col("v")))
    return (
        both.groupBy("normalized_email")
        .agg(F.array_sort(F.collect_set("v")).alias("spellings"),
             F.sum("c").alias("customer_rows"), F.sum("r").alias("reading_rows"))
        .where(F.size("spellings") >= 2)
    )


def orphan_accelerometer_users(z: Zones) -> DataFrame:
    """Reading users matching no customer email at all."""
    per_user = z.accelerometer_landing.where(F.col("user").isNotNull()).groupBy("user").agg(
        F.count("*").alias("readings"), F.min("timestamp").alias("first_reading"), F.max("timestamp").alias("last_reading"))
    emails = z.customer_landing.where(F.col("email").isNotNull()).select(F.col("email").alias("user")).distinct()
    return per_user.join(emails, "user", "left_anti")


def unmatched_step_readings(z: Zones) -> DataFrame:
    """Curated device readings with no owner phone reading at the same time, and the nearest offset."""
    steps = z.step_trainer_trusted_once
    phones = owned_phone_readings(z.accelerometer_trusted, z.customers_curated)
    near = nearest_times(
        steps.select("serialNumber", "sensorReadingTime"),
        phones.select(F.col("owner_serial").alias("serialNumber"), "accelerometer_timeStamp"),
        ["serialNumber"], "sensorReadingTime", "accelerometer_timeStamp",
    )
    t = F.col("sensorReadingTime")
    offset = F.least(t - F.col("prev_time"), F.col("next_time") - t)
    joined = steps.join(near, ["serialNumber", "sensorReadingTime"], "left")
    return joined.where(t.isNull() | ~F.coalesce(F.col("prev_time") == t, F.lit(False))).select(
        "sensorReadingTime", "serialNumber", "distanceFromObject", offset.alias("nearest_offset_ms")
    )


def consent_revocations(z: Zones) -> DataFrame:
    """Trusted emails whose latest landing records (by update date) all lack consent."""
    latest = (
        z.customer_landing.where(F.col("email").isNotNull() & F.col("lastUpdateDate").isNotNull())
        .groupBy("email")
        .agg(F.max(F.struct("lastUpdateDate", F.col(CONSENT).isNotNull().alias("consents"))).alias("__m"))
        .where(~F.col("__m")["consents"])
        .select("email", F.col("__m")["lastUpdateDate"].alias("latest_update"))
    )
    readings = _count_by(z.accelerometer_trusted, "user", "trusted_readings").withColumnRenamed("user", "email")
    trusted = z.customer_trusted.where(F.col("email").isNotNull()).select("email", F.col(CONSENT).alias("consent_date"))
    return trusted.join(latest, "email").join(readings, "email", "left").select(
        "email", "consent_date", "latest_update", F.coalesce("trusted_readings", F.lit(0)).alias("trusted_readings")
    )


KEY_COLUMNS = [
    ("customer_landing", "email"),
    ("customer_landing", "serialNumber"),
    ("accelerometer_landing", "user"),
    ("step_trainer_landing", "serialNumber"),
]


def key_skew_report(z: Zones) -> DataFrame:
    """Most frequent value of each join key, its share of rows, NULLs and distinct values."""
    parts = []
    for table, column in KEY_COLUMNS:
        counts = z.table(table).groupBy(F.col(column).alias("v")).agg(F.count("*").alias("n"))
        parts.append(counts.agg(
            F.min(F.when(F.col("v").isNotNull(), F.struct((-F.col("n")).alias("neg"), F.col("v").alias("v")))).alias("top"),
            F.coalesce(F.sum("n"), F.lit(0)).alias("total_rows"),
            F.coalesce(F.sum(F.when(F.col("v").isNull(), F.col("n"))), F.lit(0)).alias("null_rows"),
            F.count("v").alias("distinct_values"),
        ).select(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
            F.col("top")["v"].alias("top_value"), (-F.col("top")["neg"]).alias("top_rows"),
            F.col("total_rows").cast("bigint").alias("total_rows"), F.col("null_rows").cast("bigint").alias("null_rows"),
            F.try_divide(-F.col("top")["neg"], F.col("total_rows")).cast("double").alias("share"),
            "distinct_values",
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def trusted_invariants(z: Zones) -> DataFrame:
    """Violations of each zone invariant; every count is zero on a correct build."""
    ct, cc, at, st, ml = (z.customer_trusted, z.customers_curated, z.accelerometer_trusted,
                          z.step_trainer_trusted, z.machine_learning_curated)

    def rule(name: str, df: DataFrame) -> DataFrame:
        return df.agg(F.count("*").alias("violations")).select(F.lit(name).alias("rule"), "violations")

    email_counts = ct.groupBy(F.col("email").alias("__dup")).agg(F.count("*").alias("n")).where("n > 1")
    trusted_emails = ct.where(F.col("email").isNotNull()).select(F.col("email").alias("__e")).distinct()
    curated_emails = cc.where(F.col("email").isNotNull()).select(F.col("email").alias("__e")).distinct()
    curated_serials = cc.where(F.col("serialNumber").isNotNull()).select(F.col("serialNumber").alias("__s")).distinct()
    same_row = None
    for c in schemas.CUSTOMER_LANDING.fieldNames():
        cond = F.col(f"c.`{c}`").eqNullSafe(F.col(f"t.`{c}`"))
        same_row = cond if same_row is None else same_row & cond
    parts = [
        rule("trusted_email_unique", ct.join(email_counts, ct["email"].eqNullSafe(F.col("__dup")), "left_semi")),
        rule("trusted_consent", ct.where(F.col(CONSENT).isNull())),
        rule("curated_subset", cc.alias("c").join(ct.alias("t"), same_row, "left_anti")),
        rule("accelerometer_users_trusted", at.join(trusted_emails, at["user"] == F.col("__e"), "left_anti")),
        rule("step_serials_curated", st.join(curated_serials, st["serialNumber"] == F.col("__s"), "left_anti")),
        rule("training_users_curated", ml.join(curated_emails, ml["accelerometer_user"] == F.col("__e"), "left_anti")),
        rule("training_times_equal", ml.where(~F.col("sensorReadingTime").eqNullSafe(F.col("accelerometer_timeStamp")))),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def alignment_coverage(z: Zones) -> DataFrame:
    """Per curated customer: phone readings, device readings and how many reach the training table."""
    phones = _count_by(z.accelerometer_trusted, "user", "accelerometer_rows").withColumnRenamed("user", "email")
    steps = _count_by(z.step_trainer_landing.where(F.col("serialNumber").isNotNull()), "serialNumber", "step_rows")
    training = z.machine_learning_curated.groupBy(F.col("accelerometer_user").alias("email")).agg(
        F.count("*").alias("training_rows"), F.count_distinct("accelerometer_timeStamp").alias("aligned_times"))
    out = z.customers_curated.select("email", "serialNumber")
    out = out.join(phones, "email", "left").join(steps, "serialNumber", "left").join(training, "email", "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "email", "serialNumber",
        F.coalesce("accelerometer_rows", zero).alias("accelerometer_rows"),
        F.coalesce("step_rows", zero).alias("step_rows"),
        F.coalesce("training_rows", zero).alias("training_rows"),
        F.coalesce("aligned_times", zero).alias("aligned_times"),
    )


def email_serial_changes(z: Zones) -> DataFrame:
    """Emails whose records carry two or more serials, and the serial the trusted zone kept."""
    per_email = (
        z.customer_landing.where(F.col("email").isNotNull())
        .groupBy("email")
        .agg(F.array_sort(F.collect_set("serialNumber")).alias("serials"), F.count("*").alias("records"))
        .where(F.size("serials") >= 2)
    )
    kept = z.customer_trusted.where(F.col("email").isNotNull()).select("email", F.col("serialNumber").alias("trusted_serial"))
    return per_email.join(kept, "email", "left").select("email", "serials", "records", "trusted_serial")


def consent_funnel(z: Zones) -> DataFrame:
    """People surviving each stage from landing records to the training table."""
    cl = z.customer_landing

    def stage(order: int, name: str, people: DataFrame) -> DataFrame:
        return people.agg(F.count("*").alias("people")).select(
            F.lit(order).cast("int").alias("stage_order"), F.lit(name).alias("stage"), "people")

    parts = [
        stage(1, "landing_emails", cl.where(F.col("email").isNotNull()).select("email").distinct()),
        stage(2, "consenting_emails", _consenting_emails(cl)),
        stage(3, "trusted_customers", z.customer_trusted.where(F.col("email").isNotNull())),
        stage(4, "curated_customers", z.customers_curated),
        stage(5, "training_users", z.machine_learning_curated.select("accelerometer_user").distinct()),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def landing_null_profile(z: Zones) -> DataFrame:
    """NULL, blank and distinct-value counts of every landing column."""
    parts = []
    for table, schema in schemas.LANDING_TABLES.items():
        df = z.table(table)
        aggs = [F.count("*").alias("__rows")]
        for f in schema.fields:
            c = F.col(f"`{f.name}`")
            aggs.append(F.count_if(c.isNull()).alias(f"n_{f.name}"))
            if isinstance(f.dataType, type(schemas.CUSTOMER_LANDING["email"].dataType)):
                aggs.append(F.count_if(c.isNotNull() & unicode_blank(c)).alias(f"b_{f.name}"))
            else:
                aggs.append(F.lit(None).cast("bigint").alias(f"b_{f.name}"))
            aggs.append(F.count_distinct(c).alias(f"d_{f.name}"))
        wide = df.agg(*aggs)
        stacked = ", ".join(
            f"'{f.name}', `n_{f.name}`, `b_{f.name}`, `d_{f.name}`" for f in schema.fields
        )
        parts.append(wide.selectExpr(
            f"'{table}' AS table_name", "__rows AS rows",
            f"stack({len(schema.fields)}, {stacked}) AS (column_name, nulls, blanks, distinct_values)",
        ).select("table_name", "column_name", "rows", "nulls", "blanks", "distinct_values"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# -- jobs over a folder of landing tables ------------------------------------------------

def _job(fn, landing: str | None = None):
    def run(spark: SparkSession, tables_dir: str) -> DataFrame:
        z = zones_from(spark, tables_dir)
        return fn(z.table(landing)) if landing else fn(z)
    run.__name__ = f"{fn.__name__}_job"
    run.__doc__ = fn.__doc__
    return run


zone_row_counts_job = _job(zone_row_counts)
duplicate_emails_job = _job(duplicate_emails, "customer_landing")
shared_serials_job = _job(shared_serials)
join_fanout_job = _job(join_fanout)
consent_violations_accelerometer_job = _job(consent_violations_accelerometer)
consent_violations_step_trainer_job = _job(consent_violations_step_trainer)
serial_consent_leak_job = _job(serial_consent_leak)
pre_consent_readings_job = _job(pre_consent_readings)
dedup_ties_job = _job(dedup_ties, "customer_landing")
lost_serials_job = _job(lost_serials)
duplicate_accelerometer_rows_job = _job(duplicate_accelerometer_rows, "accelerometer_landing")
duplicate_step_rows_job = _job(duplicate_step_rows, "step_trainer_landing")
email_case_variants_job = _job(email_case_variants)
orphan_accelerometer_users_job = _job(orphan_accelerometer_users)
unmatched_step_readings_job = _job(unmatched_step_readings)
consent_revocations_job = _job(consent_revocations)
key_skew_report_job = _job(key_skew_report)
trusted_invariants_job = _job(trusted_invariants)
alignment_coverage_job = _job(alignment_coverage)
email_serial_changes_job = _job(email_serial_changes)
consent_funnel_job = _job(consent_funnel)
landing_null_profile_job = _job(landing_null_profile)
