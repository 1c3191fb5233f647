"""Streaming and incremental jobs: final results against batch statements, and restarts."""

from __future__ import annotations

import tempfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from consentlake import schemas
from consentlake.operators.sessions import sessions
from consentlake.plans.zones import customer_trusted, machine_learning_curated_once, zones_from
from consentlake.sources import landing_lines as L
from consentlake.streaming import incremental as I
from consentlake.streaming import reports as S
from tests.helpers import bag, data_dir


def _fresh(prefix):
    return tempfile.mkdtemp(prefix=f"run-{prefix}-", dir="/tmp")


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.01")


@pytest.fixture(scope="module")
def lines(spark, folder):
    return spark.read.parquet(f"{folder}/landing_lines.parquet")


@pytest.fixture(scope="module")
def zones(spark, folder):
    return zones_from(spark, folder)


def _drops(spark, lines, root):
    """Split the landing lines into two drops by arrival, as two Parquet files of one folder."""
    cut = lines.agg(F.percentile_approx(F.unix_millis("arrived_at"), 0.5)).first()[0]
    early = lines.where(F.unix_millis("arrived_at") <= cut)
    late = lines.where(F.unix_millis("arrived_at") > cut)
    return early, late


def test_readings_per_minute(spark, folder, lines, zones):
    got = S.stream_readings_per_minute_job(spark, folder)
    emails = zones.customer_trusted.select("email")
    rows = L.parse_accelerometer_json(lines).where(F.col("timestamp").isNotNull()).join(
        emails, F.col("user") == F.col("email"), "left_semi")
    start = F.floor(F.col("timestamp") / 60000) * 60000
    want = rows.groupBy("user", F.timestamp_millis(start).alias("ws"), F.timestamp_millis(start + 60000).alias("we")).agg(
        F.count("*"), F.avg("x"), F.avg("y"), F.avg("z"))
    assert bag(got.collect()) == bag(want.collect())


def test_user_sessions(spark, folder, lines, zones):
    got = S.stream_user_sessions_job(spark, folder)
    rows = L.parse_accelerometer_json(lines).where(F.col("timestamp").isNotNull()).join(
        zones.customer_trusted.select("email"), F.col("user") == F.col("email"), "left_semi")
    want = sessions(rows, "user", "timestamp", 30_000).select("user", "session_start", "session_end", "readings")
    assert bag(got.collect()) == bag(want.collect())


def test_dedup_readings(spark, folder, lines):
    got = S.stream_dedup_readings_job(spark, folder)
    want = L.parse_accelerometer_json(lines).where(F.col("user").isNotNull() & F.col("timestamp").isNotNull()).select(
        *schemas.ACCELEROMETER_TRUSTED_COLUMNS).distinct()
    assert bag(got.select(*schemas.ACCELEROMETER_TRUSTED_COLUMNS).collect()) == bag(want.collect())


def test_sensor_alignment(spark, folder, lines, zones):
    got = S.stream_sensor_alignment_job(spark, folder)
    steps = L.parse_step_trainer_json(lines).drop("file_name", "line_no")
    phones = L.parse_accelerometer_json(lines).drop("file_name", "line_no")
    want = machine_learning_curated_once(steps, phones, zones.customers_curated)
    assert bag(got.collect()) == bag(want.collect())


@pytest.mark.parametrize("sf", ["sf0.01", "sf0.1"])
def test_late_readings(spark, sf):
    folder = data_dir(sf)
    lines = spark.read.parquet(f"{folder}/landing_lines.parquet")
    got = S.stream_late_readings_job(spark, folder).collect()
    rows = L.parse_json_lines(lines, "accelerometer", keep=("file_name", "line_no", "arrived_at")).collect()
    files = sorted({(r["arrived_at"], r["file_name"]) for r in rows})
    highs = {}
    for r in rows:
        if r["timestamp"] is not None:
            highs[r["file_name"]] = max(highs.get(r["file_name"], r["timestamp"]), r["timestamp"])
    marks, high = {}, None
    for _, name in files:
        marks[name] = None if high is None else high - 600_000
        if name in highs:
            high = highs[name] if high is None else max(high, highs[name])
    want = [(r["file_name"], r["line_no"], r["user"], r["timestamp"], marks[r["file_name"]]) for r in rows
            if r["timestamp"] is not None and marks[r["file_name"]] is not None and r["timestamp"] < marks[r["file_name"]]]
    assert len(want) > 0 or len(files) <= 1
    assert bag(got) == bag(want)


def test_sliding_distance(spark, folder, lines, zones):
    got = S.stream_device_distance_sliding_job(spark, folder)
    rows = L.parse_step_trainer_json(lines).where(F.col("sensorReadingTime").isNotNull()).join(
        zones.customers_curated.select(F.col("serialNumber").alias("s")), F.col("serialNumber") == F.col("s"), "left_semi")
    w = F.window(F.timestamp_millis("sensorReadingTime"), "10 minutes", "5 minutes")
    d = F.col("distanceFromObject")
    want = rows.groupBy("serialNumber", w.alias("w")).agg(
        F.count("*").alias("n"), F.count(F.when(d >= 0, d)).alias("v"), F.avg(F.when(d >= 0, d)).alias("a"),
        F.min(F.when(d >= 0, d)).alias("lo"), F.max(F.when(d >= 0, d)).alias("hi"),
    ).select("serialNumber", "w.start", "w.end", "n", "v", "a", "lo", "hi")
    assert bag(got.collect()) == bag(want.collect())


def test_incremental_trusted_tables(spark, folder, lines, zones):
    acc = I.incremental_accelerometer_trusted_job(spark, folder)
    parsed = L.parse_accelerometer_json(lines).drop("file_name", "line_no")
    want = parsed.join(zones.customer_trusted.select("email"), F.col("user") == F.col("email"), "left_semi").select(
        *schemas.ACCELEROMETER_TRUSTED_COLUMNS)
    assert bag(acc.collect()) == bag(want.collect())
    steps = I.incremental_step_trainer_trusted_job(spark, folder)
    owners = zones.customers_curated.select(F.col("serialNumber").alias("s"))
    want = L.parse_step_trainer_json(lines).join(owners, F.col("serialNumber") == F.col("s")).select(
        *schemas.STEP_TRAINER_TRUSTED_COLUMNS)
    assert bag(steps.collect()) == bag(want.collect())


def test_restart_over_two_drops(spark, folder, lines, zones):
    """Files landing in two drops, with a restart between them, give the one-pass result."""
    landing = _fresh("landing")
    root = _fresh("state")
    early, late = _drops(spark, lines, landing)
    early.write.mode("append").parquet(landing)
    first = I.incremental_machine_learning_curated(
        spark, landing, zones.step_trainer_landing, zones.accelerometer_trusted, zones.customers_curated, root).count()
    late.write.mode("append").parquet(landing)
    got = I.incremental_machine_learning_curated(
        spark, landing, zones.step_trainer_landing, zones.accelerometer_trusted, zones.customers_curated, root)
    rerun = I.incremental_machine_learning_curated(
        spark, landing, zones.step_trainer_landing, zones.accelerometer_trusted, zones.customers_curated, root).count()
    steps = zones.step_trainer_landing.unionByName(L.parse_step_trainer_json(lines).drop("file_name", "line_no"))
    phones = zones.accelerometer_trusted.unionByName(
        L.parse_accelerometer_json(lines).drop("file_name", "line_no").join(
            zones.customer_trusted.select("email"), F.col("user") == F.col("email"), "left_semi").select(
            *schemas.ACCELEROMETER_TRUSTED_COLUMNS))
    want = machine_learning_curated_once(steps, phones, zones.customers_curated)
    rows = got.collect()
    assert first <= len(rows) == rerun
    assert bag(rows) == bag(want.collect())


def test_customer_upsert(spark, folder, lines, zones):
    got = I.customer_trusted_upsert_job(spark, folder)
    new = L.parse_customer_json(lines).drop("file_name", "line_no")
    want = customer_trusted(zones.customer_landing.unionByName(new))
    first = got.collect()
    assert bag(first) == bag(want.collect())
    again = I.customer_trusted_upsert_job(spark, folder).collect()
    assert bag(again) == bag(first)


def test_merging_partial_sessions_matches_one_pass(spark, lines, zones):
    """Sessions found per slice of rows, then merged, equal sessions found in one pass."""
    from consentlake.operators.sessions import merge_intervals
    rows = L.parse_accelerometer_json(lines).where(F.col("timestamp").isNotNull()).select("user", "timestamp")
    slices = [rows.where(F.pmod(F.xxhash64("timestamp", "user"), F.lit(3)) == i) for i in range(3)]
    parts = None
    for part in slices:
        s = sessions(part, "user", "timestamp", 30_000)
        parts = s if parts is None else parts.unionByName(s)
    want = sessions(rows, "user", "timestamp", 30_000).select("user", "session_start", "session_end", "readings")
    for bucket in (3_600_000, 20_000):
        got = merge_intervals(parts, "user", "session_start", "session_end", "readings", 30_000, bucket)
        assert bag(got.select("user", "session_start", "session_end", "readings").collect()) == bag(want.collect())


def test_reports_over_many_micro_batches(spark):
    """Landing files read one per micro-batch give the same reports as one pass over all lines."""
    folder = data_dir("sf0.1")
    lines = spark.read.parquet(f"{folder}/landing_lines.parquet")
    z = zones_from(spark, folder)
    emails = z.customer_trusted.where(F.col("email").isNotNull())
    landing = _fresh("drops")
    ms = F.unix_millis("arrived_at")
    cuts = lines.agg(F.percentile_approx(ms, [0.33, 0.66])).first()[0]
    for part in (lines.where(ms <= cuts[0]), lines.where((ms > cuts[0]) & (ms <= cuts[1])), lines.where(ms > cuts[1])):
        part.coalesce(1).write.mode("append").parquet(landing)
    rows = L.parse_accelerometer_json(lines).where(F.col("timestamp").isNotNull()).join(
        emails.select("email"), F.col("user") == F.col("email"), "left_semi")

    got = S.stream_user_sessions(spark, landing, emails, _fresh("sessions"), files_per_trigger=1)
    want = sessions(rows, "user", "timestamp", 30_000).select("user", "session_start", "session_end", "readings")
    assert bag(got.collect()) == bag(want.collect())

    got = S.stream_readings_per_minute(spark, landing, emails, _fresh("minutes"), files_per_trigger=1)
    start = F.floor(F.col("timestamp") / 60000) * 60000
    want = rows.groupBy("user", F.timestamp_millis(start).alias("ws"), F.timestamp_millis(start + 60000).alias("we")).agg(
        F.count("*"), F.avg("x"), F.avg("y"), F.avg("z"))
    assert bag(got.collect()) == bag(want.collect())

    one_pass = S.stream_late_readings(spark, f"{folder}/landing_lines.parquet", _fresh("late1"))
    batched = S.stream_late_readings(spark, landing, _fresh("late3"), files_per_trigger=1)
    assert bag(batched.collect()) == bag(one_pass.collect())


def test_streamed_training_rows_are_registered(spark, folder):
    n = S.stream_sensor_alignment_job(spark, folder).count()
    assert spark.table("machine_learning_curated").count() == n
    m = I.incremental_machine_learning_curated_job(spark, folder).count()
    assert spark.table("machine_learning_curated").columns == schemas.MACHINE_LEARNING_CURATED_COLUMNS
    assert spark.table("machine_learning_curated").count() == m


def _landing_file(spark, folder, name, arrived, readings):
    rows = [("accelerometer", name, arrived, i + 1, '{"user":"%s","timestamp":%d,"x":1.0,"y":null,"z":2.0}' % r)
            for i, r in enumerate(readings)]
    spark.createDataFrame(rows, schemas.LANDING_LINES).coalesce(1).write.mode("append").parquet(folder)


@pytest.mark.parametrize("files_per_trigger", [1, 1000])
def test_late_readings_do_not_depend_on_micro_batches(spark, files_per_trigger):
    """Made-up files: one lies in two parts, and the first to arrive is delivered last."""
    landing, minute = _fresh("late"), 60_000
    day = [datetime(2024, 1, d, 12) for d in (1, 2, 3)]
    _landing_file(spark, landing, "b", day[1], [("u", 100 * minute)])
    _landing_file(spark, landing, "c", day[2], [("u", 95 * minute), ("v", 80 * minute)])
    _landing_file(spark, landing, "b", day[1], [("w", 130 * minute), ("w", 10 * minute)])
    _landing_file(spark, landing, "a", day[0], [("u", 50 * minute)])
    got = S.stream_late_readings(spark, landing, _fresh("state"), files_per_trigger=files_per_trigger).collect()
    assert sorted(tuple(r) for r in got) == [
        ("b", 2, "w", 10 * minute, 40 * minute), ("c", 1, "u", 95 * minute, 120 * minute), ("c", 2, "v", 80 * minute, 120 * minute)]


def test_distinct_readings_over_restarts(spark):
    """Repeats in later files are dropped, also with NULL axes and times no calendar has."""
    landing, root = _fresh("repeats"), _fresh("state")
    first = [("u", 5), ("u", 5), ("v", 2**62)]
    _landing_file(spark, landing, "a", datetime(2024, 1, 1), first)
    assert S.stream_dedup_readings(spark, landing, root).count() == 2
    _landing_file(spark, landing, "b", datetime(2024, 1, 2), first + [("u", 700_000_000)])
    got = S.stream_dedup_readings(spark, landing, root).collect()
    assert sorted((r["user"], r["timestamp"]) for r in got) == [("u", 5), ("u", 700_000_000), ("v", 2**62)]


def test_first_batch_is_joined_once(spark, monkeypatch):
    joins, align = [], I._align_on_serial_and_time
    monkeypatch.setattr(I, "_align_on_serial_and_time", lambda *sides: joins.append(1) or align(*sides))
    steps = spark.createDataFrame([(5, "s", 1), (6, "s", 2)], schemas.STEP_TRAINER_LANDING)
    phones = spark.createDataFrame([("s", 5, "u", 1.0, 2.0, 3.0)], I._PHONE_SCHEMA.removesuffix(", week int"))
    root = _fresh("first")
    I._add_readings(spark, steps, phones, root, -1)
    stored = spark.read.parquet(f"{root}/machine_learning_curated").select(schemas.MACHINE_LEARNING_CURATED_COLUMNS)
    assert [tuple(r) for r in stored.collect()] == [(5, "s", 1, 5, "u", 1.0, 2.0, 3.0)]
    assert len(joins) == 1
