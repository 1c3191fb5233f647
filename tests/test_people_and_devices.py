"""Consent, training and device reports against reference SQL or plain Python."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest

from consentlake import schemas
from consentlake.plans import consent, consent_sql, devices, devices_sql, named_tables, training, training_sql, zone_changes
from consentlake.plans.zones import accelerometer_trusted, customer_trusted, landing_tables, zones_from
from consentlake.sources import landing_lines as L
from consentlake.workspace import run_folder
from tests.helpers import assert_same_bag, bag, data_dir, duck, plan
from tests.json_reference import blank, single_object, typed

REPORTS = [
    (training, training_sql, "training_label_balance"),
    (consent, consent_sql, "consent_history"), (consent, consent_sql, "consent_age_at_reading"),
    (consent, consent_sql, "training_rows_under_consent"), (training, training_sql, "uniform_training_series"),
    (consent, consent_sql, "purge_revoked_consent"), (devices, devices_sql, "attribute_shared_device_sessions"),
]
FOLDERS = pytest.mark.parametrize("sf", ["sf0.01", "odd"])


@FOLDERS
@pytest.mark.parametrize("module,sql,name", REPORTS, ids=[r[2] for r in REPORTS])
def test_report_matches_sql(spark, module, sql, name, sf):
    got = getattr(module, f"{name}_job")(spark, data_dir(sf))
    assert_same_bag(got, duck(data_dir(sf)).sql(getattr(sql, f"{name.upper()}_SQL")).fetchall())


@FOLDERS
def test_training_windows(spark, sf):
    # Means of a few three-digit values lie on rounding borders, so they are compared by distance.
    got = sorted(tuple(r) for r in training.training_windows_job(spark, data_dir(sf)).collect())
    want = sorted(duck(data_dir(sf)).sql(training_sql.TRAINING_WINDOWS_SQL).fetchall())
    assert len(got) == len(want)
    for a, b in zip(got, want):
        assert a[:4] == b[:4] and a[4:] == pytest.approx(b[4:], abs=1e-9)


def test_second_purge_removes_nothing(spark):
    landing = landing_tables(spark, data_dir("sf0.01"))
    emails = consent.consent_revocations(zones_from(spark, data_dir("sf0.01"))).select("email")
    root = run_folder(spark, "test-purge")
    tables = zone_changes.build_zones(spark, landing, root)
    first = zone_changes.purge_people(tables, landing[1:], emails, f"{root}/first").collect()
    assert next(r.rows_removed for r in first if r.table_name == "customer_trusted") == emails.count() > 0
    gone = {r["email"] for r in emails.collect()}
    for name, key in (("customer_trusted", "email"), ("accelerometer_trusted", "user"), ("customers_curated", "email"),
                      ("machine_learning_curated", "accelerometer_user")):
        assert not gone & {r[0] for r in spark.table(name).select(key).collect()}
    # The replaced files are named for deletion, and no table reads them any more.
    retired = tables["customer_trusted"].retired
    assert retired and not any(f"{old}/" in file for old in retired for file in spark.table("customer_trusted").inputFiles())
    second = zone_changes.purge_people(tables, landing[1:], emails, f"{root}/second").collect()
    assert all(r.rows_added == r.rows_removed == 0 and r.rows_before == r.rows_after for r in second)


@FOLDERS
def test_backfill_completes_the_trusted_readings(spark, sf):
    z = zones_from(spark, data_dir(sf))
    added = consent.backfill_new_consents_job(spark, data_dir(sf))
    records = L.parse_customer_json(spark.read.parquet(f"{data_dir(sf)}/landing_lines.parquet"))
    merged = customer_trusted(z.customer_landing.unionByName(records.drop("file_name", "line_no")))
    want = bag(accelerometer_trusted(z.accelerometer_landing, merged).collect())
    assert bag(z.accelerometer_trusted.collect()) + bag(added.collect()) == want
    assert bag(spark.table("accelerometer_trusted").collect()) == want


def test_uniform_series_across_buckets(spark):
    columns = "sensorReadingTime long, step_trainer_serialNumber string, distanceFromObject int, accelerometer_user string, x double, y double, z double"
    rows = [(t, "s", 10, "u", float(t), 0.0, 1.0) for t in (-150, 50, 950, 1250, 3250, 3250, 5251, 9000)]
    rows += [(500, "s", -1, "u", 7.0, 7.0, 7.0), (600, "s", 5, "u", None, 7.0, 7.0), (100, "t", 0, "u", 2.0, 2.0, 2.0)]
    got = training.uniform_training_series(spark.createDataFrame(rows, columns), bucket_ms=2_000).collect()
    # Values rise with time, so x is the grid time itself; 5251 comes too late for the first series and spans no grid time.
    want = [("u", "s", -150, g, float(g), 0.0, 1.0, 10.0) for g in range(-100, 3201, 100)]
    want += [("u", "s", 9000, 9000, 9000.0, 0.0, 1.0, 10.0), ("u", "t", 100, 100, 2.0, 2.0, 2.0, 0.0)]
    assert bag(got) == bag(want)


def test_readings_under_consent(spark):
    history = spark.createDataFrame(
        [("a", 10, 20, True), ("a", 20, 30, False), ("a", 30, None, True), ("b", 5, None, False)],
        "email string, valid_from long, valid_to long, consenting boolean")
    readings = spark.createDataFrame(
        [(u, t) for u in ("a", "b", "c", None) for t in (9, 10, 19, 19, 20, 29, 30, 99, None)], "user string, timestamp long")
    assert sorted(r.timestamp for r in consent.under_consent(readings, history).collect()) == [10, 19, 19, 30, 99]


def test_people_keep_to_one_part(spark):
    z = zones_from(spark, data_dir("sf0.1"))
    people = defaultdict(set)
    for r in training.training_split_by_person(z.machine_learning_curated_once).select("accelerometer_user", "split").collect():
        people[r[0]].add(r[1])
    assert all(len(parts) == 1 for parts in people.values())
    n, sizes = len(people), Counter(next(iter(p)) for p in people.values())
    for part, share in (("train", 0.8), ("validation", 0.1), ("test", 0.1)):
        assert abs(sizes[part] - share * n) <= 2 * n ** 0.5


def test_pseudonyms_keep_people_apart(spark):
    folder = data_dir("sf0.01")
    plain = zones_from(spark, folder).machine_learning_curated
    key = training.pseudonym_key(spark, f"{consent.run_folder(spark, 'test-key')}/key")
    both = plain.select("accelerometer_user", *[c for c in plain.columns if c != "accelerometer_user"])
    hidden = training.pseudonymous_training_table(both, key)
    values = ["sensorReadingTime", "distanceFromObject", "accelerometer_timeStamp", "x", "y", "z"]
    assert bag(hidden.select(values).collect()) == bag(plain.select(values).collect())
    for new, old in (("person_id", "accelerometer_user"), ("device_id", "step_trainer_serialNumber")):
        sizes = [sorted(r[1] for r in df.groupBy(c).count().collect()) for df, c in ((hidden, new), (plain, old))]
        assert sizes[0] == sizes[1]
    first, second = [training.pseudonymous_training_table_job(spark, folder) for _ in range(2)]
    assert bag(first.collect()) == bag(second.collect())


def test_zone_jobs_by_name_match_the_zone_tables(spark):
    z = zones_from(spark, data_dir("sf0.01"))
    rows = named_tables.zone_jobs_by_table_name_job(spark, data_dir("sf0.01")).collect()
    assert len(rows) == 5
    for r in rows:
        assert r["row_count"] == z.table(r["job_name"]).count() and r["input_tables"] == sorted(r["input_tables"])
        assert bag(spark.table(f"sensor_lake.{r['job_name']}").collect()) == bag(z.table(r["job_name"]).collect())


@FOLDERS
def test_json_folders_hold_the_parsed_rows(spark, sf):
    got = named_tables.silent_devices_job(spark, data_dir(sf)).collect()
    lines = spark.read.parquet(f"{data_dir(sf)}/landing_lines.parquet")
    parsed = {s: L.parse_json_lines(lines, s).drop("file_name", "line_no") for s in ("customer", "accelerometer", "step_trainer")}
    for source, rows in parsed.items():
        assert bag(spark.table(f"{source}_landing").collect()) == bag(rows.collect())
    phones, silent = defaultdict(list), set()
    for r in parsed["accelerometer"].collect():
        phones[r["user"]].append(r["timestamp"])
    heard = {r["serialNumber"] for r in parsed["step_trainer"].collect()} - {None}
    silent = {(r["email"], r["serialNumber"]) for r in parsed["customer"].collect()
              if r["email"] is not None and r["email"] in phones and r["serialNumber"] not in heard}
    want = [(e, s, len(phones[e]), max((t for t in phones[e] if t is not None), default=None)) for e, s in silent]
    assert bag(got) == bag(want)


def _versioned(spark, sf):
    rows = spark.read.parquet(f"{data_dir(sf)}/versioned_lines.parquet").collect()
    return [(r["source"], single_object(r["line"])) for r in rows if not blank(r["line"])]


@FOLDERS
def test_firmware_drift(spark, sf):
    times, versions = defaultdict(set), defaultdict(set)
    for source, o in _versioned(spark, sf):
        if source != "step_trainer" or not o:
            continue
        serial, t = typed(o.get("serialNumber"), "string"), typed(o.get("sensorReadingTime"), "bigint")
        if serial is None or t is None or not -62_135_596_800_000 <= t <= 253_402_300_799_999:
            continue
        day = (datetime(1970, 1, 1) + timedelta(milliseconds=t)).date()
        times[serial, day].add(t)
        if isinstance(o.get("firmwareVersion"), str):
            versions[serial, day].add(o["firmwareVersion"])
    last, want = {}, []
    for (serial, day), ts in sorted(times.items()):
        ts = sorted(ts)
        gaps = Counter(b - a for a, b in zip(ts, ts[1:]) if b - a <= 30_000)
        if not gaps:
            continue
        now = (day, min(gaps, key=lambda g: (-gaps[g], g)), sorted(versions[serial, day]))
        if serial in last and last[serial][1] != now[1]:
            before = last[serial]
            want.append((serial, day, before[0], before[1], now[1], before[2], now[2], before[2] != now[2]))
        last[serial] = now
    assert bag(devices.device_firmware_drift_job(spark, data_dir(sf)).collect()) == bag(want)


def _json_kind(v):
    return {type(None): "null", bool: "boolean", str: "string", dict: "object", list: "array"}.get(type(v), "number")


@FOLDERS
def test_schema_drift(spark, sf):
    totals, kinds, counts, keys = Counter(), defaultdict(set), Counter(), defaultdict(set)
    for source, o in _versioned(spark, sf):
        if o is None:
            continue
        v = o.get({"accelerometer": "appVersion", "step_trainer": "firmwareVersion"}.get(source))
        v = v if isinstance(v, str) else None
        totals[source, v] += 1
        for k, value in o.items():
            keys[source].add(k)
            counts[source, v, k] += 1
            kinds[source, v, k].add(_json_kind(value))
    want = [(s, v, k, n, counts[s, v, k], counts[s, v, k] / n, sorted(kinds[s, v, k])) for (s, v), n in totals.items() for k in keys[s]]
    assert bag(devices.schema_drift_by_version_job(spark, data_dir(sf)).collect()) == bag(want)


def test_uniform_series_keeps_rows_where_the_join_put_them(spark):
    rows = spark.createDataFrame([(1, "s", 10, 1, "u", 1.0, 1.0, 1.0)], schemas.MACHINE_LEARNING_CURATED)
    series = training.uniform_training_series(rows.repartition("step_trainer_serialNumber", "sensorReadingTime"))
    assert "REPARTITION_BY_COL" in plan(series)
    assert not re.search(r"hashpartitioning\([^)]*sensorReadingTime[^)]*\), ENSURE_REQUIREMENTS", plan(series))
