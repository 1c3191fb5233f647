"""Analytics reports against reference SQL, and sketches against their error bounds."""

from __future__ import annotations

import pytest

from consentlake.plans import analytics, analytics_sql
from consentlake.plans.zones_sql import over_zones
from tests.helpers import assert_same_bag, data_dir, duck

EXACT = [
    "user_activity_daily", "device_daily_distance_stats", "user_motion_stats", "user_reading_span",
    "training_rows_per_user", "top_users_by_readings", "consent_flags_cube", "registrations_by_month",
    "reading_sessions", "motion_outliers", "approx_heavy_users", "tolerant_sensor_alignment",
    "serial_owner_components", "device_sessions", "daily_consent_coverage",
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", EXACT)
def test_report_matches_sql(spark, name, sf):
    folder = data_dir(sf)
    got = getattr(analytics, f"{name}_job")(spark, folder)
    want = duck(folder).sql(getattr(analytics_sql, f"{name.upper()}_SQL")).fetchall()
    assert_same_bag(got, want)


def test_sessions_small_buckets_agree(spark):
    # Sessions must not depend on the bucket width used to spread the work.
    z = analytics.zones_from(spark, data_dir("sf0.01"))
    a = analytics.reading_sessions(z.accelerometer_trusted)
    from consentlake.operators.sessions import sessions
    b = sessions(z.accelerometer_trusted, "user", "timestamp", 30_000, bucket_ms=7_000)
    assert sorted(a.select("user", "session_start", "session_end", "readings").collect()) == sorted(b.collect())


def test_distinct_users_within_five_percent(spark):
    folder = data_dir("sf0.01")
    got = {r["day"]: r for r in analytics.approx_daily_distinct_users_job(spark, folder).collect()}
    exact = duck(folder).sql("""
        SELECT CAST(epoch_ms("timestamp") AS DATE), count(*), count(DISTINCT "user") FROM accelerometer_landing
        WHERE "user" IS NOT NULL AND "timestamp" IS NOT NULL GROUP BY 1""").fetchall()
    assert len(got) == len(exact)
    for day, n, users in exact:
        assert got[day]["readings"] == n
        assert abs(got[day]["approx_users"] - users) <= 0.05 * users


def test_quantiles_within_rank_error(spark):
    folder = data_dir("sf0.01")
    got = analytics.approx_distance_quantiles_job(spark, folder).collect()
    con = duck(folder)
    values = {}
    for serial, d in con.sql(over_zones("""SELECT serialNumber, distanceFromObject FROM step_trainer_trusted_once
                                           WHERE distanceFromObject >= 0""")).fetchall():
        values.setdefault(serial, []).append(d)
    assert len(got) == len(values)
    for r in got:
        vs = values[r["serialNumber"]]
        n = len(vs)
        assert r["readings"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            assert v in vs
            assert sum(1 for x in vs if x < v) <= q * n + 0.01 * n
            assert sum(1 for x in vs if x <= v) >= q * n - 0.01 * n
