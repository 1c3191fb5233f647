"""Verification reports against their reference SQL, run by DuckDB on the same tables."""

from __future__ import annotations

import pytest

from consentlake.plans import checks, checks_sql
from tests.helpers import assert_same_bag, data_dir, duck

REPORTS = [
    "zone_row_counts", "duplicate_emails", "shared_serials", "join_fanout",
    "consent_violations_accelerometer", "consent_violations_step_trainer", "serial_consent_leak",
    "pre_consent_readings", "dedup_ties", "lost_serials", "duplicate_accelerometer_rows", "duplicate_step_rows",
    "email_case_variants", "orphan_accelerometer_users", "unmatched_step_readings", "consent_revocations",
    "key_skew_report", "trusted_invariants", "alignment_coverage", "email_serial_changes", "consent_funnel",
    "landing_null_profile",
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_sql(spark, name, sf):
    folder = data_dir(sf)
    got = getattr(checks, f"{name}_job")(spark, folder)
    want = duck(folder).sql(getattr(checks_sql, f"{name.upper()}_SQL")).fetchall()
    assert_same_bag(got, want)


def test_invariants_hold(spark):
    rows = checks.trusted_invariants_job(spark, data_dir("sf0.01")).collect()
    assert len(rows) == 7 and all(r["violations"] == 0 for r in rows)
