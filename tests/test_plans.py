"""Physical plans: what Catalyst makes of the jobs, checked on the smallest scale."""

from __future__ import annotations

import contextlib
import io

import pytest

from consentlake.plans import  zones
from tests.helpers import data_dir


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_dedup_limits_rows_before_shuffle(spark):
    text = plan(zones.zones_from(spark, data_dir("sf0.001")).customer_trusted)
    before, _, after = text.partition("Exchange")
    assert "WindowGroupLimit" in before and "WindowGroupLimit" in after


def test_curated_is_a_semi_join_over_distinct_users(spark):
    text = plan(zones.zones_from(spark, data_dir("sf0.001")).customers_curated)
    assert "LeftSemi" in text
    assert "ReadSchema: struct<user:string>" in text


def test_filters_reach_the_scan(spark):
    text = plan(zones.zones_from(spark, data_dir("sf0.001")).step_trainer_trusted)
    assert "PushedFilters: [IsNotNull(serialNumber)]" in text
