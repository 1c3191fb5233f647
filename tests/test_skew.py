"""Hot-key joins: salting heavy users and serials changes no result and reads each large table once."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from consentlake import schemas
from consentlake.plans import consent, zones_sql
from consentlake.plans.zones import Zones, landing_tables, machine_learning_curated_once
from tests.helpers import assert_same_bag, data_dir, duck, plan

TABLES = ["customer_trusted", "accelerometer_trusted", "customers_curated", "step_trainer_trusted",
          "step_trainer_trusted_once", "device_owner_bridge", "machine_learning_curated",
          "machine_learning_curated_once"]


@pytest.fixture(scope="module")
def hot_zones(spark):
    return Zones(*landing_tables(spark, data_dir("sf0.01")), min_share=0.05)


def test_hot_keys_found(hot_zones):
    users = [r[0] for r in hot_zones.hot_users.collect()]
    serials = [r[0] for r in hot_zones.hot_serials.collect()]
    assert 1 <= len(users) <= 20 and 1 <= len(serials) <= 20


@pytest.mark.parametrize("name", TABLES)
def test_same_rows_with_hot_path(hot_zones, name):
    want = duck(data_dir("sf0.01")).sql(getattr(zones_sql, f"{name.upper()}_SQL")).fetchall()
    assert_same_bag(hot_zones.table(name), want)


def test_large_table_is_read_once(hot_zones):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        hot_zones.accelerometer_trusted.explain()
    assert len(re.findall(r"FileScan parquet \[user#\d+", buf.getvalue().split("== Initial Plan ==")[-1])) == 1


@pytest.fixture(scope="module")
def small_zones(spark):
    # Made-up people: one with most readings, one with a single reading, one who never consented.
    people = [("a@x", "s1", 1), ("b@x", "s1", 1), ("c@x", "s2", None)]
    customers = spark.createDataFrame(
        [("n", e, "1", "2000-01-01", s, 1, 1, c, None, None) for e, s, c in people], schemas.CUSTOMER_LANDING)
    phones = spark.createDataFrame(
        [("a@x", t, 1.0, 2.0, float(t)) for t in range(40)] + [("b@x", 3, 0.0, 0.0, 0.0), ("c@x", 3, 0.0, 0.0, 0.0)],
        schemas.ACCELEROMETER_LANDING)
    steps = spark.createDataFrame([(t, "s1", 5) for t in range(0, 40, 3)], schemas.STEP_TRAINER_LANDING)
    return Zones(customers, phones, steps, min_share=0.5)


def _shuffles_by_user(df):
    return len(re.findall(r"Exchange hashpartitioning\(user#\d+, __salt#", plan(df)))


@pytest.mark.parametrize("name", ["machine_learning_curated", "machine_learning_curated_once"])
def test_training_rows_shuffle_readings_by_user_once(small_zones, name):
    table = small_zones.table(name)
    assert _shuffles_by_user(table) == 1
    assert table.count() == 15 * (2 if name == "machine_learning_curated" else 1)
    assert table.columns == schemas.MACHINE_LEARNING_CURATED_COLUMNS


def test_consent_check_needs_no_shuffle_of_its_own(small_zones):
    z = small_zones
    readings = consent.under_consent(z.numbered_readings, consent.consent_history(z.customer_landing), z.hot_users)
    table = machine_learning_curated_once(z.step_trainer_landing, readings, z.customers_curated, z.hot_users)
    assert _shuffles_by_user(table) == 1
    assert table.count() == 14  # the reading at time 0 came before consent
