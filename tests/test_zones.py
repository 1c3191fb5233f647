"""Zone tables and their jobs against the reference SQL, on the regular and the odd copy of the tables."""

from __future__ import annotations

import pytest

from consentlake.plans import zones, zones_sql
from tests.helpers import assert_same_bag, data_dir, duck

JOBS = ["customer_trusted", "accelerometer_trusted", "customers_curated", "step_trainer_trusted",
        "step_trainer_trusted_once", "device_owner_bridge", "machine_learning_curated",
        "machine_learning_curated_once", "build_lakehouse"]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql(spark, name, sf):
    folder = data_dir(sf)
    got = getattr(zones, f"{name}_job")(spark, folder)
    assert_same_bag(got, duck(folder).sql(getattr(zones_sql, f"{name.upper()}_SQL")).fetchall())


def test_written_tables_are_registered_and_replaced(spark):
    folder = data_dir("sf0.01")
    first = zones.customer_trusted_job(spark, folder).count()
    assert spark.table("customer_trusted").count() == first
    assert zones.customer_trusted_job(spark, folder).count() == first
    counts = dict(tuple(r) for r in zones.build_lakehouse_job(spark, folder).collect())
    again = dict(tuple(r) for r in zones.build_lakehouse_job(spark, folder).collect())
    assert counts == again and set(counts) == set(zones.schemas.ZONE_TABLES)
    for name, n in counts.items():
        assert spark.table(name).count() == n


def test_partitioning_of_the_input_changes_nothing(spark):
    folder = data_dir("sf0.01")
    plain = zones.zones_from(spark, folder)
    spread = zones.Zones(*(t.repartition(7) for t in zones.landing_tables(spark, folder)))
    for name in ("customer_trusted", "accelerometer_trusted", "step_trainer_trusted", "machine_learning_curated"):
        a = sorted(map(repr, plain.table(name).collect()))
        b = sorted(map(repr, spread.table(name).collect()))
        assert a == b, name


def test_reruns_keep_earlier_files(spark):
    folder = data_dir("sf0.01")
    first = zones.customer_trusted_job(spark, folder).inputFiles()
    second = zones.customer_trusted_job(spark, folder).inputFiles()
    assert set(first).isdisjoint(second)
    import os
    assert all(os.path.exists(f.replace("file:", "")) for f in first)
