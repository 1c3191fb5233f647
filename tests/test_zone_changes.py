"""Zone tables changed step by step equal those built in one go."""

import pytest
from pyspark.sql import functions as F

from consentlake import schemas
from consentlake.plans import zone_changes, zones
from consentlake.sources import landing_lines as L
from consentlake.sources.tables import read_landing_table, write_parquet
from consentlake.workspace import run_folder
from tests.helpers import bag, data_dir, spark_rows


@pytest.fixture(autouse=True)
def few_parts(monkeypatch):
    monkeypatch.setattr(zone_changes, "PARTS", 3)


def assert_equal_to_build(tables, people, readings, steps):
    phones = zones.accelerometer_trusted(readings, people)
    owners = zones.customers_curated(people, readings)
    trusted_steps = zones.step_trainer_trusted(steps, owners)
    want = {
        "customer_trusted": people,
        "accelerometer_trusted": phones,
        "customers_curated": owners,
        "step_trainer_trusted": trusted_steps,
        "machine_learning_curated": zones.machine_learning_curated(trusted_steps, phones, owners),
    }
    for name, df in want.items():
        assert bag(spark_rows(tables[name].before)) == bag(spark_rows(df)), name


def customer(email, serial, registered, consent=1):
    return (email, email, None, None, serial, registered, registered, consent, None, None)


def test_added_replaced_and_removed_people(spark):
    people = spark.createDataFrame(
        [customer("a", "s", 5), customer("b", "s", 5), customer("c", "t", 5), customer(None, "s", 5), customer("n", "u", 5, None)],
        schemas.CUSTOMER_LANDING)
    readings = spark.createDataFrame(
        [(u, t, 1.0, None, 2.0) for u in ["a", "b", "c", "n", "x", None] for t in [1, 1, 2, None]], schemas.ACCELEROMETER_LANDING)
    steps = spark.createDataFrame(
        [(t, s, 7) for s in ["s", "t", "u", "v", None] for t in [1, 2, 2, None]], schemas.STEP_TRAINER_LANDING)
    root = run_folder(spark, "test-zone-changes")
    tables = zone_changes.build_zones(spark, (people, readings, steps), root)
    assert_equal_to_build(tables, zones.customer_trusted(people), readings, steps)

    # "a" turns out to have used another device first, and "n" now consents.
    more = spark.createDataFrame([customer("a", "v", 1), customer("n", "u", 6), customer(None, "t", 1)], schemas.CUSTOMER_LANDING)
    merged = zones.customer_trusted(people.unionByName(more))
    new = (readings.where("user in ('a', 'x')"), steps.where("serialNumber in ('t', 'v')"))
    done = zone_changes.change_zones(tables, merged, (readings, steps), new, f"{root}/more").collect()
    readings, steps = readings.unionByName(new[0]), steps.unionByName(new[1])
    assert_equal_to_build(tables, merged, readings, steps)
    assert all(r.rows_after == r.rows_before + r.rows_added - r.rows_removed for r in done)
    assert {r.table_name: (r.rows_added, r.rows_removed) for r in done}["customer_trusted"] == (3, 2)

    fewer = merged.where("email is null or email not in ('b', 'n')")
    nothing = (readings.limit(0), steps.limit(0))
    zone_changes.change_zones(tables, fewer, (readings, steps), nothing, f"{root}/fewer")
    assert_equal_to_build(tables, fewer, readings, steps)


def test_landing_files_are_taken_in_once(spark):
    sf_dir = data_dir("sf0.001")
    landing = zones.landing_tables(spark, sf_dir)
    lines = read_landing_table(spark, sf_dir, "landing_lines")
    root = run_folder(spark, "test-zone-files")
    tables = zone_changes.build_zones(spark, landing, root)
    write_parquet(spark.createDataFrame([], "file_name string"), f"{root}/taken")
    zone_changes.take_in_files(tables, lines, landing[1:], f"{root}/taken", f"{root}/first")
    parsed = [L.parse_json_lines(lines, s).drop("file_name", "line_no") for s in schemas.LANDING_SOURCES]
    customers, readings, steps = (old.unionByName(new) for old, new in zip(landing, parsed))
    assert_equal_to_build(tables, zones.customer_trusted(customers), readings, steps)
    files = {name: set(t.before.inputFiles()) for name, t in tables.items()}
    again = zone_changes.take_in_files(tables, lines, landing[1:], f"{root}/taken", f"{root}/second")
    assert again.where(F.col("rows_added") + F.col("rows_removed") > 0).count() == 0
    assert files == {name: set(t.before.inputFiles()) for name, t in tables.items()}
