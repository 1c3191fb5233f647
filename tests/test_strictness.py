"""Odd input with exact expected rows; all of it is made up for these tests."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from consentlake import schemas
from consentlake.functions.columns import epoch_ms_to_date
from consentlake.plans.devices import schema_drift_by_version
from consentlake.sources import landing_lines as L
from consentlake.streaming import reports
from consentlake.streaming.incremental import current_customer_trusted, incremental_machine_learning_curated
from consentlake.workspace import run_folder

GOOD = '{"user":"a","timestamp":1,"x":1,"y":2.5,"z":3}'
LINES = {
    GOOD: (("a", 1, 1.0, 2.5, 3.0), None),
    GOOD + "\r": (("a", 1, 1.0, 2.5, 3.0), None),
    GOOD + " \t": (("a", 1, 1.0, 2.5, 3.0), None),
    GOOD + " trailing": ((None,) * 5, "malformed"),
    GOOD + "}": ((None,) * 5, "malformed"),
    GOOD + GOOD.replace('"a"', '"b"'): (("a", 1, 1.0, 2.5, 3.0), "malformed"),
    GOOD.replace('"', "'"): ((None,) * 5, "malformed"),
    GOOD.replace("2.5", '"NaN"'): (("a", 1, 1.0, None, 3.0), "bad_type"),
    GOOD.replace("2.5", '"Infinity"'): (("a", 1, 1.0, None, 3.0), "bad_type"),
    GOOD.replace("2.5", "NaN"): ((None,) * 5, "malformed"),
    GOOD.replace('"a"', '"} {"'): (("} {", 1, 1.0, 2.5, 3.0), None),
}


@pytest.fixture(scope="module")
def lines(spark):
    rows = [("accelerometer", "f", i, line) for i, line in enumerate(LINES)]
    return spark.createDataFrame(rows, "source string, file_name string, line_no int, line string").withColumn(
        "arrived_at", F.lit("2023-01-01").cast("timestamp")
    )


def test_only_whole_json_objects_are_read(lines):
    parsed = {row.line_no: tuple(row)[2:] for row in L.parse_accelerometer_json(lines).collect()}
    assert parsed == {i: values for i, (values, _) in enumerate(LINES.values())}


def test_named_tables_read_lines_alike(spark, lines):
    path = run_folder(spark, "test-named-lines")
    lines.write.parquet(path)
    named = spark.sql(L.landing_view_sql(path, "accelerometer"))
    parsed = L.parse_accelerometer_json(lines).drop("file_name", "line_no")
    assert sorted(map(repr, map(tuple, named.collect()))) == sorted(map(repr, map(tuple, parsed.collect())))


def test_repeated_key_counts_its_line_once(spark, lines):
    twice = lines.limit(1).withColumn("line", F.lit('{"user":"a","user":"b"}'))
    rows = schema_drift_by_version(twice, run_folder(spark, "test-drift")).collect()
    assert all(r.lines == r.version_lines == 1 and r.share == 1.0 for r in rows)


def test_far_off_times_get_no_window(spark):
    # Made-up readings, one of them dated far beyond any calendar.
    rows = [("accelerometer", "f", 1, '{"user":"a","timestamp":%d,"x":1,"y":1,"z":1}'), ("step_trainer", "g", 1, '{"serialNumber":"s","sensorReadingTime":%d,"distanceFromObject":2}')]
    rows = [(s, f, n + i, line % t) for s, f, n, line in rows for i, t in enumerate((9 * 10**18, 600_000))]
    folder = run_folder(spark, "test-far-off")
    spark.createDataFrame(rows, "source string, file_name string, line_no int, line string").withColumn(
        "arrived_at", F.lit("2023-01-01").cast("timestamp")).select(schemas.LANDING_LINES.fieldNames()).write.parquet(f"{folder}/lines")
    keys = spark.createDataFrame([("a", "s")], "email string, serialNumber string")
    minutes = reports.stream_readings_per_minute(spark, f"{folder}/lines", keys, f"{folder}/minutes").collect()
    assert sorted((r.window_start is None, r.readings) for r in minutes) == [(False, 1), (True, 1)]
    sliding = reports.stream_device_distance_sliding(spark, f"{folder}/lines", keys, f"{folder}/sliding").collect()
    assert sorted((r.window_start is None, r.readings) for r in sliding) == [(False, 1), (False, 1), (True, 1)]


def test_bad_lines_and_their_reasons(lines):
    found = {row.line_no: row.reason for row in L.quarantine_bad_lines(lines).collect()}
    assert found == {i: reason for i, (_, reason) in enumerate(LINES.values()) if reason}


def test_renumbered_copy_of_a_file_is_found(spark):
    rows = [("customer", name, n, f"line {i}", day) for name, numbers, day in (("a", (1, 2), 1), ("b", (2, 5), 2)) for i, n in enumerate(numbers)]
    lines = spark.createDataFrame(rows, "source string, file_name string, line_no int, line string, day int")
    copies = L.duplicate_landing_files(lines.withColumn("arrived_at", F.timestamp_seconds("day")).drop("day")).collect()
    assert [row.file_name for row in copies] == ["b"]


def test_far_off_time_has_no_day(spark):
    times = spark.createDataFrame([(0,), (2**62,), (None,)], "t long")
    assert [row[0] and str(row[0]) for row in times.select(epoch_ms_to_date("t")).collect()] == ["1970-01-01", None, None]


def customers(spark, count):
    rows = [tuple(f"p{i}" if f.dataType.simpleString() == "string" else 1 for f in schemas.CUSTOMER_LANDING.fields) for i in range(count)]
    return spark.createDataFrame(rows, schemas.CUSTOMER_LANDING)


def test_unfinished_version_of_the_customer_table_is_ignored(spark):
    root = run_folder(spark, "unfinished-version")
    assert current_customer_trusted(spark, customers(spark, 5), root).count() == 5
    half = customers(spark, 1).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    half.parquet(f"{root}/customer_trusted/v9")
    assert current_customer_trusted(spark, customers(spark, 5), root).count() == 5


def test_training_table_grows_from_no_device_history(spark):
    root = run_folder(spark, "no-history")
    lines = [
        ("accelerometer", "f", 1, '{"user":"p0","timestamp":5,"x":1.0,"y":2.0,"z":3.0}'),
        ("step_trainer", "g", 1, '{"sensorReadingTime":5,"serialNumber":"p0","distanceFromObject":7}'),
    ]
    frame = spark.createDataFrame(lines, "source string, file_name string, line_no int, line string")
    frame = frame.withColumn("arrived_at", F.lit("2023-01-01").cast("timestamp"))
    frame.select(*schemas.LANDING_LINES.names).write.parquet(f"{root}/lines.parquet")
    steps = spark.createDataFrame([], schemas.STEP_TRAINER_LANDING)
    phones = spark.createDataFrame([], schemas.ACCELEROMETER_LANDING)
    grown = incremental_machine_learning_curated(spark, f"{root}/lines.parquet", steps, phones, customers(spark, 2), f"{root}/job")
    assert grown.count() == 1
