"""Readers and writers: JSON folders, schema-checked Parquet reads, sinks and catalog registration."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from consentlake import schemas
from consentlake.sources import json_files, landing_lines, tables


def _folder(prefix):
    return tempfile.mkdtemp(prefix=f"run-{prefix}-", dir="/tmp")


def _write_lines(folder, name, lines):
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")


# Made-up landing lines with a missing key, an unknown key, a key in another
# case, a quoted number, an int overflow, a broken line and a blank line.
STEP_LINES = [
    '{"sensorReadingTime": 1, "serialNumber": "s1", "distanceFromObject": 5}',
    '{"sensorReadingTime": 2, "serialNumber": "s1"}',
    '{"sensorReadingTime": 3, "serialNumber": "s2", "distanceFromObject": 7, "firmware": "1.2"}',
    '{"SensorReadingTime": 4, "serialNumber": "s3", "distanceFromObject": 8}',
    '{"sensorReadingTime": "5", "serialNumber": "s4", "distanceFromObject": 3000000000}',
    '{"sensorReadingTime": 6, "serialNum',
    "",
]


def test_scan_json_folder(spark):
    folder = _folder("json")
    _write_lines(folder, "drop-1.json", STEP_LINES)
    rows = json_files.scan_step_trainer_landing(spark, folder).collect()
    assert [tuple(r) for r in rows] == [
        (1, "s1", 5), (2, "s1", None), (3, "s2", 7), (None, "s3", 8), (None, "s4", None), (None, None, None)]
    with pytest.raises(Exception):
        json_files.scan_step_trainer_landing(spark, folder, mode="FAILFAST").collect()


def test_read_landing_files_matches_line_parser(spark):
    folder = _folder("files")
    _write_lines(folder, "drop-1.json", STEP_LINES)
    lines = json_files.read_landing_files(spark, folder, "step_trainer")
    assert lines.count() == len(STEP_LINES)
    assert [r["line_no"] for r in lines.orderBy("line_no").collect()] == list(range(1, len(STEP_LINES) + 1))
    parsed = landing_lines.parse_step_trainer_json(lines).drop("file_name", "line_no").collect()
    assert sorted(map(tuple, parsed), key=str) == sorted(
        map(tuple, json_files.scan_step_trainer_landing(spark, folder).collect()), key=str)


def test_folder_statistics_and_inference(spark):
    folder = _folder("stats")
    _write_lines(folder, "a.json", STEP_LINES[:3])
    _write_lines(folder, "b.json", STEP_LINES[3:])
    stats = json_files.landing_folder_stats(spark, folder).collect()[0]
    size = sum(len(("\n".join(x) + "\n").encode()) for x in (STEP_LINES[:3], STEP_LINES[3:]))
    assert (stats["files"], stats["records"], stats["bytes"]) == (2, 6, size)
    inferred = {r["column_name"]: r["data_type"] for r in json_files.infer_json_schema(spark, folder).collect()}
    assert inferred["serialNumber"] == "string" and inferred["distanceFromObject"] == "bigint"


def test_read_with_schema_refuses_missing_columns(spark):
    folder = _folder("parquet")
    spark.createDataFrame([(1, "u", 1.0, 2.0)], "timestamp bigint, user string, x double, y double") \
        .write.mode("overwrite").parquet(folder)
    with pytest.raises(ValueError):
        tables.read_with_schema(spark, folder, schemas.ACCELEROMETER_TRUSTED)


def test_write_partitioned_and_register(spark):
    folder = _folder("sink") + "/table"
    df = spark.createDataFrame([(1, "a"), (2, "b"), (3, "a")], "n int, k string")
    tables.write_parquet(df, folder, partition_keys=["k"])
    assert {"k=a", "k=b"} <= set(os.listdir(folder))
    name = tables.register_external_table(spark, "sink_test", None, folder, "parquet",
                                          properties={"zone": "tests"}, comment="made up")
    assert spark.table("sink_test").where("k = 'a'").count() == 2
    with pytest.raises(Exception):
        tables.write_parquet(df, folder)
    tables.write_parquet(df.where("n > 1"), folder, partition_keys=["k"], mode="overwrite")
    spark.catalog.refreshTable("sink_test")
    assert spark.table("sink_test").count() == 2
    props = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}
    assert props["zone"] == "tests"


def test_sql_over_views(spark):
    a = spark.createDataFrame([(1,), (2,)], "n int")
    assert tables.sql_over_views(spark, "SELECT sum(n) AS s FROM nums", nums=a).collect()[0]["s"] == 3


def test_generic_incremental_ingest(spark, tmp_path):
    from consentlake.streaming.incremental import incremental_ingest
    landing = _folder("lines")
    rows = [("step_trainer", "f1", None, 1, STEP_LINES[0]), ("step_trainer", "f1", None, 2, STEP_LINES[2])]
    spark.createDataFrame(rows, schemas.LANDING_LINES).write.mode("append").parquet(landing)
    state = _folder("state")

    def run():
        return incremental_ingest(
            spark, landing, lambda s: landing_lines.parse_step_trainer_json(s).drop("file_name", "line_no"),
            f"{state}/out", f"{state}/ckpt").count()

    assert run() == 2
    spark.createDataFrame(rows[:1], schemas.LANDING_LINES).write.mode("append").parquet(landing)
    assert run() == 3
    assert run() == 3


def test_recommended_session_settings(spark):
    from consentlake.session import RECOMMENDED_CONF
    assert RECOMMENDED_CONF["spark.sql.session.timeZone"] == "UTC"
    assert RECOMMENDED_CONF["spark.sql.adaptive.enabled"] == "true"


def test_staged_partitions_grow_in_number_not_in_size(spark):
    staged = tables.stage(spark.range(4_000), f"{_folder('stage')}/rows", rows_per_task=100)
    sizes = [r[0] for r in staged.groupBy(F.spark_partition_id()).count().select("count").collect()]
    assert sum(sizes) == 4_000 and max(sizes) <= 200
