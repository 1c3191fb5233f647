"""Raw-line readers against a line-by-line Python statement of the same rules."""

from __future__ import annotations

from collections import Counter
from datetime import datetime

import duckdb
import pytest

from consentlake import schemas
from consentlake.sources import landing_lines as L
from tests import json_reference as R
from tests.helpers import bag, data_dir

# Made-up raw lines covering each kind of dirt a landing feed can carry.
ODD_LINES = [
    ("accelerometer", '{"user":"a@x","timestamp":1,"x":1,"y":2.5,"z":null}'),
    ("accelerometer", '{"user":"a@x","timestamp":"2","x":1.0,"y":2.5,"z":3}'),
    ("accelerometer", '{"user":"a@x","timestamp":2.5,"x":"1.0","y":1e3,"z":3}'),
    ("accelerometer", '{"user":"a@x","timestamp":99999999999999999999,"x":1,"y":2,"z":3}'),
    ("accelerometer", '{"user":"a@x","timestamp":3,"x":1'),
    ("accelerometer", '{"user":"a@x","timestamp":4,"x":1,"y":1,"z":1} {"user":"b@x","timestamp":5}'),
    ("accelerometer", '{"User":"A@x","user":"a@x","TIMESTAMP":6,"timestamp":6,"x":1,"y":1,"z":1}'),
    ("accelerometer", '{"user":"a@x","timestamp":7,"x":1,"y":1,"z":1,"extra":[1,2]}'),
    ("accelerometer", '{"user":"caf\\u00e9","timestamp":10,"x":true,"y":1,"z":1}'),
    ("accelerometer", "   "),
    ("accelerometer", ""),
    ("accelerometer", "\t"),
    ("accelerometer", "[1,2]"),
    ("accelerometer", "{}"),
    ("step_trainer", '{"sensorReadingTime":1,"serialNumber":"s","distanceFromObject":3000000000}'),
    ("step_trainer", '{"sensorReadingTime":1,"serialNumber":"s","distanceFromObject":-1}'),
    ("step_trainer", '{"sensorReadingTime":1,"serialNumber":"s","distanceFromObject":2147483647}'),
    ("step_trainer", '{"sensorReadingTime":1,"serialNumber":7,"distanceFromObject":3}'),
    ("customer", '{"customerName":"Zoë","email":"z@x","Email":"Z@X","phone":"1","birthDay":"","serialNumber":"s",'
                 '"registrationDate":"17","lastUpdateDate":1,"shareWithResearchAsOfDate":0,'
                 '"shareWithPublicAsOfDate":null,"shareWithFriendsAsOfDate":null}'),
    ("customer", '{"CustomerName":"Ann","EMAIL":"ann@x","registrationDate":"-5","LastUpdateDate":"1.5",'
                 '"shareWithResearchAsOfDate":"99999999999999999999"}'),
    ("customer", '{"customerName":"Bo","email":"bo@x","phone":"2","birthDay":null,"serialNumber":null,'
                 '"registrationDate":1,"lastUpdateDate":2,"shareWithResearchAsOfDate":3,'
                 '"shareWithPublicAsOfDate":4,"shareWithFriendsAsOfDate":5}'),
]


def _odd_df(spark):
    rows = [(s, f"{s}_landing/odd.json", datetime(2023, 1, 1), i + 1, line) for i, (s, line) in enumerate(ODD_LINES)]
    return spark.createDataFrame(rows, schemas.LANDING_LINES)


def _all_lines(sf):
    path = f"{data_dir(sf)}/landing_lines.parquet"
    return duckdb.sql(f"SELECT source, file_name, line_no, line FROM '{path}'").fetchall()


def _sources(spark, sf):
    if sf == "odd-lines":
        return _odd_df(spark), [(s, f"{s}_landing/odd.json", i + 1, line) for i, (s, line) in enumerate(ODD_LINES)]
    return spark.read.parquet(f"{data_dir(sf)}/landing_lines.parquet"), _all_lines(sf)


CASES = ["odd-lines", "sf0.01", "odd"]


@pytest.mark.parametrize("case", CASES)
@pytest.mark.parametrize("source", ["customer", "accelerometer", "step_trainer"])
def test_parse_matches_reference(spark, case, source):
    df, raw = _sources(spark, case)
    got = L.parse_json_lines(df, source)
    want = [(f, n) + R.parse(line, source) for s, f, n, line in raw if s == source and not R.blank(line)]
    assert bag(r for r in got.collect()) == bag(want)


@pytest.mark.parametrize("case", CASES)
def test_any_case_matches_reference(spark, case):
    df, raw = _sources(spark, case)
    got = L.read_json_any_case(df, "customer")
    want = [(f, n) + R.any_case(line, "customer") for s, f, n, line in raw if s == "customer" and not R.blank(line)]
    assert bag(got.collect()) == bag(want)
    # Lenient reading never loses a value the exact reader found.
    exact = {(r[0], r[1]): r[2:] for r in L.parse_customer_json(df).collect()}
    for r in got.collect():
        for a, b in zip(exact[(r[0], r[1])], r[2:]):
            assert a is None or b is not None


@pytest.mark.parametrize("case", CASES + ["sf0.1"])
def test_quarantine_matches_reference(spark, case):
    df, raw = _sources(spark, case)
    got = L.quarantine_bad_lines(df).select("source", "file_name", "line_no", "reason")
    want = [(s, f, n, R.reason(line, s)) for s, f, n, line in raw if not R.blank(line) and R.reason(line, s)]
    assert bag(got.collect()) == bag(want)


@pytest.mark.parametrize("case", CASES)
def test_infer_schema_matches_reference(spark, case):
    df, raw = _sources(spark, case)
    kinds: dict = {}
    counts: Counter = Counter()
    for s, f, n, line in raw:
        if R.blank(line):
            continue
        obj = R.single_object(line)
        if obj is None:
            continue
        for k, v in obj.items():
            counts[(s, k)] += 1
            kinds.setdefault((s, k), set()).add(R.kind(v))
    want = []
    for key, ks in kinds.items():
        ks = ks - {"null"}
        t = ("string" if not ks else "bigint" if ks == {"integer"} else "double" if ks <= {"integer", "number"}
             else "boolean" if ks == {"boolean"} else "string")
        want.append(key + (t, counts[key]))
    assert bag(L.infer_landing_schema(df).collect()) == bag(want)


@pytest.mark.parametrize("case", CASES)
def test_unknown_keys_matches_reference(spark, case):
    df, raw = _sources(spark, case)
    lines: Counter = Counter()
    files: dict = {}
    for s, f, n, line in raw:
        obj = None if R.blank(line) else R.single_object(line)
        if obj is None:
            continue
        declared = [k for k, _ in R.SCHEMAS[s]]
        for k in obj:
            if k not in declared:
                lines[(s, k)] += 1
                files.setdefault((s, k), set()).add(f)
    want = []
    for (s, k), n in lines.items():
        variant = [d for d, _ in R.SCHEMAS[s] if d.lower() == k.lower()]
        want.append((s, k, n, len(files[(s, k)]), variant[0] if variant else None))
    assert bag(L.unknown_json_keys(df).collect()) == bag(want)


def test_landing_stats(spark):
    sf = "sf0.01"
    df = spark.read.parquet(f"{data_dir(sf)}/landing_lines.parquet")
    got = {r["source"]: r for r in L.landing_stats(df).collect()}
    raw = _all_lines(sf)
    for source in ("customer", "accelerometer", "step_trainer"):
        mine = [r for r in raw if r[0] == source]
        recs = sum(1 for r in mine if not R.blank(r[3]))
        size = sum(len(r[3].encode("utf-8")) + 1 for r in mine)
        assert got[source]["files"] == len({r[1] for r in mine})
        assert got[source]["records"] == recs
        assert got[source]["bytes"] == size
        assert got[source]["mean_record_size"] == pytest.approx(size / recs)


def test_duplicate_files(spark):
    # Made-up drops: b repeats a under another name and arrives later; c differs by one line.
    rows = []
    for name, hour, lines in [("a", 1, ["x", "y", "z"]), ("b", 2, ["x", "y", "z"]), ("c", 3, ["x", "y", "w"]),
                              ("d", 0, ["y", "x", "z"]), ("e", 4, ["x", "y", "z"])]:
        for i, line in enumerate(lines):
            rows.append(("accelerometer", name, datetime(2023, 1, 1, hour), i + 1, line))
    df = spark.createDataFrame(rows, schemas.LANDING_LINES)
    got = {r["file_name"]: (r["original_file"], r["lines"]) for r in L.duplicate_landing_files(df).collect()}
    assert got == {"b": ("a", 3), "e": ("a", 3)}
