"""Shared test helpers: a local Spark session, DuckDB views and bag comparison."""

from __future__ import annotations

import contextlib
import io
import math
import os
from collections import Counter
from datetime import date, datetime

import duckdb

TABLES = ["customer_landing", "accelerometer_landing", "step_trainer_landing", "landing_lines"]


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck(sf_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6) if abs(v) < 1e6 else float(f"{v:.9e}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, date):
        return v.isoformat()
    if hasattr(v, "as_integer_ratio") and not isinstance(v, int):
        return round(float(v), 6)
    return v


def bag(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def plan(df) -> str:
    """The physical plan with every join by shuffle, as large tables get it."""
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before, text = df.sparkSession.conf.get(limit), io.StringIO()
    df.sparkSession.conf.set(limit, "-1")
    try:
        with contextlib.redirect_stdout(text):
            df.select("*").explain()
    finally:
        df.sparkSession.conf.set(limit, before)
    return text.getvalue()


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def _close(a, b) -> bool:
    """Equal but for numbers that rounding put on two sides of a border."""
    return len(a) == len(b) and all(
        x == y or (isinstance(x, float) and isinstance(y, float) and math.isclose(x, y, rel_tol=1e-8, abs_tol=1.1e-6))
        for x, y in zip(a, b))


def assert_same_bag(spark_df, duck_rows, columns=None):
    got = bag(spark_rows(spark_df))
    want = bag(duck_rows)
    lost, new = (sorted(x.elements(), key=repr) for x in (want - got, got - want))
    if len(lost) != len(new) or not all(map(_close, lost, new)):
        missing = list((want - got).items())[:5]
        extra = list((got - want).items())[:5]
        raise AssertionError(
            f"rows differ: spark {sum(got.values())} vs sql {sum(want.values())}; "
            f"missing {missing}; extra {extra}"
        )
