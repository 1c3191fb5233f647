"""Operators against brute-force statements of their results, on small made-up rows with odd cases."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from consentlake.operators import relational as R
from consentlake.operators.asof import nearest_times
from consentlake.operators.components import bipartite_components
from consentlake.operators.sessions import sessions
from consentlake.operators.skew import heavy_keys, salted_join


def _rng():
    return random.Random(20240607)


def test_nearest_times_matches_brute_force(spark):
    rng = _rng()
    keys = ["a", "b", "c", None]
    points = [(rng.choice(keys), rng.choice([None, rng.randrange(0, 50_000)])) for _ in range(400)]
    queries = [(rng.choice(keys + ["z"]), rng.choice([None, rng.randrange(-5_000, 60_000)])) for _ in range(300)]
    p = spark.createDataFrame(points, "k string, t bigint")
    q = spark.createDataFrame(queries, "k string, t bigint")
    for bucket in (1_000, 7_777, 3_600_000):
        got = {(r["k"], r["t"]): (r["prev_time"], r["next_time"])
               for r in nearest_times(q, p, ["k"], "t", "t", bucket).collect()}
        want = {}
        for k, t in set(queries):
            if k is None or t is None:
                continue
            ts = [pt for pk, pt in points if pk == k and pt is not None]
            want[(k, t)] = (max((x for x in ts if x <= t), default=None), min((x for x in ts if x >= t), default=None))
        assert got == want


def test_sessions_match_brute_force(spark):
    rng = _rng()
    rows = [(rng.choice(["u1", "u2", "u3"]), rng.choice([None] + [rng.randrange(0, 400_000) for _ in range(30)]))
            for _ in range(500)]
    df = spark.createDataFrame(rows, "u string, t bigint")
    want = Counter()
    for user in {u for u, _ in rows}:
        ts = sorted(t for u, t in rows if u == user and t is not None)
        start = prev = None
        n = 0
        for t in ts:
            if prev is None or t - prev > 30_000:
                if start is not None:
                    want[(user, start, prev, n)] += 1
                start, n = t, 0
            prev, n = t, n + 1
        if start is not None:
            want[(user, start, prev, n)] += 1
    for bucket in (10_000, 3_600_000):
        got = Counter(tuple(r) for r in sessions(df, "u", "t", 30_000, bucket)
                      .select("u", "session_start", "session_end", "readings").collect())
        assert got == want


def test_components_match_union_find(spark):
    rng = _rng()
    edges = [(f"e{rng.randrange(40)}", f"s{rng.randrange(30)}") for _ in range(60)] + [("e1", None), (None, "s1")]
    df = spark.createDataFrame(edges, "email string, serial string")
    got = {r["email"]: r["component"] for r in bipartite_components(df, "email", "serial").collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for e, s in edges:
        if e is not None and s is not None:
            a, b = find(e), find("#" + s)
            parent[max(a, b)] = min(a, b)
    want = {}
    nodes = {e for e, s in edges if e is not None and s is not None}
    for e in nodes:
        want[e] = min(x for x in nodes if find(x) == find(e))
    assert got == want


def test_keep_earliest_with_null_keys_and_ties(spark):
    # Made-up rows: NULL keys form one group; a NULL order value sorts first.
    df = spark.createDataFrame(
        [(None, 5, "x"), (None, 3, "y"), ("k", None, "z"), ("k", 1, "a"), ("k", 1, "a"), ("m", 2, "b"), ("m", 2, "a")],
        "key string, d int, v string")
    got = Counter(tuple(r) for r in R.keep_earliest(df, ["key"], ["d", "v"]).collect())
    assert got == Counter([(None, 3, "y"), ("k", None, "z"), ("m", 2, "a")])
    numbered = R.number_rows(df, ["key"], ["d", "v"]).where("key = 'k'").orderBy("row_number").collect()
    assert [r["row_number"] for r in numbered] == [1, 2, 3] and numbered[0]["d"] is None


def test_small_relational_operators(spark):
    df = spark.createDataFrame([(1, "a"), (2, "a"), (2, "a"), (None, "b")], "n int, k string")
    assert R.filter_equals(df, "k", "a").count() == 3
    assert R.add_drop_column(df, "m", F.col("n") * 2, drop=["n"]).columns == ["k", "m"]
    assert R.select_renamed(df, {"key": "k"}).columns == ["key"]
    assert Counter(tuple(r) for r in R.distinct_rows(df).collect()) == Counter([(1, "a"), (2, "a"), (None, "b")])
    assert [tuple(r) for r in R.duplicate_keys(df, ["k"]).collect()] == [("a", 3)]


def test_fan_out_joins(spark):
    # Made-up customers: serial D1 has two owners, D2 one, a NULL serial none.
    customers = spark.createDataFrame([("a@x", "D1"), ("b@x", "D1"), ("c@x", "D2"), ("d@x", None)],
                                      "email string, serialNumber string")
    readings = spark.createDataFrame([(1, "D1", 10), (1, "D1", 10), (2, "D2", 20), (3, None, 30), (4, "D9", 40)],
                                     "sensorReadingTime bigint, serialNumber string, distanceFromObject int")
    assert Counter(r[2] for r in R.gate_by_serial(readings, customers).collect()) == Counter({10: 4, 20: 1})
    assert Counter(r[2] for r in R.gate_by_serial(readings, customers, "left_semi").collect()) == Counter({10: 2, 20: 1})
    bridge = Counter((r[2], r[3]) for r in R.attach_owner(readings, customers).collect())
    assert bridge == Counter({(10, "a@x"): 2, (10, "b@x"): 2, (20, "c@x"): 1})
    phones = spark.createDataFrame([("a@x", 1, 0.5, 0.0, 0.0), ("c@x", 2, 1.5, 0.0, 0.0), ("c@x", 9, 2.5, 0.0, 0.0)],
                                   "user string, timestamp bigint, x double, y double, z double")
    aligned = Counter((r[2], r[5]) for r in R.align_sensors(R.attach_owner(readings, customers), phones).collect())
    assert aligned == Counter({(10, 0.5): 2, (20, 1.5): 1})


def test_salted_join_keeps_every_row(spark):
    rng = _rng()
    big = spark.createDataFrame([(rng.choice(["hot"] * 8 + ["a", "b", None]), i) for i in range(300)], "k string, i int")
    side = spark.createDataFrame([("hot", 1), ("a", 2)], "sk string, v int")
    hot = heavy_keys(big, "k", min_share=0.3)
    assert [r[0] for r in hot.collect()] == ["hot"]
    for how in ("inner", "left_semi"):
        plain = Counter(tuple(r) for r in big.join(side, F.col("k") == F.col("sk"), how).collect())
        split = Counter(tuple(r) for r in salted_join(big, side, "k", "sk", how, hot).collect())
        assert plain == split


def test_components_on_a_long_chain(spark):
    # Made-up chain: person i shares serial i with person i + 1, so everyone is one component.
    n = 200
    edges = [(f"p{i:04d}", f"s{i:04d}") for i in range(n)] + [(f"p{i + 1:04d}", f"s{i:04d}") for i in range(n)]
    df = spark.createDataFrame(edges, "email string, serial string")
    got = {r["email"]: r["component"] for r in bipartite_components(df, "email", "serial").collect()}
    assert len(got) == n + 1 and set(got.values()) == {"p0000"}
