"""Operators against brute-force versions on small generated tables."""

import random
import statistics

from pyspark.sql import functions as F

from tallyhouse.operators.components import connected_components
from tallyhouse.operators.diff import keyed_diff
from tallyhouse.operators.latest import latest_by, latest_with_ties
from tallyhouse.operators.merge import merge_by_key
from tallyhouse.operators.periods import change_periods
from tallyhouse.operators.stats import grouped_distribution


def test_latest_by_matches_brute_force(spark):
    rnd = random.Random(7)
    rows = [(rnd.choice(["a", "b", None]), rnd.choice([1, 2, 3, None]), rnd.choice(["x", "y", None])) for _ in range(200)]
    df = spark.createDataFrame(rows, "k string, v int, t string")
    got = {r.k: (r.v, r.t) for r in latest_by(df, ["k"], [F.col("v"), F.col("t")]).collect()}
    key = lambda r: (r[1] is not None, r[1] or 0, r[2] is not None, r[2] or "")
    want = {}
    for r in rows:
        if r[0] not in want or key(r) > key(want[r[0]]):
            want[r[0]] = r
    assert got == {k: (r[1], r[2]) for k, r in want.items()}


def test_latest_with_ties_keeps_all_ties(spark):
    df = spark.createDataFrame([("d", 1, "a"), ("d", 2, "b"), ("d", 2, "c"), ("e", None, "x"), (None, 5, "y")], "k string, t int, id string")
    assert sorted(r.id for r in latest_with_ties(df, "k", "t").collect()) == ["b", "c"]


def test_exact_median_matches_statistics(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice(["g1", "g2", None]), float(rnd.randint(-5, 20))) for _ in range(301)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: (r.n, r.median, r.max) for r in grouped_distribution(df, ["g"], "v").collect()}
    for g in {r[0] for r in rows}:
        vals = [r[1] for r in rows if r[0] == g]
        assert got[g] == (len(vals), statistics.median(vals), max(vals))


def test_components_match_union_find(spark):
    rnd = random.Random(11)
    edges = [(f"d{rnd.randint(0, 40):02d}", f"k{rnd.randint(0, 30)}") for _ in range(60)]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for d, k in edges:
        a, b = find(d), find(k)
        if a != b:
            parent[a] = b
    members = {}
    for d, _ in edges:
        members.setdefault(find(d), set()).add(d)
    want = {d: min(m) for m in members.values() for d in m}
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "node string, link string")).collect()}
    assert got == want


def test_keyed_diff(spark):
    old = spark.createDataFrame([("a", 1, "x"), ("b", 1, "y"), (None, 1, "n"), ("c", 1, None)], "k string, t int, v string")
    new = spark.createDataFrame([("a", 1, "x"), ("b", 1, "z"), ("d", 1, "w"), ("c", 1, None), (None, 2, "m")], "k string, t int, v string")
    got = sorted((r.k or "", r.t, r.change) for r in keyed_diff(old, new, ["k", "t"]).collect())
    assert got == [("", 1, "deleted"), ("", 2, "inserted"), ("b", 1, "changed"), ("d", 1, "inserted")]


def test_merge_by_key_replaces_and_keeps(spark):
    stored = spark.createDataFrame([(1, "old"), (2, "keep")], "id int, v string")
    updates = spark.createDataFrame([(1, "new"), (3, "add")], "id int, v string")
    assert sorted(tuple(r) for r in merge_by_key(stored, updates, ["id"]).collect()) == [(1, "new"), (2, "keep"), (3, "add")]


def test_change_periods(spark):
    df = spark.createDataFrame([("d", 1, "A"), ("d", 2, "A"), ("d", 3, "B"), ("d", 4, "A"), ("e", 1, None), ("e", 2, None)], "k string, v int, f string")
    got = sorted((r.k, r.f, r.fromOrder, r.toOrder, r.isCurrent) for r in change_periods(df, "k", "v", "f").collect())
    assert got == [("d", "A", 1, 2, False), ("d", "A", 4, 4, True), ("d", "B", 3, 3, False), ("e", None, 1, 2, True)]
