"""Operators on tables they were not written for, checked against brute-force answers."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from vexillo import operators as ops
from vexillo.operators.near_texts import deletion_keys, first_met


@pytest.fixture(scope="module")
def skewed(spark):
    # Invented keys: one key holds a third of the rows, then a long tail.
    rng = random.Random(5)
    data = []
    for i in range(30_000):
        key = "hot" if i % 3 == 0 else f"k{int(rng.paretovariate(1.1)) % 5000}"
        data.append((i, key, rng.randint(-5, 50) if i % 97 else None, rng.choice(["x", "y", None])))
    return spark.createDataFrame(data, "id long, key string, value int, tag string").repartition(12), data


def test_count_and_sum_by(skewed):
    df, data = skewed
    counts = {r["key"]: r["n"] for r in ops.count_by(df, ["key"]).collect()}
    assert counts == Counter(k for _, k, _, _ in data)
    sums = {r["key"]: r["total"] for r in ops.sum_by(df, ["key"], "value").collect()}
    expect = {}
    for _, k, v, _ in data:
        if v is not None:
            expect[k] = expect.get(k, 0) + v
    assert {k: v for k, v in sums.items() if v is not None} == expect


def test_best_per_group_matches_brute_force(skewed):
    df, data = skewed
    got = {r["tag"]: (r["key"], r["value"]) for r in ops.best_per_group(df, "tag", "value", "key").collect()}
    expect = {}
    for _, k, v, t in data:
        if v is None:
            continue
        best = expect.get(t)
        if best is None or v > best[1] or (v == best[1] and k < best[0]):
            expect[t] = (k, v)
    assert got == expect


def test_top_k_cuts_through_ties(spark):
    df = spark.createDataFrame([("b", 5), ("a", 5), ("c", 5), ("d", 9), ("e", None)], "k string, v int")
    assert [tuple(r) for r in ops.top_k(df, "v", 3, "k").collect()] == [("d", 9), ("a", 5), ("b", 5)]


def test_number_rows_is_consecutive_and_ordered(skewed):
    df, data = skewed
    numbered, total = ops.number_rows(df, ["key", "id"])
    got = [(r["key"], r["id"]) for r in numbered.orderBy("line_no").collect()]
    assert got == sorted((k, i) for i, k, _, _ in data)
    assert sorted(r["line_no"] for r in numbered.select("line_no").collect()) == list(range(1, len(data) + 1))
    assert total.first()["n"] == len(data)


def test_number_rows_on_empty_input(spark):
    empty = spark.createDataFrame([], "k string")
    numbered, total = ops.number_rows(empty, ["k"])
    assert numbered.count() == 0 and total.first()["n"] == 0


def test_latest_per_key(spark):
    df = spark.createDataFrame(
        [("a", 1, 10, 100), ("a", 2, 10, None), ("a", 3, 5, 7), ("b", 4, 1, 9)], "k string, id long, t int, v int"
    )
    got = {r["k"]: (r["id"], r["v"]) for r in ops.latest_per_key(df, ["k"], ["id", "v"], ["t", "id"]).collect()}
    assert got == {"a": (2, None), "b": (4, 9)}


def test_indicator_counts_skip_absent_and_non_one(spark):
    df = spark.createDataFrame([(1, 1, 0), (1, 2, None), (2, 1, 0)], "g int, p int, q int")
    assert {(r["color"], r["n"]) for r in ops.indicator_counts(df, ["p", "q"]).collect()} == {("p", 2)}
    by_group = {(r["g"], r["color"], r["n"]) for r in ops.indicator_counts(df, ["p", "q"], ids=["g"]).collect()}
    assert by_group == {(1, "p", 1), (2, "p", 1)}


def test_unpivot_indicators(spark):
    df = spark.createDataFrame([("a", 1, 1), ("b", 0, 2)], "k string, p int, q int")
    assert sorted(tuple(r) for r in ops.unpivot_indicators(df, ["k"], ["p", "q"]).collect()) == [("a", "p"), ("a", "q")]


def test_heavy_hitters_guarantees(skewed):
    df, data = skewed
    exact = Counter(k for _, k, _, _ in data)
    total = len(data)
    got = {r["key"]: r["n"] for r in ops.heavy_hitters(df, "key", 0.01, counters=200).collect()}
    for key, n in exact.items():
        if n >= 0.01 * total:
            assert key in got
    for key, n in got.items():
        assert exact[key] >= 0.005 * total
        assert abs(n - exact[key]) <= total / 201
    assert got["hot"] <= exact["hot"]


def test_heavy_hitters_empty(spark):
    empty = spark.createDataFrame([], "key string")
    assert ops.heavy_hitters(empty, "key").count() == 0


def test_distinct_estimate_exact_when_small_and_close_when_large(spark):
    small = spark.createDataFrame([(f"n{i % 900}",) for i in range(20_000)] + [(None,)], "name string")
    assert ops.distinct_estimate(small.repartition(7), "name").first()["n"] == 900
    large = spark.range(0, 200_000).select(F.concat(F.lit("x"), (F.col("id") % 150_000).cast("string")).alias("name"))
    for parts in (3, 11):
        est = ops.distinct_estimate(large.repartition(parts), "name").first()["n"]
        assert abs(est - 150_000) <= 0.05 * 150_000


def test_broadcast_if_small_keeps_big_tables_unhinted(spark):
    small = spark.range(5)
    big = spark.range(50)
    assert "ResolvedHint" in small.join(ops.broadcast_if_small(small, 10), "id")._jdf.queryExecution().analyzed().toString()
    assert "ResolvedHint" not in big.join(ops.broadcast_if_small(big, 10), "id")._jdf.queryExecution().analyzed().toString()


def test_number_rows_by_restarts_in_each_group(skewed):
    df, data = skewed
    numbered, totals = ops.number_rows_by(df.withColumn("g", F.col("id") % 3), "g", ["key", "id"])
    rows = numbered.select("g", "key", "id", "line_no").collect()
    for g in range(3):
        mine = sorted((r["line_no"], r["key"], r["id"]) for r in rows if r["g"] == g)
        expected = sorted((k, i) for i, k, _, _ in data if i % 3 == g)
        assert [(k, i) for _, k, i in mine] == expected
        assert [n for n, _, _ in mine] == list(range(1, len(expected) + 1))
    assert {r["g"]: r["n"] for r in totals.collect()} == {g: sum(1 for i, *_ in data if i % 3 == g) for g in range(3)}


def test_number_rows_by_on_empty_input(spark):
    empty = spark.createDataFrame([], "g string, k string")
    numbered, totals = ops.number_rows_by(empty, "g", ["k"])
    assert numbered.count() == 0 and totals.count() == 0


def test_near_texts_meet_once_however_many_are_alike():
    """Invented names with a common end, all within two edits of each other: each gives one row, not one per pair."""
    texts = [f"North {a}an{b}o Republic" for a in "bcdfghjklmnprstvwz" for b in "bcdfghjklmnprstvwz"]
    position, best = first_met(*deletion_keys(texts, np.arange(len(texts))))
    assert position.tolist() == list(range(1, len(texts)))
    expected = []
    for i, text in enumerate(texts[1:], 1):
        edits = [sum(x != y for x, y in zip(text, other, strict=True)) for other in texts[:i]]
        expected.append((min(edits), edits.index(min(edits))))
    assert [(b >> 40, b & (1 << 40) - 1) for b in best.tolist()] == expected


def test_only_large_tables_are_dealt_into_small_parts(spark):
    table = spark.range(0, 10_000, 1, 2)
    parts = ops.in_small_parts(table, 10_000, "id", most=500)
    sizes = [r["count"] for r in parts.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 10_000 and max(sizes) < 1_000
    assert ops.in_small_parts(table, 10_000, "id", most=5_000) is table
