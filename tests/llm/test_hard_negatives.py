"""Hard negatives against scoring every pair of rows."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from vexillo.llm import cover_tree, hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, tree string, block string"


@pytest.fixture(scope="module")
def vectors() -> list[tuple]:
    """Made-up vectors around a few centres, with exact copies, ties, a shorter one and unusable ones."""
    r = random.Random(4)
    centres = [[r.gauss(0, 1) for _ in range(6)] for _ in range(5)]
    rows = [(i, [x + r.gauss(0, 0.2) for x in centres[i % 5]], r.choice([i % 5, r.randrange(5)])) for i in range(500)]
    rows += [(1000 + i, rows[0][1], i % 3) for i in range(40)] + [(2000, [1.0, 2.0], 1), (2010, [0.0] * 6, 1)]
    return rows + [(3000, None, 1), (3010, [1.0, None, 1.0, 1.0, 1.0, 1.0], 1), (3020, [math.nan] * 6, 1), (3030, [math.inf] * 6, 2), (3040, [1.0] * 6, None), (None, [1.0] * 6, 1)]


def expected(rows: list[tuple], positives: int, negatives: int) -> set[tuple]:
    usable = [(i, label, [*v, *[0.0] * (6 - len(v))]) for i, v, label in rows if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)]
    ids, labels = np.array([u[0] for u in usable]), np.array([u[1] for u in usable])
    table = np.floor(np.array([u[2] for u in usable], dtype=np.float32).astype(float) * 256)
    found = set()
    for k in np.flatnonzero(ids % 10 == 0):
        scores = (table @ table[k]).astype(int)
        order = np.lexsort((ids, -scores))
        for p in [j for j in order if labels[j] == labels[k] and j != k][:positives]:
            fit = [j for j in order if labels[j] != labels[k] and 50 * scores[p] <= 100 * scores[j] <= 95 * scores[p]]
            found |= {(*map(int, (ids[k], ids[p], rank, ids[j], scores[p], scores[j])),) for rank, j in enumerate(fit[:negatives], 1)}
    return found


@pytest.mark.parametrize("sizes", [(8192, 2048, 1024), (60, 20, 8)])
def test_negatives_equal_scoring_all_pairs(spark, vectors, sizes, monkeypatch):
    monkeypatch.setattr(hard_negatives, "CANDIDATES_PER_TREE", sizes[0])
    monkeypatch.setattr(hard_negatives, "ANCHORS_PER_BLOCK", sizes[1])
    rows = spark.createDataFrame([(*v, "mine", "too") for v in vectors], SCHEMA).repartition(3)
    got = hard_negatives.hard_negatives(rows, F.col("vec_id") % 10 == 0)
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    found = [tuple(r) for r in got.collect()]
    assert set(found) == expected(vectors, 5, 3) and len(set(found)) == len(found) > 100


def test_no_rows_and_no_anchors(spark, vectors):
    rows = spark.createDataFrame([(*v, "", "") for v in vectors], SCHEMA)
    assert hard_negatives.hard_negatives(rows.where("false"), F.lit(True)).count() == 0
    assert hard_negatives.hard_negatives(rows, F.col("vec_id") < 0).count() == 0


def test_a_tree_bounds_and_visits_what_it_covers(monkeypatch):
    monkeypatch.setattr(cover_tree, "LEAF", 8)
    r = np.random.default_rng(2)
    vectors = np.round(r.normal(size=(8, 5))[r.integers(0, 8, 400)] * 50 + r.normal(size=(400, 5)) * 5)
    tree, order = cover_tree.build(vectors)
    queries = np.round(r.normal(size=(30, 5)) * 50)
    least, greatest = tree.bounds(queries)
    for node, (begin, end) in enumerate(zip(tree.begin, tree.end)):
        products = queries @ vectors[order[begin:end]].T
        assert (products.min(axis=1) >= least[:, node] - 1e-6).all() and (products.max(axis=1) <= greatest[:, node] + 1e-6).all()
    leaves = tree.last == 0
    assert sorted(order) == list(range(400)) and (tree.end - tree.begin)[leaves].sum() == 400
    # A search that stops at the best product found so far leaves most of a clustered tree unread.
    read = 0
    for query, bounds in zip(queries, greatest):
        best, walk = -np.inf, tree.best_first(bounds)
        step = next(walk)
        while step is not None and step[1] >= best:
            node = step[0]
            if leaves[node]:
                read += 1
                best = max(best, (vectors[order[tree.begin[node] : tree.end[node]]] @ query).max())
            step = hard_negatives._after(walk)
        assert best == (vectors @ query).max()
    assert read < 0.3 * leaves.sum() * len(queries)
