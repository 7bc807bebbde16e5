"""Mining hard negatives: rows of another class that score almost as high as an anchor's own positives.

Candidates are dealt into groups of bounded size, with a cover tree each.
Blocks of anchors then meet every tree, twice: once for their positives, and
once for the negatives inside the windows of scores that these positives set.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vexillo.llm import cover_tree
from vexillo.llm.storage import stored

#: Candidates in a tree, and anchors in a block, on average.
CANDIDATES_PER_TREE, ANCHORS_PER_BLOCK = 8192, 2048
#: Sums of whole numbers up to this are exact in single precision.
EXACT_IN_SINGLE = 1 << 24


class Planted(NamedTuple):
    """A cover tree with the ids, labels and vectors of its candidates, in tree order."""

    tree: cover_tree.CoverTree
    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    flat = vectors.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(vectors), -1) if len(vectors) else flat.reshape(0, 0)


def _trees(rows: DataFrame, groups: int) -> DataFrame:
    """One row per group of candidates: its number and its tree, with ids, labels and vectors in tree order."""

    def plant(group: pa.Table) -> pa.Table:
        vectors = _matrix(group.column("vector"))
        tree, order = cover_tree.build(vectors)
        ids, labels = (group.column(c).to_numpy()[order] for c in ("id", "label"))
        whole = pickle.dumps(Planted(tree, ids, labels, vectors[order]), protocol=5)
        return pa.table({"tree": group.column("tree")[:1], "planted": pa.array([whole], pa.binary())})

    dealt = rows.withColumn("tree", F.pmod(F.xxhash64("id"), F.lit(groups)).cast("int"))
    return dealt.groupBy("tree").applyInArrow(plant, "tree int, planted binary")


def _best(scores: np.ndarray, ids: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores))[:most]
    return scores[order], ids[order]


def _after(walk: Iterator, inside: bool = True) -> tuple[int, float] | None:
    try:
        return walk.send(inside)
    except StopIteration:
        return None


def _nearest(planted: Planted, anchor: int, label: int, query: np.ndarray, greatest: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` best other rows with the anchor's label: scores and ids."""
    tree, ids, labels, vectors = planted
    scores, found, needed = np.zeros(0), np.zeros(0, dtype=np.int64), -np.inf
    walk = tree.best_first(greatest)
    step = next(walk, None)
    while step is not None and step[1] >= needed:
        node = step[0]
        if not tree.last[node]:
            begin, end = tree.begin[node], tree.end[node]
            own = vectors[begin:end] @ query
            fit = (own >= needed).nonzero()[0]
            fit = fit[(labels[begin + fit] == label) & (ids[begin + fit] != anchor)]
            if len(fit):
                scores, found = _best(np.concatenate([scores, own[fit]]), np.concatenate([found, ids[begin + fit]]), most)
                needed = scores[-1] if len(scores) == most else needed
        step = _after(walk)
    return scores, found


def _inside_windows(
    planted: Planted, label: int, query: np.ndarray, least: np.ndarray, greatest: np.ndarray, low: np.ndarray, high: np.ndarray, most: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each window of scores the ``most`` best rows in it with another label."""
    tree, ids, labels, vectors = planted
    found = [(np.zeros(0), np.zeros(0, dtype=np.int64)) for _ in low]
    needed, top = low.astype(float), high.max(initial=-1)
    walk = tree.best_first(greatest)
    step = next(walk, None)
    while step is not None and step[1] >= (lowest := needed.min(initial=np.inf)):
        node = step[0]
        # No window reaches into a node whose scores all lie above the windows that still need any.
        wanted = least[node] <= top and bool(((step[1] >= needed) & (least[node] <= high)).any())
        if wanted and not tree.last[node]:
            begin, end = tree.begin[node], tree.end[node]
            own = vectors[begin:end] @ query
            near = ((own >= lowest) & (own <= top)).nonzero()[0]
            near = near[labels[begin + near] != label]
            scores, others = own[near], ids[begin + near]
            for i in range(len(low) if len(near) else 0):
                fit = ((scores <= high[i]) & (scores >= needed[i])).nonzero()[0]
                if len(fit):
                    found[i] = _best(np.concatenate([found[i][0], scores[fit]]), np.concatenate([found[i][1], others[fit]]), most)
                    if len(found[i][0]) == most:
                        needed[i] = found[i][0][-1]
        step = _after(walk, wanted)
    return found


def _meet(anchors: DataFrame, trees: DataFrame, groups: int, blocks: int, search: Callable, result: str) -> DataFrame:
    """Runs ``search`` on every block of ``anchors`` with every tree; each pair is a group of its own."""

    def run(block: pa.Table, found: pa.Table) -> pa.Table:
        rows = []
        if len(block) and len(found):
            planted, queries = pickle.loads(found.column("planted")[0].as_py()), _matrix(block.column("vector"))
            bounds = planted.tree.bounds(queries)
            if np.linalg.norm(queries, axis=1).max() * planted.tree.length < EXACT_IN_SINGLE:
                planted, queries = planted._replace(vectors=planted.vectors.astype(np.float32)), queries.astype(np.float32)
            rows = search(block.drop_columns("vector"), queries, planted, *bounds)
        return pa.Table.from_pylist(rows, schema=schema)

    schema = pa.schema([(name, pa.int64()) for name in result.split()])
    everywhere = F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("tree")
    left = anchors.select("*", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(blocks)).cast("int").alias("block"), everywhere)
    right = trees.select("tree", "planted", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    return left.groupBy("tree", "block").cogroup(right.groupBy("tree", "block")).applyInArrow(run, ", ".join(f"{n} long" for n in result.split()))


def hard_negatives(
    rows: DataFrame,
    anchor: Column,
    key: str = "vec_id",
    label: str = "label",
    vector: str = "embedding",
    scale: int = 256,
    positives: int = 5,
    negatives: int = 3,
    window: tuple[int, int] = (50, 95),
) -> DataFrame:
    """The hardest negatives of every anchor, for each of its best positives.

    The score of two rows is the inner product of their vectors, whose
    components are multiplied by ``scale`` and rounded down. Higher scores
    come first, then smaller keys (long). An anchor's positives are its first
    ``positives`` other rows with the same label. The negatives of a positive
    are the first ``negatives`` rows with another label that score between the
    two percentages ``window`` of the positive's score.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``. ``anchor`` is a condition on
    ``rows``. Rows with a null key, label or vector, or a null or non-finite
    component, take no part. A shorter vector counts as ending in zeros. Rows
    with the anchor's key are never its partners, and of repeated anchors one
    is searched for. Positives without negatives give no row.
    """
    x = F.col(vector).cast("array<double>")
    usable = F.col(key).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull()
    usable &= ~F.coalesce(F.exists(x, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf"))), F.lit(True))
    scaled = F.transform(x, lambda c: F.floor(c * scale).cast("double"))
    given = rows.where(usable).select(
        F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"), scaled.alias("vector"), F.coalesce(anchor, F.lit(False)).alias("anchor")
    )
    total, chosen, longest = given.agg(F.count("*"), F.count_if("anchor"), F.max(F.size("vector"))).first()
    longest = max(longest or 0, 1)
    padded = F.when(F.size("vector") == longest, F.col("vector")).otherwise(F.slice(F.concat("vector", F.array_repeat(F.lit(0.0), longest)), 1, longest))
    given = given.withColumn("vector", padded)
    groups, blocks = total // CANDIDATES_PER_TREE + 1, chosen // ANCHORS_PER_BLOCK + 1
    trees = stored(_trees(given, groups))
    anchors = given.where("anchor").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("a")).select("id", "a.*")

    def nearest(block: pa.Table, queries: np.ndarray, planted: Planted, _: np.ndarray, greatest: np.ndarray) -> list[dict]:
        out = []
        for i, (own, kind) in enumerate(zip(block.column("id").to_pylist(), block.column("label").to_pylist())):
            scores, found = _nearest(planted, own, kind, queries[i], greatest[i], positives)
            out += [{"id": own, "positive": p, "score": int(s)} for s, p in zip(scores.tolist(), found.tolist())]
        return out

    best = Window.partitionBy("id").orderBy(F.desc("score"), "positive")
    pairs = _meet(anchors, trees, groups, blocks, nearest, "id positive score").withColumn("place", F.row_number().over(best))
    pairs = stored(pairs.where(F.col("place") <= positives))
    with_windows = anchors.join(pairs.groupBy("id").agg(F.array_sort(F.collect_list(F.struct("place", "score"))).alias("own")), "id")

    def inside(block: pa.Table, queries: np.ndarray, planted: Planted, least: np.ndarray, greatest: np.ndarray) -> list[dict]:
        out = []
        for i, (own, kind, places) in enumerate(zip(*(block.column(c).to_pylist() for c in ("id", "label", "own")))):
            scores = np.array([p["score"] for p in places], dtype=np.int64)
            low, high = -((-window[0] * scores) // 100), (window[1] * scores) // 100
            found = _inside_windows(planted, kind, queries[i], least[i], greatest[i], low, high, negatives)
            for place, (values, others) in zip(places, found):
                out += [{"id": own, "place": place["place"], "negative": n, "negative_score": int(s)} for s, n in zip(values.tolist(), others.tolist())]
        return out

    ranked = Window.partitionBy("id", "place").orderBy(F.desc("negative_score"), "negative")
    hard = _meet(with_windows, trees, groups, blocks, inside, "id place negative negative_score").withColumn("rank", F.row_number().over(ranked))
    return hard.where(F.col("rank") <= negatives).join(pairs.withColumn("place", F.col("place").cast("long")), ["id", "place"]).select(
        F.col("id").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank", F.col("negative").alias("negative_id"),
        F.col("score").alias("positive_score"), "negative_score",
    )
