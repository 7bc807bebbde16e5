"""Near-duplicate documents by SimHash, found by letting close fingerprints meet halfway.

Two fingerprints that differ in few bits share a value that lies within half
of that distance of both. Every distinct fingerprint therefore emits the
values in a ball around itself, and fingerprints that emit the same value are
compared. However large a group of copies is, distinct fingerprints spread
evenly over the emitted values, and no value collects more than a ball's worth.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vexillo.llm.components import connected_components
from vexillo.session import checkpoint_dir

BITS = 64
#: Emitted values that one task compares at once.
VALUES_PER_GROUP = 1_000_000
#: Fingerprints whose values a task holds at a time.
FINGERPRINTS_PER_STEP = 1024
#: Rows of hashes whose bits are counted at a time.
HASHES_PER_STEP = 1 << 14


def simhash(text: str | None, shingle: int = 3, seed: int = 42) -> int:
    """The 64-bit SimHash of a text's word shingles as a signed integer; 0 for a text without words."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle)), strict=False) if len(words) >= shingle else [words]
    hashed = xxhash.xxh64_intdigest
    hashes = np.array([hashed(b" ".join(s), seed) for s in shingles], dtype=">u8")
    counts = np.zeros(BITS, dtype=np.int64)
    for start in range(0, len(hashes), HASHES_PER_STEP):
        step = hashes[start : start + HASHES_PER_STEP]
        counts += np.unpackbits(step.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * counts > len(hashes)).view(">i8")[0])


def simhash_of(text: Column | str, shingle: int = 3) -> Column:
    """The SimHash (long) of a text column. A-Z count as lower case; a null text counts as empty."""

    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        # Text by text, so that no second copy of a whole batch is made.
        return pa.array((simhash(t.as_py(), shingle) for t in texts), pa.int64(), size=len(texts))

    return fingerprints(text)


@lru_cache(maxsize=4)
def _masks(max_distance: int) -> tuple[np.ndarray, int]:
    """Bit patterns that lead from a fingerprint to the values it emits, and how many of them every fingerprint uses.

    All patterns of up to half of ``max_distance`` bits, rounded down, serve
    every distance but an odd maximum. There the two fingerprints differ in
    the parity of their bits, and the odd one goes one bit further. Of an odd
    number of differing bits, over half lie in one half of the word, so only
    patterns within either half are needed.
    """
    half, odd = divmod(max_distance, 2)
    near = [c for r in range(half + 1) for c in combinations(range(BITS), r)]
    far = [c for part in (range(32), range(32, BITS)) for c in combinations(part, half + 1)] if odd else []
    return np.array([sum(1 << b for b in c) for c in near + far], dtype=np.uint64), len(near)


def _mixed(values: np.ndarray) -> np.ndarray:
    """Spreads values evenly, so that neighbouring ones fall into different groups."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return values ^ (values >> np.uint64(32))


def _links_within(values: np.ndarray, patterns: np.ndarray, masks: np.ndarray, n_near: int, max_distance: int) -> np.ndarray:
    """Verified links (fingerprint, fingerprint) among those that emitted equal values.

    Whoever lies near a value is within ``max_distance`` of everyone who
    emitted it, so one such fingerprint per value holds them all together.
    """
    order = np.lexsort((patterns, values))
    values, patterns = values[order], patterns[order]
    first = np.flatnonzero(np.r_[True, values[1:] != values[:-1]])
    size = np.diff(np.r_[first, len(values)])
    usable = (size > 1) & (patterns[first] < n_near)
    centre = np.repeat(first, size)
    member = np.flatnonzero(np.repeat(usable, size) & (centre != np.arange(len(values))))
    a = values[member] ^ masks[patterns[member]]
    b = values[centre[member]] ^ masks[patterns[centre[member]]]
    close = np.bitwise_count(a ^ b) <= max_distance
    pairs = np.stack([np.minimum(a, b), np.maximum(a, b)], axis=1)[close]
    return np.unique(pairs, axis=0)


def close_fingerprints(fingerprints: DataFrame, column: str, max_distance: int = 3) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints differing in at most ``max_distance`` bits.

    Every link is verified. Fingerprints that meet on a value are linked to
    one of them rather than to each other, which keeps components whole.
    """
    masks, n_near = _masks(max_distance)
    distinct = fingerprints.select(F.col(column).alias("fp")).distinct()
    groups = max(1, distinct.count() * (len(masks) + n_near) // 2 // VALUES_PER_GROUP)

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        patterns = np.arange(len(masks), dtype=np.uint16)
        for batch in batches:
            column = batch.column(0).to_numpy().view(np.uint64)
            for start in range(0, len(column), FINGERPRINTS_PER_STEP):
                fp = column[start : start + FINGERPRINTS_PER_STEP]
                odd = fp[np.bitwise_count(fp) % 2 == 1]
                values = np.concatenate([(fp[:, None] ^ masks[:n_near]).ravel(), (odd[:, None] ^ masks[n_near:]).ravel()])
                used = np.concatenate([np.tile(patterns[:n_near], len(fp)), np.tile(patterns[n_near:], len(odd))])
                group = (_mixed(values) % np.uint64(groups)).astype(np.int32)
                order = np.argsort(group, kind="stable")
                values, used = values[order], used[order]
                present, begins = np.unique(group[order], return_index=True)
                ends = [*begins[1:], len(values)]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(present, pa.int32()),
                        pa.array([values[i:j].tobytes() for i, j in zip(begins, ends)], pa.binary()),
                        pa.array([used[i:j].tobytes() for i, j in zip(begins, ends)], pa.binary()),
                    ],
                    names=["group", "emitted", "patterns"],
                )

    def meet(group: pa.Table) -> pa.Table:
        values = np.concatenate([np.frombuffer(v.as_buffer(), np.uint64) for v in group.column("emitted")])
        used = np.concatenate([np.frombuffer(v.as_buffer(), np.uint16) for v in group.column("patterns")])
        links = _links_within(values, used, masks, n_near, max_distance).view(np.int64)
        return pa.table({"a": links[:, 0], "b": links[:, 1]})

    emitted = distinct.mapInArrow(emit, "group int, emitted binary, patterns binary")
    return emitted.groupBy("group").applyInArrow(meet, "a long, b long")


def near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3, max_distance: int = 3
) -> DataFrame:
    """One row per document: its key, ``fingerprint`` (long) and ``component_id``.

    Documents are linked if their fingerprints differ in at most
    ``max_distance`` bits; a component is named by its smallest key. Texts
    without words have fingerprint 0 and are linked like any other. Repeated
    keys give repeated rows. A null key never names a component that has others.
    """
    checkpoint_dir(docs.sparkSession)
    prints = docs.select(F.col(key).alias("key"), simhash_of(F.col(text), shingle).alias("fp")).checkpoint()
    classes = prints.groupBy("fp").agg(F.min("key").alias("least")).checkpoint()
    components = connected_components(close_fingerprints(classes, "fp", max_distance), "a", "b")
    linked = classes.join(components, F.col("fp") == F.col("node"), "left")
    linked = linked.select("fp", "least", F.coalesce("component", "fp").alias("component"))
    named = linked.groupBy("component").agg(F.min("least").alias("component_id"))
    classes = linked.join(named, "component").select(F.col("fp").alias("_fp"), "component_id")
    return prints.join(classes, F.col("fp") == F.col("_fp")).select(
        F.col("key").alias(key), F.col("fp").alias("fingerprint"), "component_id"
    )
