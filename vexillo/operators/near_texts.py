"""Near texts: for every text the first in a given order that is one or two edits away.

Two texts within two edits become equal when up to two characters are deleted
from each. So every text is filed under all that is left of it then, and where
the characters were deleted tells how many edits lie between two texts that
meet. Each text needs only the first of those it meets, so the work grows with
the number of texts, however many of them are alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Longest text whose neighbours are found by deleting characters.
SHORT = 30
#: Keys that one task compares; at 16 bytes each they take a few dozen megabytes.
KEYS_PER_TASK = 2_000_000
#: Texts whose keys are made at a time.
_STEP = 1_000
#: A key's place holds the text's position, the number of deleted characters and the gaps they left.
_GAP_BITS, _PLACE_BITS = 6, 14
_EDITS_SHIFT = 40
_BASE = 0x9E3779B97F4A7C15
_UNKNOWN = np.iinfo(np.int64).max


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values over all bits, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def deletion_keys(texts: list[str], positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of what is left of texts of one length when up to two characters are deleted, and their places."""
    n = len(texts[0])
    codes = np.array(texts, dtype=f"U{max(n, 1)}").view(np.uint32).reshape(len(texts), -1)[:, :n]
    power = np.array([pow(_BASE, i, 1 << 64) for i in range(n + 1)], dtype=np.uint64)
    back = np.uint64(pow(_BASE, -1, 1 << 64))
    sums = np.zeros((len(texts), n + 1), dtype=np.uint64)
    np.cumsum(_mixed(codes.astype(np.uint64) + np.uint64(_BASE)) * power[:n], axis=1, out=sums[:, 1:])
    whole = sums[:, n]
    keys, gaps = [_mixed(whole + np.uint64(n))], [0]
    for i in range(n):
        rest = sums[:, i] + (whole - sums[:, i + 1]) * back
        keys.append(_mixed(rest + np.uint64(n - 1)))
        gaps.append(1 << 2 * _GAP_BITS | i << _GAP_BITS)
        for j in range(i + 1, n):
            rest = sums[:, i] + (sums[:, j] - sums[:, i + 1]) * back + (whole - sums[:, j + 1]) * back * back
            keys.append(_mixed(rest + np.uint64(n - 2)))
            gaps.append(2 << 2 * _GAP_BITS | i << _GAP_BITS | j - 1)
    places = (positions << _PLACE_BITS)[None, :] | np.array(gaps, dtype=np.int64)[:, None]
    return np.concatenate(keys).view(np.int64), places.ravel()


def _first_in(groups: np.ndarray, positions: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The least position in each ``wanted`` group, or ``_UNKNOWN``."""
    if not len(groups):
        return np.full(len(wanted), _UNKNOWN)
    order = np.lexsort((positions, groups))
    groups, positions = groups[order], positions[order]
    first = np.r_[True, groups[1:] != groups[:-1]]
    groups, positions = groups[first], positions[first]
    at = np.minimum(np.searchsorted(groups, wanted), len(groups) - 1)
    return np.where(groups[at] == wanted, positions[at], _UNKNOWN)


def first_met(keys: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of texts that meet an earlier one under these keys, and the best they meet: edits, then position."""
    order = np.argsort(keys)
    keys, places = keys[order], places[order]
    new = np.r_[True, keys[1:] != keys[:-1]]
    shared = ~(new & np.r_[new[1:], True])
    # What is left has the number of its key in the high bits, with room for two gaps.
    key, places = np.cumsum(new)[shared] << 2 * _GAP_BITS, places[shared]
    position, deleted = places >> _PLACE_BITS, places >> 2 * _GAP_BITS & 3
    gaps = places & (1 << 2 * _GAP_BITS) - 1
    low, high = gaps >> _GAP_BITS, gaps & (1 << _GAP_BITS) - 1
    none, one, two = (deleted == d for d in range(3))
    meetings = [
        # A character more or less, or another one in the same gap.
        (1, none, key, one, key), (1, one, key, none, key), (1, one, key | low, one, key | low),
        # Two more or less; one less here and one more there; two others in the same gaps.
        (2, none, key, two, key), (2, two, key, none, key), (2, one, key, one, key), (2, two, key | gaps, two, key | gaps),
        # One more or less, and another one in the same gap.
        (2, one, key | low, two, key | low), (2, one, key | low, two, key | high),
        (2, two, key | low, one, key | low), (2, two, key | high, one, key | low),
    ]
    found, best = [], []
    for edits, others, theirs, those, own in meetings:
        met = _first_in(theirs[others], position[others], own[those])
        earlier = met < position[those]
        found.append(position[those][earlier])
        best.append(met[earlier] | edits << _EDITS_SHIFT)
    found, best = np.concatenate(found), np.concatenate(best)
    order = np.lexsort((best, found))
    found, best = found[order], best[order]
    first = np.r_[True, found[1:] != found[:-1]][: len(found)]
    return found[first], best[first]


def _near_short(texts: DataFrame) -> DataFrame:
    short = texts.where(F.length("text") <= SHORT + 2)
    length = F.length("text").cast("long")
    tasks = (short.agg(F.sum(length * (length + 1) / 2 + 1)).first()[0] or 0) // KEYS_PER_TASK + 1

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pandas()
            for _, same in rows.groupby(rows["text"].str.len()):
                for start in range(0, len(same), _STEP):
                    some = same.iloc[start : start + _STEP]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(a) for a in deletion_keys(some["text"].tolist(), some["position"].to_numpy())], names=["key", "place"]
                    )

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keyed = [(b.column("key").to_numpy(), b.column("place").to_numpy()) for b in batches if b.num_rows]
        if keyed:
            found = first_met(*(np.concatenate(column) for column in zip(*keyed)))
            yield pa.RecordBatch.from_arrays([pa.array(a) for a in found], names=["position", "best"])

    keys = short.repartition(int(tasks), "position").mapInArrow(file, "key long, place long")
    return keys.repartition(int(tasks), "key").mapInArrow(meet, "position long, best long")


def part_keys(text: str) -> tuple[list[str], list[str]]:
    """Keys under which a long text is filed, and keys under which texts within two edits of it are found.

    A text is cut into three parts: two edits leave one of them whole, at most two places away.
    """
    n, wanted = len(text), set()
    for length in range(n - 2, n + 3):
        for part in range(3):
            first, last = length * part // 3, length * (part + 1) // 3
            wanted |= {f"{length} {part} {text[first + s : last + s]}" for s in range(-2, 3) if 0 <= first + s and last + s <= n}
    return [f"{n} {part} {text[n * part // 3 : n * (part + 1) // 3]}" for part in range(3)], sorted(wanted)


def _near_long(texts: DataFrame) -> DataFrame:
    @F.pandas_udf("filed array<string>, wanted array<string>")
    def keys(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([part_keys(t) for t in texts], columns=["filed", "wanted"])

    long = texts.where(F.length("text") > SHORT)
    keyed = long.select("position", keys("text").alias("k"))
    filed = keyed.select(F.col("position").alias("a"), F.explode("k.filed").alias("key")).withColumn("key", F.xxhash64("key"))
    wanted = keyed.select(F.col("position").alias("b"), F.explode("k.wanted").alias("key")).withColumn("key", F.xxhash64("key"))
    pairs = filed.join(wanted, "key").where("a < b").select("a", "b").distinct()
    pairs = pairs.join(long.select(F.col("position").alias("a"), F.col("text").alias("x")), "a")
    pairs = pairs.join(long.select(F.col("position").alias("b"), F.col("text").alias("y")), "b")
    edits = F.levenshtein("x", "y", 2).cast("long")
    return pairs.withColumn("edits", edits).where("edits >= 0").select(
        F.col("b").alias("position"), F.shiftleft("edits", _EDITS_SHIFT).bitwiseOR(F.col("a")).alias("best")
    )


def nearest_earlier(texts: DataFrame) -> DataFrame:
    """For each of different ``texts`` (position long, text) that has an earlier one within two edits: position, edits, earlier.

    ``earlier`` is the position of the one with the fewest edits, then the first.
    """
    best = _near_short(texts).unionByName(_near_long(texts)).groupBy("position").agg(F.min("best").alias("best"))
    return best.select(
        "position", F.shiftright("best", _EDITS_SHIFT).cast("int").alias("edits"), F.col("best").bitwiseAND(F.lit((1 << _EDITS_SHIFT) - 1)).alias("earlier")
    )
