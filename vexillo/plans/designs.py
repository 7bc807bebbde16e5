"""Comparing flag designs: for every name, another one whose flag looks most like its own."""

from __future__ import annotations

import random
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vexillo.schema import ATTRIBUTES
from vexillo.sources.tables import stored_once

#: What a flag looks like, as against where its country lies and who lives there.
DESIGN = tuple(a for a in ATTRIBUTES if a not in ("landmass", "zone", "area", "population", "language", "religion"))
#: Orders in which designs are sorted, and followers that each is compared with in every order.
ORDERS, FOLLOWERS = 12, 16
#: Flags that differ in more attributes than this are no near match; their names are compared with all others.
NEAR = 5
#: Names compared with all others at a time. Their designs are sent to every executor (10 MB).
NAMES_PER_BLOCK = 50_000
_FOUND = "id long, differences int, other long"


def _found(ids: np.ndarray, differences: np.ndarray, others: np.ndarray) -> pa.RecordBatch:
    columns = [pa.array(ids, pa.int64()), pa.array(differences, pa.int32()), pa.array(others, pa.int64())]
    return pa.RecordBatch.from_arrays(columns, names=["id", "differences", "other"])


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, len(DESIGN))


def _neighbours(designs: DataFrame) -> DataFrame:
    """For every design (id, design) the most similar of its neighbours in several sorted orders.

    Sorted by attributes in random order, designs that agree in the first few
    lie together, however many or few attributes it takes to tell a crowd
    apart. Designs that differ little agree at the front of some order.
    """
    orders = [random.Random(seed).sample(range(len(DESIGN)), len(DESIGN)) for seed in range(ORDERS)]
    views = F.array(*(F.struct(F.lit(i).alias("pass"), F.array(*(F.col("design")[a] for a in order)).alias("design")) for i, order in enumerate(orders)))
    placed = designs.select("id", F.explode(views).alias("v")).select("id", "v.pass", "v.design")
    ordered = placed.repartitionByRange("pass", "design", "id").sortWithinPartitions("pass", "design", "id")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            now = batch.column("id").to_numpy(), batch.column("pass").to_numpy(), _matrix(batch.column("design"))
            ids, passes, rows = now if last is None else (np.concatenate(both) for both in zip(last, now))
            least, other = np.full(len(ids), len(DESIGN) + 1), np.zeros(len(ids), dtype=np.int64)
            for step in range(1, min(FOLLOWERS, len(ids) - 1) + 1):
                differences = (rows[step:] != rows[:-step]).sum(axis=1)
                differences[passes[step:] != passes[:-step]] = len(DESIGN) + 1
                for own, theirs in ((slice(step, None), slice(None, -step)), (slice(None, -step), slice(step, None))):
                    closer = differences < least[own]
                    other[own][closer] = ids[theirs][closer]
                    least[own][closer] = differences[closer]
            known = least <= len(DESIGN)
            yield _found(ids[known], least[known], other[known])
            last = ids[-FOLLOWERS:], passes[-FOLLOWERS:], rows[-FOLLOWERS:]

    return ordered.mapInArrow(compare, _FOUND)


def _compared_with_all(designs: DataFrame, block: DataFrame) -> DataFrame:
    """For every design in ``block`` the most similar of all ``designs``, as far as each task sees them."""
    wanted = block.select("id", "design").toArrow().combine_chunks()
    ids = wanted.column("id").to_numpy()
    rows = wanted.column("design").combine_chunks().flatten().to_numpy().reshape(-1, len(DESIGN))
    sent = designs.sparkSession.sparkContext.broadcast((ids, rows))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, rows = sent.value
        for batch in batches:
            theirs, designs = batch.column("id").to_numpy(), _matrix(batch.column("design"))
            least, other = np.full(len(ids), len(DESIGN) + 1), np.zeros(len(ids), dtype=np.int64)
            for i, row in enumerate(rows if len(theirs) else []):
                differences = np.where(theirs == ids[i], len(DESIGN) + 1, (designs != row).sum(axis=1))
                nearest = int(differences.argmin())
                least[i], other[i] = differences[nearest], theirs[nearest]
            known = least <= len(DESIGN)
            yield _found(ids[known], least[known], other[known])

    return designs.select("id", "design").mapInArrow(compare, _FOUND)


def closest_flags(flags: DataFrame) -> DataFrame:
    """For every name another name with a similar flag, and in how many design attributes the two differ.

    A name's flag is its latest entry. Names are sorted by their designs in
    several random orders of the attributes and compared with their
    neighbours there. That nearly always finds a flag with the fewest
    differences, or with one more. Names without a near match that way are
    compared with all others. A null attribute equals only a null.
    """
    latest = flags.groupBy("name").agg(F.max(F.struct("recorded_at", "flag_id", *DESIGN)).alias("e"))
    codes = F.array(*(F.xxhash64(F.col(f"e.{c}").isNull(), F.col(f"e.{c}")) for c in DESIGN))
    names = stored_once(latest.select(F.monotonically_increasing_id().alias("id"), "name", codes.alias("design")))

    def closest(found: DataFrame) -> DataFrame:
        return found.groupBy("id").agg(F.min(F.struct("differences", "other")).alias("best"))

    near = stored_once(closest(_neighbours(names)).where(F.col("best.differences") <= NEAR))
    alone = stored_once(names.join(near, "id", "left_anti"))
    parts = [near]
    blocks = -(-alone.count() // NAMES_PER_BLOCK)
    for block in range(blocks):
        chosen = alone.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block)
        parts.append(closest(_compared_with_all(names, chosen)))
    best = parts[0]
    for part in parts[1:]:
        best = best.unionByName(part)
    others = names.select(F.col("id").alias("other"), F.col("name").alias("closest_name"))
    paired = best.select("id", F.col("best.differences").alias("differences"), F.col("best.other").alias("other")).join(others, "other")
    return paired.join(names.select("id", "name"), "id").select("name", "closest_name", "differences")
