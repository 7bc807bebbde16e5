"""Removing lines that many documents share, such as menus, notices and license headers.

Most lines occur once. Two Bloom filters, for what was seen once and what was
seen twice, tell them apart without moving them: only lines that the second
filter suspects of repeating are shuffled and counted exactly. A line stands
for itself by a 128-bit hash of its key throughout, so texts are read twice and
never shuffled, unless the repeated lines are too many to send to every executor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vexillo.llm.storage import stored

#: Bits of a filter block, bits of a filter per line, and the most blocks (together 128 MB).
#: Beyond them the filters fill up, and more lines that occur once are counted as well.
BLOCK_BITS, BITS_PER_LINE, MAX_BLOCKS = 1 << 16, 16, 1 << 14
#: Lines whose filter bits a task gathers before passing them on.
LINES_PER_STEP = 1 << 20
#: Repeated lines that are sent to every executor; more are joined by shuffling.
MAX_BROADCAST_LINES = 500_000
#: Texts unpacked at a time.
ROWS_PER_STEP = 256
HASH_BYTES = 16


def line_keys(text: bytes) -> list[bytes]:
    """What each line of a UTF-8 text is compared by: A-Z lower-cased, without outer white space."""
    return [line.strip() for line in text.lower().split(b"\n")]


def _unpacked(column: pa.Array) -> Iterator:
    for start in range(0, len(column), ROWS_PER_STEP):
        yield from column.slice(start, ROWS_PER_STEP).to_pylist()


def _line_hashes(docs: DataFrame, shortest: int) -> DataFrame:
    """The distinct line hashes of every document (row, place, text), side by side in ``lines``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines = []
            for text in _unpacked(batch.column("text")):
                keys = set(line_keys(text or b""))
                long = (k for k in keys if len(k) >= shortest and len(k.decode("utf-8", "replace")) >= shortest)
                lines.append(b"".join(map(xxhash.xxh3_128_digest, long)))
            columns = [batch.column("row"), batch.column("place"), pa.array(lines, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["row", "place", "lines"])

    return docs.mapInArrow(read, "row long, place long, lines binary")


def _halves(lines: pa.Array) -> np.ndarray:
    """Two 64-bit numbers for every hash in a column of ``lines``."""
    return np.frombuffer(b"".join(lines.to_pylist()), dtype="<u8").reshape(-1, 2)


def _bits(halves: np.ndarray, blocks: int) -> np.ndarray:
    """The two filter bits of every hash, both in one block: the block's number times its size plus the place in it."""
    block = (halves[:, 1] % np.uint64(blocks)) * np.uint64(BLOCK_BITS)
    low = np.uint64(BLOCK_BITS - 1)
    return np.stack([block + (halves[:, 0] & low), block + ((halves[:, 0] >> np.uint64(32)) & low)], axis=1)


def twice_seen(lines: DataFrame, blocks: int) -> np.ndarray:
    """The Bloom filter (blocks x bytes) of the hashes that at least two rows of ``lines`` have.

    Each task fills both filters for its own rows and passes on the numbers of
    the bits that are set. They are joined block by block: a bit that two
    tasks have seen once has been seen twice.
    """

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0

        def partial() -> pa.RecordBatch:
            once, times = np.unique(np.concatenate(waiting), return_counts=True)
            block, place = once // BLOCK_BITS, (once % BLOCK_BITS).astype(np.uint16)
            present, first = np.unique(block, return_index=True)
            ends = [*first[1:].tolist(), len(once)]
            parts = [(place[i:j], times[i:j] > 1) for i, j in zip(first.tolist(), ends)]
            columns = [
                pa.array(present.astype(np.int32)),
                pa.array([p.tobytes() for p, _ in parts], pa.binary()),
                pa.array([p[again].tobytes() for p, again in parts], pa.binary()),
            ]
            return pa.RecordBatch.from_arrays(columns, names=["block", "once", "twice"])

        for batch in batches:
            waiting.append(_bits(_halves(batch.column("lines")), blocks).ravel())
            size += len(waiting[-1])
            if size >= 2 * LINES_PER_STEP:
                yield partial()
                waiting, size = [], 0
        if size:
            yield partial()

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def finished(block: int, twice: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([block], pa.int32()), pa.array([np.packbits(twice).tobytes()])], names=["block", "bits"])

        current, once, twice = None, np.zeros(0, bool), np.zeros(0, bool)
        for batch in batches:
            for block, one, more in zip(*(batch.column(c).to_pylist() for c in ("block", "once", "twice"))):
                if block != current:
                    if current is not None:
                        yield finished(current, twice)
                    current, once, twice = block, np.zeros(BLOCK_BITS, bool), np.zeros(BLOCK_BITS, bool)
                seen = np.frombuffer(one, np.uint16)
                twice[seen[once[seen]]] = True
                twice[np.frombuffer(more, np.uint16)] = True
                once[seen] = True
        if current is not None:
            yield finished(current, twice)

    partial = lines.select("lines").mapInArrow(fill, "block int, once binary, twice binary")
    whole = partial.repartition("block").sortWithinPartitions("block").mapInArrow(join, "block int, bits binary")
    bits = np.zeros((blocks, BLOCK_BITS // 8), dtype=np.uint8)
    for block, own in whole.toLocalIterator():
        bits[block] = np.frombuffer(own, np.uint8)
    return bits


def _suspects(lines: DataFrame, twice: np.ndarray, each: bool) -> DataFrame:
    """The hashes that the filter has seen twice: one row per document if ``each``, else counted as far as a task sees them."""
    sent = lines.sparkSession.sparkContext.broadcast(twice)

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = sent.value
        for batch in batches:
            halves = _halves(batch.column("lines"))
            bits = _bits(halves, len(seen)).astype(np.int64)
            inside = bits % BLOCK_BITS
            hit = (seen[bits // BLOCK_BITS, inside // 8] >> (7 - inside % 8)) & 1
            suspected = np.flatnonzero(hit.all(axis=1))
            sizes = np.array([len(x) // HASH_BYTES for x in batch.column("lines").to_pylist()], dtype=np.int64)
            of = np.repeat(np.arange(len(sizes)), sizes)[suspected]
            hashes, owner = halves[suspected], batch.column("row" if each else "place").to_numpy()[of]
            times = np.ones(len(of), dtype=np.int64)
            if not each:
                order = np.lexsort((owner, hashes[:, 1], hashes[:, 0]))
                hashes, owner = hashes[order], owner[order]
                first = np.flatnonzero(np.r_[True, (hashes[1:] != hashes[:-1]).any(axis=1)][: len(hashes)])
                times = np.diff(np.r_[first, len(hashes)])
                hashes, owner = hashes[first], owner[first]
            data = pa.py_buffer(np.ascontiguousarray(hashes).tobytes())
            fixed = pa.FixedSizeBinaryArray.from_buffers(pa.binary(HASH_BYTES), len(hashes), [None, data])
            yield pa.RecordBatch.from_arrays([fixed.cast(pa.binary()), pa.array(owner), pa.array(times)], names=["line", "owner", "documents"])

    return lines.mapInArrow(probe, "line binary, owner long, documents long")


def remove_common_lines(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    least_documents: int = 10,
    keep_first: bool = False,
    shortest: int = 1,
    max_broadcast: int = MAX_BROADCAST_LINES,
) -> DataFrame:
    """``docs`` without the lines found in at least ``least_documents`` documents, with ``n_lines`` and ``n_dropped`` (long).

    Lines end at line feeds and are compared without outer white space and
    with A-Z lower-cased; what is left must have ``shortest`` characters, so
    blank lines always stay. All other lines stay as they are. ``keep_first``
    leaves each common line where it stands first, in the document with the
    smallest ``key`` (long; null comes last, and documents that share the key
    all keep it). Every row counts as a document. A null text has one empty
    line and stays null. Columns already called ``n_lines`` or ``n_dropped``
    are replaced.
    """
    place = F.coalesce(F.col(key).cast("long"), F.lit((1 << 63) - 1))
    row = F.xxhash64(F.col(key), F.col(text))
    lines = stored(_line_hashes(docs.select(row.alias("row"), place.alias("place"), F.col(text).cast("binary").alias("text")), max(shortest, 1)))
    total = (lines.agg(F.sum(F.octet_length("lines"))).first()[0] or 0) // HASH_BYTES
    twice = twice_seen(lines, min(MAX_BLOCKS, total * BITS_PER_LINE // BLOCK_BITS + 1))
    counted = _suspects(lines, twice, each=False).groupBy("line").agg(F.sum("documents").alias("documents"), F.min("owner").alias("first"))
    common = stored(counted.where(F.col("documents") >= least_documents).select("line", "first"))

    marked = docs.withColumn("_own_lines", F.lit(None).cast("array<struct<line: binary, first: bigint>>"))
    everywhere = {}
    if common.count() <= max_broadcast:
        everywhere = {bytes(line): first for line, first in common.collect()}
    else:
        own = _suspects(lines, twice, each=True).select("line", F.col("owner").alias("_row")).join(common, "line")
        own = own.groupBy("_row").agg(F.collect_set(F.struct("line", "first")).alias("_own_lines"))
        marked = docs.withColumn("_row", row).join(own, "_row", "left").drop("_row")
    sent = docs.sparkSession.sparkContext.broadcast(everywhere)

    @F.arrow_udf("text binary, n_lines long, n_dropped long")
    def cut(texts: pa.Array, places: pa.Array, own: pa.Array) -> pa.Array:
        left, total, dropped = [], [], []
        for value, at, marks in zip(_unpacked(texts), places.to_pylist(), _unpacked(own)):
            gone = sent.value if marks is None else {m["line"]: m["first"] for m in marks}
            whole = (value or b"").split(b"\n")
            kept, met = whole, set()
            if gone and value:
                kept = []
                for line, name in zip(whole, map(xxhash.xxh3_128_digest, line_keys(value))):
                    first = gone.get(name)
                    if first is None or (keep_first and first == at and name not in met):
                        kept.append(line)
                    met.add(name)
            left.append(b"\n".join(kept) if len(kept) < len(whole) else None)
            total.append(len(whole))
            dropped.append(len(whole) - len(kept))
        columns = [pa.array(left, pa.binary()), pa.array(total, pa.int64()), pa.array(dropped, pa.int64())]
        return pa.StructArray.from_arrays(columns, names=["text", "n_lines", "n_dropped"])

    changed = marked.withColumn("_cut", cut(F.col(text).cast("binary"), place, F.col("_own_lines")))
    columns = {c: F.col(f"`{c}`") for c in docs.columns}
    columns |= {text: F.coalesce(F.col("_cut.text").cast("string"), F.col(text)), "n_lines": F.col("_cut.n_lines"), "n_dropped": F.col("_cut.n_dropped")}
    return changed.select(*(c.alias(n) for n, c in columns.items()))
