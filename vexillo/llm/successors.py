"""Comparing every document with the next one in key order, in one shuffle of the texts."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vexillo.llm.winnowing import winnow

ROWS_PER_RANGE = 2_000
MAX_RANGES = 4_096

RESULT = (
    "{key} long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double"
)


def fingerprints_with_successors(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprints every text, an edited version of it, and how alike each is to its neighbour.

    The next document is the one with the next smaller ``key`` (long); after
    the smallest comes the largest. The edited text ends in the next
    document's beginning instead of its own second half. Null texts count as
    empty; documents that share a key follow each other in text order.
    Rows with a null key have no place in the order: they get their own
    fingerprint, and nulls for the edited text and both comparisons.

    Key ranges spread the work. Each range also receives the first document of
    the range that follows it, and its rows are then streamed in order, so
    memory does not depend on the size of a range.
    """
    every = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    rows = every.where("key IS NOT NULL")
    count, top = rows.agg(F.count("*"), F.max("key")).first()
    n = min(MAX_RANGES, -(-count // ROWS_PER_RANGE)) or 1
    shares = [i / n for i in range(1, n)] or [0.5]
    inner = rows.agg(F.percentile_approx("key", shares, 10 * MAX_RANGES)).first()[0] if n > 1 else []
    # Every range ends in an existing key: its first document in falling order.
    ends = sorted({*inner, top}) if count else [0]
    own = F.size(F.filter(F.lit(ends), lambda end: end < F.col("key")))
    places = F.when(
        F.col("key").isin(ends),
        F.array(F.struct(own.alias("range"), F.lit(False).alias("guest")), F.struct(((own + 1) % len(ends)).alias("range"), F.lit(True).alias("guest"))),
    ).otherwise(F.array(F.struct(own.alias("range"), F.lit(False).alias("guest"))))
    placed = rows.select(F.explode(places).alias("place"), "key", "text").select("place.*", "key", "text")
    ordered = placed.repartitionById(len(ends), "range").sortWithinPartitions("range", "guest", F.desc("key"), "text")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            [("key", pa.int64()), ("n_chars", pa.int64()), ("sha", pa.string()), ("own", pa.string()),
             ("edited", pa.string()), ("near_edited", pa.float64()), ("near_next", pa.float64())]
        )
        previous = None
        for batch in batches:
            out = []
            for guest, doc, value in zip(*(batch.column(c).to_pylist() for c in ("guest", "key", "text")), strict=True):
                fingerprint = winnow(value)
                if previous is not None:
                    out.append(_compared(*previous, value, fingerprint))
                # The guest ends its range; of several with one key only the first is the neighbour.
                previous = None if guest else (doc, value, fingerprint)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(list(zip(*out, strict=True)) or [[]] * len(schema), schema, strict=True)],
                schema=schema,
            )

    def alone(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            nothing = [None] * len(texts)
            yield pa.RecordBatch.from_arrays(
                [pa.array(nothing, pa.int64()), pa.array([len(t) for t in texts], pa.int64()), pa.array(nothing, pa.string()),
                 pa.array([str(winnow(t)) for t in texts], pa.string()), pa.array(nothing, pa.string()),
                 pa.array(nothing, pa.float64()), pa.array(nothing, pa.float64())],
                names=["key", "n_chars", "sha", "own", "edited", "near_edited", "near_next"],
            )

    result = RESULT.format(key=f"`{key}`")
    return ordered.mapInArrow(compare, result).unionByName(every.where("key IS NULL").mapInArrow(alone, result))


def _compared(doc: int, text: str, own, following: str, following_fingerprint) -> tuple:
    replaced = len(text) // 2
    edited = text[: len(text) - replaced] + following[:replaced]
    changed = winnow(edited)
    digest = hashlib.sha256(edited.encode("utf-8", "replace")).hexdigest()
    return doc, len(text), digest, str(own), str(changed), own.likeness(changed), own.likeness(following_fingerprint)
