"""Streaming ingest and running results over arriving delivered lines.

The source is a folder that receives delivered-line files (Parquet with the
columns file, offset, arrived_at, line), in any order and however late.

A line is one (file, offset). Every micro-batch drops the copies within it and
the lines that an earlier batch has stored, which it looks up only among the
keys of files named like its own. Each batch writes its lines, counts and keys
into its own ``batch_id=N`` folders, overwrites them if it is replayed after a
failure, and never counts its own earlier attempt as stored. So every line has
exactly one effect, without a watermark behind which lines would be lost.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vexillo.functions import parse_lines
from vexillo.plans import analyses
from vexillo.schema import COLOURS, FIELD_NAMES, FLAG_LINES_SCHEMA

BATCH = "batch_id"
KEY = ("file", "offset")
#: No file is too old to be read. The price is that the stream's checkpoint remembers every file it has taken.
MAX_FILE_AGE = "36500d"


def line_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """A stream of the delivered-line files landing in ``source`` (a folder or a glob), oldest first."""
    reader = spark.readStream.schema(FLAG_LINES_SCHEMA).option("maxFileAge", MAX_FILE_AGE)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{BATCH}={batch_id}")


def _new_lines(lines: DataFrame, seen_path: str, batch_id: int) -> DataFrame:
    """The batch's lines, each once, that no earlier batch has stored in ``seen_path``.

    Dealt out by key first, they move only once.
    """
    new = lines.repartition(*KEY).distinct()
    if batch_id:
        first, last = lines.agg(F.min("file"), F.max("file")).first()
        seen = lines.sparkSession.read.schema(f"file string, offset long, {BATCH} long").parquet(seen_path)
        seen = seen.where((F.col(BATCH) < batch_id) & F.col("file").between(F.lit(first), F.lit(last)))
        new = new.join(seen.select(*KEY), list(KEY), "left_anti")
    return new


def _start(lines: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str, once: bool) -> StreamingQuery:
    writer = lines.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")
    return writer.start()


def start_ingest(
    lines: DataFrame, records_path: str, quarantine_path: str, checkpoint: str, once: bool = False
) -> StreamingQuery:
    """Appends typed records and quarantined lines as files arrive.

    Records have the columns of ``flag_ingest``; the quarantine those of
    ``flag_quarantine``. ``once`` processes what is there and stops. The keys
    of stored lines are kept next to the records, in ``<records_path>-seen``.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        # Lines are narrower than their typed records, so they are parsed where they have arrived.
        seen_path = f"{records_path.rstrip('/')}-seen"
        new = parse_lines(_new_lines(batch.select(*KEY, "line"), seen_path, batch_id), "line", keep=KEY)
        new = new.withColumn("line", F.when(F.col("reason").isNotNull(), F.col("line"))).persist()
        _write_batch(new.select(*KEY), seen_path, batch_id)
        _write_batch(new.where(F.col("reason").isNull()).select(*KEY, *FIELD_NAMES), records_path, batch_id)
        _write_batch(new.where(F.col("reason").isNotNull()).select(*KEY, "line", "reason"), quarantine_path, batch_id)
        new.unpersist()

    return _start(lines, handle, checkpoint, once)


def _start_counts(
    lines: DataFrame, fields: tuple[str, ...], count: Callable[[DataFrame], DataFrame], path: str, checkpoint: str, once: bool
) -> StreamingQuery:
    """Writes ``count`` of every batch's new valid lines; only the key and ``fields`` of a line are kept for it."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        valid = parse_lines(batch, "line", keep=KEY).where(F.col("reason").isNull()).select(*KEY, *fields)
        seen_path = f"{path.rstrip('/')}-seen"
        new = _new_lines(valid, seen_path, batch_id).persist()
        _write_batch(new.select(*KEY), seen_path, batch_id)
        _write_batch(count(new), path, batch_id)
        new.unpersist()

    return _start(lines, handle, checkpoint, once)


def start_landmass_counts(lines: DataFrame, result_path: str, checkpoint: str, once: bool = False) -> StreamingQuery:
    """Valid lines per landmass label (as the landmass report labels them); read them with ``read_totals``."""
    return _start_counts(lines, ("landmass",), analyses.landmass_counts, result_path, checkpoint, once)


def start_color_counts(lines: DataFrame, result_path: str, checkpoint: str, once: bool = False) -> StreamingQuery:
    """Valid lines with each colour field exactly 1; read them with ``read_totals``."""
    return _start_counts(lines, COLOURS, analyses.color_counts, result_path, checkpoint, once)


def start_population_by_country(lines: DataFrame, result_path: str, checkpoint: str, once: bool = False) -> StreamingQuery:
    """The greatest population per name in every batch; read them with ``read_greatest``. Copies change no maximum."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        valid = parse_lines(batch, "line", keep=KEY).where(F.col("reason").isNull())
        _write_batch(analyses.population_by_country(valid), result_path, batch_id)

    return _start(lines, handle, checkpoint, once)


def read_appended(spark: SparkSession, path: str) -> DataFrame:
    """All rows appended to a stream output table, without the batch column."""
    return spark.read.parquet(path).drop(BATCH)


def read_totals(spark: SparkSession, path: str) -> DataFrame:
    """The counts ``n`` of all batches so far, added up per key."""
    table = read_appended(spark, path)
    return table.groupBy(*(c for c in table.columns if c != "n")).agg(F.sum("n").alias("n"))


def read_greatest(spark: SparkSession, path: str, key: str, value: str) -> DataFrame:
    """The greatest ``value`` per ``key`` over all batches so far."""
    return read_appended(spark, path).groupBy(key).agg(F.max(value).alias(value))
