"""Names that fall silent: a stream that notices when no line has come for a name in a set time.

Time is cut into spans as long as the silence allowed, so no silence fits
between two lines of one name in one span. Every batch therefore keeps only the
first and last arrival of each name and span. Time is the latest arrival of any
line read so far, so a silence is reported while other files keep arriving.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vexillo.functions import parse_lines
from vexillo.streaming.jobs import BATCH, _start, _write_batch, read_appended

MICROS_PER_DAY = 86_400_000_000
_SPANS_SCHEMA = f"name string, span long, first timestamp, last timestamp, {BATCH} long"
_SILENCES_SCHEMA = f"name string, silent_since timestamp, resumed_at timestamp, {BATCH} long"


def _silences(spans: DataFrame, allowed: int) -> DataFrame:
    """Every silence of more than ``allowed`` microseconds up to the latest arrival; spans without a name only move the clock."""
    merged = spans.groupBy("name", "span").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    clock = spans.agg(F.max("last").alias("clock"))
    resumed = F.lead("first").over(Window.partitionBy("name").orderBy("span"))
    following = merged.where("name IS NOT NULL").select("name", F.col("last").alias("silent_since"), resumed.alias("resumed_at"))
    silent = F.unix_micros(F.coalesce("resumed_at", "clock")) - F.unix_micros("silent_since") > allowed
    return following.join(F.broadcast(clock)).where(silent).select("name", "silent_since", "resumed_at")


def start_silences(lines: DataFrame, result_path: str, checkpoint: str, days: int = 30, once: bool = False) -> StreamingQuery:
    """Reports names without a valid line for more than ``days`` days of 24 hours; read them with ``read_silences``.

    A silence is written once it is due, and again with its end when the name
    returns. Lines must be read in the order of their arrival; copies don't
    matter. First and last arrivals are kept next to the result, in
    ``<result_path>-spans``.
    """
    allowed = days * MICROS_PER_DAY
    spans_path = f"{result_path.rstrip('/')}-spans"

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        parsed = parse_lines(batch, "line", keep=("arrived_at",))
        arrivals = parsed.select(
            F.when(F.col("reason").isNull(), F.col("name")).alias("name"), F.floor(F.unix_micros("arrived_at") / allowed).alias("span"), "arrived_at"
        )
        spans = arrivals.groupBy("name", "span").agg(F.min("arrived_at").alias("first"), F.max("arrived_at").alias("last"))
        _write_batch(spans, spans_path, batch_id)
        found = _silences(spark.read.schema(_SPANS_SCHEMA).parquet(spans_path).where(F.col(BATCH) <= batch_id), allowed)
        if batch_id:
            told = spark.read.schema(_SILENCES_SCHEMA).parquet(result_path).where(F.col(BATCH) < batch_id).alias("told")
            same = [F.col(f"found.{c}").eqNullSafe(F.col(f"told.{c}")) for c in ("name", "silent_since", "resumed_at")]
            found = found.alias("found").join(told, same, "left_anti")
        _write_batch(found, result_path, batch_id)

    return _start(lines, handle, checkpoint, once)


def read_silences(spark: SparkSession, path: str) -> DataFrame:
    """One row per silence so far: the name's last line before it, and its next line if one has come."""
    return read_appended(spark, path).groupBy("name", "silent_since").agg(F.max("resumed_at").alias("resumed_at"))
