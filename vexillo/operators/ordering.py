"""Top-k and line numbering in a global order."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vexillo.session import checkpoint_dir

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def top_k(df: DataFrame, value: str, k: int, tie: str) -> DataFrame:
    """At most k rows with the largest non-null value, ties by ``tie`` ascending, cutting through ties.

    Plans as a bounded per-partition top-k merged once (TakeOrderedAndProject).
    """
    return df.where(F.col(value).isNotNull()).orderBy(F.desc(value), F.asc(tie)).limit(k)


def number_bounded(df: DataFrame, order: Sequence[Column | str], out: str = "line_no", start: int = 1) -> DataFrame:
    """Numbers the rows of a small input (a fixed code list, a top-k) in the given order.

    Uses a single ordered window, so the input must have a known small bound.
    """
    w = Window.orderBy(*order)
    return df.withColumn(out, (F.row_number().over(w) + (start - 1)).cast("int"))


def number_rows(
    df: DataFrame, order: Sequence[Column | str], out: str = "line_no", start: int = 1
) -> tuple[DataFrame, DataFrame]:
    """Numbers rows consecutively in a global order, without a single-task window.

    The rows are range-sorted across partitions and tagged with their sort
    partition and in-partition position (``monotonically_increasing_id``).
    The tagged rows are written once as Parquet under the session's
    checkpoint folder: later reads see exactly those rows and tags even if
    an executor is lost, and the per-partition counts (one row per sort
    partition, so a broadcast of known size) read only the tag column. The
    order should be total, or the rows that tie should be interchangeable.

    Returns the numbered rows and a one-row DataFrame ``n`` with their count.
    """
    spark = df.sparkSession
    folder = f"{checkpoint_dir(spark).rstrip('/')}/numbered-{uuid.uuid4().hex}"
    df.orderBy(*order).withColumn("_rid", F.monotonically_increasing_id()).write.parquet(folder)
    tagged = spark.read.parquet(folder)
    part = F.shiftright("_rid", _ROW_BITS)
    sizes = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_base"))
    numbered = (
        tagged.join(F.broadcast(starts), part == F.col("_part"))
        .withColumn(out, (F.col("_base") + (F.col("_rid") - F.shiftleft("_part", _ROW_BITS)) + start).cast("int"))
        .drop("_rid", "_part", "_base")
    )
    total = sizes.agg(F.coalesce(F.sum("_size"), F.lit(0)).cast("bigint").alias("n"))
    return numbered, total


def number_rows_by(
    df: DataFrame, group: str, order: Sequence[Column | str], out: str = "line_no", start: int = 1
) -> tuple[DataFrame, DataFrame]:
    """Numbers rows consecutively within each group, for many groups in one global sort.

    Like ``number_rows``, but the sort leads with ``group`` and the numbers
    restart in every group. The per-partition table then holds one row per
    (sort partition, group) that has rows, with the group's first tag in
    that partition, so its size is bounded by partitions times groups.

    Returns the numbered rows and a DataFrame (group, n) of rows per group.
    """
    spark = df.sparkSession
    folder = f"{checkpoint_dir(spark).rstrip('/')}/numbered-{uuid.uuid4().hex}"
    df.orderBy(group, *order).withColumn("_rid", F.monotonically_increasing_id()).write.parquet(folder)
    tagged = spark.read.parquet(folder)
    part = F.shiftright("_rid", _ROW_BITS)
    sizes = tagged.groupBy(part.alias("_part"), F.col(group).alias("_group")).agg(
        F.count(F.lit(1)).alias("_size"), F.min("_rid").alias("_first")
    )
    before = Window.partitionBy("_group").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(
        "_part", "_group", "_first", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_base")
    )
    numbered = (
        tagged.join(F.broadcast(starts), (part == F.col("_part")) & F.col(group).eqNullSafe(F.col("_group")))
        .withColumn(out, (F.col("_base") + (F.col("_rid") - F.col("_first")) + start).cast("int"))
        .drop("_rid", "_part", "_group", "_first", "_base")
    )
    totals = sizes.groupBy(F.col("_group").alias(group)).agg(F.sum("_size").cast("bigint").alias("n"))
    return numbered, totals
