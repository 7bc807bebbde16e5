"""Approximate distinct counts and heavy hitters with bounded memory."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_estimate(df: DataFrame, col: str, lg_entries: int = 14, out: str = "n") -> DataFrame:
    """One row: an estimate of the number of distinct non-null values of ``col``.

    A theta sketch keeps the 2**lg_entries smallest hashes, so it is exact up
    to that many distinct values; above, its relative standard error is about
    2**(-lg_entries/2) (0.8% at the default 14). Sketches merge across
    partitions, so the plan shuffles one small sketch per partition. Sketches
    skip empty strings, so every value gets a character in front of it.
    """
    est = F.theta_sketch_estimate(F.theta_sketch_agg(F.concat(F.lit("="), F.col(col)), lg_entries))
    return df.agg(est.cast("bigint").alias(out))


def heavy_hitters(
    df: DataFrame, col: str, min_share: float = 0.01, most: int = 200, counters: int = 10_000, out: str = "n"
) -> DataFrame:
    """Values holding at least ``min_share`` of the non-null rows, with estimated counts.

    One aggregate keeps a frequent-items sketch of ``counters`` entries per
    task and counts the rows. Its estimates are never below the true count, so
    no value of at least ``min_share`` is missed; ``most`` must be at least
    1 / ``min_share``, as that many values can hold such a share.
    """
    top = F.expr(f"approx_top_k({col}, {most}, {counters})")
    found = df.where(F.col(col).isNotNull()).agg(top.alias("top"), F.count(F.lit(1)).alias("rows"))
    each = found.select("rows", F.explode("top").alias("found"))
    return each.select(F.col("found.item").alias(col), F.col("found.count").alias(out), "rows").where(
        F.col(out) >= min_share * F.col("rows")
    ).drop("rows")
