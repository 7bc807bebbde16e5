"""Grouped and global aggregates.

All of these plan as a partial aggregate before the shuffle and a final one
after it, so a key holding a large share of the rows is combined map-side
instead of landing in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vexillo.operators.lookup import broadcast_if_small
from vexillo.session import checkpoint_dir

#: Groups whose best value is sent to every executor.
MAX_BROADCAST_GROUPS = 500_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def count_by(df: DataFrame, keys: Sequence[str], out: str = "n") -> DataFrame:
    """Rows per key; a key with no rows is absent, and a null key is its own group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(out))


def sum_by(df: DataFrame, keys: Sequence[str], value: Column | str, out: str = "total") -> DataFrame:
    """64-bit sum of an expression per key; null when the key has no non-null value."""
    return df.groupBy(*keys).agg(F.sum(_col(value).cast("bigint")).alias(out))


def keys_with_sum(df: DataFrame, keys: Sequence[str], value: Column | str, equals: int, out: str = "total") -> DataFrame:
    """Keys whose 64-bit sum equals a constant (a HAVING clause)."""
    return sum_by(df, keys, value, out).where(F.col(out) == equals)


def total_count(df: DataFrame, out: str = "n") -> DataFrame:
    """One row holding the number of rows; 0 for an empty input."""
    return df.agg(F.count(F.lit(1)).alias(out))


def total_sum(df: DataFrame, value: Column | str, out: str = "n") -> DataFrame:
    """One row holding the 64-bit sum of a column; 0 for an empty input."""
    return df.agg(F.coalesce(F.sum(_col(value).cast("bigint")), F.lit(0).cast("bigint")).alias(out))


def arg_max(df: DataFrame, value: str, tie: str) -> DataFrame:
    """The row with the greatest non-null value; ties go to the smallest ``tie``.

    Plans as a bounded top-1 per partition, never a full sort.
    """
    return df.where(F.col(value).isNotNull()).orderBy(F.desc(value), F.asc(tie)).limit(1)


def arg_min(df: DataFrame, value: str, tie: str) -> DataFrame:
    """The row with the least non-null value; ties go to the largest ``tie``."""
    return df.where(F.col(value).isNotNull()).orderBy(F.asc(value), F.desc(tie)).limit(1)


def most_frequent(df: DataFrame, col: str, out: str = "n") -> DataFrame:
    """The most frequent non-null value with its count; ties go to the smallest value."""
    counts = count_by(df.where(F.col(col).isNotNull()), [col], out)
    return counts.orderBy(F.desc(out), F.asc(col)).limit(1)


def one_per_key(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """One value per key: the greatest non-null one, or null when all are null."""
    return df.groupBy(*keys).agg(F.max(value).alias(value))


def latest_per_key(df: DataFrame, keys: Sequence[str], values: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Per key, the values of the row that is last by ``order`` (compared left to right)."""
    winner = F.max_by(F.struct(*values), F.struct(*order))
    return df.groupBy(*keys).agg(winner.alias("_w")).select(*keys, *[F.col(f"_w.{v}").alias(v) for v in values])


def best_per_group(
    df: DataFrame,
    group: str,
    value: str,
    tie: str,
    largest: bool = True,
    largest_tie: bool = False,
) -> DataFrame:
    """Per group, the row with the greatest (or least) non-null value, ties settled on ``tie``.

    Two passes with fixed-width aggregation buffers: the best value per group,
    then the tie-break among the rows holding it. The best values are computed
    once, and up to ``MAX_BROADCAST_GROUPS`` of them are sent to the rows, which
    then never move; more groups are joined by shuffling.
    """
    checkpoint_dir(df.sparkSession)
    rows = df.where(F.col(value).isNotNull()).select(group, value, tie)
    pick = F.max if largest else F.min
    best = rows.groupBy(F.col(group).alias("_group")).agg(pick(value).alias("_best")).checkpoint()
    best = broadcast_if_small(best, MAX_BROADCAST_GROUPS)
    at_best = rows.join(best, F.col(group).eqNullSafe(F.col("_group")) & (F.col(value) == F.col("_best")), "left_semi")
    settle = F.max if largest_tie else F.min
    winners = at_best.groupBy(group, value).agg(settle(tie).alias(tie))
    return winners.select(group, tie, value)


def indicator_counts(df: DataFrame, cols: Sequence[str], ids: Sequence[str] = (), out: str = "color") -> DataFrame:
    """Rows with each indicator exactly 1, as (ids..., indicator name, n); zero counts are absent.

    Counts all indicators in one aggregation pass instead of unpivoting every
    row, then unpivots the small per-group result.
    """
    sums = [F.count(F.when(F.col(c) == 1, F.lit(1))).alias(c) for c in cols]
    grouped = df.groupBy(*ids).agg(*sums) if ids else df.agg(*sums)
    return (
        grouped.unpivot(list(ids), list(cols), out, "n")
        .where(F.col("n") > 0)
        .select(*ids, out, F.col("n").cast("bigint").alias("n"))
    )
