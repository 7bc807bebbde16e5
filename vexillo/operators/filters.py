"""Row filters and the indicator unpivot.

Filters are plain ``where`` clauses, so they reach the Parquet scan as pushed
filters whenever the column comes straight from the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def where_code(df: DataFrame, col: str, code: int) -> DataFrame:
    """Keeps one category; other codes, unknown ones included, and nulls are dropped."""
    return df.where(F.col(col) == code)


def where_equal(df: DataFrame, a: str, b: str) -> DataFrame:
    """Keeps rows whose two columns are both set and exactly equal (no trimming or case folding)."""
    return df.where(F.col(a) == F.col(b))


def where_above(df: DataFrame, col: str, threshold: int = 0) -> DataFrame:
    """Keeps rows strictly above a threshold; nulls are dropped."""
    return df.where(F.col(col) > threshold)


def where_all_set(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Keeps rows where every indicator is exactly 1."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & (F.col(c) == 1)
    return df.where(cond)


def unpivot_indicators(df: DataFrame, ids: Sequence[str], cols: Sequence[str], out: str = "color") -> DataFrame:
    """One row per indicator that is exactly 1, so 0 to len(cols) rows per input row."""
    return (
        df.unpivot(list(ids), list(cols), out, "present")
        .where(F.col("present") == 1)
        .drop("present")
    )
