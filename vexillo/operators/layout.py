"""How many rows one task holds."""

from __future__ import annotations

from pyspark.sql import DataFrame

#: Rows that a learner keeps in memory per task, as objects of several hundred bytes.
ROWS_PER_TASK = 250_000


def in_small_parts(df: DataFrame, rows: int, key: str, most: int = ROWS_PER_TASK) -> DataFrame:
    """``df``, which has so many ``rows``, in parts of about ``most`` rows, for steps that keep each part in memory.

    Large tables are dealt out by ``key``, which should have many values; small ones stay as they are.
    """
    parts = -(-rows // most)
    return df.repartition(parts, key) if parts > df.rdd.getNumPartitions() else df
