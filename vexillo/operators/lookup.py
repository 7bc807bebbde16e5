"""Size-checked broadcasts and code-label lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Marks ``df`` for broadcast when it has at most ``max_rows`` rows.

    The check runs a bounded count (it stops after ``max_rows + 1`` rows). A
    larger table is returned unmarked, and the planner shuffles both sides.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def attach_label(df: DataFrame, code_lists: DataFrame, list_name: str, code_col: str, out: str) -> DataFrame:
    """Adds the code-list label of ``code_col``; a null or unlabelled code fails the query, read or not.

    ``code_lists`` must hold no row twice. Marked for broadcast, it is broadcast here too.
    """
    labels = code_lists.where(F.col("list_name") == list_name).select(F.col("code").alias("_code"), F.col("label").alias(out))
    joined = df.join(labels, df[code_col] == labels["_code"], "left").drop("_code")
    shown = F.coalesce(F.col(code_col).cast("string"), F.lit("null"))
    failure = F.raise_error(F.concat(F.lit(f"no {list_name} label for code: "), shown)).cast("boolean")
    return joined.where(F.when(F.col(out).isNotNull(), F.lit(True)).otherwise(failure))
