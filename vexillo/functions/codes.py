"""Turning integer codes into labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def decode(code: Column | str, labels: Sequence[str]) -> Column:
    """Label of a 1-based code, null for any other; ``labels[0]`` is the label of code 1.

    The lookup is a literal array, so it stays inside generated code and needs no join.
    """
    return F.get(F.array(*[F.lit(label) for label in labels]), (F.col(code) if isinstance(code, str) else code) - 1)


def known_code(code: str, labels: Sequence[str], what: str) -> Column:
    """A filter that keeps every row with a known code and fails the query on a null or unknown one.

    As a filter it runs even if nobody reads the label.
    """
    shown = F.coalesce(F.col(code).cast("string"), F.lit("null"))
    failure = F.raise_error(F.concat(F.lit(f"unknown {what} code: "), shown)).cast("boolean")
    return F.when(F.col(code).between(1, len(labels)), F.lit(True)).otherwise(failure)
