"""Report line layout."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def tsv(*parts: Column | str) -> Column:
    """Tab-joined text of the given values; numbers print in plain decimal."""
    cols = [F.col(p) if isinstance(p, str) else p for p in parts]
    return F.concat_ws("\t", *[c.cast("string") for c in cols])
