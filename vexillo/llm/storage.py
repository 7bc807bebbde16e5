"""Intermediate tables in the shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from vexillo.session import checkpoint_dir


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once as Parquet and read back: later steps read only the columns they need.

    The folder lies in the session's checkpoint folder and is kept, like
    Spark's own checkpoint files, for as long as results may refer to it.
    """
    path = f"{checkpoint_dir(df.sparkSession)}/table-{uuid.uuid4()}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
