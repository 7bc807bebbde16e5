"""Parquet tables of a table folder: ``<folder>/<name>.parquet``."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from vexillo.session import checkpoint_dir


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_flags(spark: SparkSession, folder: str) -> DataFrame:
    """The typed flag registry: flag_id, the 30 attributes, recorded_at."""
    return read_table(spark, folder, "flags")


def read_flag_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered lines: file, offset, arrived_at, line."""
    return read_table(spark, folder, "flag_lines")


def read_code_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Code labels: list_name, code, label."""
    return read_table(spark, folder, "code_lists")


def stored_once(df: DataFrame) -> DataFrame:
    """``df`` written to a new folder in the checkpoint folder and read back, so that later steps agree on its rows.

    The folder is kept, like Spark's own checkpoint files, for as long as results may refer to it.
    """
    path = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/stored-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
