"""Delivered text files in, tab-separated report folders out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_delivered_text(spark: SparkSession, path: str) -> DataFrame:
    """Lines of one file, a folder or a glob of delivered text files.

    Gives the columns of a delivered-lines table: ``file`` (the file's path),
    ``offset`` (null: every physical line of a text file is its own line, so
    there are no copies to remove), ``arrived_at`` (the file's modification
    time) and ``line`` (without its line end). Blank lines are kept, so they
    are rejected by validation like any other bad line.
    """
    raw = spark.read.text(path)
    return raw.select(
        F.col("_metadata.file_path").alias("file"),
        F.lit(None).cast("bigint").alias("offset"),
        F.col("_metadata.file_modification_time").alias("arrived_at"),
        F.col("value").alias("line"),
    )


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the file system that holds it."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def write_lines(report: DataFrame, path: str, single_file: bool = False) -> None:
    """Writes a numbered report (line_no, text) as text lines into a new folder.

    Lines keep their order across part files; ``single_file`` puts them in one
    part file, which suits small reports only. An existing folder is refused.
    """
    ordered = report.orderBy("line_no").select("text")
    if single_file:
        ordered = ordered.coalesce(1)
    ordered.write.mode("errorifexists").text(path)


def write_tsv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Writes any DataFrame as tab-separated text lines without a header into a new folder.

    Values print as Spark casts them to text; a null prints as an empty
    field. Row order is the DataFrame's order. The text writer keeps
    trailing spaces, which a CSV writer would trim. An existing folder is
    refused.
    """
    line = F.concat_ws("\t", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in df.columns])
    out = df.select(line.alias("value"))
    if single_file:
        out = out.coalesce(1)
    out.write.mode("errorifexists").text(path)
