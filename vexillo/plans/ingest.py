"""Validating delivered flag lines into typed records and a quarantine.

A delivered line is identified by (file, offset); rows that repeat both are
copies of one line and count once. The same text in another file or at
another offset is a separate line. Resent files are separate files.

Each ``*_SQL`` constant states the same result in DuckDB SQL over a
``flag_lines`` view; the tests compare the two.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vexillo import operators as ops
from vexillo.functions import parse_lines
from vexillo.schema import CODE_RANGES, FIELD_NAMES, INT_POSITIONS, TEXT_POSITIONS
from vexillo.sources import path_exists, read_delivered_text

KEY = ("file", "offset")
#: Up to this many fields, typed fields are shuffled instead of raw lines.
MOST_NARROW_FIELDS = 10


def classified_lines(lines: DataFrame) -> DataFrame:
    """Every delivered row with ``reason`` (null when valid) and its 30 typed fields."""
    return parse_lines(lines, "line", keep=("file", "offset", "arrived_at"))


def by_line(lines: DataFrame) -> DataFrame:
    """Hash-partitions delivered rows on (file, offset), so the copies of a line meet in one task.

    This is the one shuffle of copy removal. It happens before validation:
    raw lines are no wider than typed records, the key hashes evenly even
    when one file or name is very large, and a table stored as a few large
    files is spread over all cores for the CPU-heavy parsing that follows.
    Every later ``distinct`` that keeps file and offset is then satisfied
    by this partitioning and plans without another exchange.
    """
    return lines.repartition(*KEY)


def valid_records(lines: DataFrame, columns: Sequence[str] = FIELD_NAMES, dedupe: bool = True) -> DataFrame:
    """Typed records of the valid lines, each (file, offset) once, with the chosen fields.

    Copies agree in every column, so removing repeated rows is removing
    repeated keys; a plain distinct plans as a hash aggregate, where keeping
    the first row per key would need a sort. ``dedupe=False`` suits input
    known to hold no copies, such as lines read straight from text files.
    """
    # Whole records are as wide as their lines; a few fields are much narrower, so they are parsed before any shuffle.
    source = by_line(lines) if dedupe and len(columns) > MOST_NARROW_FIELDS else lines
    parsed = classified_lines(source).where(F.col("reason").isNull()).select(*KEY, *columns)
    return parsed.distinct() if dedupe else parsed


def read_flag_text(spark: SparkSession, path: str, columns: Sequence[str] = FIELD_NAMES) -> DataFrame:
    """Typed records of the valid lines in delivered text files (a file, a folder or a glob).

    Invalid lines are left out; ``flag_quarantine(read_delivered_text(...),
    dedupe=False)`` lists them with their reasons.
    """
    return valid_records(read_delivered_text(spark, path), columns, dedupe=False)


def flag_ingest(lines: DataFrame) -> DataFrame:
    """One typed record per valid delivered line: file, offset and the 30 fields."""
    return valid_records(lines)


def flag_quarantine(lines: DataFrame, dedupe: bool = True) -> DataFrame:
    """One row per invalid delivered line: file, offset, the line as delivered and the first rule broken.

    ``dedupe=False`` suits input without copies, such as text files, where
    two equal bad lines of one file are still two lines.
    """
    bad = classified_lines(lines).where(F.col("reason").isNotNull()).select(*KEY, "line", "reason")
    return bad.distinct() if dedupe else bad


def write_ingest(lines: DataFrame, records_path: str, quarantine_path: str, dedupe: bool = True) -> tuple[int, int]:
    """Writes the typed records and, next to them, the quarantine, from one classification pass.

    Both tables are Parquet, with the columns of ``flag_ingest`` and
    ``flag_quarantine``; existing folders are refused before anything is written. The classified lines
    are kept (memory, then disk) for the two writes and released after, so
    the input is read once; a lost executor's share is recomputed from the
    input. Returns the numbers of records and quarantined lines.
    """
    for path in (records_path, quarantine_path):
        if path_exists(lines.sparkSession, path):
            raise FileExistsError(f"output folder already exists: {path}")
    source = by_line(lines) if dedupe else lines
    classified = classified_lines(source).select(*KEY, "line", "reason", *FIELD_NAMES)
    if dedupe:
        classified = classified.distinct()
    classified = classified.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        records = classified.where(F.col("reason").isNull()).select(*KEY, *FIELD_NAMES)
        rejected = classified.where(F.col("reason").isNotNull()).select(*KEY, "line", "reason")
        records.write.mode("errorifexists").parquet(records_path)
        rejected.write.mode("errorifexists").parquet(quarantine_path)
        spark = lines.sparkSession
        return spark.read.parquet(records_path).count(), spark.read.parquet(quarantine_path).count()
    finally:
        classified.unpersist()


def ingest_audit_by_file(lines: DataFrame) -> DataFrame:
    """Per delivered file: arrival time, distinct lines, and how many are valid and invalid.

    Copies are removed on (file, offset) first; the per-file totals then
    combine map-side, so a very large file does not land in one task.
    """
    per_line = (
        classified_lines(lines)
        .select(*KEY, "arrived_at", F.col("reason").isNull().alias("_valid"))
        .distinct()
    )
    return per_line.groupBy("file").agg(
        F.min("arrived_at").alias("arrived_at"),
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("_valid"), F.lit(1))).alias("valid_lines"),
        F.count(F.when(~F.col("_valid"), F.lit(1))).alias("invalid_lines"),
    )


def quarantine_counts_by_reason(lines: DataFrame) -> DataFrame:
    """Per rejection reason: invalid lines and distinct files holding at least one."""
    per_file = ops.count_by(flag_quarantine(lines), ["reason", "file"], "_lines")
    return per_file.groupBy("reason").agg(
        F.sum("_lines").cast("bigint").alias("lines"),
        F.count(F.lit(1)).cast("bigint").alias("files"),
    )


def quarantine_by_file_and_reason(lines: DataFrame) -> DataFrame:
    """Per delivered file and rejection reason that occurs in it: the invalid lines."""
    bad = classified_lines(lines).where(F.col("reason").isNotNull()).select(*KEY, "reason").distinct()
    return ops.count_by(bad, ["file", "reason"], "lines")


def approx_name_heavy_hitters(lines: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Names carrying at least ``min_share`` of the valid lines, with estimated counts."""
    return ops.heavy_hitters(valid_records(lines, ["name"]), "name", min_share, most=max(200, round(2 / min_share)))


# The same validation in DuckDB SQL: a CTE named ``classified`` over flag_lines
# with one row per (file, offset), its reason and its typed fields.
def _sql_int(pos: int) -> str:
    return f"TRY_CAST(f[{pos + 1}] AS INTEGER)"


_SQL_INT_CHECKS = " OR ".join(
    f"NOT regexp_full_match(f[{p + 1}], '[+-]?[0-9]+') OR {_sql_int(p)} IS NULL" for p in INT_POSITIONS
)
_SQL_CODE_CHECKS = " OR ".join(
    f"{_sql_int(FIELD_NAMES.index(c))} NOT BETWEEN {lo} AND {hi}" for c, (lo, hi) in CODE_RANGES.items()
)
_SQL_FIELDS = ",\n  ".join(
    (f"f[{p + 1}]" if p in TEXT_POSITIONS else _sql_int(p)) + f" AS {n}" for p, n in enumerate(FIELD_NAMES)
)

CLASSIFIED_LINES_SQL = f"""
classified AS (
  SELECT file, "offset", arrived_at, line,
  CASE
    WHEN len(f) <> 30 THEN 'field_count'
    WHEN f[1] = '' THEN 'empty_name'
    WHEN {_SQL_INT_CHECKS} THEN 'bad_integer'
    WHEN {_SQL_CODE_CHECKS} THEN 'unknown_code'
  END AS reason,
  {_SQL_FIELDS}
  FROM (SELECT DISTINCT file, "offset", arrived_at, line, string_split(line, ',') AS f FROM flag_lines)
)"""

VALID_LINES_SQL = f"""
{CLASSIFIED_LINES_SQL},
valid AS (SELECT * FROM classified WHERE reason IS NULL)"""

FLAG_INGEST_SQL = f"""
WITH {VALID_LINES_SQL}
SELECT file, "offset", {", ".join(FIELD_NAMES)} FROM valid
"""

FLAG_QUARANTINE_SQL = f"""
WITH {CLASSIFIED_LINES_SQL}
SELECT file, "offset", line, reason FROM classified WHERE reason IS NOT NULL
"""

INGEST_AUDIT_BY_FILE_SQL = f"""
WITH {CLASSIFIED_LINES_SQL}
SELECT file, min(arrived_at) AS arrived_at, count(*) AS lines,
       count(*) FILTER (WHERE reason IS NULL) AS valid_lines,
       count(*) FILTER (WHERE reason IS NOT NULL) AS invalid_lines
FROM classified GROUP BY file
"""

QUARANTINE_COUNTS_BY_REASON_SQL = f"""
WITH {CLASSIFIED_LINES_SQL}
SELECT reason, count(*) AS lines, count(DISTINCT file) AS files
FROM classified WHERE reason IS NOT NULL GROUP BY reason
"""

QUARANTINE_BY_FILE_AND_REASON_SQL = f"""
WITH {CLASSIFIED_LINES_SQL}
SELECT file, reason, count(*) AS lines FROM classified WHERE reason IS NOT NULL GROUP BY file, reason
"""
