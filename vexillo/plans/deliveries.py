"""Delivery quality: how late files arrive, what resent files change, how colour words are spelt.

Delivered files sit under ``inbox/YYYY/MM/DD/`` for the day they were
produced; a file sent again carries the original name with ``-resent``
before its extension. Each ``*_SQL`` constant states the same result in
DuckDB SQL; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vexillo import operators as ops
from vexillo.plans.ingest import CLASSIFIED_LINES_SQL, KEY, classified_lines
from vexillo.schema import LANDMASS_LABELS
from vexillo.session import checkpoint_dir

# Production day in a delivered file's path, and the name of a resent file around its marker.
PRODUCED_ON_PATTERN = r"inbox/([0-9]{4}/[0-9]{2}/[0-9]{2})/"
RESENT_PATTERN = r"^(.*)-resent(\.[^./]*)$"
#: Files picked out by a broadcast list; more are joined by shuffling.
MAX_BROADCAST_FILES = 200_000

# Colour-word columns of the registry.
COLOUR_WORD_COLUMNS = ("mainhue", "topleft", "botright")


def _produced_on(file: str = "file"):
    day = F.regexp_extract(F.col(file), PRODUCED_ON_PATTERN, 1)
    return F.when(day != "", F.try_to_date(day, "yyyy/MM/dd"))


def _delay_days(file: str = "file", arrived_at: str = "arrived_at"):
    # Counted from the epoch, so that the session's time zone does not matter.
    arrived_on = F.date_from_unix_date(F.floor(F.unix_micros(arrived_at) / 86_400_000_000).cast("int"))
    return F.datediff(arrived_on, _produced_on(file))


def file_arrival_delays(lines: DataFrame) -> DataFrame:
    """Per delivered file: the day it was produced, when it arrived, the delay in days and its lines.

    The delay compares calendar days (arrival in UTC); a file whose path
    names no day, or one that does not exist, has a null production day and delay.
    """
    per_file = (
        lines.select(*KEY, "arrived_at")
        .distinct()
        .groupBy("file")
        .agg(F.min("arrived_at").alias("arrived_at"), F.count(F.lit(1)).alias("lines"))
    )
    produced = _produced_on()
    return per_file.select(
        "file",
        produced.alias("produced_on"),
        "arrived_at",
        _delay_days().alias("delay_days"),
        "lines",
    )


FILE_ARRIVAL_DELAYS_SQL = f"""
SELECT file,
       CAST(try_strptime(nullif(regexp_extract(file, '{PRODUCED_ON_PATTERN}', 1), ''), '%Y/%m/%d') AS DATE) AS produced_on,
       min(arrived_at) AS arrived_at,
       CAST(date_diff('day', CAST(try_strptime(nullif(regexp_extract(file, '{PRODUCED_ON_PATTERN}', 1), ''), '%Y/%m/%d') AS DATE),
                      CAST(timezone('UTC', min(arrived_at)) AS DATE)) AS INTEGER) AS delay_days,
       count(DISTINCT "offset") AS lines
FROM flag_lines GROUP BY file
"""


def late_files(lines: DataFrame, service_days: int = 1) -> DataFrame:
    """Files that arrived more than ``service_days`` after the day they were produced, with their valid lines per landmass.

    A file arrives with its last line. Only the lines of late files are
    parsed. Files whose path names no real day are left out.
    """
    checkpoint_dir(lines.sparkSession)
    arrivals = lines.groupBy("file").agg(F.max("arrived_at").alias("arrived_at"))
    late = arrivals.withColumn("delay_days", _delay_days()).where(F.col("delay_days") > service_days).checkpoint()
    carried = lines.join(ops.broadcast_if_small(late.select("file"), MAX_BROADCAST_FILES), "file", "left_semi")
    valid = classified_lines(carried).where(F.col("reason").isNull()).select(*KEY, "landmass").distinct()
    landmasses = {label.lower(): F.count_if(F.col("landmass") == code) for code, label in enumerate(LANDMASS_LABELS, 1)}
    counts = valid.groupBy("file").agg(F.count("*").alias("valid_lines"), *(n.alias(label) for label, n in landmasses.items()))
    return late.join(counts, "file", "left").fillna(0, ["valid_lines", *landmasses])


_LANDMASS_COUNTS_SQL = ", ".join(
    f"count(*) FILTER (WHERE reason IS NULL AND landmass = {code}) AS {label.lower()}" for code, label in enumerate(LANDMASS_LABELS, 1)
)
LATE_FILES_SQL = f"""
WITH {CLASSIFIED_LINES_SQL},
delays AS (
  SELECT file, max(arrived_at) AS arrived,
         CAST(date_diff('day', CAST(try_strptime(nullif(regexp_extract(file, '{PRODUCED_ON_PATTERN}', 1), ''), '%Y/%m/%d') AS DATE),
                        CAST(timezone('UTC', max(arrived_at)) AS DATE)) AS INTEGER) AS delay_days
  FROM flag_lines GROUP BY file)
SELECT file, arrived AS arrived_at, delay_days, count(*) FILTER (WHERE reason IS NULL) AS valid_lines, {_LANDMASS_COUNTS_SQL}
FROM delays JOIN classified USING (file) WHERE delay_days > 1 GROUP BY file, arrived, delay_days
"""


def resent_file_changes(lines: DataFrame) -> DataFrame:
    """Per resent file: its original, and how many of its lines match, differ from or are absent in it.

    Lines are compared at the same offset; an original that never arrived
    shows every line as absent. Originals without a resent file are left out
    before anything is shuffled, as long as the list of resent files is small.
    """
    original_file = F.regexp_replace("file", RESENT_PATTERN, "$1$2")
    is_resent = F.col("file").rlike(RESENT_PATTERN)
    checkpoint_dir(lines.sparkSession)
    names = lines.where(is_resent).select(original_file.alias("original_file")).distinct().checkpoint()
    resent = lines.where(is_resent).select(
        F.col("file").alias("resent_file"), original_file.alias("original_file"), "offset", F.col("line").alias("resent_line")
    ).distinct()
    originals = lines.select(F.col("file").alias("original_file"), "offset", F.col("line").alias("original_line"))
    originals = originals.join(ops.broadcast_if_small(names, MAX_BROADCAST_FILES), "original_file", "left_semi").distinct()
    joined = resent.join(originals, ["original_file", "offset"], "left")
    return joined.groupBy("resent_file", "original_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("original_line") == F.col("resent_line"), F.lit(1))).alias("same_lines"),
        F.count(F.when(F.col("original_line") != F.col("resent_line"), F.lit(1))).alias("changed_lines"),
        F.count(F.when(F.col("original_line").isNull(), F.lit(1))).alias("new_lines"),
    )


RESENT_FILE_CHANGES_SQL = f"""
WITH d AS (SELECT DISTINCT file, "offset", line FROM flag_lines),
r AS (SELECT file AS resent_file, regexp_replace(file, '{RESENT_PATTERN}', '\\1\\2') AS original_file,
             "offset", line AS resent_line
      FROM d WHERE regexp_matches(file, '{RESENT_PATTERN}')),
o AS (SELECT file AS original_file, "offset", line AS original_line FROM d)
SELECT resent_file, r.original_file, count(*) AS lines,
       count(*) FILTER (WHERE original_line = resent_line) AS same_lines,
       count(*) FILTER (WHERE original_line <> resent_line) AS changed_lines,
       count(*) FILTER (WHERE original_line IS NULL) AS new_lines
FROM r LEFT JOIN o ON o.original_file = r.original_file AND o."offset" = r."offset"
GROUP BY resent_file, r.original_file
"""


def colour_word_variants(flags: DataFrame) -> DataFrame:
    """Per colour-word column and colour (lower case, surrounding spaces removed): each exact spelling and its rows."""
    words = flags.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).alias("spelling")) for c in COLOUR_WORD_COLUMNS])
        ).alias("w")
    ).select("w.field", "w.spelling")
    words = words.where(F.col("spelling").isNotNull())
    return words.groupBy("field", F.lower(F.trim("spelling")).alias("colour"), "spelling").agg(
        F.count(F.lit(1)).alias("n")
    )


COLOUR_WORD_VARIANTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS field, lower(trim({c})) AS colour, {c} AS spelling, count(*) AS n "
    f"FROM flags WHERE {c} IS NOT NULL GROUP BY {c}"
    for c in COLOUR_WORD_COLUMNS
)
