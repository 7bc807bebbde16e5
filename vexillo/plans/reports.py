"""The twelve tab-separated flag reports.

Each report function takes typed records of valid lines (see
``vexillo.plans.ingest.valid_records``) and returns its lines as
(line_no, text): line_no counts from 1 in report order and text is the line
without its line end. ``run_report`` and ``run_all_reports`` are the
file-to-folder entry points: they read delivered comma-separated text, leave
out invalid lines and write each report as text lines into a new folder.

Long reports are numbered with ``number_rows``, which sorts across many
tasks; the sort key ends in (file, offset) where lines may tie, so a very
common name still spreads over several tasks. Reports with a fixed small
number of lines use a single ordered window.

Each ``*_SQL`` constant states the same lines in DuckDB SQL over a
``flag_lines`` view; the tests compare the two.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vexillo import operators as ops
from vexillo.functions import tsv
from vexillo.plans import analyses
from vexillo.plans.ingest import VALID_LINES_SQL, valid_records
from vexillo.session import checkpoint_dir
from vexillo.schema import COLOURS, LANDMASS_LABELS_AS_REPORTED, LANGUAGE_LABELS, ZONE_LABELS
from vexillo.sources import path_exists, read_delivered_text, write_lines, write_tsv
from vexillo.sources.tables import stored_once

# Summary-line labels, exactly as the reports print them (two end in a space).
ICON_TOTAL_LABEL = "Total Icon Count"
CORNER_TOTAL_LABEL = "Total Count"
CIRCLE_TOTAL_LABEL = "Total Count of circles in all flags: "
ICON_TEXT_TOTAL_LABEL = "Total Count of countries which have both icon and text: "
LANGUAGE_WINNER_LABEL = "Largest speaking language: "
COLOUR_WINNER_LABEL = "Largest used color: "

# The fields any report reads.
REPORT_COLUMNS = (
    "name", "landmass", "zone", "area", "population", "language", "bars", "stripes",
    *COLOURS, "circles", "icon", "text", "topleft", "botright",
)


def _lines(df: DataFrame) -> DataFrame:
    return df.select(F.col("line_no").cast("int").alias("line_no"), F.col("text"))


def _bounded(df: DataFrame, text: Column, order: list) -> DataFrame:
    return _lines(ops.number_bounded(df.withColumn("text", text), order))


# Long reports sort on up to five keys: a name, a text key, a number key and
# the line's (file, offset), which splits ties on a very common name. A
# report fills the keys it uses; the others stay null, which sorts the same
# for every line of that report.
SORT_KEYS = ["_k1", "_k2", "_k3", "_file", "_offset"]


def _keyed(
    df: DataFrame,
    text: Column,
    name: str,
    word: str | None = None,
    number: str | None = None,
    by_line: bool = True,
) -> DataFrame:
    """Detail rows of a long report: the line's text and its five sort keys."""
    return df.select(
        text.alias("text"),
        F.col(name).alias("_k1"),
        (F.col(word) if word else F.lit(None)).cast("string").alias("_k2"),
        (F.col(number) if number else F.lit(None)).cast("bigint").alias("_k3"),
        (F.col("file") if by_line else F.lit(None)).cast("string").alias("_file"),
        (F.col("offset") if by_line else F.lit(None)).cast("bigint").alias("_offset"),
    )


def _summary(total: DataFrame, label: str) -> DataFrame:
    return total.select(
        (F.col("n") + 1).cast("int").alias("line_no"),
        F.concat(F.lit(label), F.lit("\t"), F.col("n").cast("string")).alias("text"),
    )


def _with_winner(counts: DataFrame, key: str, label: str) -> DataFrame:
    # Detail lines by key, then an empty line and the winner (largest count,
    # ties to the smallest key). All three parts come from the same small
    # counts, so an empty input gives no lines at all.
    winner = counts.orderBy(F.desc("n"), F.asc(key)).limit(1)
    parts = (
        counts.select(F.lit(0).alias("_part"), F.col(key).alias("_key"), tsv(key, "n").alias("text"))
        .unionByName(winner.select(F.lit(1).alias("_part"), F.lit("").alias("_key"), F.lit("").alias("text")))
        .unionByName(
            winner.select(
                F.lit(2).alias("_part"),
                F.lit("").alias("_key"),
                F.concat(F.lit(label), tsv(key, "n")).alias("text"),
            )
        )
    )
    return _lines(ops.number_bounded(parts, ["_part", "_key"]))


def landmass_report(records: DataFrame) -> DataFrame:
    """Valid lines per landmass label (Americas swapped, as this report always labelled them)."""
    counts = analyses.landmass_counts(records)
    return _bounded(counts, tsv("landmass_name", "n"), ["landmass_name"])


def zone_report(records: DataFrame) -> DataFrame:
    """Valid lines per zone label."""
    counts = analyses.zone_counts(records)
    return _bounded(counts, tsv("zone_name", "n"), ["zone_name"])


def bars_stripes_report(records: DataFrame, k: int = 5) -> DataFrame:
    """The k names with the most bars plus stripes summed over their lines."""
    top = analyses.top_bars_stripes(records, k)
    return _bounded(top, tsv("name", "total"), [F.desc("total"), F.asc("name")])


def _icon_details(records: DataFrame) -> DataFrame:
    return _keyed(analyses.icon_countries(records), tsv("name", "icons"), "name", by_line=False)


def icon_report(records: DataFrame) -> DataFrame:
    """Names whose icon field sums to exactly 1, then their number."""
    return _long_report(records, "icon_report")

def _corner_details(records: DataFrame) -> DataFrame:
    rows = ops.where_equal(records, "topleft", "botright")
    return _keyed(rows, tsv("name", "topleft", "botright"), "name", word="topleft")


def corner_colour_report(records: DataFrame) -> DataFrame:
    """Lines whose corner colours are exactly equal, then their number."""
    return _long_report(records, "corner_colour_report")

def largest_area_report(records: DataFrame, zone: int = 1) -> DataFrame:
    """The line of the zone with the greatest area."""
    best = analyses.largest_area_in_zone(records, zone)
    return _bounded(best, tsv("name", "area"), ["name"])


def least_populous_report(records: DataFrame, landmass: int = 2) -> DataFrame:
    """The line of the landmass with the least population."""
    best = analyses.least_populous_in_landmass(records, landmass)
    return _bounded(best, tsv("name", "population"), ["name"])


def language_report(records: DataFrame) -> DataFrame:
    """Valid lines per language label, then the label with the most."""
    counts = analyses.language_counts(records)
    return _with_winner(counts, "language_name", LANGUAGE_WINNER_LABEL)


def colour_report(records: DataFrame) -> DataFrame:
    """Valid lines with each colour, then the colour used most."""
    counts = analyses.color_counts(records)
    return _with_winner(counts, "color", COLOUR_WINNER_LABEL)


def _circle_details(records: DataFrame) -> DataFrame:
    rows = ops.where_above(records, "circles", 0)
    return _keyed(rows, tsv("name", "circles"), "name", number="circles")


def circle_report(records: DataFrame) -> DataFrame:
    """Lines with at least one circle, then their number (lines, not circles)."""
    return _long_report(records, "circle_report")

def _icon_text_details(records: DataFrame) -> DataFrame:
    rows = ops.where_all_set(records, ["icon", "text"])
    return _keyed(rows, tsv("name", "icon", "text"), "name")


def icon_text_report(records: DataFrame) -> DataFrame:
    """Lines with both an icon and text, then their number."""
    return _long_report(records, "icon_text_report")

def _population_details(records: DataFrame) -> DataFrame:
    names = analyses.population_by_country(records)
    return _keyed(names, tsv("name", "population"), "name", by_line=False)


def population_report(records: DataFrame) -> DataFrame:
    """One line per name with its greatest population, in name order."""
    return _long_report(records, "population_report")


# The reports whose length grows with the data: their detail rows and the
# label of their summary line (None: no summary line).
LONG_REPORTS = {
    "icon_report": (_icon_details, ICON_TOTAL_LABEL),
    "corner_colour_report": (_corner_details, CORNER_TOTAL_LABEL),
    "circle_report": (_circle_details, CIRCLE_TOTAL_LABEL),
    "icon_text_report": (_icon_text_details, ICON_TEXT_TOTAL_LABEL),
    "population_report": (_population_details, None),
}


def _long_report(records: DataFrame, name: str) -> DataFrame:
    build, label = LONG_REPORTS[name]
    numbered, total = ops.number_rows(build(records), SORT_KEYS)
    lines = _lines(numbered)
    return lines if label is None else lines.unionByName(_summary(total, label))

REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "landmass_report": landmass_report,
    "bars_stripes_report": bars_stripes_report,
    "icon_report": icon_report,
    "corner_colour_report": corner_colour_report,
    "zone_report": zone_report,
    "largest_area_report": largest_area_report,
    "least_populous_report": least_populous_report,
    "language_report": language_report,
    "colour_report": colour_report,
    "circle_report": circle_report,
    "icon_text_report": icon_text_report,
    "population_report": population_report,
}

# The fields each report reads; fewer fields make copy removal cheaper.
REPORT_FIELDS = {
    "landmass_report": ("landmass",),
    "bars_stripes_report": ("name", "bars", "stripes"),
    "icon_report": ("name", "icon"),
    "corner_colour_report": ("name", "topleft", "botright"),
    "zone_report": ("zone",),
    "largest_area_report": ("name", "zone", "area"),
    "least_populous_report": ("name", "landmass", "population"),
    "language_report": ("language",),
    "colour_report": COLOURS,
    "circle_report": ("name", "circles"),
    "icon_text_report": ("name", "icon", "text"),
    "population_report": ("name", "population"),
}


def report_records(lines: DataFrame, dedupe: bool = True, columns=REPORT_COLUMNS) -> DataFrame:
    """The valid records with the given fields (by default, every field any report reads)."""
    return valid_records(lines, columns, dedupe=dedupe)


def all_reports(records: DataFrame) -> DataFrame:
    """Every line of all twelve reports as (report, line_no, text), from one set of records.

    The records are written once as Parquet under the session's checkpoint
    folder, so the delivered lines are read and validated a single time for
    all twelve reports, and each report then reads only the fields it uses.
    """
    spark = records.sparkSession
    folder = f"{checkpoint_dir(spark).rstrip('/')}/records-{uuid.uuid4().hex}"
    records.write.parquet(folder)
    shared = spark.read.parquet(folder)

    # The long reports share one global sort, numbered per report.
    details = None
    for name, (build, _) in LONG_REPORTS.items():
        part = build(shared).withColumn("report", F.lit(name))
        details = part if details is None else details.unionByName(part)
    numbered, totals = ops.number_rows_by(details, "report", SORT_KEYS)
    out = numbered.select("report", F.col("line_no").cast("int").alias("line_no"), "text")
    labels = spark.createDataFrame(
        [(name, label) for name, (_, label) in LONG_REPORTS.items() if label is not None],
        "report string, label string",
    )
    summaries = labels.join(totals, "report", "left").select(
        "report",
        (F.coalesce(F.col("n"), F.lit(0)) + 1).cast("int").alias("line_no"),
        F.concat(F.col("label"), F.lit("\t"), F.coalesce(F.col("n"), F.lit(0)).cast("string")).alias("text"),
    )
    out = out.unionByName(summaries)
    for name, build in REPORTS.items():
        if name not in LONG_REPORTS:
            out = out.unionByName(build(shared).select(F.lit(name).alias("report"), "line_no", "text"))
    return out


def _refuse_existing(spark: SparkSession, paths: list[str]) -> None:
    taken = [p for p in paths if path_exists(spark, p)]
    if taken:
        raise FileExistsError(f"output folder already exists: {taken[0]}")


def write_report(records: DataFrame, report: str, path: str, single_file: bool = False, **params) -> None:
    """Writes one report as text lines into a new folder.

    A long report needs no line numbers here: its lines are stored, then
    sorted once while they are written, with the summary line last. Lines that
    tie are numbered as they come, so those of a very common name still spread
    over several tasks.
    """
    if report not in LONG_REPORTS:
        write_lines(REPORTS[report](records, **params), path, single_file)
        return
    build, label = LONG_REPORTS[report]
    details = stored_once(build(records, **params).withColumn("_tie", F.monotonically_increasing_id()))
    lines = details.withColumn("_last", F.lit(False))
    if label is not None:
        total = F.concat(F.lit(f"{label}\t"), F.count("*").cast("string"))
        lines = lines.unionByName(details.agg(total.alias("text")).withColumn("_last", F.lit(True)), allowMissingColumns=True)
    write_tsv(lines.orderBy("_last", *SORT_KEYS, "_tie").select("text"), path, single_file)


def run_report(spark: SparkSession, report: str, input_path: str, output_dir: str, single_file: bool = False, **params) -> None:
    """Reads delivered comma-separated text and writes one report into a new folder."""
    _refuse_existing(spark, [output_dir])
    records = report_records(read_delivered_text(spark, input_path), dedupe=False, columns=REPORT_FIELDS[report])
    write_report(records, report, output_dir, single_file, **params)


def run_all_reports(spark: SparkSession, input_path: str, output_root: str, single_file: bool = False) -> None:
    """Reads and validates delivered text once and writes each report into ``<output_root>/<report>``.

    Every target folder is checked before anything is written.
    """
    root = output_root.rstrip("/")
    _refuse_existing(spark, [f"{root}/{name}" for name in REPORTS])
    records = stored_once(report_records(read_delivered_text(spark, input_path), dedupe=False))
    for name in REPORTS:
        write_report(records, name, f"{root}/{name}", single_file)


def report_from_table(spark: SparkSession, lines_path: str, report: str, **params) -> DataFrame:
    """One report's lines from a delivered-lines Parquet table (copies removed on (file, offset))."""
    lines = spark.read.parquet(lines_path)
    return REPORTS[report](report_records(lines, columns=REPORT_FIELDS[report]), **params)


def _labels_sql(labels) -> str:
    return "[" + ", ".join("'" + label + "'" for label in labels) + "]"


def _counted_sql(code: str, labels) -> str:
    return f"""
  WITH c AS (SELECT {_labels_sql(labels)}[{code}] AS k, count(*) AS n FROM valid GROUP BY {code})
  SELECT CAST(row_number() OVER (ORDER BY k) AS INTEGER) AS line_no, concat(k, chr(9), n) AS text FROM c"""


def _winner_sql(counts: str, label: str) -> str:
    return f"""
  WITH c AS ({counts}),
  t AS (SELECT k, n FROM c ORDER BY n DESC, k LIMIT 1),
  m AS (SELECT count(*) AS lines FROM c)
  SELECT CAST(row_number() OVER (ORDER BY k) AS INTEGER) AS line_no, concat(k, chr(9), n) AS text FROM c
  UNION ALL SELECT CAST(m.lines + 1 AS INTEGER), '' FROM t, m
  UNION ALL SELECT CAST(m.lines + 2 AS INTEGER), concat('{label}', k, chr(9), n) FROM t, m"""


def _total_sql(details: str, order: str, text: str, label: str) -> str:
    return f"""
  WITH d AS ({details})
  SELECT CAST(row_number() OVER (ORDER BY {order}) AS INTEGER) AS line_no, {text} AS text FROM d
  UNION ALL SELECT CAST(count(*) + 1 AS INTEGER), concat('{label}', chr(9), count(*)) FROM d"""


_COLOUR_COUNTS = " UNION ALL ".join(
    f"SELECT '{c}' AS k, count(*) AS n FROM valid WHERE {c} = 1 HAVING count(*) > 0" for c in COLOURS
)

REPORT_BODIES_SQL = {
    "landmass_report": _counted_sql("landmass", LANDMASS_LABELS_AS_REPORTED),
    "bars_stripes_report": """
  SELECT CAST(row_number() OVER (ORDER BY total DESC, name) AS INTEGER) AS line_no, concat(name, chr(9), total) AS text
  FROM (SELECT name, CAST(sum(CAST(bars AS BIGINT) + stripes) AS BIGINT) AS total FROM valid
        GROUP BY name ORDER BY total DESC, name LIMIT 5)""",
    "icon_report": _total_sql(
        "SELECT name, sum(icon) AS icons FROM valid GROUP BY name HAVING sum(icon) = 1",
        "name", "concat(name, chr(9), icons)", ICON_TOTAL_LABEL,
    ),
    "corner_colour_report": _total_sql(
        "SELECT name, topleft, botright FROM valid WHERE topleft = botright",
        "name, topleft", "concat(name, chr(9), topleft, chr(9), botright)", CORNER_TOTAL_LABEL,
    ),
    "zone_report": _counted_sql("zone", ZONE_LABELS),
    "largest_area_report": """
  SELECT 1 AS line_no, concat(name, chr(9), area) AS text
  FROM (SELECT name, area FROM valid WHERE zone = 1 ORDER BY area DESC, name LIMIT 1)""",
    "least_populous_report": """
  SELECT 1 AS line_no, concat(name, chr(9), population) AS text
  FROM (SELECT name, population FROM valid WHERE landmass = 2 ORDER BY population, name DESC LIMIT 1)""",
    "language_report": _winner_sql(
        f"SELECT {_labels_sql(LANGUAGE_LABELS)}[language] AS k, count(*) AS n FROM valid GROUP BY language",
        LANGUAGE_WINNER_LABEL,
    ),
    "colour_report": _winner_sql(_COLOUR_COUNTS, COLOUR_WINNER_LABEL),
    "circle_report": _total_sql(
        "SELECT name, circles FROM valid WHERE circles > 0",
        "name, circles", "concat(name, chr(9), circles)", CIRCLE_TOTAL_LABEL,
    ),
    "icon_text_report": _total_sql(
        "SELECT name, icon, text FROM valid WHERE icon = 1 AND text = 1",
        "name", "concat(name, chr(9), icon, chr(9), text)", ICON_TEXT_TOTAL_LABEL,
    ),
    "population_report": """
  SELECT CAST(row_number() OVER (ORDER BY name) AS INTEGER) AS line_no, concat(name, chr(9), population) AS text
  FROM (SELECT name, max(population) AS population FROM valid GROUP BY name)""",
}



def _report_sql(name: str) -> str:
    return f"WITH {VALID_LINES_SQL}\nSELECT * FROM ({REPORT_BODIES_SQL[name]})"


LANDMASS_REPORT_SQL = _report_sql("landmass_report")
BARS_STRIPES_REPORT_SQL = _report_sql("bars_stripes_report")
ICON_REPORT_SQL = _report_sql("icon_report")
CORNER_COLOUR_REPORT_SQL = _report_sql("corner_colour_report")
ZONE_REPORT_SQL = _report_sql("zone_report")
LARGEST_AREA_REPORT_SQL = _report_sql("largest_area_report")
LEAST_POPULOUS_REPORT_SQL = _report_sql("least_populous_report")
LANGUAGE_REPORT_SQL = _report_sql("language_report")
COLOUR_REPORT_SQL = _report_sql("colour_report")
CIRCLE_REPORT_SQL = _report_sql("circle_report")
ICON_TEXT_REPORT_SQL = _report_sql("icon_text_report")
POPULATION_REPORT_SQL = _report_sql("population_report")

ALL_REPORTS_SQL = f"WITH {VALID_LINES_SQL}\n" + "\nUNION ALL\n".join(
    f"SELECT '{name}' AS report, line_no, text FROM ({body})" for name, body in REPORT_BODIES_SQL.items()
)
