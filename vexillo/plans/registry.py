"""Keeping the registry: refreshing it from deliveries, its history, spellings of names, and what it says over time.

Each ``*_SQL`` constant states the same result in DuckDB SQL; the tests
compare the two. No step gathers all entries of one name in a single task: a
name may carry a large share of all rows.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vexillo import operators as ops
from vexillo.functions import parse_lines
from vexillo.plans.ingest import VALID_LINES_SQL, by_line, classified_lines, valid_records
from vexillo.schema import ATTRIBUTES, COLOURS
from vexillo.sources.tables import stored_once

#: Code lists of up to this many rows are sent to every executor.
MAX_BROADCAST_CODES = 100_000
#: A flag has these elements if the column is 1, or if it is above 0.
INDICATOR_ELEMENTS = (*COLOURS, "crescent", "triangle", "icon", "animate", "text")
COUNTED_ELEMENTS = ("bars", "stripes", "circles", "crosses", "saltires", "quarters", "sunstars")

_ATTRIBUTES_SQL = ", ".join(ATTRIBUTES)


def _utc_day(time: str) -> Column:
    """Days since the epoch in UTC, whatever the session's time zone."""
    return F.floor(F.unix_micros(time) / 86_400_000_000).cast("int")


def registry_refresh(flags: DataFrame, lines: DataFrame) -> DataFrame:
    """The newest record of every name in the registry or the valid delivered lines, and what became of the name.

    A line dates from its arrival and beats an entry of the same time; then
    the greatest file and offset, or ``flag_id``, decides. Copies of a line
    cannot change the result, so they are not removed first. The newest time of
    every name is found first; only records of that time are compared whole.
    """
    valid = classified_lines(lines).where("reason IS NULL").select("name", F.col("arrived_at").alias("as_of"), F.lit(True).alias("delivered"))
    times = flags.select("name", F.col("recorded_at").alias("as_of"), F.lit(False).alias("delivered")).unionByName(valid)
    newest = times.groupBy("name").agg(F.max("as_of").alias("as_of"), F.bool_and("delivered").alias("unknown"))

    def at_newest(rows: DataFrame, name: Column, time: str) -> DataFrame:
        # Whole records are wide, so the names' times are held in memory and the records pass by unsorted.
        times = newest.select(F.struct("name", "as_of").alias("_newest"), "unknown").hint("shuffle_hash")
        return rows.withColumn("_at", F.struct(name.alias("name"), F.col(time).alias("as_of"))).join(times, F.col("_at") == F.col("_newest"))

    entries = at_newest(flags, F.col("name"), "recorded_at").select(
        "name", "unknown", F.col("recorded_at").alias("as_of"), F.lit(False).alias("delivered"),
        F.lit("").alias("file"), F.col("flag_id").alias("place"), *ATTRIBUTES,
    )
    latest = at_newest(lines, F.substring_index("line", ",", 1), "arrived_at")
    latest = parse_lines(latest, "line", keep=("file", "offset", "arrived_at", "unknown")).where("reason IS NULL").select(
        "name", "unknown", F.col("arrived_at").alias("as_of"), F.lit(True).alias("delivered"),
        "file", F.col("offset").alias("place"), *ATTRIBUTES,
    )
    record = F.struct("as_of", "delivered", "file", "place", *ATTRIBUTES)
    newest_records = entries.unionByName(latest).groupBy("name", "unknown").agg(F.max(record).alias("newest"))
    status = F.when(F.col("unknown"), "new").when(F.col("newest.delivered"), "updated").otherwise("kept")
    return newest_records.select("name", status.alias("status"), "newest.as_of", *(f"newest.{c}" for c in ATTRIBUTES))


REGISTRY_REFRESH_SQL = f"""
WITH {VALID_LINES_SQL},
records AS (
  SELECT name, recorded_at AS as_of, false AS delivered, '' AS file, flag_id AS place, {_ATTRIBUTES_SQL} FROM flags
  UNION ALL SELECT name, arrived_at, true, file, "offset", {_ATTRIBUTES_SQL} FROM valid),
known AS (SELECT *, bool_and(delivered) OVER (PARTITION BY name) AS unknown FROM records)
SELECT name, CASE WHEN unknown THEN 'new' WHEN delivered THEN 'updated' ELSE 'kept' END AS status, as_of, {_ATTRIBUTES_SQL}
FROM known
QUALIFY row_number() OVER (PARTITION BY name ORDER BY as_of DESC, delivered DESC, file DESC, place DESC) = 1
"""


def registry_history(flags: DataFrame) -> DataFrame:
    """Every version of every name's record, and from when until when it held.

    Consecutive entries with equal attributes are one version. Entries are
    ordered within a name and day; one summary row per name and day then
    carries positions, versions and neighbours across days.
    """
    within = Window.partitionBy("name", "day")
    across = Window.partitionBy("name").orderBy("day")
    earlier = across.rowsBetween(Window.unboundedPreceding, -1)
    entries = flags.select("name", _utc_day("recorded_at").alias("day"), "recorded_at", "flag_id", F.struct(*ATTRIBUTES).alias("record"))

    days = entries.groupBy("name", "day").agg(F.count("*").alias("n"), F.max(F.struct("recorded_at", "flag_id", "record")).alias("last"))
    days = days.select(
        "name", "day",
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"),
        F.sum("n").over(Window.partitionBy("name")).alias("total"),
        F.lag("last.record").over(across).alias("record_before"),
    )
    in_order = within.orderBy("recorded_at", "flag_id")
    placed = entries.withColumns({"at": F.row_number().over(in_order), "previous": F.lag("record").over(in_order)})
    placed = placed.join(days, ["name", "day"]).withColumn("position", F.col("before") + F.col("at"))
    previous = F.when(F.col("at") == 1, F.col("record_before")).otherwise(F.col("previous"))
    starts = placed.where(~F.col("record").eqNullSafe(previous)).select("name", "day", "recorded_at", "flag_id", "record", "position", "total")

    start = F.struct("position", "recorded_at")
    days = starts.groupBy("name", "day").agg(F.count("*").alias("n"), F.min(start).alias("first"))
    days = days.select(
        "name", "day", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("versions_before"), F.lead("first").over(across).alias("next_day")
    )
    by_position = within.orderBy("position")
    versions = starts.withColumns({"at": F.row_number().over(by_position), "following": F.lead(start).over(by_position)})
    versions = versions.join(days, ["name", "day"]).withColumn("following", F.coalesce("following", "next_day"))
    return versions.select(
        "flag_id",
        "name",
        (F.col("versions_before") + F.col("at")).alias("version"),
        F.col("recorded_at").alias("valid_from"),
        F.col("following.recorded_at").alias("valid_to"),
        (F.coalesce("following.position", F.col("total") + 1) - F.col("position")).alias("entries"),
        "record.*",
    )


REGISTRY_HISTORY_SQL = f"""
WITH marked AS (
  SELECT *, row_number() OVER w AS position, count(*) OVER (PARTITION BY name) AS total,
         row({_ATTRIBUTES_SQL}) IS DISTINCT FROM lag(row({_ATTRIBUTES_SQL})) OVER w AS starts
  FROM flags WINDOW w AS (PARTITION BY name ORDER BY recorded_at, flag_id))
SELECT flag_id, name, row_number() OVER v AS version, recorded_at AS valid_from, lead(recorded_at) OVER v AS valid_to,
       coalesce(lead(position) OVER v, total + 1) - position AS entries, {_ATTRIBUTES_SQL}
FROM marked WHERE starts WINDOW v AS (PARTITION BY name ORDER BY position)
"""


_DIFFERING_SQL = ", ".join(f"CASE WHEN v.{c} IS DISTINCT FROM f.{c} THEN '{c}' END" for c in ATTRIBUTES)
LINES_AGAINST_REGISTRY_SQL = f"""
WITH {VALID_LINES_SQL},
entries AS (SELECT * FROM flags QUALIFY row_number() OVER (PARTITION BY name, recorded_at ORDER BY flag_id DESC) = 1)
SELECT v.file, v."offset", v.name, f.flag_id, CASE WHEN f.flag_id IS NOT NULL THEN concat_ws(',', {_DIFFERING_SQL}) END AS differing
FROM valid v ASOF LEFT JOIN entries f ON v.name = f.name AND v.arrived_at >= f.recorded_at
"""


def speakers_by_month(flags: DataFrame, code_lists: DataFrame) -> DataFrame:
    """Names and people (millions) per language at the end of every UTC month, by each name's latest entry.

    A name's entry adds to its language in its month and is taken off again
    in the month that brings the name's next one. Running totals of these
    changes, one small table of months and languages, give the result.
    """
    day = F.date_from_unix_date(_utc_day("recorded_at"))
    labelled = ops.attach_label(flags, ops.broadcast_if_small(code_lists, MAX_BROADCAST_CODES), "language", "language", "language_name")
    last = labelled.groupBy("name", (F.year(day) * 12 + F.month(day) - 1).alias("month")).agg(
        F.max(F.struct("recorded_at", "flag_id", "language_name", F.coalesce("population", F.lit(0)).cast("bigint").alias("people"))).alias("e")
    )
    until = F.lead("month").over(Window.partitionBy("name").orderBy("month"))
    held = last.select("month", until.alias("until"), "e.language_name", "e.people")
    began = F.struct("month", F.lit(1).alias("names"), "people")
    ended = F.struct(F.col("until").alias("month"), F.lit(-1).alias("names"), (-F.col("people")).alias("people"))
    changes = held.select("language_name", F.explode(F.array(began, ended)).alias("c")).where("c.month IS NOT NULL")
    changes = changes.groupBy("language_name", "c.month").agg(F.sum("c.names").alias("names"), F.sum("c.people").alias("people"))

    language = Window.partitionBy("language_name").orderBy("month")
    latest = F.max("month").over(Window.partitionBy())
    totals = changes.select(
        "language_name", "month", F.sum("names").over(language).alias("names"), F.sum("people").over(language).alias("people"),
        F.coalesce(F.lead("month").over(language) - 1, latest).alias("through"),
    )
    monthly = totals.where("names > 0").select("language_name", "names", "people", F.explode(F.sequence("month", "through")).alias("month"))
    return monthly.select(F.format_string("%04d-%02d", F.floor(F.col("month") / 12), F.col("month") % 12 + 1).alias("month"), "language_name", "names", "people")


SPEAKERS_BY_MONTH_SQL = """
WITH entries AS (SELECT *, timezone('UTC', recorded_at) AS t FROM flags),
months AS (
  SELECT unnest(generate_series(date_trunc('month', min(t)), date_trunc('month', max(t)), INTERVAL 1 MONTH)) AS m FROM entries),
current AS (
  SELECT m, name, language, population FROM months JOIN entries ON t < m + INTERVAL 1 MONTH
  QUALIFY row_number() OVER (PARTITION BY m, name ORDER BY t DESC, flag_id DESC) = 1)
SELECT strftime(m, '%Y-%m') AS month, label AS language_name, count(*) AS names, CAST(sum(coalesce(population, 0)) AS BIGINT) AS people
FROM current JOIN code_lists ON list_name = 'language' AND code = language
GROUP BY m, label
"""


def folded_name(name: str) -> str:
    """``name`` without accents, case and outer spaces."""
    plain = "".join(c for c in unicodedata.normalize("NFD", name) if unicodedata.category(c) != "Mn")
    return plain.lower().strip(" ")


def _folded(name: str) -> Column:
    @F.pandas_udf("string")
    def fold(names: pd.Series) -> pd.Series:
        return names.map(folded_name)

    return fold(name)


def name_crosswalk(flags: DataFrame, lines: DataFrame) -> DataFrame:
    """Every spelling of a name, its records, and the main spelling among those equal but for accents, case and outer spaces.

    The main spelling has the most records, then the smallest text. Names
    are counted first, so only distinct ones are folded and compared.
    """
    names = flags.select("name").unionAll(valid_records(lines, ["name"]).select("name"))
    spellings = names.groupBy("name").agg(F.count("*").alias("records")).withColumn("folded", _folded("name"))
    main = spellings.groupBy("folded").agg(F.min(F.struct(-F.col("records"), "name")).alias("main"))
    return spellings.join(main, "folded").select("name", F.col("main.name").alias("main_name"), "records")


def name_near_misses(flags: DataFrame, lines: DataFrame) -> DataFrame:
    """Main names that may be misspellings: for each the more common one within two edits.

    Main names are those of ``name_crosswalk``, with the records of all their
    spellings, compared without accents, case and outer spaces. Fewer edits
    come first, then more records, then the smaller name.
    """
    main = name_crosswalk(flags, lines).groupBy("main_name").agg(F.sum("records").alias("records"))
    main = main.select(F.col("main_name").alias("name"), "records", _folded("main_name").alias("text"))
    ranked, _ = ops.number_rows(main, [F.desc("records"), "name"], "position")
    ranked = stored_once(ranked.withColumn("position", F.col("position").cast("long")))
    likely = ranked.select(F.col("position").alias("earlier"), F.col("name").alias("likely_name"), F.col("records").alias("likely_records"))
    near = ops.nearest_earlier(ranked.select("position", "text"))
    return ranked.join(near, "position").join(likely, "earlier").select("name", "records", "likely_name", "edits", "likely_records")


def flag_element_sets(flags: DataFrame, least_share: float = 0.05) -> DataFrame:
    """Sets of two or more colours and design elements that at least ``least_share`` of all flags have together.

    ``lift`` compares the set's share with what independent elements would give.
    """
    present = {e: F.col(e) == 1 for e in INDICATOR_ELEMENTS} | {e: F.col(e) > 0 for e in COUNTED_ELEMENTS}
    counts = flags.agg(F.count("*").alias("flags"), *(F.count_if(has).alias(e) for e, has in present.items())).first()
    total = max(counts["flags"], 1)
    # The miner keeps its baskets in memory.
    baskets = ops.in_small_parts(flags.select("flag_id", *present), total, "flag_id")
    items = baskets.select(F.array_compact(F.array(*(F.when(has, F.lit(e)) for e, has in present.items()))).alias("items"))
    # Slightly below the share, because the miner rounds up; the exact bound follows.
    found = FPGrowth(itemsCol="items", minSupport=least_share * (1 - 1e-9)).fit(items).freqItemsets
    shares = F.create_map(*(F.lit(v) for e in present for v in (e, counts[e] / total)))
    share = F.col("freq") / F.lit(total)
    expected = F.aggregate("items", F.lit(1.0), lambda product, e: product * shares[e])
    return found.where((F.size("items") > 1) & (share >= least_share)).select(
        F.concat_ws(",", F.array_sort("items")).alias("elements"), F.size("items").alias("size"), F.col("freq").alias("n"), (share / expected).alias("lift")
    )
