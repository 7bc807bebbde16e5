"""Questions about the typed flag registry.

Every function takes the flags DataFrame (or the typed records of delivered
lines, which have the same attribute columns) and returns a lazy DataFrame.
Every row counts: repeated names and repeated content are not merged unless a
question groups by name. Names are exact text and sort in UTF-8 byte order.

Each ``*_SQL`` constant states the same result in DuckDB SQL over a ``flags``
view; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vexillo import operators as ops
from vexillo.functions import decode, known_code
from vexillo.schema import (
    ATTRIBUTES,
    COLOURS,
    LANDMASS_LABELS,
    LANDMASS_LABELS_AS_REPORTED,
    LANGUAGE_LABELS,
    ZONE_LABELS,
)


def _sql_labels(labels) -> str:
    return "[" + ", ".join("'" + label + "'" for label in labels) + "]"


def _label_counts(df: DataFrame, code: str, labels, what: str, out: str) -> DataFrame:
    # Count per code first (a fixed-width aggregate), then check and label the few groups.
    counts = ops.count_by(df, [code]).where(known_code(code, labels, what))
    return counts.select(decode(code, labels).alias(out), "n")


def landmass_counts(flags: DataFrame) -> DataFrame:
    """Rows per landmass, labelled the way the landmass report labels them (Americas swapped)."""
    return _label_counts(flags, "landmass", LANDMASS_LABELS_AS_REPORTED, "landmass", "landmass_name")


LANDMASS_COUNTS_SQL = f"""
SELECT {_sql_labels(LANDMASS_LABELS_AS_REPORTED)}[landmass] AS landmass_name, count(*) AS n
FROM flags GROUP BY landmass
"""


def landmass_counts_corrected(flags: DataFrame) -> DataFrame:
    """Rows per landmass with the code-list labels (1 NAmerica, 2 SAmerica)."""
    return _label_counts(flags, "landmass", LANDMASS_LABELS, "landmass", "landmass_name")


LANDMASS_COUNTS_CORRECTED_SQL = f"""
SELECT {_sql_labels(LANDMASS_LABELS)}[landmass] AS landmass_name, count(*) AS n
FROM flags GROUP BY landmass
"""


def zone_counts(flags: DataFrame) -> DataFrame:
    """Rows per geographic zone label."""
    return _label_counts(flags, "zone", ZONE_LABELS, "zone", "zone_name")


ZONE_COUNTS_SQL = f"""
SELECT {_sql_labels(ZONE_LABELS)}[zone] AS zone_name, count(*) AS n
FROM flags GROUP BY zone
"""


def language_counts(flags: DataFrame) -> DataFrame:
    """Rows per language label (entries, not speakers)."""
    return _label_counts(flags, "language", LANGUAGE_LABELS, "language", "language_name")


LANGUAGE_COUNTS_SQL = f"""
SELECT {_sql_labels(LANGUAGE_LABELS)}[language] AS language_name, count(*) AS n
FROM flags GROUP BY language
"""


def top_language(flags: DataFrame) -> DataFrame:
    """The language label with the most rows; ties go to the smallest label."""
    return language_counts(flags).orderBy(F.desc("n"), F.asc("language_name")).limit(1)


TOP_LANGUAGE_SQL = f"""
WITH language_counts AS ({LANGUAGE_COUNTS_SQL})
SELECT language_name, n FROM language_counts ORDER BY n DESC, language_name LIMIT 1
"""


def color_counts(flags: DataFrame) -> DataFrame:
    """Rows whose colour indicator is exactly 1, per colour; colours never present are absent."""
    return ops.indicator_counts(flags, COLOURS)


COLOR_COUNTS_SQL = """
SELECT color, count(*) AS n
FROM (UNPIVOT flags ON red, green, blue, gold, white, black, orange INTO NAME color VALUE present)
WHERE present = 1 GROUP BY color
"""


def top_color(flags: DataFrame) -> DataFrame:
    """The colour present on the most rows; ties go to the smallest colour name."""
    return color_counts(flags).orderBy(F.desc("n"), F.asc("color")).limit(1)


TOP_COLOR_SQL = f"""
WITH color_counts AS ({COLOR_COUNTS_SQL})
SELECT color, n FROM color_counts ORDER BY n DESC, color LIMIT 1
"""


def colour_counts_by_landmass(flags: DataFrame) -> DataFrame:
    """Per landmass code as stored, rows with each colour; absent pairs are left out."""
    return ops.indicator_counts(flags, COLOURS, ids=["landmass"])


COLOUR_COUNTS_BY_LANDMASS_SQL = """
SELECT landmass, color, count(*) AS n
FROM (UNPIVOT (SELECT landmass, red, green, blue, gold, white, black, orange FROM flags)
      ON red, green, blue, gold, white, black, orange INTO NAME color VALUE present)
WHERE present = 1 GROUP BY landmass, color
"""


def count_by_landmass_and_zone(flags: DataFrame) -> DataFrame:
    """Rows per (landmass, zone) code pair as stored."""
    return ops.count_by(flags, ["landmass", "zone"])


COUNT_BY_LANDMASS_AND_ZONE_SQL = """
SELECT landmass, zone, count(*) AS n FROM flags GROUP BY landmass, zone
"""


def largest_area_in_zone(flags: DataFrame, zone: int = 1) -> DataFrame:
    """The row of the zone with the greatest area; ties go to the smallest name."""
    return ops.arg_max(ops.where_code(flags, "zone", zone).select("name", "area"), "area", "name")


LARGEST_AREA_IN_ZONE_SQL = """
SELECT name, area FROM flags WHERE zone = 1 AND area IS NOT NULL ORDER BY area DESC, name LIMIT 1
"""


def largest_area_per_zone(flags: DataFrame) -> DataFrame:
    """Per zone code, the row with the greatest area; ties go to the smallest name."""
    return ops.best_per_group(flags, "zone", "area", "name", largest=True, largest_tie=False)


LARGEST_AREA_PER_ZONE_SQL = """
SELECT zone, min(name) FILTER (WHERE rk = 1) AS name, max(area) AS area
FROM (SELECT zone, name, area, rank() OVER (PARTITION BY zone ORDER BY area DESC) AS rk
      FROM flags WHERE area IS NOT NULL)
GROUP BY zone
"""


def least_populous_in_landmass(flags: DataFrame, landmass: int = 2) -> DataFrame:
    """The row of the landmass with the least population; ties go to the largest name."""
    return ops.arg_min(ops.where_code(flags, "landmass", landmass).select("name", "population"), "population", "name")


LEAST_POPULOUS_IN_LANDMASS_SQL = """
SELECT name, population FROM flags WHERE landmass = 2 AND population IS NOT NULL
ORDER BY population, name DESC LIMIT 1
"""


def least_populous_per_landmass(flags: DataFrame) -> DataFrame:
    """Per landmass code, the row with the least population; ties go to the largest name."""
    return ops.best_per_group(flags, "landmass", "population", "name", largest=False, largest_tie=True)


LEAST_POPULOUS_PER_LANDMASS_SQL = """
SELECT landmass, max(name) FILTER (WHERE rk = 1) AS name, min(population) AS population
FROM (SELECT landmass, name, population, rank() OVER (PARTITION BY landmass ORDER BY population) AS rk
      FROM flags WHERE population IS NOT NULL)
GROUP BY landmass
"""


def mainhue_mode(flags: DataFrame) -> DataFrame:
    """The most frequent main hue as stored, with its count; ties go to the smallest value."""
    return ops.most_frequent(flags, "mainhue")


MAINHUE_MODE_SQL = """
SELECT mainhue, count(*) AS n FROM flags WHERE mainhue IS NOT NULL
GROUP BY mainhue ORDER BY n DESC, mainhue LIMIT 1
"""


def bars_stripes_totals(flags: DataFrame) -> DataFrame:
    """Per name, the 64-bit sum of bars + stripes over rows where both are set."""
    return ops.sum_by(flags, ["name"], F.col("bars").cast("bigint") + F.col("stripes"))


BARS_STRIPES_TOTALS_SQL = """
SELECT name, CAST(sum(CAST(bars AS BIGINT) + stripes) AS BIGINT) AS total FROM flags GROUP BY name
"""


def top_bars_stripes(flags: DataFrame, k: int = 5) -> DataFrame:
    """The k names with the largest bars + stripes totals; ties by name, cut at k."""
    return ops.top_k(bars_stripes_totals(flags), "total", k, "name")


TOP_BARS_STRIPES_SQL = f"""
WITH totals AS ({BARS_STRIPES_TOTALS_SQL})
SELECT name, total FROM totals WHERE total IS NOT NULL ORDER BY total DESC, name LIMIT 5
"""


def icon_countries(flags: DataFrame, equals: int = 1) -> DataFrame:
    """Names whose non-null icon values sum to ``equals``."""
    return ops.keys_with_sum(flags, ["name"], "icon", equals, "icons")


ICON_COUNTRIES_SQL = """
SELECT name, CAST(sum(icon) AS BIGINT) AS icons FROM flags GROUP BY name HAVING sum(icon) = 1
"""


def icon_total(flags: DataFrame, equals: int = 1) -> DataFrame:
    """How many names ``icon_countries`` returns."""
    return ops.total_count(icon_countries(flags, equals))


ICON_TOTAL_SQL = f"SELECT count(*) AS n FROM ({ICON_COUNTRIES_SQL})"


def matching_corners(flags: DataFrame) -> DataFrame:
    """Rows whose top-left and bottom-right colours are set and exactly equal."""
    return ops.where_equal(flags, "topleft", "botright").select("name", "topleft", "botright")


MATCHING_CORNERS_SQL = """
SELECT name, topleft, botright FROM flags WHERE topleft = botright
"""


def matching_corners_total(flags: DataFrame) -> DataFrame:
    """How many rows ``matching_corners`` returns."""
    return ops.total_count(matching_corners(flags))


MATCHING_CORNERS_TOTAL_SQL = f"SELECT count(*) AS n FROM ({MATCHING_CORNERS_SQL})"


def corner_pair_counts(flags: DataFrame) -> DataFrame:
    """Rows per (topleft, botright) pair as stored; a null is its own value."""
    return ops.count_by(flags, ["topleft", "botright"])


CORNER_PAIR_COUNTS_SQL = """
SELECT topleft, botright, count(*) AS n FROM flags GROUP BY topleft, botright
"""


def circle_flags(flags: DataFrame) -> DataFrame:
    """Rows with at least one circle."""
    return ops.where_above(flags, "circles", 0).select("name", "circles")


CIRCLE_FLAGS_SQL = "SELECT name, circles FROM flags WHERE circles > 0"


def circle_flags_total(flags: DataFrame) -> DataFrame:
    """How many rows have at least one circle (rows, not circles)."""
    return ops.total_count(circle_flags(flags))


CIRCLE_FLAGS_TOTAL_SQL = f"SELECT count(*) AS n FROM ({CIRCLE_FLAGS_SQL})"


def circles_sum(flags: DataFrame) -> DataFrame:
    """The 64-bit sum of circles over the rows that have any."""
    return ops.total_sum(circle_flags(flags), "circles")


CIRCLES_SUM_SQL = f"SELECT CAST(coalesce(sum(circles), 0) AS BIGINT) AS n FROM ({CIRCLE_FLAGS_SQL})"


def icon_and_text(flags: DataFrame) -> DataFrame:
    """Rows whose icon and text indicators are both exactly 1."""
    return ops.where_all_set(flags, ["icon", "text"]).select("name", "icon", "text")


ICON_AND_TEXT_SQL = "SELECT name, icon, text FROM flags WHERE icon = 1 AND text = 1"


def icon_and_text_total(flags: DataFrame) -> DataFrame:
    """How many rows ``icon_and_text`` returns."""
    return ops.total_count(icon_and_text(flags))


ICON_AND_TEXT_TOTAL_SQL = f"SELECT count(*) AS n FROM ({ICON_AND_TEXT_SQL})"


def population_by_country(flags: DataFrame) -> DataFrame:
    """One population per name: the greatest non-null one, or null."""
    return ops.one_per_key(flags, ["name"], "population")


POPULATION_BY_COUNTRY_SQL = "SELECT name, max(population) AS population FROM flags GROUP BY name"


def population_ranked(flags: DataFrame) -> DataFrame:
    """``population_by_country`` with its 1-based place by population (nulls last), then name."""
    numbered, _ = ops.number_rows(
        population_by_country(flags),
        [F.desc_nulls_last("population"), F.asc("name")],
        out="position",
    )
    return numbered.select("name", "population", "position")


POPULATION_RANKED_SQL = f"""
SELECT name, population,
       CAST(row_number() OVER (ORDER BY population DESC NULLS LAST, name) AS INTEGER) AS position
FROM ({POPULATION_BY_COUNTRY_SQL})
"""


def population_latest_by_country(flags: DataFrame) -> DataFrame:
    """Per name, the entry recorded last (ties to the larger flag_id), with its population as is."""
    return ops.latest_per_key(
        flags, ["name"], ["flag_id", "recorded_at", "population"], ["recorded_at", "flag_id"]
    )


POPULATION_LATEST_BY_COUNTRY_SQL = """
SELECT name, flag_id, recorded_at, population
FROM (SELECT name, flag_id, recorded_at, population,
             row_number() OVER (PARTITION BY name ORDER BY recorded_at DESC, flag_id DESC) AS rn
      FROM flags)
WHERE rn = 1
"""


def rows_per_name(flags: DataFrame) -> DataFrame:
    """Per name, its number of rows and of distinct designs (the 29 other attributes; null equals null).

    Groups by the full design first, which spreads a very common name over
    many tasks, then adds up per name with a map-side combine.
    """
    designs = flags.groupBy("name", *ATTRIBUTES).agg(F.count(F.lit(1)).alias("_rows"))
    return designs.groupBy("name").agg(
        F.sum("_rows").cast("bigint").alias("n"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_designs"),
    )


ROWS_PER_NAME_SQL = f"""
SELECT name, CAST(sum(c) AS BIGINT) AS n, count(*) AS distinct_designs
FROM (SELECT name, count(*) AS c FROM flags GROUP BY name, {", ".join(ATTRIBUTES)})
GROUP BY name
"""


def flags_labelled(flags: DataFrame, code_lists: DataFrame) -> DataFrame:
    """Every entry with its landmass, zone and language labels from the code lists.

    A null code or one without a label fails the query.
    """
    out = flags.select("flag_id", "name", "landmass", "zone", "language")
    code_lists = ops.broadcast_if_small(code_lists.distinct(), max_rows=10_000)
    for code in ("landmass", "zone", "language"):
        out = ops.attach_label(out, code_lists, code, code, f"{code}_label")
    return out.select("flag_id", "name", "landmass_label", "zone_label", "language_label")


FLAGS_LABELLED_SQL = """
WITH labels AS (SELECT DISTINCT list_name, code, label FROM code_lists)
SELECT f.flag_id, f.name, l.label AS landmass_label, z.label AS zone_label, g.label AS language_label
FROM flags f
JOIN labels l ON l.list_name = 'landmass' AND l.code = f.landmass
JOIN labels z ON z.list_name = 'zone' AND z.code = f.zone
JOIN labels g ON g.list_name = 'language' AND g.code = f.language
"""


def approx_distinct_names(flags: DataFrame) -> DataFrame:
    """An estimate of the number of distinct names (exact up to 16,384 names)."""
    return ops.distinct_estimate(flags, "name")
