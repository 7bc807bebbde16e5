"""The registry questions on a seven-row table with repeated names, ties and byte ordering."""

from __future__ import annotations

import datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from py4j.protocol import Py4JJavaError

from tests.lines import lines_table
from vexillo.plans import analyses, ingest
from vexillo.schema import FIELD_NAMES, FLAGS_SCHEMA

# Invented entries: a repeated name (Twin), ties on area and population, and
# names whose byte order differs from dictionary order (UZ before Ua).
SEVEN = [
    "Alder,1,1,900,40,1,0,0,9,2,1,0,0,0,1,0,0,red,0,0,0,0,0,0,0,1,0,1,red,red",
    "Birch,2,1,900,7,2,0,3,2,2,1,0,1,0,0,0,0,blue,3,0,0,0,0,0,0,0,0,1,blue,red",
    "Cedar,2,3,950,7,2,0,0,5,2,0,1,0,0,1,0,0,green,0,0,0,0,0,0,0,1,0,0,green,green",
    "Twin,3,4,10,1,1,0,2,2,2,1,0,0,0,1,0,0,white,1,0,0,0,0,0,0,1,0,1,white,white",
    "Twin,3,4,10,2,1,0,0,3,2,1,0,0,0,1,0,0,white,1,0,0,0,0,0,0,1,0,1,white,white",
    "UZ,5,1,20,99,10,0,5,0,1,0,0,0,1,0,0,0,gold,0,0,0,0,0,0,0,0,0,0,gold,gold",
    "Ua,2,2,5000,30,2,0,0,5,2,0,0,1,0,0,1,0,black,0,0,0,0,0,0,0,0,0,0,black,blue",
]


def as_flags(spark, lines):
    records = ingest.flag_ingest(lines_table(spark, lines))
    start = datetime.datetime(2026, 1, 1)
    return records.select(
        F.col("offset").alias("flag_id"), *FIELD_NAMES, (F.lit(start) + F.make_interval(secs=F.col("offset"))).alias("recorded_at")
    )


@pytest.fixture(scope="module")
def flags(spark):
    return as_flags(spark, SEVEN).cache()


def ordered(df, *cols):
    return [tuple(r) for r in df.orderBy(*cols).collect()] if cols else [tuple(r) for r in df.collect()]


def test_landmass_counts_keep_the_swapped_labels(flags):
    assert ordered(analyses.landmass_counts(flags), "landmass_name") == [
        ("Asia", 1), ("Europe", 2), ("NAmerica", 3), ("SAmerica", 1)
    ]
    assert ordered(analyses.landmass_counts_corrected(flags), "landmass_name") == [
        ("Asia", 1), ("Europe", 2), ("NAmerica", 1), ("SAmerica", 3)
    ]


def test_zone_language_and_winners(flags):
    assert ordered(analyses.zone_counts(flags), "zone_name") == [("NE", 3), ("NW", 2), ("SE", 1), ("SW", 1)]
    assert ordered(analyses.language_counts(flags), "language_name") == [("English", 3), ("Other", 1), ("Spanish", 3)]
    assert ordered(analyses.top_language(flags)) == [("English", 3)]


def test_colours(flags):
    assert ordered(analyses.color_counts(flags), "color") == [
        ("black", 1), ("blue", 2), ("gold", 1), ("green", 1), ("red", 4), ("white", 4)
    ]
    assert ordered(analyses.top_color(flags)) == [("red", 4)]
    by_landmass = analyses.colour_counts_by_landmass(flags)
    totals = {r["color"]: r["n"] for r in by_landmass.groupBy("color").agg(F.sum("n").alias("n")).collect()}
    assert totals == dict(ordered(analyses.color_counts(flags)))


def test_top_bars_stripes_sums_repeats_and_cuts_ties(flags):
    assert ordered(analyses.top_bars_stripes(flags), F.desc("total"), "name") == [
        ("Alder", 9), ("Twin", 7), ("Birch", 5), ("Cedar", 5), ("UZ", 5)
    ]


def test_icon_names_drop_a_name_summing_to_two(flags):
    assert ordered(analyses.icon_countries(flags), "name") == [("Alder", 1), ("Cedar", 1)]
    assert ordered(analyses.icon_total(flags)) == [(2,)]


def test_listings_keep_repeated_rows(flags):
    assert sorted(ordered(analyses.matching_corners(flags))) == [
        ("Alder", "red", "red"), ("Cedar", "green", "green"), ("Twin", "white", "white"),
        ("Twin", "white", "white"), ("UZ", "gold", "gold"),
    ]
    assert ordered(analyses.matching_corners_total(flags)) == [(5,)]
    assert sorted(ordered(analyses.circle_flags(flags))) == [("Birch", 3), ("Twin", 1), ("Twin", 1)]
    assert ordered(analyses.circle_flags_total(flags)) == [(3,)]
    assert ordered(analyses.circles_sum(flags)) == [(5,)]
    assert sorted(ordered(analyses.icon_and_text(flags))) == [("Alder", 1, 1), ("Twin", 1, 1), ("Twin", 1, 1)]
    assert ordered(analyses.icon_and_text_total(flags)) == [(3,)]


def test_area_and_population_winners(flags):
    assert ordered(analyses.largest_area_in_zone(flags)) == [("Alder", 900)]
    assert ordered(analyses.least_populous_in_landmass(flags)) == [("Cedar", 7)]
    per_zone = {r["zone"]: (r["name"], r["area"]) for r in analyses.largest_area_per_zone(flags).collect()}
    assert per_zone == {1: ("Alder", 900), 2: ("Ua", 5000), 3: ("Cedar", 950), 4: ("Twin", 10)}
    per_landmass = {r["landmass"]: (r["name"], r["population"]) for r in analyses.least_populous_per_landmass(flags).collect()}
    assert per_landmass == {1: ("Alder", 40), 2: ("Cedar", 7), 3: ("Twin", 1), 5: ("UZ", 99)}


def test_population_by_name_in_byte_order_and_ranked(flags):
    assert ordered(analyses.population_by_country(flags), "name") == [
        ("Alder", 40), ("Birch", 7), ("Cedar", 7), ("Twin", 2), ("UZ", 99), ("Ua", 30)
    ]
    assert ordered(analyses.population_ranked(flags), "position") == [
        ("UZ", 99, 1), ("Alder", 40, 2), ("Ua", 30, 3), ("Birch", 7, 4), ("Cedar", 7, 5), ("Twin", 2, 6)
    ]


def test_latest_entry_per_name(flags):
    latest = {r["name"]: r["population"] for r in analyses.population_latest_by_country(flags).collect()}
    assert latest["Twin"] == 2


def test_rows_per_name_counts_designs(spark, flags):
    doubled = flags.unionByName(flags.where(F.col("name") == "Alder").withColumn("flag_id", F.lit(99).cast("bigint")))
    got = {r["name"]: (r["n"], r["distinct_designs"]) for r in analyses.rows_per_name(doubled).collect()}
    assert got["Alder"] == (2, 1)
    assert got["Twin"] == (2, 2)
    assert sum(n for n, _ in got.values()) == doubled.count()


def test_mode_and_pairs(flags):
    assert ordered(analyses.mainhue_mode(flags)) == [("white", 2)]
    pairs = {(r["topleft"], r["botright"]): r["n"] for r in analyses.corner_pair_counts(flags).collect()}
    assert pairs[("white", "white")] == 2 and pairs[("black", "blue")] == 1


def test_empty_input(spark, flags):
    empty = flags.limit(0)
    assert ordered(analyses.icon_total(empty)) == [(0,)]
    assert ordered(analyses.circles_sum(empty)) == [(0,)]
    assert ordered(analyses.matching_corners_total(empty)) == [(0,)]
    assert analyses.zone_counts(empty).count() == 0
    assert analyses.top_language(empty).count() == 0
    assert analyses.largest_area_in_zone(empty).count() == 0
    assert analyses.top_color(empty).count() == 0


def test_unknown_or_null_codes_fail(spark, flags):
    bad = flags.withColumn("zone", F.when(F.col("name") == "UZ", F.lit(9)).otherwise(F.col("zone")))
    with pytest.raises((PySparkException, Py4JJavaError)):
        analyses.zone_counts(bad).collect()
    assert ordered(analyses.largest_area_in_zone(bad)) == [("Alder", 900)]
    null_language = flags.withColumn("language", F.lit(None).cast("int"))
    with pytest.raises((PySparkException, Py4JJavaError)):
        analyses.language_counts(null_language).collect()


def test_nulls_never_win_or_count(spark):
    schema = FLAGS_SCHEMA
    base = {f.name: 0 for f in schema.fields}
    base.update(flag_id=1, name="A", landmass=2, zone=1, language=1, recorded_at=datetime.datetime(2026, 1, 1))
    rows = [
        dict(base, flag_id=1, name="A", area=None, population=None, bars=None, icon=None),
        dict(base, flag_id=2, name="B", area=5, population=3, bars=2, stripes=1, icon=1),
    ]
    df = spark.createDataFrame([tuple(r[f.name] for f in schema.fields) for r in rows], schema)
    assert ordered(analyses.largest_area_in_zone(df)) == [("B", 5)]
    assert ordered(analyses.least_populous_in_landmass(df)) == [("B", 3)]
    totals = dict(ordered(analyses.bars_stripes_totals(df)))
    assert totals == {"A": None, "B": 3}
    assert ordered(analyses.top_bars_stripes(df)) == [("B", 3)]
    assert ordered(analyses.icon_countries(df)) == [("B", 1)]
    assert dict(ordered(analyses.population_by_country(df))) == {"A": None, "B": 3}


def test_sums_do_not_wrap(spark):
    line = SEVEN[0].split(",")
    line[7], line[8] = "2147483647", "2147483647"
    flags = as_flags(spark, [",".join(line)])
    assert ordered(analyses.bars_stripes_totals(flags)) == [("Alder", 4294967294)]


def test_labels_from_code_lists(spark, flags):
    code_lists = spark.createDataFrame(
        [("landmass", i + 1, x) for i, x in enumerate(["NAmerica", "SAmerica", "Europe", "Africa", "Asia", "Oceania"])]
        + [("zone", i + 1, x) for i, x in enumerate(["NE", "SE", "SW", "NW"])]
        + [("language", i + 1, f"L{i + 1}") for i in range(10)]
        + [("zone", 1, "NE")],
        "list_name string, code int, label string",
    )
    labelled = {r["name"]: (r["landmass_label"], r["zone_label"]) for r in analyses.flags_labelled(flags, code_lists).collect()}
    assert labelled["Alder"] == ("NAmerica", "NE")
    assert analyses.flags_labelled(flags, code_lists).count() == flags.count()
    missing = code_lists.where(~((F.col("list_name") == "zone") & (F.col("code") == 4)))
    with pytest.raises((PySparkException, Py4JJavaError)):
        analyses.flags_labelled(flags, missing).collect()


def test_zone_with_only_zero_areas_gives_its_first_name(spark):
    lines = [SEVEN[i].replace(",900,", ",0,").replace(",20,", ",0,") for i in (0, 1, 5)]
    flags = as_flags(spark, lines)
    assert ordered(analyses.largest_area_in_zone(flags)) == [("Alder", 0)]
