"""Ready-to-run jobs over a folder of tables (``<folder>/<table>.parquet``).

Each job takes a session and the folder, reads the tables it needs and
returns the result DataFrame without running it. The ``flags`` jobs work on
the typed registry; the ``flag_lines`` jobs validate the delivered lines
first and count each (file, offset) once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from vexillo.plans import analyses, deliveries, designs, ingest, registry, reports
from vexillo.plans.model import religion_from_design as _religion_from_design
from vexillo.session import checkpoint_dir
from vexillo.sources import read_code_lists, read_flag_lines, read_flags


# Typed registry questions.
def landmass_counts(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.landmass_counts(read_flags(spark, folder))


def landmass_counts_corrected(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.landmass_counts_corrected(read_flags(spark, folder))


def zone_counts(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.zone_counts(read_flags(spark, folder))


def language_counts(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.language_counts(read_flags(spark, folder))


def top_language(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.top_language(read_flags(spark, folder))


def color_counts(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.color_counts(read_flags(spark, folder))


def top_color(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.top_color(read_flags(spark, folder))


def colour_counts_by_landmass(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.colour_counts_by_landmass(read_flags(spark, folder))


def count_by_landmass_and_zone(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.count_by_landmass_and_zone(read_flags(spark, folder))


def largest_area_in_zone(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.largest_area_in_zone(read_flags(spark, folder))


def largest_area_per_zone(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.largest_area_per_zone(read_flags(spark, folder))


def least_populous_in_landmass(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.least_populous_in_landmass(read_flags(spark, folder))


def least_populous_per_landmass(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.least_populous_per_landmass(read_flags(spark, folder))


def mainhue_mode(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.mainhue_mode(read_flags(spark, folder))


def bars_stripes_totals(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.bars_stripes_totals(read_flags(spark, folder))


def top_bars_stripes(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.top_bars_stripes(read_flags(spark, folder))


def icon_countries(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.icon_countries(read_flags(spark, folder))


def icon_total(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.icon_total(read_flags(spark, folder))


def matching_corners(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.matching_corners(read_flags(spark, folder))


def matching_corners_total(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.matching_corners_total(read_flags(spark, folder))


def corner_pair_counts(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.corner_pair_counts(read_flags(spark, folder))


def circle_flags(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.circle_flags(read_flags(spark, folder))


def circle_flags_total(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.circle_flags_total(read_flags(spark, folder))


def circles_sum(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.circles_sum(read_flags(spark, folder))


def icon_and_text(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.icon_and_text(read_flags(spark, folder))


def icon_and_text_total(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.icon_and_text_total(read_flags(spark, folder))


def population_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.population_by_country(read_flags(spark, folder))


def population_ranked(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.population_ranked(read_flags(spark, folder))


def population_latest_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.population_latest_by_country(read_flags(spark, folder))


def rows_per_name(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.rows_per_name(read_flags(spark, folder))


def flags_labelled(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.flags_labelled(read_flags(spark, folder), read_code_lists(spark, folder))


def approx_distinct_names(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.approx_distinct_names(read_flags(spark, folder))


def religion_from_design(spark: SparkSession, folder: str) -> DataFrame:
    return _religion_from_design(read_flags(spark, folder))


# Delivered-line validation.
def flag_ingest(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.flag_ingest(read_flag_lines(spark, folder))


def flag_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.flag_quarantine(read_flag_lines(spark, folder))


def ingest_audit_by_file(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.ingest_audit_by_file(read_flag_lines(spark, folder))


def quarantine_counts_by_reason(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.quarantine_counts_by_reason(read_flag_lines(spark, folder))


def quarantine_by_file_and_reason(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.quarantine_by_file_and_reason(read_flag_lines(spark, folder))


def approx_name_heavy_hitters(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.approx_name_heavy_hitters(read_flag_lines(spark, folder))


# Reports over the valid delivered lines.
def _records(spark: SparkSession, folder: str, report: str | None = None) -> DataFrame:
    columns = reports.REPORT_FIELDS[report] if report else reports.REPORT_COLUMNS
    return reports.report_records(read_flag_lines(spark, folder), columns=columns)


def landmass_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.landmass_report(_records(spark, folder, "landmass_report"))


def bars_stripes_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.bars_stripes_report(_records(spark, folder, "bars_stripes_report"))


def icon_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.icon_report(_records(spark, folder, "icon_report"))


def corner_colour_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.corner_colour_report(_records(spark, folder, "corner_colour_report"))


def zone_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.zone_report(_records(spark, folder, "zone_report"))


def largest_area_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.largest_area_report(_records(spark, folder, "largest_area_report"))


def least_populous_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.least_populous_report(_records(spark, folder, "least_populous_report"))


def language_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.language_report(_records(spark, folder, "language_report"))


def colour_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.colour_report(_records(spark, folder, "colour_report"))


def circle_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.circle_report(_records(spark, folder, "circle_report"))


def icon_text_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.icon_text_report(_records(spark, folder, "icon_text_report"))


def population_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.population_report(_records(spark, folder, "population_report"))


def all_reports(spark: SparkSession, folder: str) -> DataFrame:
    return reports.all_reports(_records(spark, folder))


# Delivery quality.
def file_arrival_delays(spark: SparkSession, folder: str) -> DataFrame:
    return deliveries.file_arrival_delays(read_flag_lines(spark, folder))


def late_files(spark: SparkSession, folder: str) -> DataFrame:
    return deliveries.late_files(read_flag_lines(spark, folder))


def resent_file_changes(spark: SparkSession, folder: str) -> DataFrame:
    return deliveries.resent_file_changes(read_flag_lines(spark, folder))


def colour_word_variants(spark: SparkSession, folder: str) -> DataFrame:
    return deliveries.colour_word_variants(read_flags(spark, folder))


# Keeping the registry.
def _written(df: DataFrame, path: str | None) -> DataFrame:
    """Writes ``df`` to a new folder, by default one in the checkpoint folder, and reads it back."""
    path = path or f"{checkpoint_dir(df.sparkSession).rstrip('/')}/registry-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def registry_refresh(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    return _written(registry.registry_refresh(read_flags(spark, folder), read_flag_lines(spark, folder)), output)


def registry_history(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    return _written(registry.registry_history(read_flags(spark, folder)), output)


def lines_against_registry(spark: SparkSession, folder: str) -> DataFrame:
    return registry.lines_against_registry(read_flags(spark, folder), read_flag_lines(spark, folder))


def name_crosswalk(spark: SparkSession, folder: str) -> DataFrame:
    return registry.name_crosswalk(read_flags(spark, folder), read_flag_lines(spark, folder))


def name_near_misses(spark: SparkSession, folder: str) -> DataFrame:
    return registry.name_near_misses(read_flags(spark, folder), read_flag_lines(spark, folder))


def speakers_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return registry.speakers_by_month(read_flags(spark, folder), read_code_lists(spark, folder))


def flag_element_sets(spark: SparkSession, folder: str) -> DataFrame:
    return registry.flag_element_sets(read_flags(spark, folder))


# Comparing designs.
def closest_flags(spark: SparkSession, folder: str) -> DataFrame:
    return designs.closest_flags(read_flags(spark, folder))
