"""Plan shape: filters and column pruning reach the scan, no Python in the plans, bounded top-k."""

from __future__ import annotations

import pytest

from vexillo import jobs
from vexillo.plans import registry
from vexillo.sources import read_flag_lines, read_flags


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


def test_filter_and_columns_reach_the_scan(spark, folder):
    text = plan(jobs.largest_area_in_zone(spark, folder))
    assert "PushedFilters: [IsNotNull(zone), EqualTo(zone,1)" in text
    assert "ReadSchema: struct<name:string,zone:int,area:int>" in text
    assert "TakeOrderedAndProject" in text


def test_top_k_is_bounded(spark, folder):
    assert "TakeOrderedAndProject" in plan(jobs.top_bars_stripes(spark, folder))


def test_counts_combine_before_the_shuffle(spark, folder):
    text = plan(jobs.zone_counts(spark, folder))
    assert "partial_count" in text
    assert "ReadSchema: struct<zone:int>" in text


@pytest.mark.parametrize(
    "job",
    [jobs.zone_counts, jobs.color_counts, jobs.rows_per_name, jobs.flag_ingest, jobs.flag_quarantine,
     jobs.zone_report, jobs.ingest_audit_by_file, jobs.population_latest_by_country],
)
def test_no_python_evaluation(spark, folder, job):
    text = plan(job(spark, folder))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in text


def test_line_jobs_read_only_what_they_use(spark, folder):
    assert "ReadSchema: struct<file:string,offset:bigint,line:string>" in plan(jobs.flag_ingest(spark, folder))


@pytest.mark.parametrize(
    "job", [jobs.zone_report, jobs.flag_quarantine, jobs.quarantine_counts_by_reason, jobs.ingest_audit_by_file]
)
def test_lines_are_parsed_before_they_are_shuffled(spark, folder, job):
    text = plan(job(spark, folder))
    # Plans read from the result down to the scan.
    assert text.rindex("Exchange hashpartitioning(") < text.index("Generate explode")
    assert "REPARTITION_BY_COL" not in text


def test_rows_stay_in_place_for_the_best_row_per_group(spark, folder):
    text = plan(jobs.largest_area_per_zone(spark, folder))
    assert text.rindex("Exchange hashpartitioning(") < text.index("BroadcastHashJoin")


def test_whole_records_are_compared_only_at_the_newest_time_of_their_name(spark, data_root):
    text = plan(registry.registry_refresh(read_flags(spark, f"{data_root}/sf0.001"), read_flag_lines(spark, f"{data_root}/sf0.001")))
    # Plans read from the result down to the scan.
    assert text.index("SortAggregate") < text.index("HashJoin") < text.index("HashAggregate")
