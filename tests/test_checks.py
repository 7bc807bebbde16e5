"""Bad or unusual values: unknown codes, odd dates and names, new words, folders that exist."""

from __future__ import annotations

import datetime

import pytest

from tests.lines import lines_table, record
from vexillo import operators as ops
from vexillo.plans import analyses, deliveries, ingest, model


@pytest.mark.parametrize("job", [analyses.landmass_counts, analyses.zone_counts, analyses.language_counts])
@pytest.mark.parametrize("code", [None, 99])
def test_bad_codes_fail_even_if_no_label_is_read(spark, job, code):
    bad = spark.createDataFrame([(code, code, code)], "landmass int, zone int, language int")
    for unread in (lambda: job(bad).count(), lambda: job(bad).select("n").collect()):
        with pytest.raises(Exception, match="unknown .* code"):
            unread()


def test_missing_labels_fail_even_if_none_is_read(spark):
    flags = spark.createDataFrame([(1, "A", 1, 1, None)], "flag_id long, name string, landmass int, zone int, language int")
    lists = spark.createDataFrame(
        [("landmass", 1, "x"), ("zone", 1, "y"), ("language", 1, "z")], "list_name string, code int, label string"
    )
    with pytest.raises(Exception, match="no language label"):
        analyses.flags_labelled(flags, lists).count()
    assert analyses.flags_labelled(flags.fillna(1), lists).count() == 1


def test_the_empty_name_counts(spark):
    names = spark.createDataFrame([("",), ("a",), ("b",), (None,)], "name string")
    assert ops.distinct_estimate(names, "name").first()["n"] == 3


def test_impossible_dates_have_no_delay_and_time_zones_do_not_matter(spark):
    # Invented paths, one with a day that does not exist.
    arrived = datetime.datetime(2026, 3, 1, 20, tzinfo=datetime.timezone.utc)
    lines = lines_table(spark, ["x"], file="inbox/2026/02/31/a.txt", arrived=arrived).unionByName(
        lines_table(spark, ["x"], file="inbox/2026/03/01/b.txt", arrived=arrived)
    )
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        delays = {r["file"][-5:]: r["delay_days"] for r in deliveries.file_arrival_delays(lines).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert delays == {"a.txt": None, "b.txt": 0}


def test_only_file_names_mark_resent_files(spark):
    folder = "inbox-resent.d/2026/03/01"
    lines = lines_table(spark, ["a", "b"], file=f"{folder}/x.txt").unionByName(
        lines_table(spark, ["a", "c", "d"], file=f"{folder}/x-resent.txt")
    )
    (row,) = deliveries.resent_file_changes(lines).collect()
    assert tuple(row) == (f"{folder}/x-resent.txt", f"{folder}/x.txt", 3, 1, 1, 1)


def test_the_model_takes_many_words_and_negative_codes(spark):
    columns = ", ".join(f"{c} int" for c in model.DESIGN_COUNTS)
    rows = [(i, -1 if i % 7 == 0 else i % 3, *[i % 5] * len(model.DESIGN_COUNTS), *[f"colour{i % 90}"] * 3) for i in range(400)]
    flags = spark.createDataFrame(rows, f"flag_id long, religion int, {columns}, mainhue string, topleft string, botright string")
    predicted = model.religion_from_design(flags).collect()
    assert len(predicted) == 400 and {r["predicted"] for r in predicted} <= {-1, 0, 1, 2}


def test_ingest_refuses_before_writing(spark, scratch):
    spark.range(1).write.parquet(f"{scratch}/quarantine")
    with pytest.raises(FileExistsError):
        ingest.write_ingest(lines_table(spark, [record()]), f"{scratch}/records", f"{scratch}/quarantine")
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        spark.read.parquet(f"{scratch}/records")
