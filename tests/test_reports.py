"""Report layout, order and the file-to-folder entry points."""

from __future__ import annotations

import glob
import os

import pytest

from tests.lines import lines_table
from tests.test_analyses import SEVEN
from vexillo.plans import reports
from vexillo.plans.reports import REPORTS, report_records, run_all_reports, run_report

BAD = ["", "name,landmass", "Broken,9,1,0,0,1,0,0,0,0,0,0,0,0,0,0,0,red,0,0,0,0,0,0,0,0,0,0,red,red"]

EXPECTED = {
    "landmass_report": ["Asia\t1", "Europe\t2", "NAmerica\t3", "SAmerica\t1"],
    "zone_report": ["NE\t3", "NW\t2", "SE\t1", "SW\t1"],
    "bars_stripes_report": ["Alder\t9", "Twin\t7", "Birch\t5", "Cedar\t5", "UZ\t5"],
    "icon_report": ["Alder\t1", "Cedar\t1", "Total Icon Count\t2"],
    "corner_colour_report": [
        "Alder\tred\tred", "Cedar\tgreen\tgreen", "Twin\twhite\twhite", "Twin\twhite\twhite",
        "UZ\tgold\tgold", "Total Count\t5",
    ],
    "largest_area_report": ["Alder\t900"],
    "least_populous_report": ["Cedar\t7"],
    "language_report": ["English\t3", "Other\t1", "Spanish\t3", "", "Largest speaking language: English\t3"],
    "colour_report": [
        "black\t1", "blue\t2", "gold\t1", "green\t1", "red\t4", "white\t4", "", "Largest used color: red\t4"
    ],
    "circle_report": ["Birch\t3", "Twin\t1", "Twin\t1", "Total Count of circles in all flags: \t3"],
    "icon_text_report": [
        "Alder\t1\t1", "Twin\t1\t1", "Twin\t1\t1", "Total Count of countries which have both icon and text: \t3"
    ],
    "population_report": ["Alder\t40", "Birch\t7", "Cedar\t7", "Twin\t2", "UZ\t99", "Ua\t30"],
}

EMPTY = {
    "icon_report": ["Total Icon Count\t0"],
    "corner_colour_report": ["Total Count\t0"],
    "circle_report": ["Total Count of circles in all flags: \t0"],
    "icon_text_report": ["Total Count of countries which have both icon and text: \t0"],
}


@pytest.fixture(scope="module")
def records(spark):
    return report_records(lines_table(spark, SEVEN + BAD)).cache()


def texts(df):
    got = [(r["line_no"], r["text"]) for r in df.orderBy("line_no").collect()]
    assert [n for n, _ in got] == list(range(1, len(got) + 1))
    return [t for _, t in got]


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_report_lines(records, name):
    assert texts(REPORTS[name](records)) == EXPECTED[name]


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_report_on_no_valid_lines(spark, name):
    empty = report_records(lines_table(spark, BAD))
    assert texts(REPORTS[name](empty)) == EMPTY.get(name, [])


def test_numbering_spans_many_partitions(spark):
    many = [SEVEN[0].replace("Alder", f"N{i:05d}") for i in range(3000)]
    recs = report_records(lines_table(spark, many).repartition(16))
    got = texts(reports.population_report(recs))
    assert got == [f"N{i:05d}\t40" for i in range(3000)]


def _written(path):
    lines = []
    for part in sorted(glob.glob(f"{path}/part-*")):
        with open(part, encoding="utf-8") as fh:
            lines += fh.read().split("\n")[:-1]
    return lines


def _deliver(folder, lines):
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/flags-00000001.txt", "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")


def test_run_report_writes_a_new_folder(spark, scratch):
    _deliver(f"{scratch}/in", SEVEN + BAD)
    out = f"{scratch}/out/circles"
    run_report(spark, "circle_report", f"{scratch}/in", out)
    assert _written(out) == EXPECTED["circle_report"]
    with pytest.raises(FileExistsError):
        run_report(spark, "circle_report", f"{scratch}/in", out)


def test_a_long_written_report_is_in_order_and_splits_a_common_name(spark, scratch):
    lines = [SEVEN[0].replace("Alder", "Hot" if i % 2 else f"N{i:05d}") for i in range(4000)]
    _deliver(f"{scratch}/in", lines)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # else a report this small is one file
    try:
        run_report(spark, "corner_colour_report", f"{scratch}/in", f"{scratch}/out")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    written = _written(f"{scratch}/out")
    same = [line.split(",")[0] for line in lines if line.split(",")[28] == line.split(",")[29]]
    assert [line.split("\t")[0] for line in written[:-1]] == sorted(same) and written[-1] == f"Total Count\t{len(same)}"
    with_hot = [part for part in glob.glob(f"{scratch}/out/part-*") if "Hot" in open(part, encoding="utf-8").read()]
    assert len(with_hot) > 2


def test_run_all_reports_writes_each_folder(spark, scratch):
    _deliver(f"{scratch}/in", SEVEN + BAD)
    run_all_reports(spark, f"{scratch}/in", f"{scratch}/all", single_file=True)
    for name in REPORTS:
        assert _written(f"{scratch}/all/{name}") == EXPECTED[name]
    with pytest.raises(FileExistsError):
        run_all_reports(spark, f"{scratch}/in", f"{scratch}/all")


def test_all_reports_holds_every_report(records):
    everything = reports.all_reports(records)
    for name in REPORTS:
        assert texts(everything.where(everything.report == name).drop("report")) == EXPECTED[name]


def test_write_tsv_keeps_spaces_and_refuses_existing(spark, scratch):
    from vexillo.sources import write_tsv

    df = spark.createDataFrame([("Total Count: ", 3, None), ("b", 4, "x")], "a string, n int, c string")
    write_tsv(df.orderBy("n"), f"{scratch}/tsv", single_file=True)
    assert _written(f"{scratch}/tsv") == ["Total Count: \t3\t", "b\t4\tx"]
    with pytest.raises(Exception):
        write_tsv(df, f"{scratch}/tsv")


def test_command_line(spark, scratch):
    from vexillo.__main__ import main

    _deliver(f"{scratch}/in", SEVEN + BAD)
    assert main(["report", "zone_report", f"{scratch}/in", f"{scratch}/zones", "--single-file"], spark=spark) == 0
    assert _written(f"{scratch}/zones") == EXPECTED["zone_report"]
    assert main(["ingest", f"{scratch}/in", f"{scratch}/records", f"{scratch}/quarantine"], spark=spark) == 0
    assert spark.read.parquet(f"{scratch}/records").count() == len(SEVEN)
    assert spark.read.parquet(f"{scratch}/quarantine").count() == len(BAD)
    with pytest.raises(FileExistsError):
        main(["report", "zone_report", f"{scratch}/in", f"{scratch}/zones"], spark=spark)
    assert main(["report", "largest_area_report", f"{scratch}/in", f"{scratch}/se", "--set", "zone=2"], spark=spark) == 0
    assert _written(f"{scratch}/se") == ["Ua\t5000"]


def test_read_flag_text(spark, scratch):
    from vexillo.plans.ingest import read_flag_text

    _deliver(f"{scratch}/in", SEVEN + BAD)
    records = read_flag_text(spark, f"{scratch}/in", ["name", "population"])
    assert sorted(tuple(r)[2:] for r in records.collect()) == sorted(
        (line.split(",")[0], int(line.split(",")[4])) for line in SEVEN
    )


def test_hot_name_spreads_over_sort_partitions(spark):
    # A third of the lines carry one name; the report's tie-break on
    # (file, offset) lets the range sort split them.
    from pyspark.sql import functions as F

    from tests.lines import record

    lines = [record("Hot" if i % 3 == 0 else f"N{i:05d}") for i in range(6000)]
    recs = report_records(lines_table(spark, lines), columns=("name", "topleft", "botright"))
    ordered_rows = recs.orderBy("name", "topleft", "file", "offset").withColumn("_part", F.spark_partition_id())
    # Small test data would otherwise be merged into one partition.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        sizes = [r["count"] for r in ordered_rows.groupBy("_part").count().collect()]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(sizes) > 3 and max(sizes) < 2000
    numbered = texts(reports.corner_colour_report(recs))
    assert numbered[-1] == "Total Count\t6000" and numbered.count("Hot\tred\tred") == 2000


def test_all_reports_on_no_valid_lines(spark):
    everything = reports.all_reports(report_records(lines_table(spark, BAD)))
    for name in REPORTS:
        assert texts(everything.where(everything.report == name).drop("report")) == EMPTY.get(name, [])
