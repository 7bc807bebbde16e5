"""Line validation: every rule, their order, and how integers are read."""

from __future__ import annotations

import pytest

from tests.lines import lines_table, record
from vexillo.plans import ingest

# Invented lines, one per case: (line, expected reason or None when valid).
CASES = [
    (record(), None),
    (record(area="+3", population="01", religion="-0"), None),
    (record(area="2147483647", population="-2147483648"), None),
    (record(area="0000000000000000000000000007"), None),
    (record(name=" Spaced Name "), None),
    (record(name="Ünïcode"), None),
    (record(landmass="6", zone="4", language="10"), None),
    (record(landmass="+06"), None),
    ("", "field_count"),
    ("   ", "field_count"),
    ("\t\t", "field_count"),
    ("name,landmass,zone", "field_count"),
    (record() + ",", "field_count"),
    (",".join(record().split(",")[:29]), "field_count"),
    ("Comma, Name" + record()[len("Alder"):], "field_count"),
    (record(name=""), "empty_name"),
    ("#" + ",".join(["name"] * 30)[1:], "bad_integer"),
    (record(area="abc"), "bad_integer"),
    (record(area="1.5"), "bad_integer"),
    (record(area="NaN"), "bad_integer"),
    (record(area=" 7"), "bad_integer"),
    (record(area="7 "), "bad_integer"),
    (record(area=""), "bad_integer"),
    (record(area="٣"), "bad_integer"),
    (record(area="2147483648"), "bad_integer"),
    (record(area="-2147483649"), "bad_integer"),
    (record(area="99999999999999999999"), "bad_integer"),
    (record(text="+"), "bad_integer"),
    (record(landmass="abc", zone="9"), "bad_integer"),
    (record(landmass="0"), "unknown_code"),
    (record(landmass="7"), "unknown_code"),
    (record(zone="-1"), "unknown_code"),
    (record(zone="5"), "unknown_code"),
    (record(language="11"), "unknown_code"),
    (record(language="12"), "unknown_code"),
    (record(name="", landmass="9"), "empty_name"),
]


@pytest.fixture(scope="module")
def classified(spark):
    df = ingest.classified_lines(lines_table(spark, [line for line, _ in CASES]))
    return {r["line"]: r for r in df.collect()}


@pytest.mark.parametrize("line,reason", CASES)
def test_first_broken_rule(classified, line, reason):
    assert classified[line]["reason"] == reason


def test_integers_are_resolved(classified):
    row = classified[record(area="+3", population="01", religion="-0")]
    assert (row["area"], row["population"], row["religion"]) == (3, 1, 0)
    assert classified[record(landmass="+06")]["landmass"] == 6


def test_text_fields_stay_as_written(classified):
    assert classified[record(name=" Spaced Name ")]["name"] == " Spaced Name "


def test_copies_count_once_and_other_offsets_do_not(spark):
    line = record(name="Twin")
    table = lines_table(spark, [line, line])
    copies = table.unionByName(table.limit(1))
    records = ingest.flag_ingest(copies).collect()
    assert sorted((r["name"], r["offset"]) for r in records) == [("Twin", 0), ("Twin", len(line) + 1)]


def test_ingest_and_quarantine_partition_the_lines(spark):
    table = lines_table(spark, [line for line, _ in CASES])
    valid = ingest.flag_ingest(table).count()
    invalid = ingest.flag_quarantine(table).count()
    assert valid == sum(1 for _, r in CASES if r is None)
    assert valid + invalid == len(CASES)
    quarantined = {r["line"]: r["reason"] for r in ingest.flag_quarantine(table).collect()}
    assert quarantined[""] == "field_count"


def test_audit_and_reason_counts_agree(spark):
    table = lines_table(spark, [line for line, _ in CASES], file="a.txt").unionByName(
        lines_table(spark, [record(), ""], file="b.txt")
    )
    audit = {r["file"]: r for r in ingest.ingest_audit_by_file(table).collect()}
    assert audit["b.txt"]["lines"] == 2 and audit["b.txt"]["valid_lines"] == 1
    assert audit["a.txt"]["valid_lines"] + audit["a.txt"]["invalid_lines"] == len(CASES)
    reasons = {r["reason"]: (r["lines"], r["files"]) for r in ingest.quarantine_counts_by_reason(table).collect()}
    assert reasons["field_count"][1] == 2
    assert sum(n for n, _ in reasons.values()) == ingest.flag_quarantine(table).count()


def test_write_ingest_writes_records_next_to_the_quarantine(spark, scratch):
    line = record(name="Twin")
    table = lines_table(spark, [line for line, _ in CASES] + [line])
    copies = table.unionByName(table.limit(3))
    written = ingest.write_ingest(copies, f"{scratch}/records", f"{scratch}/quarantine")
    assert written == (ingest.flag_ingest(copies).count(), ingest.flag_quarantine(copies).count())
    records = spark.read.parquet(f"{scratch}/records")
    assert records.columns == ingest.flag_ingest(copies).columns
    assert sorted(map(tuple, records.collect())) == sorted(map(tuple, ingest.flag_ingest(copies).collect()))
    with pytest.raises(Exception):
        ingest.write_ingest(copies, f"{scratch}/records", f"{scratch}/other")
