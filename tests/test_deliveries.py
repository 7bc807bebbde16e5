"""Delivery quality on small made-up deliveries."""

from __future__ import annotations

import datetime

from tests.lines import lines_table, record
from vexillo.plans import deliveries


def test_arrival_delays(spark):
    arrived = datetime.datetime(2026, 3, 4, 23, 30)
    lines = lines_table(spark, [record("A"), record("B")], file="inbox/2026/03/01/flags-00000001.txt", arrived=arrived)
    odd = lines_table(spark, [record("C")], file="elsewhere/flags.txt", arrived=arrived)
    copies = lines.limit(1)
    got = {r["file"]: r for r in deliveries.file_arrival_delays(lines.unionByName(odd).unionByName(copies)).collect()}
    first = got["inbox/2026/03/01/flags-00000001.txt"]
    assert (first["produced_on"], first["delay_days"], first["lines"]) == (datetime.date(2026, 3, 1), 3, 2)
    assert got["elsewhere/flags.txt"]["produced_on"] is None and got["elsewhere/flags.txt"]["delay_days"] is None


def test_resent_changes(spark):
    original = lines_table(spark, [record("A"), record("B")], file="inbox/2026/03/01/flags-00000007.txt")
    resent = lines_table(
        spark, [record("A"), record("Bx"), record("Extra"), record("More")], file="inbox/2026/03/01/flags-00000007-resent.txt"
    )
    lonely = lines_table(spark, [record("Z")], file="inbox/2026/03/02/flags-00000009-resent.txt")
    got = {r["resent_file"]: r for r in deliveries.resent_file_changes(original.unionByName(resent).unionByName(lonely)).collect()}
    row = got["inbox/2026/03/01/flags-00000007-resent.txt"]
    assert row["original_file"] == "inbox/2026/03/01/flags-00000007.txt"
    assert (row["lines"], row["same_lines"], row["changed_lines"], row["new_lines"]) == (4, 1, 1, 2)
    assert got["inbox/2026/03/02/flags-00000009-resent.txt"]["new_lines"] == 1


def test_colour_word_variants(spark):
    from tests.test_analyses import as_flags

    flags = as_flags(spark, [record("A", mainhue="Red "), record("B", mainhue="red"), record("C", mainhue="RED")])
    got = {(r["field"], r["colour"], r["spelling"]): r["n"] for r in deliveries.colour_word_variants(flags).collect()}
    assert got[("mainhue", "red", "Red ")] == 1 and got[("mainhue", "red", "RED")] == 1
    assert got[("topleft", "red", "red")] == 3
