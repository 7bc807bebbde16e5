"""Reading delivered text: line ends, blank lines, several files."""

from __future__ import annotations

import os

from tests.lines import record
from vexillo.plans import ingest
from vexillo.sources import read_delivered_text


def test_line_ends_blank_lines_and_globs(spark, scratch):
    os.makedirs(f"{scratch}/inbox/a")
    os.makedirs(f"{scratch}/inbox/b")
    with open(f"{scratch}/inbox/a/flags-1.txt", "wb") as fh:
        fh.write((record("Crlf", botright="blue") + "\r\n\r\n\r\n" + record("Last")).encode("utf-8"))
    with open(f"{scratch}/inbox/b/flags-2.txt", "wb") as fh:
        fh.write((record("Ünï") + "\n").encode("utf-8"))
    lines = read_delivered_text(spark, f"{scratch}/inbox/*/*.txt")
    got = sorted((r["line"], r["file"].rsplit("/", 1)[-1]) for r in lines.collect())
    assert got.count(("", "flags-1.txt")) == 2 and len(got) == 5
    records = {r["name"]: r for r in ingest.valid_records(lines, dedupe=False).collect()}
    assert sorted(records) == ["Crlf", "Last", "Ünï"]
    assert records["Crlf"]["botright"] == "blue"
    reasons = [r["reason"] for r in ingest.flag_quarantine(lines, dedupe=False).collect()]
    assert reasons == ["field_count", "field_count"]
