"""Streams over arriving files: copies across batches, a stop and a restart, final results."""

from __future__ import annotations

import datetime
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.lines import lines_table, record
from vexillo import streaming
from vexillo.plans import analyses, ingest
from vexillo.streaming.jobs import _new_lines

T0 = datetime.datetime(2026, 3, 1)


def _arrivals(spark):
    # Invented deliveries: the second file repeats a line of the first (same
    # file and offset); the third came five days earlier than the newest, is 30
    # days old as a file, and holds another copy, made three days after its original.
    first = lines_table(spark, [record("A", population=5), record("B", landmass=2, red=1), ""], file="f1", arrived=T0)
    copy = first.limit(1)
    second = lines_table(
        spark, [record("A", population=9, green=1), record("C", zone="9")], file="f2", arrived=T0 + datetime.timedelta(hours=1)
    ).unionByName(copy)
    late = lines_table(
        spark, [record("D", landmass=6, orange=1), record("A", population=7)], file="f0-late", arrived=T0 - datetime.timedelta(days=5)
    ).unionByName(copy.withColumn("arrived_at", F.lit(T0 + datetime.timedelta(days=3))))
    return [first, second, late]


def _deliver(frames, source, scratch, start, old=2):
    os.makedirs(source, exist_ok=True)
    for k, frame in enumerate(frames, start=start):
        tmp = f"{scratch}/tmp-{k}"
        frame.coalesce(1).write.parquet(tmp)
        part = next(n for n in os.listdir(tmp) if n.endswith(".parquet"))
        target = f"{source}/arrival-{k:03d}.parquet"
        os.replace(f"{tmp}/{part}", target)
        modified = 1_700_000_000 + k - (30 * 86_400 if k == old else 0)
        os.utime(target, (modified, modified))


def _two_legs(spark, scratch, start):
    frames = _arrivals(spark)
    source, checkpoint = f"{scratch}/inbox", f"{scratch}/checkpoint"
    _deliver(frames[:2], source, scratch, 0)
    start(streaming.line_stream(spark, source, files_per_batch=1), checkpoint).awaitTermination()
    _deliver(frames[2:], source, scratch, 2)
    start(streaming.line_stream(spark, source, files_per_batch=1), checkpoint).awaitTermination()
    everything = frames[0].unionByName(frames[1]).unionByName(frames[2])
    return everything


def test_ingest_stream_equals_batch_ingest(spark, scratch):
    out = f"{scratch}/out"
    everything = _two_legs(
        spark, scratch, lambda lines, ck: streaming.start_ingest(lines, f"{out}/records", f"{out}/quarantine", ck, once=True)
    )
    got = Counter(tuple(r) for r in streaming.read_appended(spark, f"{out}/records").collect())
    expected = Counter(tuple(r) for r in ingest.flag_ingest(everything).collect())
    assert got == expected and sum(got.values()) == 5
    bad = {(r["file"], r["reason"]) for r in streaming.read_appended(spark, f"{out}/quarantine").collect()}
    assert bad == {("f1", "field_count"), ("f2", "unknown_code")}


@pytest.mark.parametrize(
    "start,read,batch",
    [
        (streaming.start_landmass_counts, streaming.read_totals, analyses.landmass_counts),
        (streaming.start_color_counts, streaming.read_totals, analyses.color_counts),
        (
            streaming.start_population_by_country,
            lambda spark, path: streaming.read_greatest(spark, path, "name", "population"),
            analyses.population_by_country,
        ),
    ],
)
def test_running_results_equal_batch_results(spark, scratch, start, read, batch):
    out = f"{scratch}/result"
    everything = _two_legs(spark, scratch, lambda lines, ck: start(lines, out, ck, once=True))
    expected = batch(ingest.valid_records(everything))
    got = read(spark, out).select(*expected.columns)
    assert Counter(tuple(r) for r in got.collect()) == Counter(tuple(r) for r in expected.collect())


def test_silences_are_told_when_due_and_end_with_the_next_line(spark, scratch):
    """Invented arrivals: A is silent for 31 days and returns, B never does, C comes just in time, D falls silent twice."""
    days = {0: "ABCD", 5: "X", 30: "C", 31: "AX", 40: "D", 60: "AC", 72: "", 75: "D", 76: "AX"}

    def on(day: int) -> datetime.datetime:
        return T0 + datetime.timedelta(days=day)

    frames = [lines_table(spark, [*(record(n) for n in names), "no record"], file=f"f{day}", arrived=on(day)) for day, names in days.items()]
    frames[3] = frames[3].unionByName(frames[3])
    source, checkpoint, out = f"{scratch}/inbox", f"{scratch}/checkpoint", f"{scratch}/silences"

    def told(delivered: list, start: int) -> set[tuple]:
        _deliver(delivered, source, scratch, start, old=None)
        streaming.start_silences(streaming.line_stream(spark, source, files_per_batch=2), out, checkpoint, once=True).awaitTermination()
        return {tuple(r) for r in streaming.read_silences(spark, out).collect()}

    # Day 31: B and D are silent, though neither has sent another line. Later the invalid line of day 72 moves the clock as well.
    early = {("A", on(0), on(31)), ("B", on(0), None), ("D", on(0), None)}
    assert told(frames[:4], 0) == early
    assert told(frames[4:7], 4) == {("A", on(0), on(31)), ("B", on(0), None), ("D", on(0), on(40)), ("X", on(31), None), ("D", on(40), None)}
    assert told(frames[7:], 7) == {
        ("A", on(0), on(31)), ("B", on(0), None), ("D", on(0), on(40)), ("D", on(40), on(75)), ("X", on(31), on(76))
    }


def test_silences_keep_one_row_per_name_and_span(spark, scratch):
    """Invented arrivals: a name with very many lines leaves no more to keep than one with a few."""
    _deliver([lines_table(spark, [record("A")] * 500 + [record("B")], file="f", arrived=T0)], f"{scratch}/inbox", scratch, 0)
    out = f"{scratch}/silences"
    streaming.start_silences(streaming.line_stream(spark, f"{scratch}/inbox"), out, f"{scratch}/checkpoint", once=True).awaitTermination()
    assert sorted(r["name"] for r in spark.read.parquet(f"{out}-spans").collect()) == ["A", "B"]
    assert streaming.read_silences(spark, out).count() == 0


def test_lines_move_once_before_they_are_compared_with_stored_keys(spark, scratch):
    lines = lines_table(spark, [record("A"), record("B")], file="f")
    lines.limit(1).select("file", "offset").write.parquet(f"{scratch}/seen/batch_id=0")
    new = _new_lines(lines.select("file", "offset", "line"), f"{scratch}/seen", 1)
    plan = new._jdf.queryExecution().executedPlan().toString()
    assert plan.count("REPARTITION_BY_COL") == 1 and plan.count("Exchange hashpartitioning(") <= 2
    assert [r["line"] for r in new.collect()] == [record("B")]
