"""Periodic runs against a direct search through every period."""

from __future__ import annotations

import random

import pytest

from vexillo.llm.repetitions import with_periodic_runs

SCHEMA = "doc_id long, text string, runs string, period string"


def all_runs(words: list[str], repeats: int, shortest: int) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // repeats + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > start and end + period - start >= max(shortest, repeats * period):
                found.setdefault((start, end + period), period)
            start = end + 1 if end == start else end
    return sorted(((start, end - start, period) for (start, end), period in found.items()), key=lambda r: (r[0], r[2]))


def left_over(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Made-up texts of few and of many different words, with stretches that repeat at short and long periods."""
    r, texts = random.Random(3), {}
    for i in range(80):
        words = [f"w{r.randrange(r.choice([1, 2, 3, 400]))}" for _ in range(r.choice([5, 40, 300, 900]))]
        for _ in range(r.randint(0, 3)):
            start, period, length = r.randrange(len(words)), r.randint(1, max(1, len(words) // 4)), r.randint(1, len(words))
            for j in range(start + period, min(start + length, len(words))):
                words[j] = words[j - period]
        texts[i] = " \n".join(words)
    return texts | {90: None, 91: "", 92: " \t\x0b", 93: "é " * 7, 94: "a\x1cb " * 6, 95: texts[0], 96: " ".join(["one", "two", "three"] * 20_000)}


def test_runs_equal_a_direct_search(spark, texts):
    docs = spark.createDataFrame([(i, t, "mine", "too") for i, t in texts.items()], SCHEMA).repartition(3)
    got = {r["doc_id"]: r for r in with_periodic_runs(docs, runs="found").collect()}
    for i, text in texts.items():
        words = [w.decode() for w in (text or "").encode().split()]
        expected = [(0, 60_000, 3)] if i == 96 else all_runs(words, 4, 6)
        assert [tuple(run) for run in got[i]["found"]] == expected
        assert got[i]["collapsed"] == left_over(words, expected)
        assert (got[i]["text"], got[i]["runs"], got[i]["period"]) == (text, "mine", "too")


def test_other_lengths_and_no_rows(spark, texts):
    docs = spark.createDataFrame([(i, t, "", "") for i, t in texts.items() if i != 96], SCHEMA)
    got = {r["doc_id"]: r["runs"] for r in with_periodic_runs(docs, repeats=3, shortest=20).collect()}
    assert all([tuple(run) for run in got[i]] == all_runs((texts[i] or "").replace("\x1c", "_").split(), 3, 20) for i in got)
    assert with_periodic_runs(docs.where("false")).count() == 0
    with pytest.raises(Exception, match="three times"):
        with_periodic_runs(docs, repeats=2).collect()
