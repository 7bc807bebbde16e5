"""Removal of common lines against plain counting."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from vexillo.llm.line_dedup import remove_common_lines

SCHEMA = "doc_id long, text string, line string, n_lines string, first string"
SPACES = " \t\n\r\x0b\x0c"


def key(line: str) -> str:
    return line.encode().strip(SPACES.encode()).lower().decode()


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    """Made-up documents of common and rare lines in varied case and spacing."""
    r = random.Random(9)
    common = ["Home | News", "é ACCENTS É", "x", "Subscribe  now", "\x1cend"]
    texts: list[tuple[int | None, str | None]] = []
    for i in range(120):
        lines = [r.choice([f"only in {i} {j}", "", "  ", *common, f"shared by some {r.randrange(30)}"]) for j in range(r.randint(1, 12))]
        texts.append((i, "\n".join(r.choice(["", " ", "\t"]) + r.choice([line, line.upper() if line.isascii() else line]) + r.choice(["", "\r"]) for line in lines)))
    return [*texts, (200, None), (201, ""), (202, "x"), (203, "x\nx\nX "), (None, "x\nnew"), (0, texts[0][1])]


@pytest.mark.parametrize("max_broadcast", [500_000, 0])
@pytest.mark.parametrize("keep_first", [False, True])
def test_common_lines_go(spark, texts, keep_first, max_broadcast):
    docs = spark.createDataFrame([(i, t, "mine", "replaced", "too") for i, t in texts], SCHEMA).repartition(4)
    got = remove_common_lines(docs, least_documents=5, keep_first=keep_first, max_broadcast=max_broadcast).collect()
    found = Counter(k for _, t in texts for k in {key(line) for line in (t or "").split("\n")} if k)

    def order(i: int | None) -> int:
        return 1 << 63 if i is None else i

    first = {k: min(order(i) for i, t in texts if k in map(key, (t or "").split("\n"))) for k in found}
    expected = Counter()
    for i, text in texts:
        kept, met = [], set()
        for line in (text or "").split("\n"):
            k = key(line)
            if found[k] < 5 or keep_first and first[k] == order(i) and k not in met:
                kept.append(line)
            met.add(k)
        total = len((text or "").split("\n"))
        expected[i, None if text is None else "\n".join(kept), "mine", total, "too", total - len(kept)] += 1
    assert Counter(tuple(r) for r in got) == expected
    assert any(r["n_dropped"] for r in got) and got[0].asDict().keys() == {*docs.columns, "n_dropped"}


def test_short_lines_may_stay_and_no_rows(spark, texts):
    docs = spark.createDataFrame([(i, "x\nlonger line\nrest " + str(i), "", "", "") for i in range(6)], SCHEMA)
    got = remove_common_lines(docs, least_documents=6, shortest=2).collect()
    assert {r["text"] for r in got} == {f"x\nrest {i}" for i in range(6)}
    assert remove_common_lines(docs.where("false")).count() == 0
