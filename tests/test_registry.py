"""Registry upkeep on small made-up rows: spellings, element sets, and names that change often."""

from __future__ import annotations

import datetime
import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.errors import PySparkException

from tests.lines import lines_table, record
from tests.test_analyses import as_flags
from vexillo.plans import registry
from vexillo.schema import CODE_LISTS_SCHEMA


def test_spellings_share_the_most_frequent_one(spark):
    # Invented spellings: an accent, a decomposed accent, case, outer and inner spaces, a near miss.
    flags = as_flags(spark, [record(n) for n in ["Élan", "elan", "elan", "ÉLAN ", "e lan", "elann"]])
    lines = lines_table(spark, [record(" elan"), record("Élan"), record("Élan"), "no record"])
    got = {r["name"]: (r["main_name"], r["records"]) for r in registry.name_crosswalk(flags, lines.unionAll(lines)).collect()}
    assert got == {
        "Élan": ("Élan", 3), "elan": ("Élan", 2), "ÉLAN ": ("Élan", 1), " elan": ("Élan", 1), "e lan": ("e lan", 1), "elann": ("elann", 1)
    }


def test_element_sets_equal_counting_every_subset(spark):
    designs = [{e: 1 for i, e in enumerate(["red", "blue", "bars", "icon", "text", "circles"]) if k >> i & 1} for k in range(1, 64)]
    designs += [{"red": 2, "stripes": 3}] * 7 + [{"gold": 1, "black": 1}] * 10  # 80 flags: 5% are exactly 4
    counts = Counter()
    for design in designs:
        has = sorted(e for e, v in design.items() if e in registry.COUNTED_ELEMENTS or v == 1)
        counts.update(c for size in range(1, len(has) + 1) for c in combinations(has, size))
    got = {tuple(r["elements"].split(",")): r for r in registry.flag_element_sets(as_flags(spark, [record(**d) for d in designs])).collect()}
    assert {s: r["n"] for s, r in got.items()} == {s: n for s, n in counts.items() if len(s) > 1 and n >= 4}
    pair = got[("black", "gold")]
    assert pair["size"] == 2 and pair["lift"] == pytest.approx(len(designs) / 10)
    assert registry.flag_element_sets(as_flags(spark, [record()]).limit(0)).count() == 0


def test_history_of_a_name_that_returns_to_an_old_record(spark):
    flags = as_flags(spark, [record("A", area=v) for v in (1, 1, 2, 1)] + [record("B")])
    got = [(r["name"], r["version"], r["area"], r["entries"], r["valid_to"] is None) for r in registry.registry_history(flags).orderBy("flag_id").collect()]
    assert got == [("A", 1, 1, 2, False), ("A", 2, 2, 1, False), ("A", 3, 1, 1, True), ("B", 1, 0, 1, True)]


def test_a_refreshed_name_takes_the_last_arrival(spark):
    flags = as_flags(spark, [record("A"), record("B")])
    late = datetime.datetime(2027, 1, 1)
    lines = lines_table(spark, [record("A", area=5), record("C"), "broken"], arrived=late)
    got = {r["name"]: (r["status"], r["area"]) for r in registry.registry_refresh(flags, lines).collect()}
    assert got == {"A": ("updated", 5), "B": ("kept", 0), "C": ("new", 0)}


def test_an_unknown_language_fails(spark):
    codes = spark.createDataFrame([("language", 2, "Spanish")], CODE_LISTS_SCHEMA)
    with pytest.raises(PySparkException, match="no language label"):
        registry.speakers_by_month(as_flags(spark, [record()]), codes).count()


def edits_between(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_near_misses_equal_comparing_all_names(spark):
    """Invented names of 1 to 60 letters, each with copies that have up to three letters changed."""
    r = random.Random(8)
    names = ["a", "b", "ab", "É", "e", "x" * 21, "x" * 23]
    for n in [3, 5, 8, 15, 18, 19, 20, 21, 22, 23, 24, 30, 60]:
        for _ in range(3):
            base = "".join(r.choice("abcé") for _ in range(n))
            names += [base, base.upper() + " "]
            for edits in (1, 2, 3):
                changed = list(base)
                for _ in range(edits):
                    at = r.randrange(len(changed))
                    changed[at : at + r.randint(0, 1)] = r.choice(["", "z", "é"])
                    changed = changed or ["q"]
                names += ["".join(changed).strip() or "q"] * r.randint(1, 3)
    flags = as_flags(spark, [record(n) for n in names])
    lines = lines_table(spark, [record(r.choice(names)) for _ in range(50)])
    main = Counter()
    for row in registry.name_crosswalk(flags, lines).collect():
        main[row["main_name"]] += row["records"]
    expected = {}
    for name, records in main.items():
        more = [(-n, other) for other, n in main.items() if (-n, other) < (-records, name)]
        near = [(d, n, other) for n, other in more if (d := edits_between(registry.folded_name(name), registry.folded_name(other))) <= 2]
        if near:
            edits, n, other = min(near)
            expected[name] = (records, other, edits, -n)
    got = {row["name"]: tuple(row)[1:] for row in registry.name_near_misses(flags, lines).collect()}
    assert got == expected and len(got) > 50
