"""Closest flags against comparing every pair of names."""

from __future__ import annotations

import random

import pytest

from tests.lines import record
from tests.test_analyses import as_flags
from vexillo.plans import designs


def designs_by_name(flags) -> dict[str, tuple]:
    latest = {}
    for row in sorted(flags.collect(), key=lambda r: (r["recorded_at"], r["flag_id"])):
        latest[row["name"]] = tuple(row[c] for c in designs.DESIGN)
    return latest


def differences(a: tuple, b: tuple) -> int:
    return sum(x != y for x, y in zip(a, b, strict=True))


def check(flags) -> float:
    """Asserts that every pair is stated truly; returns the share of names within one of the least difference."""
    found, latest = designs.closest_flags(flags).collect(), designs_by_name(flags)
    assert sorted(r["name"] for r in found) == sorted(latest)
    near = 0
    for name, other, stated in found:
        assert other != name and stated == differences(latest[name], latest[other])
        near += stated <= 1 + min(differences(latest[name], d) for n, d in latest.items() if n != name)
    return near / len(found)


@pytest.mark.parametrize("block", [50_000, 7])
def test_made_up_flags(spark, monkeypatch, block):
    monkeypatch.setattr(designs, "NAMES_PER_BLOCK", block)
    r = random.Random(2)
    typical = [{c: r.randrange(5) for c in ("bars", "stripes", "colors", "circles", "crosses", "quarters", "sunstars")} for _ in range(6)]
    entries = [record(f"N{i % 150}", **{**typical[i % 6], r.choice(["bars", "red", "icon", "text"]): r.randrange(9)}) for i in range(200)]
    # Unlike all others, and unlike each other.
    entries += [record(f"odd {i}", **{c: 10 * i + 10 + j for j, c in enumerate(designs.DESIGN) if c not in ("mainhue", "topleft", "botright")}) for i in range(20)]
    assert check(as_flags(spark, entries)) >= 0.9


def test_given_flags(spark, data_root):
    assert check(spark.read.parquet(f"{data_root}/odd/flags.parquet")) >= 0.9


def test_one_name_has_no_other(spark):
    flags = as_flags(spark, [record("A"), record("A", bars=3)])
    assert designs.closest_flags(flags).count() == 0
    assert designs.closest_flags(flags.limit(0)).count() == 0
