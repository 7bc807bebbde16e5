"""Invariants on generated delivered lines: counts add up, totals match details, partitioning does not matter."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.lines import lines_table, record
from vexillo.plans import analyses, ingest, reports

NAMES = st.sampled_from(["Kel", "Kel ", "kel", "Ua", "UZ", "Öst", "A" * 40])
SMALL = st.integers(min_value=-3, max_value=12)

valid_line = st.builds(
    lambda name, landmass, zone, language, area, circles, icon, text, red, corner: record(
        name, landmass=landmass, zone=zone, language=language, area=area, population=area % 7,
        circles=circles, icon=icon, text=text, red=red, topleft=corner, botright="red",
    ),
    NAMES,
    st.integers(1, 6),
    st.integers(1, 4),
    st.integers(1, 10),
    SMALL,
    st.integers(0, 3),
    st.integers(0, 2),
    st.integers(0, 1),
    st.integers(0, 1),
    st.sampled_from(["red", "Red ", "blue"]),
)
# Made-up broken lines: blank, short, a bad integer and an unknown code.
broken_line = st.sampled_from(["", "x,1", record(area="1.5"), record(zone="7"), record(name="")])
lines_strategy = st.lists(st.one_of(valid_line, valid_line, broken_line), min_size=0, max_size=40)


def _texts(df):
    return [r["text"] for r in df.orderBy("line_no").collect()]


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines=lines_strategy, copies=st.integers(0, 5))
def test_invariants(spark, lines, copies):
    table = lines_table(spark, lines)
    table = table.unionByName(table.limit(copies))
    valid = ingest.valid_records(table)
    n_valid = valid.count()

    assert sum(r["n"] for r in analyses.landmass_counts(valid).collect()) == n_valid
    assert n_valid + ingest.flag_quarantine(table).count() == len(lines)
    audit = ingest.ingest_audit_by_file(table).collect()
    assert sum(r["valid_lines"] for r in audit) == n_valid

    corner = _texts(reports.corner_colour_report(valid))
    assert corner[-1] == f"Total Count\t{len(corner) - 1}"
    assert len(corner) - 1 == analyses.matching_corners_total(valid).first()["n"]
    circles = _texts(reports.circle_report(valid))
    assert circles[-1].endswith(f"\t{len(circles) - 1}")

    spread = ingest.valid_records(table.repartition(7))
    one = ingest.valid_records(table.coalesce(1))
    for question in (analyses.population_by_country, analyses.top_bars_stripes, analyses.icon_countries):
        expected = Counter(map(tuple, question(valid).collect()))
        assert Counter(map(tuple, question(spread).collect())) == expected
        assert Counter(map(tuple, question(one).collect())) == expected
    assert _texts(reports.population_report(spread)) == _texts(reports.population_report(one))
