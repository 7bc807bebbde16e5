"""The approximate queries on the given tables, checked against exact answers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from vexillo import jobs
from vexillo.plans import ingest
from vexillo.sources import read_flag_lines, read_flags

FOLDERS = ("sf0.001", "sf0.01", "odd")


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_names_estimate(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    exact = read_flags(spark, path).select("name").distinct().count()
    estimate = jobs.approx_distinct_names(spark, path).first()["n"]
    if exact < 1000:
        assert estimate == exact
    assert abs(estimate - exact) <= 0.05 * exact


@pytest.mark.parametrize("folder", FOLDERS)
def test_name_heavy_hitters(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    valid = ingest.valid_records(read_flag_lines(spark, path), ["name"])
    total = valid.count()
    exact = {r["name"]: r["n"] for r in valid.groupBy("name").agg(F.count(F.lit(1)).alias("n")).collect()}
    got = {r["name"]: r["n"] for r in jobs.approx_name_heavy_hitters(spark, path).collect()}
    for name, n in exact.items():
        if n >= 0.01 * total:
            assert name in got
    for name, n in got.items():
        assert exact[name] >= 0.005 * total
        assert abs(n - exact[name]) <= 0.001 * total
