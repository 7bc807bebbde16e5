"""Builders for small delivered-line tables used by the tests."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from vexillo.schema import FIELD_NAMES, FLAG_LINES_SCHEMA

ARRIVED = datetime.datetime(2026, 3, 1, 12, 0, 0)


def record(name="Alder", **fields) -> str:
    """A valid 30-field line with the given fields replaced (values written as given)."""
    values = {n: "0" for n in FIELD_NAMES}
    values.update(name=name, landmass="1", zone="1", language="1", mainhue="red", topleft="red", botright="red")
    values.update({k: str(v) for k, v in fields.items()})
    return ",".join(values[n] for n in FIELD_NAMES)


def lines_table(spark: SparkSession, lines, file="inbox/2026/03/01/flags-00000001.txt", arrived=ARRIVED) -> DataFrame:
    """A delivered-lines table holding the given lines of one file, offsets counted in UTF-8 bytes."""
    rows, offset = [], 0
    for line in lines:
        rows.append((file, offset, arrived, line))
        offset += len(line.encode("utf-8")) + 1
    return spark.createDataFrame(rows, FLAG_LINES_SCHEMA)
