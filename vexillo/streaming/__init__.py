"""Structured Streaming jobs over arriving delivered lines."""

from vexillo.streaming.jobs import (
    line_stream,
    read_appended,
    read_greatest,
    read_totals,
    start_color_counts,
    start_ingest,
    start_landmass_counts,
    start_population_by_country,
)
from vexillo.streaming.silences import read_silences, start_silences

__all__ = [
    "line_stream",
    "read_appended",
    "read_greatest",
    "read_silences",
    "read_totals",
    "start_color_counts",
    "start_ingest",
    "start_landmass_counts",
    "start_population_by_country",
    "start_silences",
]
