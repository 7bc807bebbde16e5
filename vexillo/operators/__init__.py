"""Table operators that work on any DataFrame given column names."""

from vexillo.operators.aggregates import (
    arg_max,
    arg_min,
    best_per_group,
    count_by,
    indicator_counts,
    keys_with_sum,
    latest_per_key,
    most_frequent,
    one_per_key,
    sum_by,
    total_count,
    total_sum,
)
from vexillo.operators.filters import where_above, where_all_set, where_code, where_equal, unpivot_indicators
from vexillo.operators.layout import in_small_parts
from vexillo.operators.lookup import attach_label, broadcast_if_small
from vexillo.operators.near_texts import nearest_earlier
from vexillo.operators.ordering import number_bounded, number_rows, number_rows_by, top_k
from vexillo.operators.sketches import distinct_estimate, heavy_hitters

__all__ = [
    "arg_max",
    "arg_min",
    "attach_label",
    "best_per_group",
    "broadcast_if_small",
    "count_by",
    "distinct_estimate",
    "heavy_hitters",
    "in_small_parts",
    "indicator_counts",
    "keys_with_sum",
    "latest_per_key",
    "most_frequent",
    "nearest_earlier",
    "number_bounded",
    "number_rows",
    "number_rows_by",
    "one_per_key",
    "sum_by",
    "top_k",
    "total_count",
    "total_sum",
    "unpivot_indicators",
    "where_above",
    "where_all_set",
    "where_code",
    "where_equal",
]
