"""Validating and typing delivered flag lines.

A line is split at every comma, keeping empty fields. It is a valid record
when it has exactly 30 fields, a non-empty name, a 32-bit integer (an optional
sign and ASCII digits only) in each integer position, and known landmass, zone
and language codes. An invalid line carries the first rule it breaks, checked
in the order of ``REASONS``.

Most lines are valid, so one regular expression that accepts only clearly
valid lines decides them in a single pass over the text; the rule-by-rule
check runs only for the lines it does not accept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vexillo.schema import CODE_RANGES, FIELD_NAMES, INT_POSITIONS, TEXT_POSITIONS

# Rejection reasons, in the order they are checked.
REASONS = ("field_count", "empty_name", "bad_integer", "unknown_code")

FIELD_COUNT = len(FIELD_NAMES)
INT_MIN, INT_MAX = -(2**31), 2**31 - 1

# Layout of a 30-field line with well-formed integers: a name, 16 integers,
# the main hue, 10 integers and the two corner colours. A sign is optional;
# digits are ASCII only, so spaces, decimals and other scripts' digits fail.
_INT = "[+-]?[0-9]+,"
INTEGER_LAYOUT = "^[^,]*,(?:" + _INT + "){16}[^,]*,(?:" + _INT + "){10}[^,]*,[^,]*$"

# Lines matching this are valid: a non-empty name, codes inside their lists
# and every other integer at most 9 significant digits (so within 32 bits).
_CODE_PATTERNS = {"landmass": r"\+?0*[1-6]", "zone": r"\+?0*[1-4]", "language": r"\+?0*(?:10|[1-9])"}
_SMALL_INT = "[+-]?0*[0-9]{1,9}"


def _clearly_valid_pattern() -> str:
    parts = []
    for pos, name in enumerate(FIELD_NAMES):
        if pos == 0:
            parts.append("[^,]+")
        elif pos in TEXT_POSITIONS:
            parts.append("[^,]*")
        else:
            parts.append(_CODE_PATTERNS.get(name, _SMALL_INT))
    return "^" + ",".join(parts) + "$"


CLEARLY_VALID = _clearly_valid_pattern()


_FIELDS = "_fields"


def _field(pos: int) -> str:
    return f"get({_FIELDS}, {pos})"


def typed_field_sql() -> list[str]:
    """SQL for the 30 fields by name from the split line: text as written, integers as int."""
    return [
        (f"try_cast({_field(pos)} AS INT)" if pos in INT_POSITIONS else _field(pos)) + f" AS `{name}`"
        for pos, name in enumerate(FIELD_NAMES)
    ]


def rejection_reason_sql(line: str) -> str:
    """SQL for the first rule a line breaks, or null for a valid line.

    The checks read the fields as bigint, while the typed columns are int
    casts: the optimizer's constraint inference substitutes every alias it
    finds inside a filter, and sharing the 26 cast expressions with it would
    multiply the constraints beyond memory. concat is null as soon as one
    part is, so the range check stays one compact, code-generated expression.
    """
    def as_long(pos: int) -> str:
        return f"try_cast({_field(pos)} AS BIGINT)"

    in_range = ", ".join(f"CASE WHEN {as_long(p)} BETWEEN {INT_MIN} AND {INT_MAX} THEN '' END" for p in INT_POSITIONS)
    bad_code = " OR ".join(
        f"NOT ({as_long(FIELD_NAMES.index(c))} BETWEEN {lo} AND {hi})" for c, (lo, hi) in CODE_RANGES.items()
    )
    return (
        f"CASE WHEN `{line}` RLIKE r'{CLEARLY_VALID}' THEN CAST(NULL AS STRING)"
        f" WHEN size({_FIELDS}) <> {FIELD_COUNT} THEN '{REASONS[0]}'"
        f" WHEN {_field(0)} = '' THEN '{REASONS[1]}'"
        f" WHEN NOT (`{line}` RLIKE r'{INTEGER_LAYOUT}') OR concat({in_range}) IS NULL THEN '{REASONS[2]}'"
        f" WHEN {bad_code} THEN '{REASONS[3]}' END"
    )


def parse_lines(df: DataFrame, line: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """Adds ``reason`` (null for a valid line) and the 30 typed fields.

    ``keep`` lists the other input columns to carry along. Field values of an
    invalid line are not meaningful and should not be used.

    The split line becomes a real column through a one-element explode, so
    the checks and typed fields read it instead of splitting the line again
    for every field, and a filter on ``reason`` stays where the split is
    (after any repartitioning, on all cores) rather than being pushed into a
    possibly narrow scan. The expressions are written as SQL text, which
    builds the plan in a few calls instead of hundreds.
    """
    split = df.select(*keep, F.col(line), F.explode(F.array(F.split(F.col(line), ",", -1))).alias(_FIELDS))
    return split.selectExpr(
        *[f"`{k}`" for k in keep],
        f"`{line}`",
        f"{rejection_reason_sql(line)} AS reason",
        *typed_field_sql(),
    )
