"""Column layout of flag records, code lists and the colour list.

A delivered flag line holds 30 comma-separated fields by position. The typed
``flags`` registry carries the same 30 attributes under the names below, plus
``flag_id`` and ``recorded_at``.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 30 positional fields of a flag line, in file order (index 0 to 29).
FIELD_NAMES = (
    "name", "landmass", "zone", "area", "population", "language", "religion",
    "bars", "stripes", "colors", "red", "green", "blue", "gold", "white",
    "black", "orange", "mainhue", "circles", "crosses", "saltires", "quarters",
    "sunstars", "crescent", "triangle", "icon", "animate", "text", "topleft",
    "botright",
)

# Positions holding text; every other position holds a 32-bit integer.
TEXT_POSITIONS = (0, 17, 28, 29)
INT_POSITIONS = tuple(i for i in range(len(FIELD_NAMES)) if i not in TEXT_POSITIONS)

# The seven colour indicator columns, in field order (fields 10-16).
COLOURS = ("red", "green", "blue", "gold", "white", "black", "orange")

# The 29 attributes that describe an entry besides its name.
ATTRIBUTES = FIELD_NAMES[1:]

# Code labels. Index 0 of each tuple is code 1.
LANDMASS_LABELS = ("NAmerica", "SAmerica", "Europe", "Africa", "Asia", "Oceania")
# The landmass report labels codes 1 and 2 the other way round; kept for
# compatibility with reports produced that way.
LANDMASS_LABELS_AS_REPORTED = ("SAmerica", "NAmerica", "Europe", "Africa", "Asia", "Oceania")
ZONE_LABELS = ("NE", "SE", "SW", "NW")
LANGUAGE_LABELS = (
    "English", "Spanish", "French", "German", "Slavic", "Other Indo-European",
    "Chinese", "Arabic", "Japanese", "Other",
)

# Valid code ranges of the coded fields (inclusive).
CODE_RANGES = {
    "landmass": (1, len(LANDMASS_LABELS)),
    "zone": (1, len(ZONE_LABELS)),
    "language": (1, len(LANGUAGE_LABELS)),
}


def field_type(name: str) -> T.DataType:
    return T.StringType() if FIELD_NAMES.index(name) in TEXT_POSITIONS else T.IntegerType()


FIELDS_SCHEMA = T.StructType([T.StructField(n, field_type(n), True) for n in FIELD_NAMES])

FLAG_LINES_SCHEMA = T.StructType([
    T.StructField("file", T.StringType(), False),
    T.StructField("offset", T.LongType(), False),
    T.StructField("arrived_at", T.TimestampType(), False),
    T.StructField("line", T.StringType(), False),
])

FLAGS_SCHEMA = T.StructType(
    [T.StructField("flag_id", T.LongType(), False)]
    + list(FIELDS_SCHEMA.fields)
    + [T.StructField("recorded_at", T.TimestampType(), False)]
)

CODE_LISTS_SCHEMA = T.StructType([
    T.StructField("list_name", T.StringType(), False),
    T.StructField("code", T.IntegerType(), False),
    T.StructField("label", T.StringType(), False),
])
