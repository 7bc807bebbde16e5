"""vexillo: Spark jobs over country-flag records.

Reads delivered comma-separated flag lines or the typed flag registry, validates
and types them, and answers counting, ranking and listing questions about
flags as lazy DataFrames, tab-separated reports or streaming result tables.
"""

__version__ = "0.1.0"
