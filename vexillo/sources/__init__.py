"""Reading flag tables and delivered text, and writing reports."""

from vexillo.sources.tables import read_code_lists, read_flag_lines, read_flags, read_table
from vexillo.sources.text import path_exists, read_delivered_text, write_lines, write_tsv

__all__ = [
    "path_exists",
    "read_code_lists",
    "read_delivered_text",
    "read_flag_lines",
    "read_flags",
    "read_table",
    "write_lines",
    "write_tsv",
]
