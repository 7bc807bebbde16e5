"""Column expressions shared by the operators: code labels, line parsing, text layout."""

from vexillo.functions.codes import decode, known_code
from vexillo.functions.layout import tsv
from vexillo.functions.validation import REASONS, parse_lines

__all__ = ["REASONS", "decode", "known_code", "parse_lines", "tsv"]
