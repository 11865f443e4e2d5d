"""Column expressions shared by the operators."""

from railprobe.functions.hashing import id_hash, is_test_row, poisson_count, unit_draw
from railprobe.functions.text import (
    PLAIN_DECIMAL,
    clean_text,
    format_number,
    is_blank_text,
    is_missing,
    is_plain_decimal,
    null_nan,
    parse_decimal,
    strip_ws,
)

__all__ = [
    "PLAIN_DECIMAL",
    "clean_text",
    "format_number",
    "id_hash",
    "is_blank_text",
    "is_missing",
    "is_plain_decimal",
    "is_test_row",
    "null_nan",
    "parse_decimal",
    "poisson_count",
    "strip_ws",
    "unit_draw",
]
