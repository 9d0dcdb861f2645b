"""Column expressions shared by the operators."""

from textloom.functions.text import (
    clean_text,
    code_point,
    code_points,
    first_char,
    grams,
    is_blank,
    shifted,
    utc_day,
)
from textloom.functions.numeric import digit_vector, is_digit_string, parse_count

__all__ = [
    "clean_text",
    "code_point",
    "code_points",
    "first_char",
    "grams",
    "is_blank",
    "shifted",
    "utc_day",
    "digit_vector",
    "is_digit_string",
    "parse_count",
]
