"""Column expressions shared by the operators.

Every helper returns a built-in Spark ``Column`` so that it stays inside
whole-stage code generation; nothing here runs Python per row.
"""

from starforge.functions.arithmetic import int_div, int_mean, round_half_away, round_ratio
from starforge.functions.calendar import months_between_boundaries, ntz_literal, parse_yyyymmdd, years_between
from starforge.functions.text import (
    blank_as_empty_concat,
    decode,
    is_blank,
    padded,
    trailing_key,
)

__all__ = [
    "blank_as_empty_concat",
    "decode",
    "int_div",
    "int_mean",
    "is_blank",
    "months_between_boundaries",
    "ntz_literal",
    "padded",
    "parse_yyyymmdd",
    "round_half_away",
    "round_ratio",
    "trailing_key",
    "years_between",
]
