"""Column expressions shared by the readers, operators and reports."""

from spanwood.functions.text import (
    clean_line,
    is_int_token,
    to_int64,
    to_finite_double,
    tokens,
    base_name,
)
from spanwood.functions.numbers import shortest_decimal, fixed_decimals
from spanwood.functions.stats import t_critical_975

__all__ = [
    "clean_line", "is_int_token", "to_int64", "to_finite_double", "tokens",
    "base_name", "shortest_decimal", "fixed_decimals", "t_critical_975",
]
