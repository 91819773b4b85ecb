"""Text-line parsing built from JVM-side string functions.

Graph files and result logs arrive as one row per line. These helpers turn a
line into tokens and typed values without leaving whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer token: optional sign, ASCII digits only.
INT_PATTERN = r"^[+-]?[0-9]+$"
# A plain ASCII decimal number: optional sign, digits with an optional
# fraction (or a bare fraction), optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_cr(text) -> Column:
    """Remove one trailing carriage return."""
    return F.regexp_replace(_col(text), "\r\\z", "")


def clean_line(text) -> Column:
    """Drop one trailing carriage return, then surrounding spaces and tabs."""
    return F.regexp_replace(strip_cr(text), "^[ \t]+|[ \t]+\\z", "")


def tokens(clean, pattern: str = "[ \t]+") -> Column:
    """Split an already cleaned line on runs of spaces and tabs."""
    return F.split(_col(clean), pattern)


def is_int_token(tok) -> Column:
    """True when ``tok`` is an integer that fits 64 bits."""
    return F.coalesce(to_int64(tok).isNotNull(), F.lit(False))


def to_int64(tok) -> Column:
    """The token as BIGINT when it is an integer within 64 bits, else NULL."""
    t = _col(tok)
    return F.when(t.rlike(INT_PATTERN), t.try_cast("bigint"))


def to_int32(tok) -> Column:
    t = _col(tok)
    return F.when(t.rlike(INT_PATTERN), t.try_cast("int"))


def to_finite_double(tok) -> Column:
    """The token as DOUBLE when it is a finite plain or scientific decimal."""
    t = _col(tok)
    v = F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))
    return F.when(~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))), v)


def leading_digits(tok) -> Column:
    """Integer formed by the leading ASCII digits of a token, NULL if none."""
    d = F.regexp_extract(_col(tok), r"^([0-9]+)", 1)
    return F.when(d != "", d.try_cast("bigint"))


def base_name(path) -> Column:
    """File name after the last slash."""
    return F.regexp_extract(_col(path), r"([^/]*)$", 1)
