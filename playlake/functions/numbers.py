"""Numeric expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number with optional sign, fraction and exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_decimal_text(text: str | Column, to: str = "double") -> Column:
    """Read a text field as a number.

    The text is trimmed; ``''`` and ``NaN`` (any case) give NULL, as does text
    that is not a decimal number (exponent allowed).  Whole-number targets
    take the value through ``decimal`` so ``4.0`` and ``4e0`` read as 4;
    a fractional value or one out of range for the target gives NULL.
    """
    t = F.trim(_col(text))
    valid = t.rlike(DECIMAL_TEXT)
    as_double = F.when(valid, t.try_cast("double"))
    if to == "double":
        return as_double
    whole = F.when(valid, t.try_cast("decimal(38,10)"))
    return F.when(whole == F.floor(whole), whole.try_cast(to))


def ms_to_seconds(ms: str | Column) -> Column:
    """Milliseconds to seconds, unrounded, as a double."""
    return _col(ms).cast("double") / F.lit(1000.0)
