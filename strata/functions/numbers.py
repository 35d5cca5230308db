"""Numeric rules: truncation and rounded ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trunc_int(c: Column | str) -> Column:
    """Truncate toward zero to a 32-bit integer, as storing into an int column does."""
    return _col(c).cast("int")


def ratio_1dp(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / denominator`` rounded to one decimal, halves away from zero.

    A zero or NULL denominator gives NULL instead of an error.
    """
    return F.round(F.try_divide(_col(numerator).cast("double"), _col(denominator)), 1)
