"""Null-safe percentages and rounding that agree across engines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablecraft.functions.util import as_column


def percentage(num: Column | str, den: Column | str) -> Column:
    """num / den x 100 as DOUBLE; NULL on a zero or NULL divisor (divide first, then scale)."""
    return F.try_divide(as_column(num), as_column(den)) * F.lit(100)


def round_half_up(col: Column | str, scale: int = 2) -> Column:
    """Round to ``scale`` decimals, halves away from zero.

    The value is scaled first and then rounded to an integer, so the result does not
    depend on how an engine converts the double to a decimal.
    """
    factor = float(10**scale)
    return F.round(as_column(col) * F.lit(factor)) / F.lit(factor)
