"""Row filters with explicit NULL, NaN and collation rules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecraft.functions.util import CASE_ACCENT_INSENSITIVE, as_column, collated


def filter_equals(df: DataFrame, col: str, value, collation: str | None = CASE_ACCENT_INSENSITIVE) -> DataFrame:
    """Rows equal to a literal; by default ignoring letter case and accents (spaces count)."""
    return df.filter(collated(col, collation) == F.lit(value))


def filter_like(df: DataFrame, col: str, pattern: str) -> DataFrame:
    """Rows matching a whole SQL wildcard pattern (% any run, _ one character), ignoring case."""
    return df.filter(as_column(col).ilike(pattern))


def filter_null(df: DataFrame, col: str) -> DataFrame:
    """Rows whose value is missing."""
    return df.filter(as_column(col).isNull())


def filter_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows whose value is present (for ``continent``: the countries, not aggregates)."""
    return df.filter(as_column(col).isNotNull())


def filter_above(df: DataFrame, col: str, threshold: float) -> DataFrame:
    """Rows strictly above ``threshold``; NULL and NaN never pass."""
    c = as_column(col)
    return df.filter((c > F.lit(threshold)) & ~F.isnan(c))
