"""Grouped and global aggregates. SUM and MAX skip NULLs; NULL keys form one group.

All of them are decomposable, so Spark aggregates partially before the shuffle and a
key holding a large share of the rows is combined map-side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablecraft.functions.arithmetic import percentage
from tablecraft.functions.util import as_column, quote


def first_present(col: Column | str, order: Column | str) -> Column:
    """The value of ``col`` on the row with the lowest ``order`` that has one, as an aggregate."""
    value = as_column(col)
    return F.min(F.when(value.isNotNull(), F.struct(as_column(order).alias("order"), value.alias("value"))))["value"]


def group_max(df: DataFrame, keys: Sequence[str], col: str, alias: str | None = None) -> DataFrame:
    """Peak of ``col`` per group."""
    return df.groupBy(*[quote(k) for k in keys]).agg(F.max(as_column(col)).alias(alias or f"max_{col}"))


def group_sum(df: DataFrame, keys: Sequence[str], cols: Sequence[str], aliases: Sequence[str] | None = None) -> DataFrame:
    """Sums per group (BIGINT for integer inputs)."""
    names = aliases or [f"sum_{c}" for c in cols]
    return df.groupBy(*[quote(k) for k in keys]).agg(*[F.sum(as_column(c)).alias(n) for c, n in zip(cols, names)])


def global_sum(df: DataFrame, cols: Sequence[str], aliases: Sequence[str] | None = None) -> DataFrame:
    """Ungrouped sums: exactly one row, even on empty input."""
    names = aliases or [f"sum_{c}" for c in cols]
    return df.agg(*[F.sum(as_column(c)).alias(n) for c, n in zip(cols, names)])


def peak_ratio(num: str, den: str):
    """max(num / den) x 100: the peak of a per-row ratio (NULL and zero divisors skipped)."""
    return F.max(F.try_divide(as_column(num), as_column(den))) * F.lit(100)


def ratio_of_sums(num: str, den: str):
    """sum(num) / sum(den) x 100: a pooled rate; each sum skips its own NULLs."""
    return percentage(F.sum(as_column(num)), F.sum(as_column(den)))


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    """Distinct values of one column, descending by code point, the missing value last."""
    return df.select(quote(col)).distinct().orderBy(F.desc_nulls_last(quote(col)))


def distinct_rows(df: DataFrame) -> DataFrame:
    """Whole-row distinct: NULL equals NULL and NaN equals NaN."""
    return df.distinct()
