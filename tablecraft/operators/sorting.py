"""Sorts with an explicit NULL order, and a repeatable top-n preview."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecraft.functions.util import quote


def _by(df: DataFrame, col: str | int) -> str:
    """A column name, or a 1-based ordinal as in ORDER BY 1, 2."""
    return df.columns[col - 1] if isinstance(col, int) else col


def sort_ascending(df: DataFrame, cols: Sequence[str | int], nulls_first: bool = True) -> DataFrame:
    """Multi-key ascending sort by names or ordinals; NULL first as in SQL by default."""
    order = [
        (F.asc_nulls_first if nulls_first else F.asc_nulls_last)(quote(_by(df, c))) for c in cols
    ]
    return df.orderBy(*order)


def sort_descending(df: DataFrame, col: str | int, tie_breakers: Sequence[str] = ()) -> DataFrame:
    """Descending sort with missing values last, then ascending tie-breakers."""
    return df.orderBy(F.desc_nulls_last(quote(_by(df, col))), *[F.asc_nulls_first(quote(t)) for t in tie_breakers])


def preview(df: DataFrame, n: int = 5, order: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows: by ``order`` when given (a distributed top-n), else any ``n``."""
    if order:
        return df.orderBy(*[F.asc_nulls_first(quote(c)) for c in order]).limit(n)
    return df.limit(n)
