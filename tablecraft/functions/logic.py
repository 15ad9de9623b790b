"""Conditional expressions: COALESCE and value recoding."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablecraft.functions.util import CASE_ACCENT_INSENSITIVE, as_column, collated

# The vacancy-flag recoding of the property cleaning: 'Y' -> 'YES', 'N' -> 'No'.
VACANCY_FLAG_CODES = {"Y": "YES", "N": "No"}


def first_non_null(*cols: Column | str) -> Column:
    """COALESCE of the arguments."""
    return F.coalesce(*[as_column(c) for c in cols])


def recode(
    col: Column | str,
    mapping: Mapping[str, str],
    collation: str | None = CASE_ACCENT_INSENSITIVE,
) -> Column:
    """Searched CASE: values equal to a key (under ``collation``) become its value.

    Every other value, NULL included, is kept unchanged.
    """
    c = as_column(col)
    key = collated(c, collation)
    out: Column | None = None
    for source, target in mapping.items():
        cond = key == F.lit(source)
        out = F.when(cond, F.lit(target)) if out is None else out.when(cond, F.lit(target))
    return c if out is None else out.otherwise(c)
