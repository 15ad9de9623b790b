"""Small helpers shared by the column-expression modules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Comparisons that ignore letter case and accents but not spaces.
CASE_ACCENT_INSENSITIVE = "UNICODE_CI_AI"


def quote(name: str) -> str:
    """Backtick-quote a column name so dots and spaces are taken literally."""
    return "`" + name.replace("`", "``") + "`"


def as_column(col: Column | str) -> Column:
    """Accept a column name (taken literally) or a Column."""
    return F.col(quote(col)) if isinstance(col, str) else col


def collated(col: Column | str, collation: str | None = CASE_ACCENT_INSENSITIVE) -> Column:
    """The column under a collation, for keys and comparisons only; outputs stay plain."""
    c = as_column(col)
    return c if collation is None else F.collate(c, collation)
