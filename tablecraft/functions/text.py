"""String splitting and extraction with the semantics of the SQL the cleaning follows.

All functions are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablecraft.functions.util import as_column


def position_and_length(col: Column | str, delim: str) -> tuple[Column, Column]:
    """1-based position of ``delim`` (0 if absent) and the length in bytes."""
    c = as_column(col)
    return F.instr(c, delim), F.octet_length(c)


def text_before(col: Column | str, delim: str = ",") -> Column:
    """Text up to the first ``delim``; the empty string when there is none."""
    c = as_column(col)
    return c.substr(F.lit(1), F.instr(c, delim) - 1)


def text_after(col: Column | str, delim: str = ",") -> Column:
    """Text after the first ``delim`` (later ones kept); the whole string when there is none."""
    c = as_column(col)
    return c.substr(F.instr(c, delim) + len(delim), F.length(c))


def nth_field(col: Column | str, delim: str, n: int) -> Column:
    """The n-th ``delim``-separated field; the last field when there are fewer than n."""
    c = as_column(col)
    return F.substring_index(F.substring_index(c, delim, n), delim, -1)


def last_field(col: Column | str, delim: str = " ") -> Column:
    """Text after the last ``delim``; the whole string if absent, '' if it ends with it."""
    return F.substring_index(as_column(col), delim, -1)


def extract_year(col: Column | str) -> Column:
    """First run of four consecutive ASCII digits, as text; NULL when there is none."""
    return F.regexp_substr(as_column(col).cast("string"), F.lit("[0-9]{4}"))


def whole_dollars(col: Column | str) -> Column:
    """Whole dollars from text such as '$240,000' or '240000': 1 to 18 digits beside '$' and ','; else NULL."""
    digits = F.regexp_replace(as_column(col), "[$,]", "")
    return F.when(digits.rlike(r"^[0-9]{1,18}\z"), digits.try_cast("bigint"))
