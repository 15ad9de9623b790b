"""Column-splitting and filling operators used by the cleaning plans."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecraft.functions.text import last_field, nth_field, text_after, text_before
from tablecraft.functions.util import quote


def split_address(df: DataFrame, col: str, prefix: str, trim: bool = False) -> DataFrame:
    """Add ``<prefix>_Address`` (before the first comma, '' if none) and ``<prefix>_City``
    (after it, leading space kept, the whole string if none)."""
    c = F.col(quote(col))
    city = text_after(c, ",")
    return df.withColumns(
        {f"{prefix}_Address": text_before(c, ","), f"{prefix}_City": F.trim(city) if trim else city}
    )


def split_address_state(df: DataFrame, col: str, prefix: str, trim: bool = False) -> DataFrame:
    """Add ``<prefix>_Address`` (before the first comma), ``<prefix>_City`` (the second comma
    field, the last if fewer) and ``<prefix>_State`` (after the last space)."""
    c = F.col(quote(col))
    city = nth_field(c, ",", 2)
    return df.withColumns(
        {
            f"{prefix}_Address": text_before(c, ","),
            f"{prefix}_City": F.trim(city) if trim else city,
            f"{prefix}_State": last_field(c, " "),
        }
    )


def fill_and_cast(df: DataFrame, cols: Sequence[str], value: int = 0) -> DataFrame:
    """NULL or NaN becomes ``value``, then the number is truncated toward zero to BIGINT."""
    out = {}
    for name in cols:
        c = F.col(quote(name))
        if dict(df.dtypes)[name] in ("double", "float"):
            c = F.nanvl(c, F.lit(float(value)))
        out[name] = F.coalesce(c, F.lit(value)).cast("bigint")
    return df.withColumns(out)
