"""Schema edits expressed as projections: each returns a new DataFrame.

ALTER TABLE ADD/DROP/RENAME COLUMN and UPDATE ... SET become ``select`` lists, which
Catalyst collapses into one projection however many edits are chained.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType

from tablecraft.functions.util import as_column, quote


def _cols(df: DataFrame, names: Iterable[str]) -> list[Column]:
    return [F.col(quote(n)) for n in names]


def add_column(
    df: DataFrame, name: str, dtype: DataType | str, after: str | None = None, value: Column | None = None
) -> DataFrame:
    """Add a column (NULL unless ``value`` is given), last or right after ``after``."""
    new = (F.lit(None).cast(dtype) if value is None else value.cast(dtype)).alias(name)
    names = df.columns
    if after is None:
        return df.select(*_cols(df, names), new)
    if after not in names:
        raise ValueError(f"unknown column {after!r}")
    i = names.index(after) + 1
    return df.select(*_cols(df, names[:i]), new, *_cols(df, names[i:]))


def update_column(df: DataFrame, name: str, expr: Column, where: Column | None = None) -> DataFrame:
    """UPDATE ... SET name = expr [WHERE where]; rows where ``where`` is not true keep their value."""
    if name not in df.columns:
        raise ValueError(f"unknown column {name!r}")
    value = expr if where is None else F.when(where, expr).otherwise(F.col(quote(name)))
    return df.withColumn(name, value)


def drop_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Remove columns; an unknown name is an error (Spark's ``drop`` would ignore it)."""
    lowered = {c.lower() for c in df.columns}
    missing = [n for n in names if n.lower() not in lowered]
    if missing:
        raise ValueError(f"unknown columns {missing!r}")
    gone = {n.lower() for n in names}
    return df.select(*_cols(df, [c for c in df.columns if c.lower() not in gone]))


def rename_column(df: DataFrame, old: str, new: str) -> DataFrame:
    """Rename a column in place."""
    if old not in df.columns:
        raise ValueError(f"unknown column {old!r}")
    return df.withColumnRenamed(old, new)


def standardize_date(
    df: DataFrame,
    col: str,
    parse: Callable[[Column], Column],
    out: str | None = None,
    after: str | None = None,
) -> DataFrame:
    """Replace text column ``col`` with a DATE parsed by ``parse``.

    With ``out=None`` the DATE keeps the name and position of ``col`` (add, update,
    drop, rename back); otherwise it is added as ``out``, last or after ``after``,
    and ``col`` is dropped.
    """
    parsed = parse(F.col(quote(col)))
    if out is None:
        return df.select(*[(parsed.alias(c) if c == col else F.col(quote(c))) for c in df.columns])
    kept = [c for c in df.columns if c != col]
    base = df.select(*_cols(df, kept), parsed.alias(out))
    if after is None:
        return base
    i = kept.index(after) + 1
    return base.select(*_cols(base, kept[:i]), F.col(quote(out)), *_cols(base, kept[i:]))


def project(df: DataFrame, cols: Sequence[str] = ("*",), **derived: Column) -> DataFrame:
    """SELECT cols, expr AS name, ..."""
    base = [F.col("*") if c == "*" else as_column(c) for c in cols]
    return df.select(*base, *[e.alias(n) for n, e in derived.items()])


def named_subquery(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """A CTE with an optional positional column list."""
    return df if columns is None else df.toDF(*columns)


def numeric_columns(df: DataFrame) -> list[str]:
    """Names of the numeric columns, in table order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]


def select_numeric(df: DataFrame) -> DataFrame:
    """Keep the numeric columns in their original order."""
    return df.select(*_cols(df, numeric_columns(df)))
