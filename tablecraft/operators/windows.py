"""Row numbering, duplicate handling and running sums.

``remove_duplicates`` keeps the lowest id per key with a partial aggregate instead of a
window, and ``find_duplicates`` collapses exact copies map-side before numbering, so a
key group or a row repeated many times is never sorted in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablecraft.functions.folding import comparison_keys
from tablecraft.functions.util import CASE_ACCENT_INSENSITIVE, collated, quote
from tablecraft.sources.tables import materialize


def _key_columns(df: DataFrame, keys: Sequence[str], collation: str | None) -> list[Column]:
    string_cols = {f.name for f in df.schema.fields if f.dataType.typeName() == "string"}
    return [collated(k, collation) if k in string_cols else F.col(quote(k)) for k in keys]


def _grouping_columns(df: DataFrame, keys: Sequence[str], collation: str | None) -> list[Column]:
    """The keys in the form that groups fastest: numbers and dates first, texts as plain bytes if possible."""
    texts = {f.name for f in df.schema.fields if f.dataType.typeName() == "string"}
    if collation != CASE_ACCENT_INSENSITIVE:
        return _key_columns(df, keys, collation)
    return [F.col(quote(k)) for k in keys if k not in texts] + [c for k in keys if k in texts for c in comparison_keys(k)]


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    name: str = "row_num",
    collation: str | None = CASE_ACCENT_INSENSITIVE,
) -> DataFrame:
    """Add 1-based ``name`` within each key group by ascending ``order``; NULL keys group together."""
    w = Window.partitionBy(*_key_columns(df, keys, collation)).orderBy(F.col(quote(order)).asc())
    return df.withColumn(name, F.row_number().over(w))


def find_duplicates(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    sort_by: str,
    collation: str | None = CASE_ACCENT_INSENSITIVE,
) -> DataFrame:
    """The surplus rows of each key group (row number above 1 by ``order``), with ``row_num``.

    Exact repeated rows take consecutive numbers. Identical rows are first collapsed into
    one row with a copy count (a partial aggregate, so a row repeated any number of times
    is combined map-side); the distinct rows of each key group are numbered with a running
    sum of copy counts, and the copies are expanded back. No key group's copies are ever
    sorted in one task.
    """
    cols = df.columns
    copies = df.groupBy(*[F.col(quote(c)) for c in cols]).agg(F.count(F.lit(1)).alias("_copies"))
    w = (
        Window.partitionBy(*_key_columns(copies, keys, collation))
        .orderBy(F.col(quote(order)).asc(), *[F.col(quote(c)).asc() for c in cols if c != order])
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    before = F.coalesce(F.sum("_copies").over(w), F.lit(0))
    numbered = copies.withColumn("_before", before).withColumn(
        "row_num",
        F.explode(F.sequence((F.col("_before") + 1).cast("int"), (F.col("_before") + F.col("_copies")).cast("int"))),
    )
    surplus = numbered.filter(F.col("row_num") > 1).select(*[F.col(quote(c)) for c in cols], "row_num")
    # The later sort columns spread rows of one common or missing ``sort_by`` over tasks.
    return surplus.orderBy(F.asc_nulls_first(quote(sort_by)), F.col(quote(order)), "row_num")


def remove_duplicates(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    collation: str | None = CASE_ACCENT_INSENSITIVE,
) -> DataFrame:
    """Keep the row with the lowest ``order`` value of each key group (exactly one row).

    Ties on ``order`` must be exact copies, as with a unique row id that only repeats
    on repeated rows.
    """
    others = [c for c in df.columns if c != order]
    packed = F.struct(F.col(quote(order)).alias("_order"), *[F.col(quote(c)).alias(c) for c in others])
    kept = (
        df.groupBy(*[k.alias(f"_k{i}") for i, k in enumerate(_grouping_columns(df, keys, collation))])
        .agg(F.min(packed).alias("_row"))
    )
    return kept.select(
        *[(F.col("_row._order") if c == order else F.col(f"_row.{quote(c)}")).alias(c) for c in df.columns]
    )


def delete_by_surplus_ids(df: DataFrame, surplus: DataFrame, row_id: str) -> DataFrame:
    """Remove every row whose id is among the surplus rows' ids (copies included)."""
    return df.join(surplus.select(quote(row_id)), row_id, "left_anti")


def running_sum(df: DataFrame, keys: Sequence[str], order: str, col: str, name: str) -> DataFrame:
    """Cumulative sum of ``col`` per key group by ``order``; tied ``order`` values share a value.

    NULL until the first non-NULL input, then carried over NULL rows. Rows are first summed by
    group and ``order`` on every executor; only these sums go through a window by group, and
    the totals are joined back to the rows.
    """
    by = [*keys, order]
    sums = df.groupBy(*map(quote, by)).agg(F.sum(quote(col)).alias("_sum"))
    so_far = Window.partitionBy(*map(quote, keys)).orderBy(quote(order)).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = sums.select(*[F.col(quote(c)).alias(f"_by{i}") for i, c in enumerate(by)], F.sum("_sum").over(so_far).alias(name))
    same = [F.col(quote(c)).eqNullSafe(F.col(f"_by{i}")) for i, c in enumerate(by)]
    return df.join(totals, same).drop(*[f"_by{i}" for i in range(len(by))])


def previous_in_group(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    cols: Sequence[str],
    collation: str | None = CASE_ACCENT_INSENSITIVE,
    ranges: int | None = None,
) -> DataFrame:
    """Add ``previous_<c>`` for each of ``cols``: its value on the previous row of the same
    ``key`` group in ``order`` (NULL on a group's first row). ``order`` must be unique
    within a group.

    A group is never handled by one task, however many rows it holds: rows are
    range-partitioned on (key, order) and stored once, ``lag`` runs inside each range, and
    the first row of each range takes its predecessor from the last row of the previous
    range when both belong to the same group (one row per range, broadcast).
    """
    n = ranges or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    string_key = dict(df.dtypes)[key] == "string"

    def key_col() -> Column:
        return collated(key, collation) if string_key else F.col(quote(key))

    order_cols = [F.col(quote(c)).asc() for c in order]
    ranged = materialize(
        df.repartitionByRange(n, key_col().asc(), *order_cols).withColumn("_part", F.spark_partition_id()),
        "previous-ranges",
    )
    ranged = ranged.withColumn("_k", key_col())
    inside = Window.partitionBy("_part", "_k").orderBy(*order_cols)
    local = ranged.withColumn("_pos", F.row_number().over(inside)).withColumns(
        {f"_lag_{c}": F.lag(F.col(quote(c))).over(inside) for c in cols}
    )
    last_in_range = Window.partitionBy("_part").orderBy(F.col("_k").desc(), *[F.col(quote(c)).desc() for c in order])
    tails = (
        ranged.withColumn("_tail", F.row_number().over(last_in_range))
        .filter(F.col("_tail") == 1)
        .select("_part", "_k", *[F.col(quote(c)) for c in cols])
    )
    # The tails table has at most one row per range, so one window group holds all of it.
    by_range = Window.partitionBy(F.lit(0)).orderBy("_part")
    carried = tails.select(
        "_part",
        F.lag("_k").over(by_range).alias("_prev_k"),
        *[F.lag(F.col(quote(c))).over(by_range).alias(f"_prev_{c}") for c in cols],
    )
    joined = local.join(F.broadcast(carried), "_part", "left")
    first_here = F.col("_pos") == 1
    same_group = F.col("_prev_k") == F.col("_k")
    previous = {
        f"previous_{c}": F.when(first_here, F.when(same_group, F.col(f"_prev_{c}"))).otherwise(F.col(f"_lag_{c}"))
        for c in cols
    }
    return joined.withColumns(previous).select(*[F.col(quote(c)) for c in df.columns], *previous.keys())
