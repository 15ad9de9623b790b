"""Equi-joins, semi/anti joins and the sibling fill of missing values.

The sibling fill never materialises the quadratic self-join: it reduces the donors to
one row per key with a partial aggregate (map-side combine, so a key holding a large
share of the rows costs no more than any other) and joins only the rows that need a
value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecraft.functions.folding import comparison_keys
from tablecraft.functions.util import CASE_ACCENT_INSENSITIVE, collated, quote


def join_on_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on same-named keys; NULL keys never match and repeated keys multiply.

    Project both sides first when they share non-key column names.
    """
    return left.join(right, list(keys), how)


def semi_join(df: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose ``key`` occurs in ``other`` (``IN (subquery)``)."""
    return df.join(other.select(quote(key)), key, "left_semi")


def delete_matching(df: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose ``key`` does not occur in ``other``; NULL keys always survive.

    This is DELETE ... WHERE key IN (subquery), not NOT IN (which would drop NULLs).
    """
    return df.join(other.select(quote(key)), key, "left_anti")


def compare_versions(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """The rows that differ between two versions of a table in which ``key`` is unique.

    Columns: ``key``; ``change``: 'added', 'removed' or 'changed'; ``changed_columns``: for changed rows, the
    names of the columns that differ, in table order, joined by commas. Values are compared
    exactly, and NULL equals NULL.
    """
    k, others = quote(key), [c for c in before.columns if c != key]
    old = before.select(k, F.struct(*map(quote, others)).alias("_old"))
    new = after.select(k, F.struct(*map(quote, others)).alias("_new"))
    differs = [F.when(~F.col(f"_old.{quote(c)}").eqNullSafe(F.col(f"_new.{quote(c)}")), F.lit(c)) for c in others]
    change = F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "removed").otherwise("changed")
    changed = F.when(F.col("change") == "changed", F.concat_ws(",", *differs))
    compared = old.join(new, key, "full").withColumn("change", change).withColumn("changed_columns", changed)
    return compared.filter((F.col("change") != "changed") | (F.col("changed_columns") != "")).select(k, "change", "changed_columns")


def sibling_candidates(
    df: DataFrame,
    key: str,
    row_id: str,
    col: str,
    collation: str | None = CASE_ACCENT_INSENSITIVE,
) -> DataFrame:
    """Every (x, y) pair with x.col NULL, equal ``key`` and a different ``row_id``.

    Columns: x_<row_id>, x_<key>, x_<col>, y_<row_id>, y_<key>, y_<col>, filled_<col>.
    The left side is filtered to rows needing a value before the join.
    """
    x = df.filter(F.col(quote(col)).isNull()).select(
        F.col(quote(row_id)).alias("x_id"), F.col(quote(key)).alias("x_key"), F.col(quote(col)).alias("x_val")
    )
    y = df.select(
        F.col(quote(row_id)).alias("y_id"), F.col(quote(key)).alias("y_key"), F.col(quote(col)).alias("y_val")
    )
    cond = (collated(x["x_key"], collation) == collated(y["y_key"], collation)) & (x["x_id"] != y["y_id"])
    pairs = x.join(y, cond, "inner")
    return pairs.select(
        F.col("x_id").alias(f"x_{row_id}"),
        F.col("x_key").alias(f"x_{key}"),
        F.col("x_val").alias(f"x_{col}"),
        F.col("y_id").alias(f"y_{row_id}"),
        F.col("y_key").alias(f"y_{key}"),
        F.col("y_val").alias(f"y_{col}"),
        F.coalesce(F.col("x_val"), F.col("y_val")).alias(f"filled_{col}"),
    )


def fill_from_siblings(
    df: DataFrame,
    key: str,
    row_id: str,
    col: str,
    collation: str | None = CASE_ACCENT_INSENSITIVE,
    missing_flag: str | None = None,
) -> DataFrame:
    """Fill NULLs of ``col`` from the lowest-``row_id`` row with an equal ``key`` and a value.

    Rows keep their count, order of columns and every non-NULL value; a NULL key is
    never filled. With ``missing_flag`` a boolean column of that name records which rows
    were missing before the fill.
    """
    k, v, rid = quote(key), quote(col), quote(row_id)
    keys = comparison_keys(key) if collation == CASE_ACCENT_INSENSITIVE else [collated(key, collation)]
    donors = (
        df.filter(F.col(v).isNotNull() & F.col(k).isNotNull())
        .groupBy(*[c.alias(f"_donor_key{i}") for i, c in enumerate(keys)])
        .agg(F.min(F.struct(F.col(rid).alias("id"), F.col(v).alias("val"))).alias("_donor"))
    )
    present = df.filter(F.col(v).isNotNull())
    missing = df.filter(F.col(v).isNull()).withColumns({f"_key{i}": c for i, c in enumerate(keys)})
    # Every donor has a key, so a NULL key finds none.
    same = [F.col(f"_key{i}").eqNullSafe(F.col(f"_donor_key{i}")) for i in range(len(keys))]
    joined = missing.join(donors, same, "left")
    fill = F.coalesce(F.col(v), F.col("_donor.val")).alias(col)
    columns = [fill if c == col else F.col(quote(c)) for c in df.columns]
    if missing_flag is not None:
        present = present.select(*[F.col(quote(c)) for c in df.columns], F.lit(False).alias(missing_flag))
        filled = joined.select(*columns, F.lit(True).alias(missing_flag))
    else:
        present = present.select(*[F.col(quote(c)) for c in df.columns])
        filled = joined.select(*columns)
    return present.unionByName(filled)
