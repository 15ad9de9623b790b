"""Correlation, least-squares fit, binning and category encoding as Spark aggregates.

* Correlations: each row is exploded into its k(k+1)/2 distinct pairs and the cells are
  reduced by pair with the co-moment aggregates ``regr_sxx``, ``regr_syy`` and
  ``regr_sxy`` (partial on every executor, merged once), each over the rows where both
  values are present; the full grid is mirrored from that triangle. A constant column
  gives NULL (never a division error), and NaN counts as missing.
* Category codes: the dictionary of distinct values is ranked without sending a whole
  column to one task: values are range-partitioned, ranked within each range, and the
  ranges' running sizes are added (``rank_within_groups``).
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablecraft.functions.util import quote
from tablecraft.operators.profiling import present_value
from tablecraft.operators.schema import numeric_columns
from tablecraft.sources.tables import materialize


def pair_correlations(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(i, j, corr) for every pair of positions i <= j of ``cols``.

    Each row is exploded into one (i, j, x, y) cell per pair and the cells are reduced
    by pair with the co-moment aggregates, so the aggregate stays small (three functions,
    generated code) however wide the table, and it is partial on every executor.
    """
    vals = [present_value(df, c).cast("double") for c in cols]
    k = len(cols)
    cells = F.array(
        *[
            F.struct(F.lit(i).alias("i"), F.lit(j).alias("j"), vals[i].alias("x"), vals[j].alias("y"))
            for i in range(k)
            for j in range(i, k)
        ]
    )
    x, y = F.col("c.x"), F.col("c.y")
    return (
        df.select(F.explode(cells).alias("c"))
        .groupBy(F.col("c.i").alias("i"), F.col("c.j").alias("j"))
        .agg(F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x))).alias("corr"))
    )


def _all_cells(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(row_pos, col_pos, col_x, col_y, corr): the full k x k grid, mirrored from the triangle.

    The mirror is an explode of the k(k+1)/2 aggregated rows; the grid of positions is
    joined to keep cells with no data, broadcasting the result (k^2 rows at most).
    """
    tri = pair_correlations(df, cols)
    both = F.when(
        F.col("i") == F.col("j"), F.array(F.struct(F.col("i").alias("i"), F.col("j").alias("j"), F.col("corr")))
    ).otherwise(
        F.array(
            F.struct(F.col("i").alias("i"), F.col("j").alias("j"), F.col("corr")),
            F.struct(F.col("j").alias("i"), F.col("i").alias("j"), F.col("corr")),
        )
    )
    grid = tri.select(F.explode(both).alias("c")).select("c.*")
    names = F.array(*[F.lit(c) for c in cols])
    every = df.sparkSession.createDataFrame(
        [(i, j) for i in range(len(cols)) for j in range(len(cols))], "i int, j int"
    )
    return every.join(F.broadcast(grid), ["i", "j"], "left").select(
        (F.col("i") + 1).cast("int").alias("row_pos"),
        (F.col("j") + 1).cast("int").alias("col_pos"),
        F.element_at(names, F.col("i") + 1).alias("col_x"),
        F.element_at(names, F.col("j") + 1).alias("col_y"),
        "corr",
    )


def corr_matrix(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Pearson matrix: one row per column (``column_name``) and one DOUBLE column per column."""
    cols = list(cols or numeric_columns(df))
    cells = _all_cells(df, cols)
    wide = cells.groupBy("row_pos", "col_x").pivot("col_pos", list(range(1, len(cols) + 1))).agg(F.first("corr"))
    return wide.orderBy("row_pos").select(
        F.col("col_x").alias("column_name"), *[F.col(str(j + 1)).cast("double").alias(c) for j, c in enumerate(cols)]
    )


def corr_pairs(df: DataFrame, cols: Sequence[str] | None = None, with_positions: bool = False) -> DataFrame:
    """The matrix unstacked into k^2 rows (col_x, col_y, corr), missing cells kept."""
    cols = list(cols or numeric_columns(df))
    out = _all_cells(df, cols)
    return out if with_positions else out.drop("row_pos", "col_pos")


def corr_pairs_sorted(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Pairs by signed value ascending, missing last, then by the columns' positions."""
    pairs = corr_pairs(df, cols, with_positions=True)
    return pairs.orderBy(F.asc_nulls_last("corr"), "row_pos", "col_pos").drop("row_pos", "col_pos")


def high_correlations(df: DataFrame, threshold: float = 0.5, cols: Sequence[str] | None = None) -> DataFrame:
    """Sorted pairs strictly above ``threshold`` (self-pairs and both orientations kept)."""
    pairs = corr_pairs(df, cols, with_positions=True).filter(F.col("corr") > F.lit(threshold))
    return pairs.orderBy(F.asc_nulls_last("corr"), "row_pos", "col_pos").drop("row_pos", "col_pos")


def two_decimal_label(col: Column) -> Column:
    """The value with exactly two decimals ('0.75', '-0.83', '1.00'); NULL stays NULL."""
    return F.when(col.isNotNull(), F.format_string("%.2f", col))


def corr_heatmap_cells(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Annotated heat-map grid: (row_pos, col_pos, col_x, col_y, corr, label)."""
    pairs = corr_pairs(df, cols, with_positions=True)
    return pairs.withColumn("label", two_decimal_label(F.col("corr")))


def linear_fit(df: DataFrame, x: str, y: str) -> DataFrame:
    """One row (n, slope, intercept, r2) of the least-squares line y = intercept + slope * x.

    NULL slope, intercept and r2 when x is constant or fewer than two points; NULL r2
    when y is constant.
    """
    xv, yv = present_value(df, x).cast("double"), present_value(df, y).cast("double")
    sxx, syy, sxy = F.regr_sxx(yv, xv), F.regr_syy(yv, xv), F.regr_sxy(yv, xv)
    slope = F.try_divide(sxy, sxx)
    return df.agg(
        F.regr_count(yv, xv).alias("n"),
        slope.alias("slope"),
        (F.regr_avgy(yv, xv) - slope * F.regr_avgx(yv, xv)).alias("intercept"),
        F.try_divide(sxy * sxy, sxx * syy).alias("r2"),
    )


def predict_linear(df: DataFrame, fit: DataFrame, x: str, y: str) -> DataFrame:
    """Add predicted_<y> = intercept + slope * x and residual = y - prediction.

    ``fit`` is the one-row result of ``linear_fit``; its two numbers are read on the
    driver and applied as literals, so the table is not joined or shuffled.
    """
    row = fit.select("slope", "intercept").first()
    slope = F.lit(row["slope"]).cast("double")
    intercept = F.lit(row["intercept"]).cast("double")
    predicted = intercept + slope * F.col(quote(x))
    return df.withColumns({f"predicted_{y}": predicted, "residual": F.col(quote(y)) - predicted})


def scatter_bins(df: DataFrame, x: str, y: str, bins: int = 50) -> DataFrame:
    """Counts on a bins x bins grid over the data range: (x_bin, y_bin, n).

    bin = 1 + floor(bins * (v - lo) / (hi - lo)), the maximum in the last bin, and bin 1
    for a constant column. The ranges are one small aggregate read on the driver.
    """
    xc, yc = F.col(quote(x)), F.col(quote(y))
    pts = df.filter(xc.isNotNull() & yc.isNotNull())
    r = pts.agg(F.min(xc).alias("xl"), F.max(xc).alias("xh"), F.min(yc).alias("yl"), F.max(yc).alias("yh")).first()

    def bucket(c: Column, lo, hi) -> Column:
        if lo is None or hi is None or lo == hi:
            return F.lit(1).cast("int")
        raw = F.floor((F.lit(bins) * (c - F.lit(lo))).cast("double") / F.lit(float(hi - lo))) + 1
        return F.least(raw, F.lit(bins)).cast("int")

    binned = pts.select(bucket(xc, r["xl"], r["xh"]).alias("x_bin"), bucket(yc, r["yl"], r["yh"]).alias("y_bin"))
    return binned.groupBy("x_bin", "y_bin").agg(F.count(F.lit(1)).alias("n"))


def rank_within_groups(
    df: DataFrame,
    group: str,
    value: str,
    weight: str | None = None,
    descending: bool = False,
    ranges: int | None = None,
) -> DataFrame:
    """Add ``_before``: the total weight of the rows of the same ``group`` ordered before this one.

    ``df`` must hold each (group, value) once (a dictionary or per-value counts). The
    rows are range-partitioned on (group, value) and stored once in the shared folder
    (so the sampled range bounds stay fixed if a task is retried); each range is summed
    on its own, and a range's offset is the running total of the earlier ranges of its
    group (at most ``ranges`` rows per group, broadcast).
    """
    n = ranges or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = F.col(quote(value)).desc() if descending else F.col(quote(value)).asc()
    w = F.col(quote(weight)) if weight else F.lit(1)
    ranged = materialize(
        df.withColumn("_w", w.cast("bigint"))
        .repartitionByRange(n, F.col(quote(group)).asc(), order)
        .withColumn("_part", F.spark_partition_id()),
        "ranges",
    )
    totals = ranged.groupBy("_part", group).agg(F.sum("_w").alias("_t"))
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_part", group, F.coalesce(F.sum("_t").over(earlier), F.lit(0)).alias("_offset"))
    local = Window.partitionBy("_part", group).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    ranked = ranged.withColumn("_local", F.coalesce(F.sum("_w").over(local), F.lit(0)))
    out = ranked.join(F.broadcast(offsets), ["_part", group], "inner")
    return out.withColumn("_before", F.col("_offset") + F.col("_local")).drop("_w", "_part", "_offset", "_local")


def fit_by_fold(df: DataFrame, features: Sequence[Column], y: Column, fold: Column, folds: int) -> list[list[float]] | None:
    """For each fold, the least-squares weights of ``features`` for ``y`` over the rows of all other folds.

    Rows with a NULL ``y`` take no part; features must not be NULL. Spark sums the products of
    each pair of features by fold in one pass; the small systems are solved on the driver.
    Returns None if no row has a ``y``.
    """
    columns = [*features, y]
    size = len(columns)
    pairs = [(i, j) for i in range(size) for j in range(i, size)]
    rows = df.select(fold.cast("int").alias("fold"), F.array(*[c.cast("double") for c in columns]).alias("x"))
    rows = rows.filter(F.col("x")[size - 1].isNotNull())
    products = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j"), (F.col("x")[i] * F.col("x")[j]).alias("v")) for i, j in pairs])
    sums = rows.select("fold", F.explode(products).alias("p")).groupBy("fold", "p.i", "p.j").agg(F.sum("p.v").alias("v")).collect()
    if not sums:
        return None
    moments = np.zeros((folds, size, size))
    for r in sums:
        moments[r["fold"], r["i"], r["j"]] = moments[r["fold"], r["j"], r["i"]] = r["v"]
    others = moments.sum(axis=0) - moments
    return [np.linalg.lstsq(m[:-1, :-1], m[:-1, -1], rcond=1e-12)[0].tolist() for m in others]


def group_medians(df: DataFrame, keys: Sequence[str], value: str, name: str = "median") -> DataFrame:
    """``keys`` and the exact median of the non-NULL ``value`` of each group; the mean of the middle two if even.

    NULL keys form one group. Equal values are counted first and ranked over ranges
    (``rank_within_groups``), so that a group may hold any share of the rows.
    """
    v = F.col(quote(value))
    counts = df.filter(v.isNotNull()).groupBy(F.struct(*map(quote, keys)).alias("_group"), v.alias("_value"))
    ranked = rank_within_groups(counts.agg(F.count(F.lit(1)).alias("_n")), "_group", "_value", weight="_n")
    sizes = ranked.groupBy("_group").agg(F.sum("_n").alias("_size"))
    holds = lambda place: ((F.col("_before") <= place) & (place < F.col("_before") + F.col("_n"))).cast("int")
    middle = holds(F.expr("(_size - 1) div 2")) + holds(F.expr("_size div 2"))
    halves = ranked.join(sizes, "_group").withColumn("_middle", middle).filter("_middle > 0")
    medians = halves.groupBy("_group").agg((F.sum(F.col("_value") * F.col("_middle")) / 2).alias(name))
    return medians.select(*[F.col(f"_group.{quote(k)}").alias(k) for k in keys], name)


def explained_by_category(df: DataFrame, cols: Sequence[str], y: str) -> DataFrame:
    """How much of the spread of ``y`` the categories of each column explain.

    Per column of ``cols``: ``categories`` (different values, a missing one included),
    ``explained_share`` (1 - squared distances from the category means over those from the
    overall mean) and ``adjusted_share``, which makes up for many categories. Both are NULL
    when ``y`` is constant, the latter also when every row has its own category.

    All columns are reduced together: a row gives one cell per column, and the cells are
    combined by column and value on every executor before they are shuffled.
    """
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(quote(c)).cast("string").alias("value")) for c in cols])
    cells = df.select(F.explode(cells).alias("c"), F.col(quote(y)).cast("double").alias("y")).select("c.*", "y")
    each = cells.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"), (F.var_pop("y") * F.count("y")).alias("within"))
    total = F.lit(df.agg(F.var_pop(F.col(quote(y)).cast("double")) * F.count(quote(y))).first()[0]).cast("double")
    sums = each.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("categories"), F.sum("n").alias("n"), F.sum("within").alias("within")
    )
    adjusted = F.try_divide(F.try_divide(F.col("within"), F.col("n") - F.col("categories")), total / (F.col("n") - 1))
    return sums.select(
        "column_name", "categories",
        (1 - F.try_divide(F.col("within"), total)).alias("explained_share"),
        F.when(total > 0, 1 - adjusted).alias("adjusted_share"),
    ).orderBy(F.desc_nulls_last("adjusted_share"), "column_name")


def category_codes(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(column_name, value, code): distinct non-NULL values of each column, coded 0, 1, ...
    in code-point order with no gaps.

    The dictionary is stored once in the shared folder with a partition for each column, so
    encoding a column reads only its own codes.
    """
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(quote(c)).alias("value")) for c in cols])
    values = df.select(F.explode(cells).alias("_c")).select("_c.*").filter(F.col("value").isNotNull()).distinct()
    ranked = rank_within_groups(values, "column_name", "value")
    codes = ranked.select("column_name", "value", F.col("_before").cast("bigint").alias("code"))
    return materialize(codes, "category-codes", partition_by=["column_name"])


def encode_categories(
    df: DataFrame,
    cols: Sequence[str],
    codes: DataFrame,
) -> DataFrame:
    """Replace each column in ``cols`` by its code from ``codes``; missing values get -1.

    Spark chooses each join by the measured size of the column's codes.
    """
    out = df
    for i, c in enumerate(cols):
        d = codes.filter(F.col("column_name") == c).select(F.col("value").alias(f"_v{i}"), F.col("code").alias(f"_k{i}"))
        out = out.join(d, F.col(quote(c)) == F.col(f"_v{i}"), "left")
        out = out.withColumn(c, F.coalesce(F.col(f"_k{i}"), F.lit(-1).cast("bigint"))).drop(f"_v{i}", f"_k{i}")
    return out
