"""Film revenue exploration: profile, prepare, browse, correlate and encode the catalogue.

Preparation zero-fills the four measures (votes, budget, gross, runtime) and makes them
64-bit whole numbers, and extracts ``year_correct``, the first four-digit run of the
release text. Correlations are pairwise over present values and NULL for constant
columns. Category codes rank the distinct values of each text column in code-point
order; ranking is range-partitioned so no column's dictionary sits in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablecraft.functions.text import extract_year
from tablecraft.operators.aggregates import distinct_values
from tablecraft.operators.cleaning import fill_and_cast
from tablecraft.operators.effects import joint_effects
from tablecraft.operators.schema import numeric_columns
from tablecraft.operators.stats import (
    category_codes,
    corr_heatmap_cells,
    corr_matrix,
    corr_pairs_sorted,
    encode_categories,
    explained_by_category,
    fit_by_fold,
    high_correlations,
    linear_fit,
    predict_linear,
    rank_within_groups,
    scatter_bins,
)

# The measures that are zero-filled and made whole numbers before analysis.
MEASURES = ["votes", "budget", "gross", "runtime"]


def prepare_movies(raw: DataFrame) -> DataFrame:
    """The 15 columns with the measures zero-filled as BIGINT, then ``year_correct``."""
    return fill_and_cast(raw, MEASURES).withColumn("year_correct", extract_year(F.col("released")))


def text_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if f.dataType.typeName() == "string"]


def preview(raw: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows in stored order (files by name, rows by position in the file).

    A distributed top-n on the file name and row index: each task keeps n rows.
    """
    order = [F.col("_metadata.file_path"), F.col("_metadata.row_index")]
    return raw.select("*", *[o.alias(f"_o{i}") for i, o in enumerate(order)]).orderBy("_o0", "_o1").limit(n).drop(
        "_o0", "_o1"
    )


def top_gross(prepared: DataFrame) -> DataFrame:
    """Every film by gross, highest first, with gross_rank = 1 + films with a higher gross.

    The rank comes from per-value counts ranked by range, then joined back on gross. Ties
    are sorted by the other columns, so that the many films without a gross spread over tasks.
    """
    counts = prepared.groupBy("gross").agg(F.count(F.lit(1)).alias("_n")).withColumn("_all", F.lit(0))
    ranks = rank_within_groups(counts, "_all", "gross", weight="_n", descending=True).select(
        F.col("gross").alias("_g"), (F.col("_before") + 1).cast("bigint").alias("gross_rank")
    )
    joined = prepared.join(ranks, prepared["gross"] == ranks["_g"], "inner")
    return joined.select("name", "year", "company", "budget", "gross", "gross_rank").orderBy(
        F.desc("gross"), "name", "year", "company", "budget"
    )


def distinct_companies(raw: DataFrame) -> DataFrame:
    return distinct_values(raw, "company")


def budget_gross_fit(prepared: DataFrame) -> DataFrame:
    return linear_fit(prepared, "budget", "gross")


def gross_predictions(prepared: DataFrame) -> DataFrame:
    """name, budget, gross, predicted_gross and residual from the fitted line."""
    fit = linear_fit(prepared, "budget", "gross")
    return predict_linear(prepared.select("name", "budget", "gross"), fit, "budget", "gross")


def scatter_budget_gross(prepared: DataFrame, bins: int = 50) -> DataFrame:
    return scatter_bins(prepared, "budget", "gross", bins)


def category_effects(prepared: DataFrame) -> DataFrame:
    """How much of the spread in gross revenue each text column explains."""
    return explained_by_category(prepared, text_columns(prepared), "gross")


def talent_effects(prepared: DataFrame) -> DataFrame:
    """What each company, director, writer and star multiplies a film's gross revenue by.

    Films are compared with the mean logarithm of their year, and the names of a film share
    what is left; names with few films stay near 1. Films without revenue don't count.
    """
    roles = ["company", "director", "writer", "star"]
    films = prepared.filter("gross > 0").select("year", *roles, F.log("gross").alias("y"))
    years = films.groupBy(F.col("year").alias("of")).agg(F.avg("y").alias("usual"))
    films = films.join(years, F.col("year").eqNullSafe(F.col("of"))).select(*roles, (F.col("y") - F.col("usual")).alias("y"))
    found = joint_effects(films, roles, "y")
    return found.select("role", "name", F.col("rows").alias("films"), F.exp("effect").alias("lift"))


def _known(col: str) -> Column:
    return F.when((F.col(col) > 0) & ~F.isnan(col), F.col(col))


def budget_estimates(raw: DataFrame, folds: int = 5) -> DataFrame:
    """Every film with an estimate of its budget: name, year, budget, estimated and completed budget.

    The logarithm of the budget is fitted to the film's gross, votes, runtime, score and year,
    with a level of its own for each missing value. Films are dealt into folds by all their
    columns, so that exact repeats share one, and a film's estimate comes from the other folds.
    Text columns are left out: none of them brings the estimates nearer to known
    budgets. Without any known budget the estimates are missing.
    """
    missing = lambda c: F.when(c.isNull(), 1.0).otherwise(0.0)
    values = [F.log(_known("gross")), F.log(_known("votes")), _known("runtime") / 100, _known("score") / 10]
    features = [F.lit(1.0), (F.col("year") - 2000) / 20, *[F.coalesce(v, F.lit(0.0)) for v in values], *map(missing, values)]
    fold = F.pmod(F.xxhash64(*raw.columns), F.lit(folds))
    models = fit_by_fold(raw, [F.coalesce(f, F.lit(0.0)) for f in features], F.log(_known("budget")), fold, folds)
    if models is None:
        estimate = F.lit(None).cast("double")
    else:
        weights = F.get(F.array(*[F.array(*map(F.lit, m)) for m in models]), fold.cast("int"))
        terms = [F.coalesce(f, F.lit(0.0)) * F.get(weights, F.lit(i)) for i, f in enumerate(features)]
        estimate = F.exp(F.least(F.greatest(sum(terms[1:], terms[0]), F.lit(0.0)), F.lit(30.0)))  # 1 to 10**13 dollars
    found = raw.select("name", "year", "budget", estimate.alias("estimated_budget"))
    return found.withColumn("completed_budget", F.coalesce(_known("budget"), F.col("estimated_budget")))


def numeric_correlations(prepared: DataFrame) -> DataFrame:
    """Pearson matrix of the prepared numeric columns (year_correct is text, so left out)."""
    return corr_matrix(prepared, numeric_columns(prepared))


def numeric_heatmap_cells(prepared: DataFrame) -> DataFrame:
    return corr_heatmap_cells(prepared, numeric_columns(prepared))


def film_category_codes(prepared: DataFrame) -> DataFrame:
    """(column_name, value, code) for every text column of the prepared table."""
    return category_codes(prepared, text_columns(prepared))


def encoded_table(prepared: DataFrame) -> DataFrame:
    """The prepared table with every text column replaced by its code (-1 when missing)."""
    cols = text_columns(prepared)
    return encode_categories(prepared, cols, category_codes(prepared, cols))


def encoded_corr_pairs(prepared: DataFrame) -> DataFrame:
    encoded = encoded_table(prepared)
    return corr_pairs_sorted(encoded, encoded.columns)


def revenue_drivers(prepared: DataFrame, threshold: float = 0.5) -> DataFrame:
    encoded = encoded_table(prepared)
    return high_correlations(encoded, threshold, encoded.columns)


def encoded_heatmap_cells(prepared: DataFrame) -> DataFrame:
    encoded = encoded_table(prepared)
    return corr_heatmap_cells(encoded, encoded.columns)


def year_mismatch(prepared: DataFrame) -> DataFrame:
    """films, missing (no extracted year) and mismatched (extracted year differs from year)."""
    yc = F.col("year_correct")
    differs = yc.isNotNull() & (F.col("year").isNull() | (yc != F.col("year").cast("string")))
    return prepared.agg(
        F.count(F.lit(1)).alias("films"),
        F.count_if(yc.isNull()).alias("missing"),
        F.count_if(differs).alias("mismatched"),
    )
