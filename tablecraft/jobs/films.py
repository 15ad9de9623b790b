"""Film jobs over ``movies.parquet``; the prepared table is stored as ``movies_prepared``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.operators.aggregates import distinct_rows
from tablecraft.operators.profiling import cardinality_approx, null_profile, schema_profile
from tablecraft.operators.stats import corr_heatmap_cells, corr_pairs_sorted, high_correlations
from tablecraft.plans import films as plan
from tablecraft.sources.tables import publish_table, read_table, store_steps

PREPARED_TABLE = "movies_prepared"


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "movies")


def _prepared(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.prepare_movies(_raw(spark, data_dir))


def movies_prepare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare the film table and store it as ``movies_prepared``."""
    return publish_table(spark, _prepared(spark, data_dir), PREPARED_TABLE)


def film_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of missing values in every column of the film table."""
    return null_profile(_raw(spark, data_dir))


def film_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The film table's columns with their types."""
    return schema_profile(_raw(spark, data_dir))


def film_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five films in stored order, the quick look after loading."""
    return plan.preview(_raw(spark, data_dir))


def film_top_gross(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every film by gross revenue, highest first, with its rank (ties share one)."""
    return plan.top_gross(_prepared(spark, data_dir))


def film_distinct_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct production companies in descending order, the missing one last."""
    return plan.distinct_companies(_raw(spark, data_dir))


def film_distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The film table with exact repeated rows removed."""
    return distinct_rows(_raw(spark, data_dir))


def film_scatter_budget_gross(spark: SparkSession, data_dir: str) -> DataFrame:
    """Budget against gross as counts on a 50 x 50 grid: the data behind the scatter plot."""
    return plan.scatter_budget_gross(_prepared(spark, data_dir))


def film_budget_gross_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The least-squares line of gross on budget: the line of the regression plot."""
    return plan.budget_gross_fit(_prepared(spark, data_dir))


def film_gross_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each film's gross predicted from its budget by the fitted line, with the residual."""
    return plan.gross_predictions(_prepared(spark, data_dir))


def film_numeric_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson matrix of the prepared film table's numeric columns."""
    return plan.numeric_correlations(_prepared(spark, data_dir))


def film_corr_heatmap_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """The annotated cells of the numeric correlation heat map."""
    return plan.numeric_heatmap_cells(_prepared(spark, data_dir))


def film_category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dictionary turning each text column of the prepared films into integer codes."""
    return plan.film_category_codes(_prepared(spark, data_dir))


def film_encoded_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prepared films with every text column replaced by its code, ready for correlation."""
    return plan.encoded_table(_prepared(spark, data_dir))


def film_encoded_corr_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair of encoded film columns with its correlation, most negative first."""
    return plan.encoded_corr_pairs(_prepared(spark, data_dir))


def film_revenue_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The encoded column pairs correlating above 0.5: what moves gross revenue."""
    return plan.revenue_drivers(_prepared(spark, data_dir))


def film_encoded_heatmap_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """The annotated cells of the heat map over the encoded film table."""
    return plan.encoded_heatmap_cells(_prepared(spark, data_dir))


def film_year_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the extracted release year is missing or differs from the catalogue year."""
    return plan.year_mismatch(_prepared(spark, data_dir))


def film_column_cardinality_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct values per film column, to size the category dictionaries."""
    return cardinality_approx(_raw(spark, data_dir))


def film_exploration_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole film exploration in order and report each step's row count.

    Load, preview, profile, prepare (stored once and reused), browse, plot data, fit,
    correlate, encode (stored once and reused) and rank pairs. Returns
    (step, analysis, result_rows).
    """
    raw = _raw(spark, data_dir)
    prepared = publish_table(spark, plan.prepare_movies(raw), PREPARED_TABLE)
    encoded = publish_table(spark, plan.encoded_table(prepared), "movies_encoded")
    steps = [
        ("film_preview", plan.preview(raw)),
        ("film_null_profile", null_profile(raw)),
        ("film_schema_profile", schema_profile(raw)),
        ("movies_prepare", prepared),
        ("film_top_gross", plan.top_gross(prepared)),
        ("film_distinct_companies", plan.distinct_companies(prepared)),
        ("film_scatter_budget_gross", plan.scatter_budget_gross(prepared)),
        ("film_budget_gross_fit", plan.budget_gross_fit(prepared)),
        ("film_numeric_correlations", plan.numeric_correlations(prepared)),
        ("film_corr_heatmap_cells", plan.numeric_heatmap_cells(prepared)),
        ("film_encoded_table", encoded),
        ("film_encoded_heatmap_cells", corr_heatmap_cells(encoded, encoded.columns)),
        ("film_encoded_corr_pairs", corr_pairs_sorted(encoded, encoded.columns)),
        ("film_revenue_drivers", high_correlations(encoded, 0.5, encoded.columns)),
    ]
    return store_steps(spark, steps)


def film_category_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of the spread in gross revenue each text column explains, the company above all."""
    return plan.category_effects(_prepared(spark, data_dir))


def film_budget_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every film's budget, estimated from its other columns where it is missing."""
    return plan.budget_estimates(_raw(spark, data_dir))


def film_talent_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each company, director, writer and star adds to a film's gross, told apart from its partners."""
    return plan.talent_effects(_prepared(spark, data_dir))
