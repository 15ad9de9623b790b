"""Film jobs against their specification SQL, on the regular and the odd tables."""

from __future__ import annotations

import pytest

from table_checks import assert_same_rows, duckdb_rows
from tablecraft.jobs import films as jobs
from tablecraft.plans import films_sql as sql
from tablecraft.plans.profile_sql import present

CASES = [
    ("movies_prepare", sql.MOVIES_PREPARE),
    ("film_null_profile", sql.FILM_NULL_PROFILE),
    ("film_schema_profile", sql.FILM_SCHEMA_PROFILE),
    ("film_preview", sql.FILM_PREVIEW),
    ("film_top_gross", sql.FILM_TOP_GROSS),
    ("film_distinct_companies", sql.FILM_DISTINCT_COMPANIES),
    ("film_distinct_rows", sql.FILM_DISTINCT_ROWS),
    ("film_scatter_budget_gross", sql.FILM_SCATTER_BUDGET_GROSS),
    ("film_budget_gross_fit", sql.FILM_BUDGET_GROSS_FIT),
    ("film_gross_predictions", sql.FILM_GROSS_PREDICTIONS),
    ("film_numeric_correlations", sql.FILM_NUMERIC_CORRELATIONS),
    ("film_corr_heatmap_cells", sql.FILM_CORR_HEATMAP_CELLS),
    ("film_category_codes", sql.FILM_CATEGORY_CODES),
    ("film_encoded_table", sql.FILM_ENCODED_TABLE),
    ("film_encoded_corr_pairs", sql.FILM_ENCODED_CORR_PAIRS),
    ("film_revenue_drivers", sql.FILM_REVENUE_DRIVERS),
    ("film_encoded_heatmap_cells", sql.FILM_ENCODED_HEATMAP_CELLS),
    ("film_year_mismatch", sql.FILM_YEAR_MISMATCH),
    ("film_category_effects", sql.FILM_CATEGORY_EFFECTS),
]


@pytest.mark.parametrize("name,statement", CASES, ids=[c[0] for c in CASES])
def test_matches_specification_sql(spark, sf_dir, name, statement):
    assert_same_rows(getattr(jobs, name)(spark, sf_dir), sf_dir, statement)


@pytest.mark.parametrize("name,statement", CASES, ids=[c[0] for c in CASES])
def test_matches_specification_sql_on_odd_rows(spark, odd_dir, name, statement):
    assert_same_rows(getattr(jobs, name)(spark, odd_dir), odd_dir, statement)


def test_top_gross_is_sorted(spark, odd_dir):
    assert_same_rows(jobs.film_top_gross(spark, odd_dir), odd_dir, sql.FILM_TOP_GROSS, ordered_by=["-gross"])


def test_cardinality_within_five_percent(spark, odd_dir):
    got = {r["column_name"]: r["distinct_values"] for r in jobs.film_column_cardinality_approx(spark, odd_dir).collect()}
    for name, floating in sql.MOVIE_COLUMNS:
        value = present(name, floating)
        exact = duckdb_rows(odd_dir, f"SELECT COUNT(DISTINCT {value}) FROM movies")[1][0][0]
        assert abs(got[name] - exact) <= 0.05 * exact, (name, got[name], exact)
