"""Specification SQL (DuckDB dialect) stating what each film job returns. View: ``movies``."""

from tablecraft.plans.profile_sql import (
    corr_matrix_sql,
    corr_pairs_sorted_sql,
    heatmap_cells_sql,
    null_profile_sql,
    present,
    schema_profile_sql,
)

# (name, is_floating) of the raw film columns, in table order.
MOVIE_COLUMNS = [
    ("name", False), ("rating", False), ("genre", False), ("year", False), ("released", False),
    ("score", True), ("votes", True), ("director", False), ("writer", False), ("star", False),
    ("country", False), ("budget", True), ("gross", True), ("company", False), ("runtime", True),
]
TEXT_COLUMNS = ["name", "rating", "genre", "released", "director", "writer", "star", "country", "company",
                "year_correct"]
PREPARED_NUMERIC = [("year", False), ("score", True), ("votes", False), ("budget", False), ("gross", False),
                    ("runtime", False)]
ENCODED_COLUMNS = [("name", False), ("rating", False), ("genre", False), ("year", False), ("released", False),
                   ("score", True), ("votes", False), ("director", False), ("writer", False), ("star", False),
                   ("country", False), ("budget", False), ("gross", False), ("company", False),
                   ("runtime", False), ("year_correct", False)]


def _zero_filled(c: str) -> str:
    return f"CAST(trunc(COALESCE({present(c, True)}, 0)) AS BIGINT) AS {c}"


MOVIES_PREPARE = f"""
SELECT name, rating, genre, year, released, score, {_zero_filled('votes')}, director, writer, star, country,
  {_zero_filled('budget')}, {_zero_filled('gross')}, company, {_zero_filled('runtime')},
  NULLIF(regexp_extract(released, '[0-9]{{4}}'), '') AS year_correct
FROM movies"""

_PREPARED = f"({MOVIES_PREPARE})"

FILM_NULL_PROFILE = null_profile_sql("movies", MOVIE_COLUMNS)

FILM_SCHEMA_PROFILE = schema_profile_sql("movies")

FILM_PREVIEW = "SELECT * FROM movies LIMIT 5"

FILM_TOP_GROSS = f"""
SELECT name, year, company, budget, gross, RANK() OVER (ORDER BY gross DESC) AS gross_rank
FROM {_PREPARED} ORDER BY gross DESC"""

FILM_DISTINCT_COMPANIES = "SELECT DISTINCT company FROM movies ORDER BY company DESC NULLS LAST"

FILM_DISTINCT_ROWS = "SELECT DISTINCT * FROM movies"

FILM_SCATTER_BUDGET_GROSS = f"""
WITH p AS {_PREPARED},
r AS (SELECT min(budget) AS xl, max(budget) AS xh, min(gross) AS yl, max(gross) AS yh FROM p),
b AS (SELECT
    CASE WHEN xl = xh THEN 1 ELSE LEAST(1 + floor(CAST(50 * (budget - xl) AS DOUBLE) / (xh - xl)), 50) END AS x_bin,
    CASE WHEN yl = yh THEN 1 ELSE LEAST(1 + floor(CAST(50 * (gross - yl) AS DOUBLE) / (yh - yl)), 50) END AS y_bin
  FROM p, r)
SELECT CAST(x_bin AS INTEGER) AS x_bin, CAST(y_bin AS INTEGER) AS y_bin, COUNT(*) AS n FROM b GROUP BY ALL"""

_FIT = f"""SELECT CAST(regr_count(gross, budget) AS BIGINT) AS n,
    regr_sxy(gross, budget) / NULLIF(regr_sxx(gross, budget), 0) AS slope,
    regr_avgy(gross, budget)
      - regr_sxy(gross, budget) / NULLIF(regr_sxx(gross, budget), 0) * regr_avgx(gross, budget) AS intercept,
    regr_sxy(gross, budget) * regr_sxy(gross, budget)
      / NULLIF(regr_sxx(gross, budget) * regr_syy(gross, budget), 0) AS r2
  FROM {_PREPARED}"""

FILM_BUDGET_GROSS_FIT = _FIT

FILM_GROSS_PREDICTIONS = f"""
WITH f AS ({_FIT})
SELECT name, budget, gross, f.intercept + f.slope * budget AS predicted_gross,
  gross - (f.intercept + f.slope * budget) AS residual
FROM {_PREPARED} p, f"""

FILM_NUMERIC_CORRELATIONS = corr_matrix_sql(_PREPARED, PREPARED_NUMERIC)

FILM_CORR_HEATMAP_CELLS = heatmap_cells_sql(_PREPARED, PREPARED_NUMERIC)

_UNPIVOTED = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS value FROM {_PREPARED} WHERE {c} IS NOT NULL" for c in TEXT_COLUMNS
)

FILM_CATEGORY_CODES = f"""
SELECT column_name, value, CAST(DENSE_RANK() OVER (PARTITION BY column_name ORDER BY value) - 1 AS BIGINT) AS code
FROM (SELECT DISTINCT column_name, value FROM ({_UNPIVOTED}))"""


def _encoded() -> str:
    joins, cols = [], []
    for name, _ in ENCODED_COLUMNS:
        if name in TEXT_COLUMNS:
            joins.append(
                f"LEFT JOIN (SELECT value, code FROM codes WHERE column_name = '{name}') k_{name} "
                f"ON p.{name} = k_{name}.value"
            )
            cols.append(f"COALESCE(k_{name}.code, -1) AS {name}")
        else:
            cols.append(f"p.{name}")
    return f"WITH codes AS ({FILM_CATEGORY_CODES}) SELECT {', '.join(cols)} FROM {_PREPARED} p {' '.join(joins)}"


FILM_ENCODED_TABLE = _encoded()

_ENCODED = f"({FILM_ENCODED_TABLE})"

FILM_ENCODED_CORR_PAIRS = corr_pairs_sorted_sql(_ENCODED, ENCODED_COLUMNS)

FILM_REVENUE_DRIVERS = corr_pairs_sorted_sql(_ENCODED, ENCODED_COLUMNS, threshold=0.5)

FILM_ENCODED_HEATMAP_CELLS = heatmap_cells_sql(_ENCODED, ENCODED_COLUMNS)

FILM_YEAR_MISMATCH = f"""
SELECT COUNT(*) AS films, COUNT(*) FILTER (WHERE year_correct IS NULL) AS missing,
  COUNT(*) FILTER (WHERE year_correct IS NOT NULL AND (year IS NULL OR year_correct <> CAST(year AS VARCHAR)))
    AS mismatched
FROM {_PREPARED}"""

FILM_CATEGORY_EFFECTS = f"""
WITH films AS (SELECT *, AVG(gross) OVER () AS mean FROM {_PREPARED}),
cells AS ({' UNION ALL '.join(f"SELECT '{c}' AS column_name, {c} AS value, gross, mean FROM films" for c in TEXT_COLUMNS)}),
means AS (SELECT *, AVG(gross) OVER (PARTITION BY column_name, value) AS own FROM cells),
sums AS (SELECT column_name, COUNT(DISTINCT value) + CAST(bool_or(value IS NULL) AS BIGINT) AS categories, COUNT(*) AS n,
    SUM((gross - own) * (gross - own)) AS within, NULLIF(SUM((gross - mean) * (gross - mean)), 0) AS total
  FROM means GROUP BY column_name)
SELECT column_name, categories, 1 - within / total AS explained_share,
  1 - within / NULLIF(n - categories, 0) / (total / NULLIF(n - 1, 0)) AS adjusted_share
FROM sums ORDER BY adjusted_share DESC NULLS LAST"""
