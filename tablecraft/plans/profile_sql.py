"""Builders for specification SQL (DuckDB dialect) of the generic profiles and correlations.

Each builder takes the source (a view name or a parenthesised subquery) and its column
names, and returns one statement; the per-analysis constants are built from them.
"""

from __future__ import annotations

from collections.abc import Sequence


def is_nan(col: str) -> str:
    """NaN test that holds in every DuckDB evaluation path (neither finite nor infinite)."""
    return f"(NOT isfinite({col}) AND NOT isinf({col}))"


def present(col: str, floating: bool) -> str:
    """The column with NaN read as missing when it is floating."""
    return f"(CASE WHEN {is_nan(col)} THEN NULL ELSE {col} END)" if floating else col


def null_profile_sql(source: str, columns: Sequence[tuple[str, bool]]) -> str:
    """(position, column_name, null_fraction) for (name, is_floating) columns."""
    parts = [
        f"SELECT {i + 1} AS position, '{name}' AS column_name, "
        f"AVG(CASE WHEN {present(name, fl)} IS NULL THEN 1.0 ELSE 0.0 END)::DOUBLE AS null_fraction FROM {source}"
        for i, (name, fl) in enumerate(columns)
    ]
    body = " UNION ALL ".join(parts)
    return f"SELECT CAST(position AS INTEGER) AS position, column_name, null_fraction FROM ({body})"


def schema_profile_sql(view: str) -> str:
    """(position, column_name, data_type) of a view, with Spark's type names."""
    return f"""SELECT CAST(ordinal_position AS INTEGER) AS position, column_name,
  CASE data_type WHEN 'VARCHAR' THEN 'STRING' ELSE data_type END AS data_type
FROM information_schema.columns WHERE table_name = '{view}' ORDER BY ordinal_position"""


def pair_corr(x: str, y: str) -> str:
    return f"(regr_sxy({y}, {x}) / NULLIF(sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x})), 0))"


def _triangle_sql(source: str, columns: Sequence[tuple[str, bool]]) -> str:
    vals = [present(n, fl) for n, fl in columns]
    exprs = [
        f"{pair_corr(vals[i], vals[j])} AS c_{i}_{j}"
        for i in range(len(columns))
        for j in range(i, len(columns))
    ]
    return f"SELECT {', '.join(exprs)} FROM {source}"


def _cells_sql(source: str, columns: Sequence[tuple[str, bool]]) -> str:
    names = [n for n, _ in columns]
    k = len(names)
    cells = [
        f"struct_pack(row_pos := {i + 1}, col_pos := {j + 1}, col_x := '{names[i]}', col_y := '{names[j]}', "
        f"corr := c_{min(i, j)}_{max(i, j)})"
        for i in range(k)
        for j in range(k)
    ]
    return (
        f"SELECT CAST(s.row_pos AS INTEGER) AS row_pos, CAST(s.col_pos AS INTEGER) AS col_pos, s.col_x, s.col_y, "
        f"s.corr FROM (SELECT unnest([{', '.join(cells)}]) AS s FROM ({_triangle_sql(source, columns)}))"
    )


def corr_matrix_sql(source: str, columns: Sequence[tuple[str, bool]]) -> str:
    names = [n for n, _ in columns]
    k = len(names)
    rows = [
        f"SELECT {i} AS _i, '{names[i]}' AS column_name, "
        + ", ".join(f"c_{min(i, j)}_{max(i, j)} AS {names[j]}" for j in range(k))
        + " FROM t"
        for i in range(k)
    ]
    return (
        f"WITH t AS ({_triangle_sql(source, columns)}) SELECT column_name, {', '.join(names)} FROM ("
        + " UNION ALL ".join(rows)
        + ") ORDER BY _i"
    )


def corr_pairs_sorted_sql(source: str, columns: Sequence[tuple[str, bool]], threshold: float | None = None) -> str:
    where = "" if threshold is None else f"WHERE corr > {threshold}"
    return (
        f"SELECT col_x, col_y, corr FROM ({_cells_sql(source, columns)}) {where} "
        "ORDER BY corr NULLS LAST, row_pos, col_pos"
    )


def heatmap_cells_sql(source: str, columns: Sequence[tuple[str, bool]]) -> str:
    return (
        f"SELECT row_pos, col_pos, col_x, col_y, corr, "
        f"CASE WHEN corr IS NOT NULL THEN printf('%.2f', corr) END AS label FROM ({_cells_sql(source, columns)})"
    )
