"""Comparing a job's result with a DuckDB statement over the same tables."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

TABLES = [
    "parcel_sales",
    "housing_export_lines",
    "outbreak_deaths",
    "outbreak_vaccinations",
    "movies",
]


def _connect(data_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    rel = _connect(data_dir).execute(sql)
    names = [d[0] for d in rel.description]
    return names, rel.fetchall()


# DuckDB type names and the Spark SQL names they correspond to.
SPARK_TYPE_OF = {"VARCHAR": "STRING", "INTEGER": "INT", "BIGINT": "BIGINT", "DOUBLE": "DOUBLE", "FLOAT": "FLOAT",
                 "DATE": "DATE", "BOOLEAN": "BOOLEAN"}


def duckdb_types(data_dir: str, sql: str) -> list[str]:
    rows = _connect(data_dir).execute(f"DESCRIBE {sql}").fetchall()
    return [SPARK_TYPE_OF.get(r[1], r[1]) for r in rows]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if v == 0:
            return 0.0
        return float(f"{v:.9g}")
    return v


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same_rows(spark_df, data_dir: str, sql: str, ordered_by: list[str] | None = None):
    """Spark result equals the DuckDB statement as a multiset (floats to 9 digits).

    It must also be sorted by ``ordered_by``: ``"a"`` for ascending with NULLs first, ``"-a"``
    for descending with NULLs last.
    """
    names, expected = duckdb_rows(data_dir, sql)
    got = [tuple(r) for r in spark_df.collect()]
    assert spark_df.columns == names, (spark_df.columns, names)
    types = [f.dataType.simpleString().upper() for f in spark_df.schema.fields]
    assert types == duckdb_types(data_dir, sql), (types, duckdb_types(data_dir, sql))
    assert len(got) == len(expected)
    places = [(names.index(c.lstrip("-")), c.startswith("-")) for c in ordered_by or []]
    ordered = list(got)
    for i, descending in reversed(places):
        ordered.sort(key=lambda r: (r[i] is not None, r[i]), reverse=descending)
    assert [[r[i] for i, _ in places] for r in got] == [[r[i] for i, _ in places] for r in ordered]
    g, e = normalized(got), normalized(expected)
    if g != e:
        missing = list((e - g).items())[:5]
        extra = list((g - e).items())[:5]
        raise AssertionError(f"rows differ; expected but missing {missing}; unexpected {extra}")
