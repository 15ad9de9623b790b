"""Property tests on generated rows: invariants that must hold for any input."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tablecraft.operators.joins import fill_from_siblings
from tablecraft.operators.stats import category_codes, corr_matrix
from tablecraft.operators.windows import find_duplicates, remove_duplicates, running_sum

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

keys = st.sampled_from(["A", "a", "B", "b ", "Å", None])
texts = st.one_of(st.none(), st.sampled_from(["x", "y", "X", "z, w"]))
sales = st.lists(st.tuples(keys, texts, st.sampled_from(["1", "2"])), min_size=0, max_size=25)


def _frame(spark, rows):
    data = [(i + 1, k, a, p) for i, (k, a, p) in enumerate(rows)]
    return spark.createDataFrame(data, "id bigint, k string, a string, p string")


@SETTINGS
@given(rows=sales)
def test_fill_keeps_rows_and_values(spark, rows):
    df = _frame(spark, rows)
    before = {r["id"]: r["a"] for r in df.collect()}
    after = {r["id"]: r["a"] for r in fill_from_siblings(df, "k", "id", "a").collect()}
    assert sorted(after) == sorted(before)
    assert all(after[i] == v for i, v in before.items() if v is not None)


@SETTINGS
@given(rows=sales, copies=st.integers(min_value=0, max_value=3))
def test_duplicates_split_the_input(spark, rows, copies):
    df = _frame(spark, rows)
    if rows and copies:
        df = df.unionByName(df.limit(1)).unionByName(df.limit(copies))
    surplus = find_duplicates(df, ["k", "a", "p"], "id", "a")
    kept = remove_duplicates(df, ["k", "a", "p"], "id")
    assert surplus.count() + kept.count() == df.count()
    assert remove_duplicates(kept, ["k", "a", "p"], "id").count() == kept.count()


@SETTINGS
@given(
    rows=st.lists(
        st.tuples(st.sampled_from(["L1", "L2", None]), st.integers(0, 5), st.one_of(st.none(), st.integers(-3, 9))),
        max_size=30,
    )
)
def test_last_running_sum_equals_group_sum(spark, rows):
    data = [(loc, dt.date(2021, 1, 1) + dt.timedelta(days=d), v) for loc, d, v in rows]
    df = spark.createDataFrame(data, "location string, date date, v bigint")
    out = running_sum(df, ["location"], "date", "v", "run").collect()
    assert len(out) == len(data)
    for loc in {r[0] for r in data}:
        mine = [r for r in out if r["location"] == loc]
        last = max(r["date"] for r in mine)
        values = [v for lo, _, v in data if lo == loc and v is not None]
        expected = sum(values) if values else None
        assert all(r["run"] == expected for r in mine if r["date"] == last)


@SETTINGS
@given(
    rows=st.lists(
        st.tuples(*[st.one_of(st.none(), st.floats(-100, 100, allow_nan=False)) for _ in range(3)]),
        max_size=20,
    )
)
def test_correlation_matrix_is_symmetric(spark, rows):
    df = spark.createDataFrame(rows, "x double, y double, z double")
    m = {r["column_name"]: r for r in corr_matrix(df, ["x", "y", "z"]).collect()}
    for a in "xyz":
        for b in "xyz":
            assert m[a][b] == m[b][a] or abs(m[a][b] - m[b][a]) < 1e-12


@SETTINGS
@given(values=st.lists(st.one_of(st.none(), st.text(max_size=3)), max_size=40))
def test_codes_are_dense_and_ordered(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "c string")
    codes = sorted((r["code"], r["value"]) for r in category_codes(df, ["c"]).collect())
    distinct = sorted({v for v in values if v is not None}, key=lambda s: s.encode("utf-8"))
    assert [c for c, _ in codes] == list(range(len(distinct)))
    assert [v for _, v in codes] == distinct
