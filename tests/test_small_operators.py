"""Direct tests of the small operators the workflows use only indirectly."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tablecraft.functions.dates import parse_short_date
from tablecraft.functions.logic import first_non_null
from tablecraft.functions.text import position_and_length
from tablecraft.operators.aggregates import global_sum, group_max, group_sum
from tablecraft.operators.filters import filter_equals, filter_like, filter_not_null, filter_null
from tablecraft.operators.joins import join_on_keys, semi_join
from tablecraft.operators.schema import named_subquery, project, standardize_date
from tablecraft.operators.windows import number_rows
from tablecraft.sources.tables import publish_table, scan_table

# Made-up report rows: accented and differently cased names, a NULL group, a bad date.
ROWS = [
    ("Norvalia", "13/02/21", 5, "Eu"),
    ("NORVÁLIA", "14/02/21", 7, "Eu"),
    ("Ostmark", "1/3/20", None, None),
    ("Ostmark", "2021-02-13", 2, None),
]
SCHEMA = "location string, date string, n bigint, continent string"


def test_standardize_date_in_place_and_after(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    in_place = standardize_date(df, "date", parse_short_date)
    assert in_place.columns == df.columns and dict(in_place.dtypes)["date"] == "date"
    moved = standardize_date(df, "date", parse_short_date, out="day", after="location")
    assert moved.columns == ["location", "day", "n", "continent"]
    assert [r["day"] for r in moved.collect()] == [dt.date(2021, 2, 13), dt.date(2021, 2, 14), dt.date(2020, 3, 1), None]


def test_filters_and_projection(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    assert filter_equals(df, "location", "norvalia").count() == 2
    assert filter_equals(df, "location", "norvalia", collation=None).count() == 0
    assert filter_like(df, "location", "%mark").count() == 2
    assert filter_null(df, "continent").count() == 2 and filter_not_null(df, "continent").count() == 2
    p = project(df, ["location"], doubled=F.col("n") * 2)
    assert p.columns == ["location", "doubled"]
    assert named_subquery(p, ["a", "b"]).columns == ["a", "b"]


def test_aggregates_and_null_groups(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    peaks = {r["continent"]: r["top"] for r in group_max(df, ["continent"], "n", "top").collect()}
    assert peaks == {"Eu": 7, None: 2}
    sums = {r["continent"]: r["total"] for r in group_sum(df, ["continent"], ["n"], ["total"]).collect()}
    assert sums == {"Eu": 12, None: 2}
    empty = global_sum(df.filter(F.lit(False)), ["n"], ["total"]).collect()
    assert len(empty) == 1 and empty[0]["total"] is None


def test_joins_and_numbering(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    other = spark.createDataFrame([("Ostmark", 1), ("Ostmark", 2), (None, 3)], "location string, k int")
    assert join_on_keys(df, other, ["location"]).count() == 4
    assert semi_join(df, other, "location").count() == 2
    numbered = number_rows(df, ["location"], "date")
    assert sorted((r["location"], r["row_num"]) for r in numbered.collect()) == [
        ("NORVÁLIA", 2), ("Norvalia", 1), ("Ostmark", 1), ("Ostmark", 2)
    ]


def test_scalar_helpers(spark):
    df = spark.createDataFrame([("a,b", None, "x"), ("ab", "y", "x"), (None, None, None)], "s string, p string, q string")
    pos, length = position_and_length("s", ",")
    rows = [tuple(r) for r in df.select(pos, length, first_non_null("p", "q")).collect()]
    assert rows == [(2, 3, "x"), (0, 2, "y"), (None, None, None)]


def test_scan_table_reads_a_stored_table(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    publish_table(spark, df, "small_reports")
    assert scan_table(spark, "small_reports").count() == 4


def test_previous_in_group_across_many_ranges(spark):
    from tablecraft.operators.windows import previous_in_group

    # Made-up rows: one hot group spread over many ranges, a case variant of it, small groups.
    rows = [("HOT" if i % 3 else "hot", i, i * 10) for i in range(300)] + [(f"g{i % 7}", i, i) for i in range(40)]
    df = spark.createDataFrame(rows, "k string, t int, v int").repartition(5)
    out = previous_in_group(df, "k", ["t"], ["v"], ranges=9).collect()
    assert len(out) == len(rows)
    got = {(r["k"].lower(), r["t"]): r["previous_v"] for r in out}
    expected = {}
    for key in {k.lower() for k, _, _ in rows}:
        mine = sorted((t, v) for k, t, v in rows if k.lower() == key)
        for (t, _), prev in zip(mine, [None] + [v for _, v in mine[:-1]]):
            expected[(key, t)] = prev
    assert got == expected
