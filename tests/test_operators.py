"""Operators on small hand-built rows, including the awkward ones (NULLs, ties, copies)."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tablecraft.functions.arithmetic import percentage, round_half_up
from tablecraft.functions.dates import parse_long_date, parse_short_date
from tablecraft.functions.logic import VACANCY_FLAG_CODES, recode
from tablecraft.functions.text import extract_year, last_field, nth_field, text_after, text_before
from tablecraft.operators.cleaning import fill_and_cast
from tablecraft.operators.joins import delete_matching, fill_from_siblings, sibling_candidates
from tablecraft.operators.profiling import cardinality_approx, null_profile, schema_profile
from tablecraft.operators.schema import add_column, drop_columns, rename_column, select_numeric, update_column
from tablecraft.operators.sorting import preview, sort_ascending, sort_descending
from tablecraft.operators.stats import (
    category_codes,
    corr_matrix,
    encode_categories,
    high_correlations,
    linear_fit,
    scatter_bins,
)
from tablecraft.operators.windows import find_duplicates, remove_duplicates, running_sum
from tablecraft.plans import epidemic, films, property_sales
from tablecraft.sources.csv_text import parse_export_lines, split_csv_fields


def test_short_dates(spark):
    cases = [
        ("13/02/21", dt.date(2021, 2, 13)),
        ("31/12/69", dt.date(2069, 12, 31)),
        ("1/1/70", dt.date(1970, 1, 1)),
        ("29/02/96", dt.date(1996, 2, 29)),
        ("1/3/20", dt.date(2020, 3, 1)),
        ("31/02/21", None),
        ("2021-02-13", None),
        ("13/02/2021", None),
        ("013/02/21", None),
        (None, None),
    ]
    df = spark.createDataFrame([(c,) for c, _ in cases], "s string")
    got = [r[0] for r in df.select(parse_short_date("s")).collect()]
    assert got == [e for _, e in cases]


def test_long_dates(spark):
    cases = [
        ("April 9, 2013", dt.date(2013, 4, 9)),
        ("April 09, 2013", dt.date(2013, 4, 9)),
        ("APRIL 9, 2013", dt.date(2013, 4, 9)),
        ("Apr 9, 2013", None),
        ("2013-04-09", None),
        ("TBD", None),
        ("", None),
        ("February 30, 2013", None),
        ("April  9, 2013", None),
        (None, None),
    ]
    df = spark.createDataFrame([(c,) for c, _ in cases], "s string")
    assert [r[0] for r in df.select(parse_long_date("s")).collect()] == [e for _, e in cases]


def test_text_splits(spark):
    df = spark.createDataFrame(
        [("1 ELM ST, ALTON, TN",), ("BOX 7",), ("9 ASH RD,OLD TOWN,TN",), ("ends ",), (None,)], "a string"
    )
    rows = df.select(
        text_before("a"), text_after("a"), nth_field("a", ",", 2), last_field("a", " ")
    ).collect()
    assert [tuple(r) for r in rows] == [
        ("1 ELM ST", " ALTON, TN", " ALTON", "TN"),
        ("", "BOX 7", "BOX 7", "7"),
        ("9 ASH RD", "OLD TOWN,TN", "OLD TOWN", "TOWN,TN"),
        ("", "ends ", "ends ", ""),
        (None, None, None, None),
    ]


def test_extract_year(spark):
    df = spark.createDataFrame([("June 13, 1980 (X)",), ("123456",), ("TBA",), (None,)], "r string")
    assert [r[0] for r in df.select(extract_year("r")).collect()] == ["1980", "1234", None, None]


def test_recode_ignores_case_and_accents_not_spaces(spark):
    df = spark.createDataFrame([("Y",), ("y",), ("N",), ("n",), ("Yes",), (" Yes",), (" Y",), (None,)], "v string")
    got = [r[0] for r in df.select(recode("v", VACANCY_FLAG_CODES)).collect()]
    assert got == ["YES", "YES", "No", "No", "Yes", " Yes", " Y", None]


def test_percentage_and_rounding(spark):
    df = spark.createDataFrame([(1, 3), (5, 0), (None, 4), (2, None), (1, 200)], "n bigint, d bigint")
    got = [tuple(r) for r in df.select(percentage("n", "d"), round_half_up(percentage("n", "d"), 2)).collect()]
    assert got[0][1] == 33.33 and got[1] == (None, None) and got[2] == (None, None) and got[3] == (None, None)
    assert got[4][1] == 0.5


def test_schema_edits(spark):
    df = spark.createDataFrame([(1, "a")], "id int, t string")
    assert add_column(df, "x", "date", after="id").columns == ["id", "x", "t"]
    assert update_column(df, "t", F.lit("b"), F.col("id") == 2).first()["t"] == "a"
    assert rename_column(df, "t", "u").columns == ["id", "u"]
    assert drop_columns(df, ["T"]).columns == ["id"]
    with pytest.raises(ValueError):
        drop_columns(df, ["missing"])
    assert select_numeric(df).columns == ["id"]


# Sale rows made up for the test: a parcel spelled in two cases, NULL keys, a late copy.
SALES = [
    (1, "A", "1 ELM ST, ALTON", "April 9, 2013", "100", "L1", "Y", "1 ELM ST, ALTON, TN"),
    (2, "A", None, "April 09, 2013", "100", "L1", "N", None),
    (3, "A", "9 ASH RD, ALTON", "May 1, 2014", "150", "L2", "Yes", "9 ASH RD,OLD TOWN,TN"),
    (4, "a", None, "June 2, 2015", "$1,200", "L3", "n", None),
    (5, "B", None, "July 3, 2016", "90", None, None, "BOX 7"),
    (6, "B", None, "July 3, 2016", "90", None, "No", "BOX 7"),
    (7, "C", "LOT 12", "soon", "50", "L4", "No", None),
    (8, None, None, "May 1, 2014", "1", "L9", "No", None),
]
SALE_SCHEMA = (
    "UniqueID bigint, ParcelID string, PropertyAddress string, SaleDate string, SalePrice string, "
    "LegalReference string, SoldAsVacant string, OwnerAddress string"
)


def test_fill_from_siblings(spark):
    df = spark.createDataFrame(SALES, SALE_SCHEMA)
    filled = {r["UniqueID"]: r["PropertyAddress"] for r in fill_from_siblings(
        df, "ParcelID", "UniqueID", "PropertyAddress").collect()}
    assert filled == {1: "1 ELM ST, ALTON", 2: "1 ELM ST, ALTON", 3: "9 ASH RD, ALTON", 4: "1 ELM ST, ALTON",
                      5: None, 6: None, 7: "LOT 12", 8: None}


def test_sibling_candidates_pairs(spark):
    df = spark.createDataFrame(SALES, SALE_SCHEMA)
    pairs = sibling_candidates(df, "ParcelID", "UniqueID", "PropertyAddress").collect()
    got = sorted((r["x_UniqueID"], r["y_UniqueID"]) for r in pairs)
    assert got == [(2, 1), (2, 3), (2, 4), (4, 1), (4, 2), (4, 3), (5, 6), (6, 5)]


def test_cleaning_edge_rows(spark):
    rows = [(*r[:7], "OWNER", r[7], 1.0, "D", 1.0, 2.0, 3.0, 1990.0, 2.0, 1.0, 0.0) for r in SALES]
    rows = [(r[0], r[1], "LAND", *r[2:]) for r in rows]
    schema = (
        "UniqueID bigint, ParcelID string, LandUse string, PropertyAddress string, SaleDate string, "
        "SalePrice string, LegalReference string, SoldAsVacant string, OwnerName string, OwnerAddress string, "
        "Acreage float, TaxDistrict string, LandValue float, BuildingValue float, TotalValue float, "
        "YearBuilt float, Bedrooms float, FullBath float, HalfBath float"
    )
    clean = property_sales.clean_property_sales(spark.createDataFrame(rows, schema))
    assert len(clean.columns) == 21
    got = {r["UniqueID"]: r for r in clean.collect()}
    assert sorted(got) == [1, 3, 4, 5, 7, 8]
    assert got[1]["Property_City"] == " ALTON" and got[1]["Owner_State"] == "TN" and got[1]["SoldAsVacant"] == "YES"
    assert got[3]["Owner_City"] == "OLD TOWN" and got[3]["Owner_State"] == "TOWN,TN"
    assert got[4]["Property_Address"] == "1 ELM ST" and got[4]["SoldAsVacant"] == "No"
    assert got[5]["Owner_Address"] == "" and got[5]["Owner_City"] == "BOX 7" and got[5]["Owner_State"] == "7"
    assert got[7]["DateSale"] is None and got[7]["Property_Address"] == "" and got[7]["Property_City"] == "LOT 12"


def test_duplicates_partition_the_rows(spark):
    copy = SALES[0]
    df = spark.createDataFrame([*SALES, copy, copy], SALE_SCHEMA)
    keys = ["ParcelID", "PropertyAddress", "SaleDate", "SalePrice", "LegalReference"]
    surplus = find_duplicates(df, keys, "UniqueID", "PropertyAddress")
    kept = remove_duplicates(df, keys, "UniqueID")
    assert surplus.count() + kept.count() == df.count()
    assert remove_duplicates(kept, keys, "UniqueID").count() == kept.count()
    assert sorted(r["UniqueID"] for r in surplus.collect()) == [1, 1, 6]
    assert sorted(r["UniqueID"] for r in delete_matching(df, surplus, "UniqueID").collect()) == [2, 3, 4, 5, 7, 8]


def test_running_sum_ties_and_leading_nulls(spark):
    rows = [
        ("A", dt.date(2021, 2, 13), 200, None),
        ("A", dt.date(2021, 2, 14), 200, 5),
        ("A", dt.date(2021, 2, 14), 200, 7),
        ("A", dt.date(2021, 2, 15), 200, None),
        ("B", dt.date(2021, 2, 13), 0, 3),
        ("C", dt.date(2021, 2, 13), 10_000_000, 16_777_217),
    ]
    df = spark.createDataFrame(rows, "location string, date date, population bigint, new_vaccinations bigint")
    out = epidemic.with_rolling_percentage(
        running_sum(df, ["location"], "date", "new_vaccinations", "rolling_vaccinations")
    )
    got = sorted((r["location"], r["date"], r["rolling_vaccinations"], r["rolling_percentage"]) for r in out.collect())
    assert got == [
        ("A", dt.date(2021, 2, 13), None, None),
        ("A", dt.date(2021, 2, 14), 12, 6.0),
        ("A", dt.date(2021, 2, 14), 12, 6.0),
        ("A", dt.date(2021, 2, 15), 12, 6.0),
        ("B", dt.date(2021, 2, 13), 3, None),
        ("C", dt.date(2021, 2, 13), 16_777_217, 167.77),
    ]


# Film rows made up for the test, with a missing company, a NaN vote count and odd release text.
FILMS = [
    ("beta", "June 13, 1980 (X)", 10.0, 20.0, 1.0, 90.9),
    ("Zed", "123456", 20.0, 50.0, 2.0, 90.1),
    (None, "TBA", None, 10.0, 3.0, 90.0),
    ("beta", None, 40.0, 40.0, float("nan"), 90.5),
]
FILM_SCHEMA = "company string, released string, budget double, gross double, votes double, runtime double"


def test_film_preparation_and_statistics(spark):
    raw = spark.createDataFrame(FILMS, FILM_SCHEMA)
    prepared = fill_and_cast(raw, ["votes", "budget", "gross", "runtime"]).withColumn(
        "year_correct", extract_year("released")
    )
    rows = prepared.collect()
    assert [r["year_correct"] for r in rows] == ["1980", "1234", None, None]
    assert [r["runtime"] for r in rows] == [90, 90, 90, 90] and rows[3]["votes"] == 0
    m = {r["column_name"]: r for r in corr_matrix(prepared, ["budget", "gross", "votes", "runtime"]).collect()}
    assert m["budget"]["gross"] == pytest.approx(0.748331, abs=1e-6)
    assert m["budget"]["votes"] == pytest.approx(-0.831522, abs=1e-6)
    assert m["gross"]["votes"] == pytest.approx(-0.424264, abs=1e-6)
    assert m["runtime"]["runtime"] is None and m["budget"]["runtime"] is None
    assert m["gross"]["budget"] == m["budget"]["gross"]
    fit = linear_fit(prepared, "budget", "gross").first()
    assert (fit["n"], fit["slope"], fit["intercept"]) == (4, pytest.approx(0.8), pytest.approx(16.0))
    assert fit["r2"] == pytest.approx(0.56)
    high = high_correlations(prepared, 0.5, ["budget", "gross", "votes", "runtime"]).collect()
    assert [(r["col_x"], r["col_y"]) for r in high] == [
        ("budget", "gross"), ("gross", "budget"), ("budget", "budget"), ("gross", "gross"), ("votes", "votes")
    ]


def test_category_codes_are_dense_and_ordered(spark):
    raw = spark.createDataFrame(FILMS, FILM_SCHEMA)
    codes = {(r["column_name"], r["value"]): r["code"] for r in category_codes(raw, ["company"]).collect()}
    assert codes == {("company", "Zed"): 0, ("company", "beta"): 1}
    encoded = encode_categories(raw, ["company"], category_codes(raw, ["company"]))
    assert [r["company"] for r in encoded.orderBy("gross").collect()] == [-1, 1, 1, 0]


def test_category_codes_across_many_ranges(spark):
    values = [(f"v{i:05d}",) for i in range(3000)] + [(None,), ("v00007",)]
    df = spark.createDataFrame(values, "c string").repartition(7)
    codes = category_codes(df, ["c"]).collect()
    assert sorted(r["code"] for r in codes) == list(range(3000))
    assert all(r["code"] == int(r["value"][1:]) for r in codes)


def test_scatter_bins_edges(spark):
    df = spark.createDataFrame([(0, 5), (10, 5), (5, 5), (10, 5)], "x bigint, y bigint")
    got = sorted(tuple(r) for r in scatter_bins(df, "x", "y", 50).collect())
    assert got == [(1, 1, 1), (26, 1, 1), (50, 1, 2)]


def test_profiles(spark):
    df = spark.createDataFrame([(1.0, "a"), (float("nan"), ""), (None, None)], "x double, t string")
    nulls = {r["column_name"]: r["null_fraction"] for r in null_profile(df).collect()}
    assert nulls["x"] == pytest.approx(2 / 3) and nulls["t"] == pytest.approx(1 / 3)
    assert [tuple(r) for r in schema_profile(df).collect()] == [(1, "x", "DOUBLE"), (2, "t", "STRING")]
    card = {r["column_name"]: r["distinct_values"] for r in cardinality_approx(df).collect()}
    assert card == {"x": 1.0, "t": 2.0}
    empty = null_profile(df.limit(0)).collect()
    assert all(r["null_fraction"] is None for r in empty)


def test_csv_fields(spark):
    # A made-up line covering every field rule: unquoted empty, quoted empty, \N, NULL text
    # and a quoted field with a doubled quote and a comma.
    df = spark.createDataFrame([('a,,"",\\N,NULL,"a ""q"", b"',)], "line string")
    fields = df.select(split_csv_fields(F.col("line")).alias("f")).first()["f"]
    assert [f["value"] for f in fields] == ["a", None, "", None, "NULL", 'a "q", b']


def test_export_lines_good_and_bad(spark):
    # Export lines made up for the test: a good line with a CR ending, a blank line, an
    # unquoted comma that adds a field, a non-numeric acreage and a line cut after 12 fields.
    header = ",".join(f"c{i}" for i in range(19))
    good = "1,P,L,\"1 A ST, X\",\"April 9, 2013\",100,R,No,\"O, N\",\\N,0.5,D,1,2,3,1990,2,1,0"
    rows = [
        ("f.csv", 1, header),
        ("f.csv", 2, good + "\r"),
        ("f.csv", 3, ""),
        ("f.csv", 4, good.replace('"O, N"', "O, N")),
        ("f.csv", 5, good.replace("0.5", "N/A")),
        ("f.csv", 6, '1,P,L,"1 A ST, X","April 9, 2013",100,R,No,"O, N",\\N,0.5,D'),
    ]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    ok, bad = parse_export_lines(lines)
    ok_rows = ok.collect()
    assert [r["line_no"] for r in ok_rows] == [2]
    assert ok_rows[0]["OwnerName"] == "O, N" and ok_rows[0]["OwnerAddress"] is None
    assert ok_rows[0]["Acreage"] == pytest.approx(0.5) and ok_rows[0]["HalfBath"] == 0.0
    assert sorted((r["line_no"], r["reason"], r["field_count"]) for r in bad.collect()) == [
        (4, "field_count", 20), (5, "number", 19), (6, "field_count", 12)
    ]


def test_sorting_operators(spark):
    df = spark.createDataFrame([(2, "b"), (None, "a"), (1, "c")], "n int, t string")
    assert [r["n"] for r in sort_ascending(df, [1]).collect()] == [None, 1, 2]
    assert [r["n"] for r in sort_descending(df, "n").collect()] == [2, 1, None]
    assert [r["t"] for r in preview(df, 2, ["t"]).collect()] == ["a", "b"]


def test_film_top_gross_ranks_ties(spark):
    df = spark.createDataFrame(
        [("a", 1, "s", 1, 30), ("b", 1, "s", 1, 10), ("c", 1, "s", 1, 30), ("d", 1, "s", 1, 5)],
        "name string, year bigint, company string, budget bigint, gross bigint",
    )
    got = [(r["name"], r["gross_rank"]) for r in films.top_gross(df).collect()]
    assert sorted(got) == [("a", 1), ("b", 3), ("c", 1), ("d", 4)]
    assert [g for _, g in got] == sorted(g for _, g in got)


def test_nan_never_passes_threshold(spark):
    from tablecraft.operators.filters import filter_above

    df = spark.createDataFrame([(0.6,), (float("nan"),), (None,), (0.5,)], "c double")
    assert [r["c"] for r in filter_above(df, "c", 0.5).collect()] == [0.6]


def test_tables_refuse_foreign_names_and_self_overwrite(spark, tmp_path):
    from tablecraft.sources.tables import insert_select, publish_table, recreate_table

    df = spark.createDataFrame([(1, "a")], "id bigint, t string")
    spark.sql(f"CREATE TABLE foreign_table (id BIGINT) USING parquet LOCATION '{tmp_path}/foreign'")
    with pytest.raises(ValueError):
        publish_table(spark, df, "foreign_table")
    with pytest.raises(ValueError):
        recreate_table(spark, "foreign_table", df.schema)
    stored = publish_table(spark, df, "own_table")
    again = publish_table(spark, stored.withColumn("t", F.lit("b")), "own_table")
    assert [tuple(r) for r in again.collect()] == [(1, "b")]
    recreate_table(spark, "own_table", df.schema)
    insert_select(df, "own_table")
    with pytest.raises(ValueError):
        insert_select(spark.table("own_table"), "own_table")


def test_stored_tables_survive_a_new_checkpoint_folder(spark, tmp_path, monkeypatch):
    from tablecraft.sources import tables

    df = spark.createDataFrame([(1, "a")], "id bigint, t string")
    tables.publish_table(spark, df, "moved_table")
    monkeypatch.setattr(tables, "workspace", lambda _: f"{tmp_path}/other")
    again = tables.publish_table(spark, df.withColumn("id", F.lit(2).cast("long")), "moved_table")
    assert [r["id"] for r in again.collect()] == [2]


def test_write_once_ignores_an_attempt_that_was_cut_short(spark, tmp_path):
    from tablecraft.sources.tables import read_batches, write_once

    df = spark.range(3)
    df.write.parquet(f"{tmp_path}/s/batch=0/attempt-lost")
    (tmp_path / "s/batch=0/attempt-lost/_SUCCESS").unlink()
    write_once(df, f"{tmp_path}/s/batch=0")
    write_once(df, f"{tmp_path}/s/batch=0")
    assert read_batches(spark, f"{tmp_path}/s").count() == 3


def test_long_and_odd_quoted_fields(spark):
    from tablecraft.sources.csv_text import split_csv_fields

    lines = ['a,"' + "x" * 100_000 + '",b', '"' + '""' * 30_000 + '",c', 'a,"abc"def,b']
    df = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "i int, line string")
    got = [[f["value"] for f in r["f"]] for r in df.orderBy("i").select(split_csv_fields(F.col("line")).alias("f")).collect()]
    assert got == [["a", "x" * 100_000, "b"], ['"' * 30_000, "c"], ["a", '"abc"def', "b"]]


def test_address_options_by_hand(spark):
    from tablecraft.plans.property_sales import address_options

    rows = [(1, "P1", None), (2, "p1", "A ST"), (3, "P1", "B ST"), (4, "P2", None), (5, "P3", "C ST"), (6, None, None)]
    got = address_options(spark.createDataFrame(rows, "UniqueID long, ParcelID string, PropertyAddress string"))
    assert sorted(map(tuple, got.collect())) == [("P1", 1, 2, 2, "A ST"), ("P2", 1, 0, 0, None)]


def test_running_totals_read_each_table_once(spark, sf_dir):
    from tablecraft.jobs.epidemic import vaccination_progress

    plan = vaccination_progress(spark, sf_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join ") == 1 and plan.count("Relation ") == 2
