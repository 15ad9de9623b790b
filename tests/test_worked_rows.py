"""Small hand-worked rows for the epidemic panel, film models, version comparison and untyped CSV."""

from __future__ import annotations

import math
from datetime import date, timedelta

import pytest
from pyarrow import parquet
from pyspark.sql import functions as F

from table_checks import duckdb_rows
from tablecraft.jobs import films
from tablecraft.operators.joins import compare_versions
from tablecraft.operators.stats import explained_by_category, group_medians
from tablecraft.operators.windows import running_sum
from tablecraft.plans import epidemic_panel
from tablecraft.sources.csv_text import MISSING_MARKERS, load_csv_inferred, untyped_rows


def stored(spark, path, schema, *files):
    """Write each list of rows as a Parquet file; the files' names follow their order."""
    for number, rows in enumerate(files):
        parquet.write_table(spark.createDataFrame(rows, schema).toArrow(), f"{path}/part-{number}.parquet")
    return spark.read.schema(schema).parquet(str(path))


def test_panel_of_hand_worked_reports(spark, tmp_path):
    """Made-up reports of two countries and an aggregate, with a revision in a later file."""
    deaths_dir, doses_dir = tmp_path / "deaths", tmp_path / "doses"
    deaths_dir.mkdir()
    doses_dir.mkdir()
    deaths = stored(
        spark, deaths_dir, "continent string, location string, date string, population long, new_cases long, new_deaths long",
        [("A", "X", "01/02/21", 100, 10, 1), ("A", "X", "03/02/21", 100, 20, 4), ("A", "X", "bad", 100, 9, 9), (None, "W", "01/02/21", 1, 1, 1)],
        [("A", "X", "01/02/21", 200, 40, 2), ("A", "Y", "01/02/21", 0, 5, 0)],
    )
    doses = stored(
        spark, doses_dir, "location string, date date, new_vaccinations long, total_vaccinations long",
        [("X", date(2021, 2, 2), 7, 50), ("X", date(2021, 2, 2), 8, 60), ("X", date(2021, 2, 3), 9, None), ("Y", date(2021, 1, 1), 1, 1)],
    )
    panel = epidemic_panel.country_day_panel(deaths, doses)
    assert [tuple(r) for r in panel.orderBy("location", "date").collect()] == [
        ("A", "X", date(2021, 2, 1), 200, 40, 2, None, None, None),
        ("A", "X", date(2021, 2, 3), 100, 20, 4, 9, 60, 60.0),
        ("A", "Y", date(2021, 2, 1), 0, 5, 0, None, 1, None),
    ]
    assert [tuple(r) for r in epidemic_panel.fatality_since_vaccination(panel).collect()] == [
        ("X", date(2021, 2, 3), 40, 2, 5.0, 20, 4, 20.0),
        ("Y", date(2021, 2, 1), None, None, None, 5, 0, 0.0),
    ]


def test_waves_of_a_made_up_epidemic(spark):
    day = lambda n: date(2021, 1, 1) + timedelta(n)
    cases = {0: 70, 1: 1, 10: 3, 30: 20, 40: 8}
    panel = spark.createDataFrame(
        [("X", day(n), cases.get(n), 1 if n in (0, 35) else None) for n in range(60)],
        "location string, date date, new_cases long, new_deaths long",
    )
    # Days 0-7 have 70 to 71 cases a week before them but the last; 30-36 have 20 and 40-46 have 8.
    assert [tuple(r) for r in epidemic_panel.epidemic_waves(panel).collect()] == [
        ("X", 1, day(0), day(6), day(1), 71, 71, 1, pytest.approx(100 / 71)),
        ("X", 2, day(30), day(46), day(30), 20, 28, 1, pytest.approx(100 / 28)),
    ]


def test_versions_are_compared_exactly(spark):
    schema = "id long, a string, b float"
    before = spark.createDataFrame([(1, "x", 1.0), (2, None, None), (3, "x", math.nan), (4, "gone", 1.0)], schema)
    after = spark.createDataFrame([(1, "X", 2.0), (2, None, None), (3, "x", math.nan), (5, "new", None)], schema)
    found = sorted(map(tuple, compare_versions(before, after, "id").collect()))
    assert found == [(1, "changed", "a,b"), (4, "removed", None), (5, "added", None)]


def test_explained_shares_of_hand_worked_rows(spark):
    rows = [("a", "p", 1.0), ("a", "q", 3.0), (None, "r", 7.0), (None, "s", 9.0)]
    table = spark.createDataFrame(rows, "side string, own string, y double")
    found = {r["column_name"]: tuple(r)[1:] for r in explained_by_category(table, ["side", "own"], "y").collect()}
    assert found["side"] == (2, pytest.approx(0.9), pytest.approx(1 - (4 / 2) / (40 / 3)))
    assert found["own"] == (4, pytest.approx(1), None)
    constant = explained_by_category(table.withColumn("y", F.lit(2.0)), ["side"], "y").first()
    assert tuple(constant) == ("side", 2, None, None)


def test_medians_of_groups(spark):
    rows = [(None, v) for v in (5.0, 1.0, 1.0, 2.0)] + [("g", v) for v in (3.0, None, 9.0, 4.0)] + [("h", None)]
    found = dict(map(tuple, group_medians(spark.createDataFrame(rows, "g string, v double"), ["g"], "v").collect()))
    assert found == {None: 1.5, "g": 4.0}


def test_running_sum_shares_tied_values(spark):
    rows = [("a", 1, None), ("a", 2, 5), ("a", 2, 1), ("a", 3, None), (None, 1, 2), (None, None, 3)]
    found = running_sum(spark.createDataFrame(rows, "k string, day int, v long"), ["k"], "day", "v", "total").collect()
    assert sorted(map(tuple, found), key=str) == sorted(
        [("a", 1, None, None), ("a", 2, 5, 6), ("a", 2, 1, 6), ("a", 3, None, 6), (None, 1, 2, 5), (None, None, 3, 3)], key=str
    )


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_budget_estimates_beat_the_median(spark, data_root, folder):
    found = films.film_budget_estimates(spark, f"{data_root}/{folder}").collect()
    given = duckdb_rows(f"{data_root}/{folder}", "SELECT name, year, budget FROM movies")[1]
    plain = lambda rows: sorted(str((r[0], r[1], r[2])) for r in rows)
    assert plain(found) == plain(given)
    assert all(0 < r["estimated_budget"] < math.inf for r in found)
    known = [r for r in found if r["budget"] is not None and r["budget"] > 0]
    middle = sorted(r["budget"] for r in known)[len(known) // 2]
    error = lambda estimate: sum(abs(math.log(estimate(r) / r["budget"])) for r in known)
    assert error(lambda r: r["estimated_budget"]) <= 0.85 * error(lambda r: middle)
    assert all(r["completed_budget"] == (r["budget"] if r in known else r["estimated_budget"]) for r in found)


def test_untyped_rows_know_all_markers(spark):
    """Made-up lines: a marker in a number, one in quotes, a number that isn't one, a line that is cut."""
    fields = ["1", "P", "L", "A", "D", "1", "R", "No", "O", "A", "0.5", "T", "1", "2", "3", "4", "5", "6", "7"]
    changed = lambda **at: ",".join(at.get(f"f{i}", f) for i, f in enumerate(fields))
    good = [changed(f10=f'"{m}"', f1=m) for m in MISSING_MARKERS]
    bad = [changed(f10="n.a."), changed(f0="1.5"), "1,P"]
    lines = [("f", n, text) for n, text in enumerate(["header", *good, *bad], 1)]
    found = untyped_rows(spark.createDataFrame(lines, "file_name string, line_no long, line string")).collect()
    assert len(found) == len(good)
    assert {(r["Acreage"], r["ParcelID"], r["TotalValue"]) for r in found} == {(None, None, 3.0)}


def test_markers_leave_inferred_numbers_numeric(spark, tmp_path):
    path = tmp_path / "films.csv"
    path.write_text("name,votes,score,note\nA,10,7.5,x\nB,N/A,n/a,NULL\nnan,30,None,5\n")
    found = load_csv_inferred(spark, str(path))
    assert dict(found.dtypes) == {"name": "string", "votes": "bigint", "score": "double", "note": "string"}
    assert sorted(map(tuple, found.collect()), key=str) == sorted(
        [("A", 10, 7.5, "x"), ("B", None, None, None), (None, 30, None, "5")], key=str
    )
