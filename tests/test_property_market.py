"""Property market jobs: their specification SQL, and small hand-worked rows."""

from __future__ import annotations

import math
from datetime import date

import pytest

from table_checks import assert_same_rows
from tablecraft.jobs import analysis_database, property_market as jobs
from tablecraft.plans import analysis_database_sql, export_loading, property_market as plan, property_market_sql as sql
from tablecraft.sources.tables import committed_batches, read_batches, workspace

CASES = [
    ("deed_sales", sql.DEED_SALES),
    ("assessment_ratio_study", sql.ASSESSMENT_RATIO_STUDY),
    ("absentee_owners", sql.ABSENTEE_OWNERS),
]
SALE = (
    "UniqueID long, ParcelID string, LegalReference string, DateSale date, SalePrice string, Property_Address string, "
    "Property_City string, TotalValue float, TaxDistrict string"
)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,statement", CASES, ids=[c[0] for c in CASES])
def test_matches_specification_sql(spark, data_root, name, statement, folder):
    assert_same_rows(getattr(jobs, name)(spark, f"{data_root}/{folder}"), f"{data_root}/{folder}", statement)


def sales(spark, *rows):
    """Made-up cleaned sales: id, parcel, deed, date, price, address, city, assessed value, district."""
    return spark.createDataFrame([(*r, *[None] * (9 - len(r))) for r in rows], SALE)


def test_deeds_take_the_first_present_values(spark):
    found = plan.deeds(sales(
        spark,
        (4, "P1", "d-É", date(2015, 1, 4), "$200"), (3, "p1", "D-e", None, "1,00"), (2, "P2", "d-e", date(2015, 1, 2), "TBD"),
        (7, "P1", None, None, ""), (8, "P1", None, date(2016, 1, 1), "1" * 19),
    )).orderBy("UniqueID").collect()
    assert [tuple(r) for r in found] == [
        (2, "d-e", date(2015, 1, 2), 100, 2, 2, 3),
        (7, None, None, None, 0, 1, 1),
        (8, None, date(2016, 1, 1), None, 0, 1, 1),
    ]


def test_deeds_of_one_parcel_are_found_in_one_grouping(spark):
    """They are those with parcels = 1, for missing parcels and references and for repeated rows too."""
    day = date(2015, 1, 4)
    table = sales(
        spark, (1, "P1", "a", day, "5"), (2, "p1", "A", day, "5"), (2, "p1", "A", day, "5"), (3, "P1", "b", day, "5"), (4, "P2", "B", day, "5"),
        (5, None, "c", day, "5"), (6, "\u041c", "c", day, "5"), (7, "\u043c", "C", day, "5"), (8, None, "d", day, "5"), (9, "", None, day, "5"),
        (10, "P1", None, None, None), (11, "\u041c", "e", day, "5"), (12, "M", "e", day, "5"),
    )
    columns = ["UniqueID", "LegalReference", "DateSale", "price", "parcels", "records", "TaxDistrict"]
    found = plan.deeds(table, ["TaxDistrict"], single=True).select(columns)
    counted = plan.deeds(table, ["TaxDistrict"]).filter("parcels = 1").select(columns)
    assert sorted(r["UniqueID"] for r in found.collect()) == [1, 5, 9, 10]
    assert found.exceptAll(counted).isEmpty() and counted.exceptAll(found).isEmpty()
    exchanges = lambda df: df.select("*")._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")
    assert exchanges(found) == 1 < exchanges(counted)


def test_price_index_of_hand_worked_pairs(spark):
    home, other = ("1 A ST", " TOWN"), ("2 B ST", " TOWN")
    table = sales(
        spark,
        (1, "P1", "a", date(2014, 5, 1), "100", *home), (2, "p1", "b", date(2015, 5, 1), "200", "1  a st", "TOWN"),
        (3, "P1", "c", date(2015, 9, 1), "400", *home),  # within a year of the sale before
        (4, "P1", "d", date(2016, 5, 1), "400", *home), (5, "P2", "e", date(2014, 5, 1), "100", *other),
        (6, "P2", "f", date(2016, 5, 1), "400", *other), (7, "P3", "g", date(2014, 1, 1), "5"),  # no address
    )
    index = {r["year"]: (r["price_index"], r["pairs"]) for r in plan.price_index(plan.property_deeds(table)).collect()}
    # 2014-2015: log 2; 2015-2016: 0; 2014-2016: log 4. The best levels split the difference of log 2 evenly.
    step = math.log(2)
    assert index[2014] == (pytest.approx(100), 2)
    assert index[2015] == (pytest.approx(100 * math.exp(step * 4 / 3)), 2)
    assert index[2016] == (pytest.approx(100 * math.exp(step * 5 / 3)), 2)


def test_years_without_a_common_level_have_none():
    assert plan.yearly_levels([(2013, 2014, 2, 0.5), (2015, 2016, 1, 0.1)]) == dict.fromkeys(range(2013, 2017))
    assert plan.yearly_levels([(2013, 2014, 2, 0.5)]) == {2013: 0, 2014: pytest.approx(0.25)}
    assert plan.yearly_levels([]) == {}


def test_current_values_follow_the_index(spark):
    table = sales(
        spark, (1, "P1", "a", date(2014, 5, 1), "100", "1 A ST", "X", 90.0), (2, "P1", "b", date(2015, 5, 1), "200", "1 a st", "X", 95.0),
        (3, "P2", "c", date(2014, 6, 1), "50", "2 B ST", "X"), (4, "P3", "d", date(2012, 6, 1), "70", "3 C ST", "X"),
    )
    sold = plan.property_deeds(table, [*plan.PROPERTY, "TotalValue"])
    found = {r["UniqueID"]: (r["price"], r["TotalValue"], r["current_value"]) for r in plan.current_values(sold, plan.price_index(sold)).collect()}
    assert found == {2: (200, 95.0, pytest.approx(200)), 3: (50, None, pytest.approx(100)), 4: (70, None, None)}


def test_assessments_of_hand_worked_deeds(spark):
    rows = [(i, f"P{i}", f"d{i}", date(2014, 1, 1), "100", None, None, float(v), None) for i, v in enumerate([50, 100, 150, 300])]
    rows += [(9, "P9", "d9", date(2014, 1, 1), "100", None, None, float("nan"), None), (10, "Q", "e", date(2014, 1, 1), "10", None, None, 5.0, "D")]
    found = [tuple(r) for r in plan.assessment_ratios(sales(spark, *rows)).collect()]
    assert found == [
        (2014, None, 4, 1.25, pytest.approx((0.75 + 0.25 + 0.25 + 1.75) / 4 / 1.25 * 100), pytest.approx(1)),
        (2014, "D", 1, 0.5, 0, pytest.approx(1)),
    ]


def test_assessed_deeds_are_found_once(spark):
    """The ratios are read for their medians and again for the spread; the sales behind them are not."""
    found = plan.assessment_ratios(sales(spark, (1, "P1", "a", date(2014, 1, 1), "100", None, None, 50.0, None)))
    shown = found._jdf.queryExecution().optimizedPlan().toString()
    assert "ratio" in shown and "LegalReference" not in shown


def test_database_holds_what_its_inventory_says(spark, odd_dir):
    other = "SELECT 1 AS kept"
    spark.sql("CREATE DATABASE IF NOT EXISTS others")
    spark.sql("DROP TABLE IF EXISTS others.outbreak_deaths")
    spark.sql(f"CREATE TABLE others.outbreak_deaths USING parquet AS {other}")
    for _ in range(2):
        built = analysis_database.analysis_database_build(spark, odd_dir)
        assert_same_rows(built, odd_dir, analysis_database_sql.ANALYSIS_DATABASE_BUILD)
    assert spark.table("others.outbreak_deaths").count() == 1


def test_interrupted_loads_are_finished_once(spark, tmp_path):
    """Made-up export files that arrive in three steps; one load stops after noting its files."""
    header, good = ",".join(f"c{i}" for i in range(19)), "{},P,L,A,D,1,R,No,O,A,1,T,1,2,3,4,5,6,7"
    lines = lambda *files: spark.createDataFrame(
        [(f, n, t) for f in files for n, t in enumerate([header, good.format(len(f)), "cut,off"], 1)],
        "file_name string, line_no long, line string",
    )
    root = f"{workspace(spark)}/test-loads/{tmp_path.name}"
    export_loading.load_new_files(lines("b", "a"), root, files_per_batch=1)
    assert list(committed_batches(spark, f"{root}/rows")) == [1, 2]

    class Stopped(Exception):
        pass

    def stop(*_):
        raise Stopped

    parse, export_loading.parse_export_lines = export_loading.parse_export_lines, stop
    try:
        with pytest.raises(Stopped):
            export_loading.load_new_files(lines("a", "b", "ccc"), root)
    finally:
        export_loading.parse_export_lines = parse
    export_loading.load_new_files(lines("a", "b", "ccc", "dddd"), root)
    export_loading.load_new_files(lines("a", "b", "ccc", "dddd"), root)
    found = sorted((r["file_name"], r["UniqueID"]) for r in read_batches(spark, f"{root}/rows").collect())
    assert found == [("a", 1), ("b", 1), ("ccc", 3), ("dddd", 4)]
    assert read_batches(spark, f"{root}/rejects").count() == 4


def test_all_files_are_listed_once(spark, tmp_path, monkeypatch):
    """A load that takes every new file at once has none left to look for."""
    looked, read = [], export_loading.read_batches
    monkeypatch.setattr(export_loading, "read_batches", lambda *a: looked.append(a) or read(*a))
    lines = spark.createDataFrame([("a", 1, "header"), ("a", 2, "cut,off"), ("b", 2, "cut,off")], "file_name string, line_no long, line string")
    root = f"{workspace(spark)}/test-loads/{tmp_path.name}"
    export_loading.load_new_files(lines, root)
    assert len(looked) == 1 and read(spark, f"{root}/rejects").count() == 2
    export_loading.load_new_files(lines, root)
    assert len(looked) == 2 and list(committed_batches(spark, f"{root}/files")) == [1]
