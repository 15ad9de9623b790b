"""Property-sale jobs against their specification SQL, on the regular and the odd tables."""

from __future__ import annotations

import pytest

from table_checks import assert_same_rows, duckdb_rows
from tablecraft.jobs import property_sales as jobs
from tablecraft.plans import property_sales_sql as sql
from tablecraft.plans.profile_sql import present

CASES = [
    ("sale_date_standardize", sql.SALE_DATE_STANDARDIZE),
    ("sale_date_rejects", sql.SALE_DATE_REJECTS),
    ("null_property_addresses", sql.NULL_PROPERTY_ADDRESSES),
    ("property_address_candidates", sql.PROPERTY_ADDRESS_CANDIDATES),
    ("property_address_options", sql.PROPERTY_ADDRESS_OPTIONS),
    ("property_address_fill", sql.PROPERTY_ADDRESS_FILL),
    ("address_fill_coverage", sql.ADDRESS_FILL_COVERAGE),
    ("property_address_split", sql.PROPERTY_ADDRESS_SPLIT),
    ("owner_address_split", sql.OWNER_ADDRESS_SPLIT),
    ("sold_as_vacant_recode", sql.SOLD_AS_VACANT_RECODE),
    ("sale_duplicates", sql.SALE_DUPLICATES),
    ("sale_duplicates_delete_by_id", sql.SALE_DUPLICATES_DELETE_BY_ID),
    ("property_sales_cleaning", sql.PROPERTY_SALES_CLEANING),
    ("cleaned_sales_by_city", sql.CLEANED_SALES_BY_CITY),
    ("property_sales_csv_load", sql.PROPERTY_SALES_CSV_LOAD),
    ("property_sales_csv_rejects", sql.PROPERTY_SALES_CSV_REJECTS),
    ("export_csv_inferred_schema", sql.EXPORT_CSV_INFERRED_SCHEMA),
    ("property_sales_upsert", sql.PROPERTY_SALES_UPSERT),
    ("property_sales_refresh", sql.PROPERTY_SALES_REFRESH),
    ("sale_price_by_year", sql.SALE_PRICE_BY_YEAR),
    ("parcel_sale_history", sql.PARCEL_SALE_HISTORY),
    ("property_address_donors", sql.PROPERTY_ADDRESS_DONORS),
    ("export_csv_untyped_load", sql.EXPORT_CSV_UNTYPED_LOAD),
    ("property_sales_incremental_load", sql.PROPERTY_SALES_CSV_LOAD),
    ("property_sales_changes", sql.PROPERTY_SALES_CHANGES),
]


@pytest.mark.parametrize("name,statement", CASES, ids=[c[0] for c in CASES])
def test_matches_specification_sql(spark, sf_dir, name, statement):
    assert_same_rows(getattr(jobs, name)(spark, sf_dir), sf_dir, statement)


@pytest.mark.parametrize("name,statement", CASES, ids=[c[0] for c in CASES])
def test_matches_specification_sql_on_odd_rows(spark, odd_dir, name, statement):
    assert_same_rows(getattr(jobs, name)(spark, odd_dir), odd_dir, statement)


def test_duplicates_are_sorted_by_address(spark, odd_dir):
    found = jobs.sale_duplicates(spark, odd_dir)
    assert_same_rows(found, odd_dir, sql.SALE_DUPLICATES, ordered_by=["PropertyAddress"])


PROFILES = [
    ("parcel_sales_null_profile", sql.PARCEL_SALES_NULL_PROFILE),
    ("parcel_sales_schema_profile", sql.PARCEL_SALES_SCHEMA_PROFILE),
    ("parcel_value_correlations", sql.PARCEL_VALUE_CORRELATIONS),
    ("cleaned_sales_null_profile", sql.CLEANED_SALES_NULL_PROFILE),
]


@pytest.mark.parametrize("name,statement", PROFILES, ids=[c[0] for c in PROFILES])
def test_profiles_match_specification_sql(spark, odd_dir, name, statement):
    assert_same_rows(getattr(jobs, name)(spark, odd_dir), odd_dir, statement)


def test_cardinality_within_five_percent(spark, odd_dir):
    got = {r["column_name"]: r["distinct_values"] for r in jobs.parcel_sales_cardinality_approx(spark, odd_dir).collect()}
    for name, floating in sql.RAW_SALE_COLUMNS:
        exact = duckdb_rows(odd_dir, f"SELECT COUNT(DISTINCT {present(name, floating)}) FROM parcel_sales")[1][0][0]
        assert abs(got[name] - exact) <= 0.05 * exact, (name, got[name], exact)


def test_upsert_twice_changes_nothing(spark, odd_dir):
    from tablecraft.plans.property_sales import upsert_sales
    from tablecraft.sources.csv_text import parse_export_lines
    from tablecraft.sources.tables import read_table

    raw = read_table(spark, odd_dir, "parcel_sales")
    good, _ = parse_export_lines(read_table(spark, odd_dir, "housing_export_lines"))
    once = upsert_sales(raw, good)
    twice = upsert_sales(once, good)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
