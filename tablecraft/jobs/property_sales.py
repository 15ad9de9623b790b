"""Property-sale jobs over ``parcel_sales.parquet`` and ``housing_export_lines.parquet``.

Tables written by these jobs (catalog names, stored under the shared checkpoint folder):
``parcel_sales_clean`` (cleaned sales), ``sale_export_rows`` (typed export rows),
``sale_export_quarantine`` (bad export lines), ``parcel_sales_raw`` (raw sales the
loads append to) and ``parcel_sales_merged`` (raw sales with export corrections).
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from tablecraft.operators.joins import compare_versions
from tablecraft.operators.profiling import cardinality_approx, null_profile, schema_profile
from tablecraft.operators.stats import corr_pairs_sorted
from tablecraft.plans import property_sales as plan
from tablecraft.plans.export_loading import append_to_tables, load_new_files
from tablecraft.sources.csv_text import SALE_SCHEMA, infer_csv_schema, parse_export_lines, untyped_rows
from tablecraft.sources.tables import publish_table, read_table, workspace

CLEAN_TABLE = "parcel_sales_clean"
EXPORT_ROWS_TABLE = "sale_export_rows"
QUARANTINE_TABLE = "sale_export_quarantine"
RAW_TABLE = "parcel_sales_raw"
MERGED_TABLE = "parcel_sales_merged"


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "parcel_sales")


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "housing_export_lines")


def sale_date_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sale's text sale date beside the DATE parsed from it."""
    return plan.sale_date_standardize(_raw(spark, data_dir))


def sale_date_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale-date texts that do not parse, with how many sales carry each."""
    return plan.sale_date_rejects(_raw(spark, data_dir))


def null_property_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales whose property address is missing: the check made before filling."""
    return plan.null_property_addresses(_raw(spark, data_dir))


def property_address_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sale lacking an address paired with every other sale of its parcel."""
    return plan.property_address_candidates(_raw(spark, data_dir))


def property_address_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per parcel with a sale lacking its address: what its other sales offer to fill it."""
    return plan.address_options(_raw(spark, data_dir))


def property_address_donors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per parcel with a sale lacking its address: what its other sales offer, and the address that fills it."""
    return plan.address_donors(_raw(spark, data_dir))


def property_address_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing property addresses filled from the parcel's lowest-id sale with one."""
    return plan.property_address_fill(_raw(spark, data_dir))


def address_fill_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many missing addresses the sibling fill repairs and how many remain."""
    return plan.address_fill_coverage(_raw(spark, data_dir))


def property_address_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The property address split into street address and city."""
    return plan.property_address_split(_raw(spark, data_dir))


def owner_address_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The owner address split into street address, city and state."""
    return plan.owner_address_split(_raw(spark, data_dir))


def sold_as_vacant_recode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each spelling of the vacancy flag, what it recodes to and how many sales carry it."""
    return plan.sold_as_vacant_recode(_raw(spark, data_dir))


def sale_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The surplus copies of duplicate sales, numbered, sorted by address."""
    return plan.sale_duplicates(_raw(spark, data_dir))


def sale_duplicates_delete_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sales left after removing every id found among the surplus copies."""
    return plan.sale_duplicates_delete_by_id(_raw(spark, data_dir))


def property_sales_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw sales and replace the stored cleaned table with the result."""
    return publish_table(spark, plan.clean_property_sales(_raw(spark, data_dir)), CLEAN_TABLE)


def cleaned_sales_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of missing values in every column of the cleaned sales."""
    return null_profile(plan.clean_property_sales(_raw(spark, data_dir)))


def cleaned_sales_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales per property city after cleaning, with the first and last sale date."""
    return plan.cleaned_sales_by_city(plan.clean_property_sales(_raw(spark, data_dir)))


def parcel_sales_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of missing values in every column of the raw sales."""
    return null_profile(_raw(spark, data_dir))


def parcel_sales_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw sale table's columns with their types."""
    return schema_profile(_raw(spark, data_dir))


def parcel_sales_cardinality_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct values per raw sale column, for sizing keys and dictionaries."""
    return cardinality_approx(_raw(spark, data_dir))


def parcel_value_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise Pearson correlations of the raw sale table's numeric columns."""
    return corr_pairs_sorted(_raw(spark, data_dir))


def _load_exports(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Parse the export lines; store typed rows and quarantined lines.

    The raw sale table then holds the recorded sales and the export rows, each once, however
    often the same exports are loaded.
    """
    good, bad = parse_export_lines(_lines(spark, data_dir))
    stored_good = publish_table(spark, good, EXPORT_ROWS_TABLE)
    stored_bad = publish_table(spark, bad, QUARANTINE_TABLE)
    columns = SALE_SCHEMA.fieldNames()
    publish_table(spark, _raw(spark, data_dir).select(*columns).union(stored_good.select(*columns)), RAW_TABLE)
    return stored_good, stored_bad


def property_sales_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of the good export lines, with their file name and line number."""
    return _load_exports(spark, data_dir)[0]


def property_sales_csv_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export lines set aside by the typed load, with the reason."""
    return parse_export_lines(_lines(spark, data_dir))[1]


def export_csv_inferred_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column types inferred from the export values, as an untyped load would see them."""
    return infer_csv_schema(_lines(spark, data_dir), len(SALE_SCHEMA))


def property_sales_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw sales merged with the export rows by UniqueID, stored as the merged raw table."""
    good, _ = parse_export_lines(_lines(spark, data_dir))
    return publish_table(spark, plan.upsert_sales(_raw(spark, data_dir), good), MERGED_TABLE)


def property_sales_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exports to a fresh cleaned table: quarantine bad lines, merge, clean, then switch."""
    good, bad = parse_export_lines(_lines(spark, data_dir))
    publish_table(spark, bad, QUARANTINE_TABLE)
    merged = publish_table(spark, plan.upsert_sales(_raw(spark, data_dir), good), MERGED_TABLE)
    return publish_table(spark, plan.clean_property_sales(merged), CLEAN_TABLE)


def sale_price_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sale year of the cleaned sales: sales, readable prices and their total, mean and range."""
    return plan.sale_price_by_year(plan.clean_property_sales(_raw(spark, data_dir)))


def parcel_sale_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cleaned sale beside the previous sale of its parcel, with the price change."""
    return plan.parcel_sale_history(plan.clean_property_sales(_raw(spark, data_dir)))


def export_csv_untyped_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The export rows as an untyped read gives them, with all usual markers of missing values as NULL."""
    return untyped_rows(_lines(spark, data_dir))


def _load_arrived(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw sale table after the export files that weren't loaded yet have been added to it."""
    root = f"{workspace(spark)}/incremental-load/{hashlib.sha1(data_dir.rstrip('/').encode()).hexdigest()[:12]}"
    load_new_files(_lines(spark, data_dir), root)
    return append_to_tables(spark, _raw(spark, data_dir).select(*SALE_SCHEMA.fieldNames()), root, RAW_TABLE, QUARANTINE_TABLE)


def property_sales_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows that the export files have added to the raw sale table, each file loaded exactly once."""
    return _load_arrived(spark, data_dir).filter("batch > 0").select("file_name", "line_no", *SALE_SCHEMA.fieldNames())


def property_sales_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which cleaned sales the export files add, change or remove, stored as table ``property_sales_changes``.

    The exports are loaded into the raw sale table and merged with the recorded sales, and the
    cleaned sales before and after are compared.
    """
    raw = _load_arrived(spark, data_dir)
    recorded = raw.filter("batch = 0").select(*SALE_SCHEMA.fieldNames())
    merged = publish_table(spark, plan.upsert_sales(recorded, raw.filter("batch > 0")), MERGED_TABLE)
    before, after = plan.clean_property_sales(recorded), plan.clean_property_sales(merged)
    return publish_table(spark, compare_versions(before, after, "UniqueID"), "property_sales_changes")
