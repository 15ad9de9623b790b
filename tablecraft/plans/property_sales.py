"""Property-sale cleaning: parse dates, fill addresses, split, recode, deduplicate.

Text keys (parcel, address, price, deed reference, vacancy flag) compare ignoring
letter case and accents but not spaces. Each step is a separate operator so the
preview queries of the cleaning (missing addresses, fill candidates, duplicates) run
the same logic as the pipeline.

Scale notes: one parcel may hold a large share of all sales. The address fill reduces
donors to one row per parcel with a partial aggregate and shuffles only the rows that
lack an address; duplicate removal keeps the lowest id per key with a partial
aggregate, so no key group is ever sorted or collected in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecraft.functions.dates import parse_long_date
from tablecraft.functions.logic import VACANCY_FLAG_CODES, recode
from tablecraft.functions.util import CASE_ACCENT_INSENSITIVE, collated
from tablecraft.operators.aggregates import first_present
from tablecraft.operators.cleaning import split_address, split_address_state
from tablecraft.operators.joins import fill_from_siblings, sibling_candidates
from tablecraft.operators.schema import drop_columns
from tablecraft.operators.windows import (
    delete_by_surplus_ids,
    find_duplicates,
    previous_in_group,
    remove_duplicates,
)

# The columns that identify one sale when looking for re-entered copies.
RAW_SALE_KEYS = ["ParcelID", "PropertyAddress", "SaleDate", "SalePrice", "LegalReference"]
CLEAN_SALE_KEYS = ["ParcelID", "PropertyAddress", "DateSale", "SalePrice", "LegalReference"]
# Columns the cleaned table no longer needs.
DROPPED_COLUMNS = ["SaleDate", "PropertyAddress", "OwnerAddress", "TaxDistrict"]


def sale_date_standardize(raw: DataFrame) -> DataFrame:
    """UniqueID, the SaleDate text and DateSale parsed from it ('April 9, 2013')."""
    return raw.select("UniqueID", "SaleDate", parse_long_date(F.col("SaleDate")).alias("DateSale"))


def sale_date_rejects(raw: DataFrame) -> DataFrame:
    """(SaleDate, n): sale-date texts that do not parse, NULL included, with row counts."""
    return (
        raw.filter(parse_long_date(F.col("SaleDate")).isNull())
        .groupBy("SaleDate")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def null_property_addresses(raw: DataFrame) -> DataFrame:
    """Sale rows whose PropertyAddress is NULL (empty strings are not NULL)."""
    return raw.filter(F.col("PropertyAddress").isNull())


def property_address_candidates(raw: DataFrame) -> DataFrame:
    """Each sale lacking an address paired with every other sale of the same parcel."""
    pairs = sibling_candidates(raw, "ParcelID", "UniqueID", "PropertyAddress")
    return pairs.withColumnRenamed("filled_PropertyAddress", "filled_address")


def property_address_fill(raw: DataFrame, missing_flag: str | None = None) -> DataFrame:
    """Missing addresses taken from the lowest-UniqueID sale of the same parcel that has one."""
    return fill_from_siblings(raw, "ParcelID", "UniqueID", "PropertyAddress", missing_flag=missing_flag)


def address_fill_coverage(raw: DataFrame) -> DataFrame:
    """One row: sale_rows, null_before, null_after, filled, parcels_unfilled."""
    filled = property_address_fill(raw, missing_flag="_was_null")
    still_null = F.col("PropertyAddress").isNull()
    agg = filled.agg(
        F.count(F.lit(1)).alias("sale_rows"),
        F.count_if(F.col("_was_null")).alias("null_before"),
        F.count_if(still_null).alias("null_after"),
        F.count_distinct(F.when(still_null, collated("ParcelID", CASE_ACCENT_INSENSITIVE))).alias(
            "parcels_unfilled"
        ),
    )
    return agg.select(
        "sale_rows",
        "null_before",
        "null_after",
        (F.col("null_before") - F.col("null_after")).alias("filled"),
        F.col("parcels_unfilled").cast("bigint").alias("parcels_unfilled"),
    )


def property_address_split(raw: DataFrame) -> DataFrame:
    """UniqueID, PropertyAddress and its street part and city (split at the first comma)."""
    return split_address(raw, "PropertyAddress", "Property").select(
        "UniqueID", "PropertyAddress", "Property_Address", "Property_City"
    )


def owner_address_split(raw: DataFrame) -> DataFrame:
    """UniqueID, OwnerAddress and its street, city and state parts."""
    return split_address_state(raw, "OwnerAddress", "Owner").select(
        "UniqueID", "OwnerAddress", "Owner_Address", "Owner_City", "Owner_State"
    )


def sold_as_vacant_recode(raw: DataFrame) -> DataFrame:
    """Each distinct vacancy-flag spelling, what it recodes to and how many sales carry it."""
    return (
        raw.groupBy("SoldAsVacant")
        .agg(F.count(F.lit(1)).alias("n"))
        .select("SoldAsVacant", recode("SoldAsVacant", VACANCY_FLAG_CODES).alias("recoded"), "n")
    )


def sale_duplicates(raw: DataFrame) -> DataFrame:
    """Surplus copies of each sale (row_num above 1 by UniqueID), sorted by address."""
    return find_duplicates(raw, RAW_SALE_KEYS, "UniqueID", sort_by="PropertyAddress")


def sale_duplicates_delete_by_id(raw: DataFrame) -> DataFrame:
    """Every row whose UniqueID is not among the surplus rows' ids (NULL ids kept)."""
    surplus = find_duplicates(raw, RAW_SALE_KEYS, "UniqueID", sort_by="PropertyAddress")
    return delete_by_surplus_ids(raw, surplus, "UniqueID")


def clean_property_sales(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The full cleaning, 19 columns in and 21 out.

    Steps: DateSale from SaleDate; fill PropertyAddress from sibling sales; split the
    property and owner addresses; recode the vacancy flag; keep the lowest UniqueID per
    (ParcelID, PropertyAddress, DateSale, SalePrice, LegalReference); drop SaleDate,
    PropertyAddress, OwnerAddress and TaxDistrict. The fill comes before duplicate
    removal because filling creates duplicates. Splitting and recoding are per-row
    projections that touch no key, so they run after the duplicate removal, which
    gives the same rows while shuffling narrower ones. Dropped columns named in ``keep`` stay.
    """
    dated = raw.withColumn("DateSale", parse_long_date(F.col("SaleDate")))
    dated = dated.drop(*[c for c in ("SaleDate", "TaxDistrict") if c not in keep])
    filled = property_address_fill(dated)
    unique = remove_duplicates(filled, CLEAN_SALE_KEYS, "UniqueID")
    split = split_address_state(split_address(unique, "PropertyAddress", "Property"), "OwnerAddress", "Owner")
    recoded = split.withColumn("SoldAsVacant", recode("SoldAsVacant", VACANCY_FLAG_CODES))
    return drop_columns(recoded, [c for c in DROPPED_COLUMNS if c in recoded.columns and c not in keep])


def cleaned_sales_by_city(clean: DataFrame) -> DataFrame:
    """Sales per exact Property_City with the first and last sale date."""
    return (
        clean.groupBy("Property_City")
        .agg(
            F.count(F.lit(1)).alias("sales"),
            F.min("DateSale").alias("first_sale"),
            F.max("DateSale").alias("last_sale"),
        )
        .orderBy(F.desc("sales"), F.asc_nulls_first("Property_City"))
    )


def upsert_sales(raw: DataFrame, export_rows: DataFrame) -> DataFrame:
    """Merge export rows into the raw sales by UniqueID.

    An id present in the export takes its row with the greatest (file_name, line_no)
    and replaces every raw row with that id; other ids keep one raw row (exact repeats
    collapse). NULL ids are left out. Deterministic, so re-running it changes nothing.
    A partial aggregate does the choice, so a heavily repeated id is combined map-side.
    """
    cols = raw.columns
    old = raw.select(
        F.lit(0).alias("_src"), F.lit(None).cast("string").alias("_file"), F.lit(None).cast("bigint").alias("_line"),
        *cols,
    )
    new = export_rows.select(
        F.lit(1).alias("_src"), F.col("file_name").alias("_file"), F.col("line_no").alias("_line"), *cols
    )
    both = old.unionByName(new).filter(F.col("UniqueID").isNotNull())
    packed = F.struct("_src", "_file", "_line", *[F.col(c).alias(c) for c in cols if c != "UniqueID"])
    best = both.groupBy("UniqueID").agg(F.max(packed).alias("_row"))
    return best.select(*[(F.col("UniqueID") if c == "UniqueID" else F.col(f"_row.{c}").alias(c)) for c in cols])


# Whole-dollar sale prices as exported: digits with optional '$' and thousands commas.
PRICE_SHAPE = r"^\$?[0-9]{1,3}(,?[0-9]{3})*$"


def sale_price_dollars(col: str = "SalePrice"):
    """SalePrice text ('$240,000', '240,000', '240000') as whole dollars; other text -> NULL."""
    c = F.col(col)
    return F.when(c.rlike(PRICE_SHAPE), F.regexp_replace(c, r"[$,]", "").try_cast("bigint"))


def sale_price_by_year(clean: DataFrame) -> DataFrame:
    """Per sale year of the cleaned sales: sales, priced sales and price total, mean, min, max."""
    price = sale_price_dollars()
    return (
        clean.select(F.year("DateSale").alias("sale_year"), price.alias("_price"))
        .groupBy("sale_year")
        .agg(
            F.count(F.lit(1)).alias("sales"),
            F.count("_price").alias("priced_sales"),
            F.sum("_price").alias("total_price"),
            F.avg("_price").alias("mean_price"),
            F.min("_price").alias("min_price"),
            F.max("_price").alias("max_price"),
        )
        .orderBy(F.asc_nulls_first("sale_year"))
    )


def parcel_sale_history(clean: DataFrame) -> DataFrame:
    """Each dated cleaned sale beside the previous sale of the same parcel.

    Parcels compare ignoring case and accents; sales are ordered by DateSale, then
    UniqueID. Columns: ParcelID, UniqueID, DateSale, price (whole dollars, NULL when the
    text is not a price), previous_sale_date, previous_price, days_since_previous and
    price_change. A parcel holding a large share of the sales is split across tasks.
    """
    dated = clean.filter(F.col("DateSale").isNotNull()).select(
        "ParcelID", "UniqueID", "DateSale", sale_price_dollars().alias("price")
    )
    history = previous_in_group(dated, "ParcelID", ["DateSale", "UniqueID"], ["DateSale", "price"])
    return history.select(
        "ParcelID",
        "UniqueID",
        "DateSale",
        "price",
        F.col("previous_DateSale").alias("previous_sale_date"),
        "previous_price",
        F.datediff("DateSale", "previous_DateSale").alias("days_since_previous"),
        (F.col("price") - F.col("previous_price")).alias("price_change"),
    ).orderBy("ParcelID", "DateSale", "UniqueID")


def address_donors(sales: DataFrame) -> DataFrame:
    """One row per parcel that lacks an address on some sale, and the address that fills it.

    Columns: ``ParcelID`` (as on the lowest UniqueID), ``lacking`` and ``having`` an address, ``addresses``
    (how many different ones; above 1 the fill is a guess) and ``fill_address``. Parcels and
    addresses are compared ignoring case and accents.
    """
    address = F.col("PropertyAddress")
    found = sales.groupBy(collated("ParcelID").alias("_parcel")).agg(
        F.min(F.struct("UniqueID", "ParcelID"))["ParcelID"].alias("ParcelID"),
        F.count_if(address.isNull()).alias("lacking"),
        F.count(address).alias("having"),
        F.count_distinct(collated("PropertyAddress")).alias("addresses"),
        first_present(address, "UniqueID").alias("fill_address"),
    )
    return found.filter("lacking > 0").drop("_parcel")


def address_options(sales: DataFrame) -> DataFrame:
    """One row per parcel that lacks an address on some sale, with what its other sales offer.

    Columns: ``ParcelID``, ``sales_without`` and ``sales_with`` an address,
    ``distinct_addresses`` and ``first_address`` (the lowest sale id's). Parcels are compared
    ignoring case and accents. Everything is counted in partial aggregates, so a parcel may
    have any number of sales.
    """
    address = F.col("PropertyAddress")
    by_parcel = sales.filter(F.col("ParcelID").isNotNull()).groupBy(F.collate("ParcelID", "UNICODE_CI_AI").alias("_parcel"))
    return (
        by_parcel.agg(
            F.min("ParcelID").alias("ParcelID"),
            F.count(F.when(address.isNull(), 1)).alias("sales_without"),
            F.count(address).alias("sales_with"),
            F.countDistinct(address).alias("distinct_addresses"),
            F.min(F.when(address.isNotNull(), F.struct("UniqueID", "PropertyAddress")))["PropertyAddress"].alias("first_address"),
        )
        .filter(F.col("sales_without") > 0)
        .drop("_parcel")
    )
