"""Property market jobs over ``parcel_sales.parquet``, cleaned first."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablecraft.plans import property_market as plan
from tablecraft.plans.property_sales import clean_property_sales
from tablecraft.sources.tables import materialize, read_table


def _clean(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    return clean_property_sales(read_table(spark, data_dir, "parcel_sales"), keep)


def deed_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned sales as transactions: one row per deed, however many parcels it covers."""
    return plan.deeds(_clean(spark, data_dir))


def repeat_sale_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """How prices moved from year to year, from properties that were sold more than once."""
    return plan.price_index(plan.property_deeds(_clean(spark, data_dir)))


def property_current_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every property's last price at the newest price level, beside its assessed value."""
    sold = plan.property_deeds(_clean(spark, data_dir), [*plan.PROPERTY, "TotalValue"])
    sold = materialize(sold, "property-deeds")
    return plan.current_values(sold, plan.price_index(sold))


def assessment_ratio_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Level, spread and price bias of the assessed values against the prices paid, per year and tax district."""
    return plan.assessment_ratios(_clean(spark, data_dir, ("TaxDistrict",)))


def absentee_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city, how many properties belong to owners who live there, elsewhere in the state or outside it."""
    return plan.absentee_owners(_clean(spark, data_dir))
