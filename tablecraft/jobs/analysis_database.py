"""Building the database that analysts query: cleaned sales and epidemic reports."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.functions.util import quote
from tablecraft.operators.profiling import present_value
from tablecraft.plans import epidemic
from tablecraft.plans.property_sales import clean_property_sales
from tablecraft.sources.tables import publish_table, read_table


def inventory(spark: SparkSession, database: str, tables: list[str]) -> DataFrame:
    """What stored tables hold: their rows, columns and missing cells (NULL or NaN), a row for each table."""
    rows = []
    for name in tables:
        stored = spark.table(f"{database}.{name}")
        missing = reduce(add, [present_value(stored, c).isNull().cast("bigint") for c in stored.columns])
        rows.append(
            stored.agg(F.count("*").alias("row_count"), F.coalesce(F.sum(missing), F.lit(0)).alias("missing_values")).select(
                F.lit(database).alias("database_name"), F.lit(name).alias("table_name"), "row_count",
                F.lit(len(stored.columns)).alias("column_count"), "missing_values",
            )
        )
    return reduce(DataFrame.unionByName, rows)


def analysis_database_build(spark: SparkSession, data_dir: str, database: str = "projects") -> DataFrame:
    """Store the four analysis tables in ``database`` and return an inventory of them.

    They are the cleaned sales, the deaths reports with a DATE, the vaccination reports as
    given, and the running vaccination totals. Running it again replaces the tables; those of
    other databases are not touched.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote(database)}")
    cleaned = clean_property_sales(read_table(spark, data_dir, "parcel_sales"))
    publish_table(spark, cleaned, f"{database}.parcel_sales_cleaned")
    dated = epidemic.with_report_date(read_table(spark, data_dir, "outbreak_deaths"))
    dated = publish_table(spark, dated, f"{database}.outbreak_deaths")
    vacc = publish_table(spark, read_table(spark, data_dir, "outbreak_vaccinations"), f"{database}.outbreak_vaccinations")
    epidemic.vaccination_progress_stored(dated, vacc, f"{database}.population_vaccinated")
    return inventory(
        spark, database, ["parcel_sales_cleaned", "outbreak_deaths", "outbreak_vaccinations", "population_vaccinated"]
    )
