"""Specification SQL (DuckDB dialect) of the inventory of the analysis database."""

from tablecraft.plans.epidemic_sql import DATED_DEATHS, DEATHS_COLUMNS, VACCINATION_PROGRESS, VACCINATIONS_COLUMNS
from tablecraft.plans.profile_sql import present
from tablecraft.plans.property_sales_sql import CLEAN_SALE_COLUMNS, PROPERTY_SALES_CLEANING

_TABLES = {
    "parcel_sales_cleaned": (PROPERTY_SALES_CLEANING, CLEAN_SALE_COLUMNS),
    "outbreak_deaths": (DATED_DEATHS, DEATHS_COLUMNS),
    "outbreak_vaccinations": ("SELECT * FROM outbreak_vaccinations", VACCINATIONS_COLUMNS),
    "population_vaccinated": (
        VACCINATION_PROGRESS,
        [(c, False) for c in ("continent", "location", "date", "population", "new_vaccinations", "rolling_vaccinations")],
    ),
}

ANALYSIS_DATABASE_BUILD = " UNION ALL ".join(
    f"""SELECT 'projects' AS database_name, '{name}' AS table_name, COUNT(*) AS row_count,
  CAST({len(columns)} AS INTEGER) AS column_count,
  CAST(SUM({' + '.join(f'CAST({present(c, floating)} IS NULL AS BIGINT)' for c, floating in columns)}) AS BIGINT) AS missing_values
FROM ({source})"""
    for name, (source, columns) in _TABLES.items()
)
