"""Epidemic jobs: each reads the report tables under ``data_dir`` and returns a DataFrame.

``data_dir`` holds ``outbreak_deaths.parquet`` and ``outbreak_vaccinations.parquet``.
Jobs that store a table write it under the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.operators.profiling import null_profile
from tablecraft.plans import epidemic as plan
from tablecraft.plans import epidemic_panel as panel
from tablecraft.plans.case_forecast import forecast_cases
from tablecraft.sources.tables import publish_table, read_table, store_steps

# The location the single-location analyses report on, and the search-style pattern.
FOCUS_LOCATION = "Norvalia"
FOCUS_PATTERN = "%valia"


def _deaths(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "outbreak_deaths")


def _dated(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.with_report_date(_deaths(spark, data_dir))


def _vacc(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "outbreak_vaccinations")


def deaths_date_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the deaths table with a DATE report date as catalog table ``outbreak_deaths``."""
    return publish_table(spark, _dated(spark, data_dir), "outbreak_deaths")


def deaths_date_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report-date texts that do not convert, counted per location: checks the conversion before analysis."""
    return plan.date_rejects(_deaths(spark, data_dir))


def fatality_rate_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily deaths per confirmed case (x100, 2 places) for the focus location."""
    return plan.fatality_rate_daily(_dated(spark, data_dir), FOCUS_LOCATION)


def fatality_rate_daily_like(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily death share for every location matching the focus pattern, ignoring case."""
    return plan.fatality_rate_daily_like(_dated(spark, data_dir), FOCUS_PATTERN)


def infection_rate_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily confirmed cases per resident (x100) for the focus location."""
    return plan.infection_rate_daily(_dated(spark, data_dir), FOCUS_LOCATION)


def peak_infection_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locations ranked by the highest share of their population ever counted as cases."""
    return plan.peak_infection_rate(_deaths(spark, data_dir))


def peak_deaths_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Countries ranked by their highest cumulative death count."""
    return plan.peak_deaths_by_location(_deaths(spark, data_dir))


def peak_deaths_by_continent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest cumulative death count of any location per continent (aggregate rows under NULL)."""
    return plan.peak_deaths_by_continent(_deaths(spark, data_dir))


def global_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Worldwide new cases, new deaths and death share per day, summed over countries."""
    return plan.global_daily(_dated(spark, data_dir))


def global_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Worldwide totals of new cases and deaths over all days, with the death share."""
    return plan.global_total(_deaths(spark, data_dir))


def continent_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily new cases, new deaths and death share per continent, summed over its countries."""
    return plan.continent_daily_totals(_dated(spark, data_dir))


def summed_deaths_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Countries ranked by the sum of their daily cumulative death counts."""
    return plan.summed_deaths_by_location(_deaths(spark, data_dir))


def summed_deaths_by_continent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of daily cumulative death counts per continent (aggregate rows under NULL)."""
    return plan.summed_deaths_by_continent(_deaths(spark, data_dir))


def vaccinations_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily new vaccinations beside each country's population, joined by location and day."""
    return plan.vaccinations_daily(_dated(spark, data_dir), _vacc(spark, data_dir))


def vaccinations_running(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running vaccination total per country by day over the joined reports."""
    return plan.vaccinations_running(_dated(spark, data_dir), _vacc(spark, data_dir))


def vaccination_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each country's population vaccinated so far, day by day (the flagship analysis)."""
    return plan.vaccination_progress(_dated(spark, data_dir), _vacc(spark, data_dir))


def vaccination_progress_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """The running totals stored as table ``population_vaccinated``, the share read back from it."""
    return plan.vaccination_progress_stored(_dated(spark, data_dir), _vacc(spark, data_dir), "population_vaccinated")


def latest_vaccination_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each country's running total and vaccinated share on its last joined reporting day."""
    progress = plan.with_rolling_percentage(
        plan.vaccinations_running_unsorted(_dated(spark, data_dir), _vacc(spark, data_dir))
    )
    return plan.latest_vaccination_progress(progress)


def peak_vaccinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Countries ranked by the most vaccine doses they reported giving."""
    return plan.peak_vaccinations(_vacc(spark, data_dir))


def peak_vaccination_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locations ranked by their highest doses-per-resident percentage."""
    return plan.peak_vaccination_rate(_dated(spark, data_dir), _vacc(spark, data_dir))


def top_three_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three leading countries on deaths and the three leading locations on case share."""
    return plan.top_three_locations(_deaths(spark, data_dir))


def vaccinations_without_deaths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vaccination reports with no deaths report for the same location and day."""
    return plan.vaccinations_without_deaths(_dated(spark, data_dir), _vacc(spark, data_dir))


def deaths_repeated_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Location-days reported more than once, with how many differing versions each has."""
    return plan.deaths_repeated_days(_dated(spark, data_dir))


def deaths_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of missing values in every column of the deaths table."""
    return null_profile(_deaths(spark, data_dir))


def vaccinations_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of missing values in every column of the vaccination table."""
    return null_profile(_vacc(spark, data_dir))


def location_count_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct locations reporting each day: a cheap coverage check."""
    return plan.location_count_approx(_dated(spark, data_dir))


def epidemic_exploration_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole epidemic exploration in order and report each step's row count.

    The date conversion is stored first and every later analysis reads the stored
    table, as it would after converting the column in place. Returns
    (step, analysis, result_rows).
    """
    dated = publish_table(spark, _dated(spark, data_dir), "outbreak_deaths")
    vacc = _vacc(spark, data_dir)
    steps = [
        ("fatality_rate_daily", plan.fatality_rate_daily(dated, FOCUS_LOCATION)),
        ("infection_rate_daily", plan.infection_rate_daily(dated, FOCUS_LOCATION)),
        ("peak_infection_rate", plan.peak_infection_rate(dated)),
        ("peak_deaths_by_location", plan.peak_deaths_by_location(dated)),
        ("peak_deaths_by_continent", plan.peak_deaths_by_continent(dated)),
        ("global_daily", plan.global_daily(dated)),
        ("global_total", plan.global_total(dated)),
        ("vaccinations_daily", plan.vaccinations_daily(dated, vacc)),
        ("vaccinations_running", plan.vaccinations_running(dated, vacc)),
        ("vaccination_progress", plan.vaccination_progress(dated, vacc)),
        ("vaccination_progress_stored", plan.vaccination_progress_stored(dated, vacc, "population_vaccinated")),
        ("summed_deaths_by_location", plan.summed_deaths_by_location(dated)),
        ("summed_deaths_by_continent", plan.summed_deaths_by_continent(dated)),
        ("peak_vaccinations", plan.peak_vaccinations(vacc)),
        ("peak_vaccination_rate", plan.peak_vaccination_rate(dated, vacc)),
    ]
    return store_steps(spark, steps)


def location_reporting_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per location, its reporting span and the days missing inside it: a coverage check."""
    return plan.location_reporting_spans(_dated(spark, data_dir))


def reporting_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country and year, its report days, non-zero case days and whether it reports weekly."""
    return plan.reporting_cadence(_dated(spark, data_dir))


def country_day_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per country and day, revisions settled, stored as table ``country_day_panel``."""
    days = panel.country_day_panel(_deaths(spark, data_dir), _vacc(spark, data_dir))
    return publish_table(spark, days, "country_day_panel").orderBy("location", "date")


def fatality_since_vaccination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each country's share of cases that died, before and since its vaccination campaign began."""
    return panel.fatality_since_vaccination(panel.country_day_panel(_deaths(spark, data_dir), _vacc(spark, data_dir)))


def epidemic_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each wave of a country's epidemic began, peaked and ended, and how deadly it was."""
    return panel.epidemic_waves(panel.country_day_panel(_deaths(spark, data_dir), _vacc(spark, data_dir)))


def case_death_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many days deaths trail cases in each country, and the share of cases that died given that delay."""
    return panel.case_death_delay(panel.country_reports(_deaths(spark, data_dir)))


def epidemic_case_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each country's weekly cases four weeks ahead, beside what really happened."""
    return forecast_cases(panel.country_reports(_deaths(spark, data_dir)))
