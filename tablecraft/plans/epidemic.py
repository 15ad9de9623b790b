"""Epidemic trend analyses over daily deaths and vaccination reports.

``deaths`` has a text report date (day/month/two-digit year) that ``with_report_date``
turns into a DATE in place; ``vacc`` already has a DATE. Countries are the rows with a
non-NULL ``continent``; aggregate rows (World, continents, income groups) have none.
Analyses that keep or drop aggregate rows do so on purpose and say which.

Every function takes DataFrames and returns a lazy DataFrame. Joins are on
(location, date), which bounds any key to the reports of one location-day; the running
vaccination total is computed over per-location-day subtotals, so the window never
holds more than one row per reporting day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, StringType, StructField, StructType

from tablecraft.functions.arithmetic import percentage, round_half_up
from tablecraft.functions.dates import parse_short_date
from tablecraft.operators.aggregates import peak_ratio, ratio_of_sums
from tablecraft.operators.filters import filter_equals, filter_like, filter_not_null
from tablecraft.operators.schema import standardize_date
from tablecraft.operators.windows import running_sum
from tablecraft.sources.tables import insert_select, materialize, recreate_table, refuse_if_reading


def with_report_date(deaths: DataFrame) -> DataFrame:
    """The deaths table with its text ``date`` replaced, in place, by a DATE (bad text -> NULL)."""
    return standardize_date(deaths, "date", parse_short_date)


def date_rejects(deaths: DataFrame) -> DataFrame:
    """(location, date_text, n): report-date texts that do not convert, with their row counts."""
    return (
        deaths.filter(parse_short_date(F.col("date")).isNull())
        .groupBy("location", F.col("date").alias("date_text"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def _fatality_columns(dated: DataFrame) -> DataFrame:
    return dated.select(
        "location",
        "date",
        "total_cases",
        "total_deaths",
        round_half_up(percentage("total_deaths", "total_cases"), 2).alias("death_percentage"),
    ).orderBy(F.asc_nulls_first("location"), F.asc_nulls_first("date"))


def fatality_rate_daily(dated: DataFrame, location: str) -> DataFrame:
    """Daily deaths per case (x100, 2 places) for one location, matched ignoring case and accents."""
    return _fatality_columns(filter_equals(dated, "location", location))


def fatality_rate_daily_like(dated: DataFrame, pattern: str) -> DataFrame:
    """As ``fatality_rate_daily`` for every location matching a wildcard pattern, ignoring case."""
    return _fatality_columns(filter_like(dated, "location", pattern))


def infection_rate_daily(dated: DataFrame, location: str) -> DataFrame:
    """Daily cases per resident (x100, unrounded) for one location."""
    return (
        filter_equals(dated, "location", location)
        .select(
            "location",
            "date",
            "population",
            "total_cases",
            percentage("total_cases", "population").alias("population_percentage"),
        )
        .orderBy(F.asc_nulls_first("location"), F.asc_nulls_first("date"))
    )


def peak_infection_rate(deaths: DataFrame) -> DataFrame:
    """Per (location, population), aggregate rows included: peak cases and peak case share."""
    return (
        deaths.groupBy("location", "population")
        .agg(
            F.max("total_cases").alias("highest_casecount"),
            peak_ratio("total_cases", "population").alias("population_percentage"),
        )
        .orderBy(F.desc_nulls_last("population_percentage"))
    )


def peak_deaths_by_location(deaths: DataFrame) -> DataFrame:
    """Countries ranked by their highest cumulative death count."""
    return (
        filter_not_null(deaths, "continent")
        .groupBy("location")
        .agg(F.max("total_deaths").alias("highest_deathcount"))
        .orderBy(F.desc_nulls_last("highest_deathcount"))
    )


def peak_deaths_by_continent(deaths: DataFrame) -> DataFrame:
    """Largest single-location cumulative death count per continent; aggregates under NULL."""
    return (
        deaths.groupBy("continent")
        .agg(F.max("total_deaths").alias("highest_deathcount"))
        .orderBy(F.desc_nulls_last("highest_deathcount"))
    )


def _daily_sums(countries: DataFrame, keys: list[str]) -> DataFrame:
    return countries.groupBy(*keys).agg(
        F.sum("new_cases").alias("total_cases"),
        F.sum("new_deaths").alias("total_deaths"),
        ratio_of_sums("new_deaths", "new_cases").alias("death_percentage"),
    )


def global_daily(dated: DataFrame) -> DataFrame:
    """Per day, over countries: summed new cases and deaths and the pooled death share."""
    return _daily_sums(filter_not_null(dated, "continent"), ["date"]).orderBy(F.asc_nulls_first("date"))


def continent_daily_totals(dated: DataFrame) -> DataFrame:
    """Per continent and day, over its countries: summed new cases, deaths and death share."""
    return _daily_sums(filter_not_null(dated, "continent"), ["continent", "date"]).orderBy(
        F.asc_nulls_first("continent"), F.asc_nulls_first("date")
    )


def global_total(deaths: DataFrame) -> DataFrame:
    """One row over all country rows: summed new cases and deaths and the death share."""
    return filter_not_null(deaths, "continent").agg(
        F.sum("new_cases").alias("total_cases"),
        F.sum("new_deaths").alias("total_deaths"),
        ratio_of_sums("new_deaths", "new_cases").alias("death_percentage"),
    )


def summed_deaths_by_location(deaths: DataFrame, measure: str = "total_deaths") -> DataFrame:
    """Countries ranked by the sum of ``measure`` over their rows.

    With the default cumulative measure this over-counts on purpose (it ranks how long
    and how high deaths accumulated); pass ``new_deaths`` for a death count.
    """
    return (
        filter_not_null(deaths, "continent")
        .groupBy("location")
        .agg(F.sum(measure).alias("sum_deaths"))
        .orderBy(F.desc_nulls_last("sum_deaths"))
    )


def summed_deaths_by_continent(deaths: DataFrame, measure: str = "total_deaths") -> DataFrame:
    """Sum of ``measure`` per continent, aggregate rows included under NULL."""
    return deaths.groupBy("continent").agg(F.sum(measure).alias("sum_deaths")).orderBy(F.desc_nulls_last("sum_deaths"))


def _joined_reports(dated: DataFrame, vacc: DataFrame, vacc_cols: list[str]) -> DataFrame:
    d = dated.select("continent", "location", "date", "population")
    v = vacc.select(F.col("location").alias("_v_location"), F.col("date").alias("_v_date"), *vacc_cols)
    joined = d.join(v, (d["location"] == v["_v_location"]) & (d["date"] == v["_v_date"]), "inner")
    return joined.select("continent", "location", "date", "population", *vacc_cols)


def vaccinations_daily_unsorted(dated: DataFrame, vacc: DataFrame) -> DataFrame:
    """Country report pairs joined on (location, date), every matching pair kept."""
    return filter_not_null(_joined_reports(dated, vacc, ["new_vaccinations"]), "continent")


def vaccinations_daily(dated: DataFrame, vacc: DataFrame) -> DataFrame:
    """continent, location, date, population, new_vaccinations; by location and date."""
    return vaccinations_daily_unsorted(dated, vacc).orderBy("location", "date")


def vaccinations_running_unsorted(dated: DataFrame, vacc: DataFrame) -> DataFrame:
    """The daily pairs plus ``rolling_vaccinations``: running sum per location by date.

    The pairs are stored first, as the running sum reads them twice; so each table is read and joined once.
    """
    daily = materialize(vaccinations_daily_unsorted(dated, vacc), "daily-vaccinations")
    return running_sum(daily, ["location"], "date", "new_vaccinations", "rolling_vaccinations")


def vaccinations_running(dated: DataFrame, vacc: DataFrame) -> DataFrame:
    return vaccinations_running_unsorted(dated, vacc).orderBy("location", "date")


def with_rolling_percentage(running: DataFrame) -> DataFrame:
    """Add rolling_vaccinations / population x 100, 2 places (doses, so it may pass 100)."""
    return running.withColumn(
        "rolling_percentage", round_half_up(percentage("rolling_vaccinations", "population"), 2)
    )


def vaccination_progress(dated: DataFrame, vacc: DataFrame) -> DataFrame:
    """Share of each country's population vaccinated so far, day by day."""
    return with_rolling_percentage(vaccinations_running_unsorted(dated, vacc)).orderBy("location", "date")


# The stored running-totals table; counts are DOUBLE so integers stay exact below 2^53.
STORED_PROGRESS_SCHEMA = StructType(
    [
        StructField("continent", StringType()),
        StructField("location", StringType()),
        StructField("date", DateType()),
        StructField("population", DoubleType()),
        StructField("new_vaccinations", DoubleType()),
        StructField("rolling_vaccinations", DoubleType()),
    ]
)


def vaccination_progress_stored(dated: DataFrame, vacc: DataFrame, table: str) -> DataFrame:
    """Recreate ``table``, insert the running totals by position, derive the share from it.

    Raises if the reports come from ``table`` itself, before anything is replaced.
    """
    spark = dated.sparkSession
    for reports in (dated, vacc):
        refuse_if_reading(reports, spark, table)
    running = vaccinations_running_unsorted(dated, vacc)
    recreate_table(spark, table, STORED_PROGRESS_SCHEMA)
    stored = insert_select(running, table)
    return with_rolling_percentage(stored).orderBy("location", "date")


def latest_vaccination_progress(progress: DataFrame) -> DataFrame:
    """Per location, its last joined day: running total and the highest share on that day."""
    per_day = progress.groupBy("location", "date").agg(
        F.min("continent").alias("continent"),
        F.max("rolling_vaccinations").alias("rolling_vaccinations"),
        F.max("rolling_percentage").alias("rolling_percentage"),
    )
    latest = per_day.groupBy("location").agg(
        F.max(F.struct("date", "continent", "rolling_vaccinations", "rolling_percentage")).alias("_last")
    )
    return latest.select(
        F.col("_last.continent").alias("continent"),
        "location",
        F.col("_last.date").alias("date"),
        F.col("_last.rolling_vaccinations").alias("rolling_vaccinations"),
        F.col("_last.rolling_percentage").alias("rolling_percentage"),
    ).orderBy(F.desc_nulls_last("rolling_percentage"))


def peak_vaccinations(vacc: DataFrame) -> DataFrame:
    """Countries ranked by their highest cumulative dose count."""
    return (
        filter_not_null(vacc, "continent")
        .groupBy("location")
        .agg(F.max("total_vaccinations").alias("highest_vaccinated"))
        .orderBy(F.desc_nulls_last("highest_vaccinated"))
    )


def peak_vaccination_rate(dated: DataFrame, vacc: DataFrame) -> DataFrame:
    """Per location, aggregate rows included: peak doses per resident x100, 2 places."""
    joined = _joined_reports(dated, vacc, ["total_vaccinations"])
    return (
        joined.groupBy("location")
        .agg(round_half_up(peak_ratio("total_vaccinations", "population"), 2).alias("highest_vacrate"))
        .orderBy(F.desc_nulls_last("highest_vacrate"))
    )


def _top_three(df: DataFrame, measure: str, value: str) -> DataFrame:
    order = [F.col(value).desc(), F.col("location").asc(), F.col("population").asc_nulls_first()]
    top = df.filter(F.col(value).isNotNull()).orderBy(*order).limit(3)
    ranked = top.withColumn("rank", F.row_number().over(Window.partitionBy(F.lit(measure)).orderBy(*order)))
    return ranked.select(
        F.lit(measure).alias("measure"),
        F.col("rank").cast("int").alias("rank"),
        "location",
        F.col(value).cast("double").alias("value"),
    )


def top_three_locations(deaths: DataFrame) -> DataFrame:
    """The three leading countries on deaths and the three leading locations on case share."""
    deaths_rank = peak_deaths_by_location(deaths).withColumn("population", F.lit(None).cast("bigint"))
    infection = peak_infection_rate(deaths)
    return _top_three(deaths_rank, "highest_deathcount", "highest_deathcount").unionByName(
        _top_three(infection, "population_percentage", "population_percentage")
    )


def vaccinations_without_deaths(dated: DataFrame, vacc: DataFrame) -> DataFrame:
    """Vaccination reports with no deaths report on the same (location, date); NULL dates listed."""
    d = dated.select(F.col("location").alias("_d_location"), F.col("date").alias("_d_date"))
    cond = (vacc["location"] == d["_d_location"]) & (vacc["date"] == d["_d_date"])
    return vacc.join(d, cond, "left_anti").select("iso_code", "continent", "location", "date")


def deaths_repeated_days(dated: DataFrame) -> DataFrame:
    """(location, date) pairs held by several rows: row count and number of distinct versions."""
    versions = dated.filter(F.col("date").isNotNull()).groupBy(*dated.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (
        versions.groupBy("location", "date")
        .agg(F.sum("_n").alias("n"), F.count(F.lit(1)).alias("versions"))
        .filter(F.col("n") > 1)
    )


def location_count_approx(dated: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per day: estimated number of distinct reporting locations (HyperLogLog++)."""
    return (
        dated.groupBy("date")
        .agg(F.approx_count_distinct("location", rsd=rsd).cast("double").alias("locations"))
        .orderBy(F.asc_nulls_first("date"))
    )


def location_reporting_spans(dated: DataFrame) -> DataFrame:
    """Per location: first and last report day, days reported, days missing inside the span.

    A coverage check of the daily series: each location should report over one
    contiguous stretch, so ``days_missing`` is expected to be 0. Rows whose date does not
    convert are left out. Distinct days are counted with a two-step aggregate (per
    location-day, then per location), both partial on every executor.
    """
    days = dated.filter(F.col("date").isNotNull()).groupBy("location", "date").agg(F.count(F.lit(1)).alias("_n"))
    spans = days.groupBy("location").agg(
        F.min("date").alias("first_report"),
        F.max("date").alias("last_report"),
        F.count(F.lit(1)).alias("days_reported"),
        F.sum("_n").alias("report_rows"),
    )
    missing = F.datediff("last_report", "first_report") + 1 - F.col("days_reported")
    return spans.withColumn("days_missing", missing.cast("bigint")).orderBy(
        F.desc("days_missing"), F.asc_nulls_first("location")
    )


def reporting_cadence(dated: DataFrame) -> DataFrame:
    """Per country and report year: how new cases are reported, to spot weekly reporting.

    Over rows with a converted date and a non-NULL ``new_cases``: reported_days (distinct
    days), nonzero_days (distinct days with non-zero new cases), nonzero_weekdays
    (distinct weekdays of those days) and weekly = every non-zero day of that year falls
    on one weekday and there are at least two of them. Locations switch to weekly reports
    for stretches; their zeros between report days make daily rates swing, so they are
    better compared over weeks.
    """
    rows = filter_not_null(dated, "continent").filter(F.col("date").isNotNull() & F.col("new_cases").isNotNull())
    days = rows.groupBy("location", "date").agg(F.max(F.col("new_cases") != 0).alias("_nonzero"))
    per_year = days.groupBy("location", F.year("date").alias("report_year")).agg(
        F.count(F.lit(1)).alias("reported_days"),
        F.count_if("_nonzero").alias("nonzero_days"),
        F.count_distinct(F.when(F.col("_nonzero"), F.dayofweek("date"))).alias("nonzero_weekdays"),
    )
    weekly = (F.col("nonzero_weekdays") == 1) & (F.col("nonzero_days") >= 2)
    return per_year.select(
        "location",
        "report_year",
        "reported_days",
        "nonzero_days",
        F.col("nonzero_weekdays").cast("bigint"),
        weekly.alias("weekly"),
    ).orderBy("location", "report_year")
