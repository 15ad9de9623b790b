"""Epidemic jobs against their specification SQL, on the regular and the odd tables."""

from __future__ import annotations

import pytest

from table_checks import assert_same_rows, duckdb_rows
from tablecraft.jobs import epidemic as jobs
from tablecraft.plans import epidemic_sql as sql

CASES = [
    ("deaths_date_standardize", sql.DEATHS_DATE_STANDARDIZE),
    ("deaths_date_rejects", sql.DEATHS_DATE_REJECTS),
    ("fatality_rate_daily", sql.FATALITY_RATE_DAILY),
    ("fatality_rate_daily_like", sql.FATALITY_RATE_DAILY_LIKE),
    ("infection_rate_daily", sql.INFECTION_RATE_DAILY),
    ("peak_infection_rate", sql.PEAK_INFECTION_RATE),
    ("peak_deaths_by_location", sql.PEAK_DEATHS_BY_LOCATION),
    ("peak_deaths_by_continent", sql.PEAK_DEATHS_BY_CONTINENT),
    ("global_daily", sql.GLOBAL_DAILY),
    ("continent_daily_totals", sql.CONTINENT_DAILY_TOTALS),
    ("global_total", sql.GLOBAL_TOTAL),
    ("summed_deaths_by_location", sql.SUMMED_DEATHS_BY_LOCATION),
    ("summed_deaths_by_continent", sql.SUMMED_DEATHS_BY_CONTINENT),
    ("vaccinations_daily", sql.VACCINATIONS_DAILY),
    ("vaccinations_running", sql.VACCINATIONS_RUNNING),
    ("vaccination_progress", sql.VACCINATION_PROGRESS),
    ("vaccination_progress_stored", sql.VACCINATION_PROGRESS_STORED),
    ("latest_vaccination_progress", sql.LATEST_VACCINATION_PROGRESS),
    ("peak_vaccinations", sql.PEAK_VACCINATIONS),
    ("peak_vaccination_rate", sql.PEAK_VACCINATION_RATE),
    ("top_three_locations", sql.TOP_THREE_LOCATIONS),
    ("vaccinations_without_deaths", sql.VACCINATIONS_WITHOUT_DEATHS),
    ("deaths_repeated_days", sql.DEATHS_REPEATED_DAYS),
    ("location_reporting_spans", sql.LOCATION_REPORTING_SPANS),
    ("reporting_cadence", sql.REPORTING_CADENCE),
    ("country_day_panel", sql.COUNTRY_DAY_PANEL),
    ("fatality_since_vaccination", sql.FATALITY_SINCE_VACCINATION),
    ("epidemic_waves", sql.EPIDEMIC_WAVES),
    ("case_death_delay", sql.CASE_DEATH_DELAY),
]


@pytest.mark.parametrize("name,statement", CASES, ids=[c[0] for c in CASES])
def test_matches_specification_sql(spark, sf_dir, name, statement):
    assert_same_rows(getattr(jobs, name)(spark, sf_dir), sf_dir, statement)


@pytest.mark.parametrize("name,statement", CASES, ids=[c[0] for c in CASES])
def test_matches_specification_sql_on_odd_rows(spark, odd_dir, name, statement):
    assert_same_rows(getattr(jobs, name)(spark, odd_dir), odd_dir, statement)


PROFILES = [
    ("deaths_null_profile", sql.DEATHS_NULL_PROFILE),
    ("vaccinations_null_profile", sql.VACCINATIONS_NULL_PROFILE),
]


@pytest.mark.parametrize("name,statement", PROFILES, ids=[c[0] for c in PROFILES])
def test_profiles_match_specification_sql(spark, odd_dir, name, statement):
    assert_same_rows(getattr(jobs, name)(spark, odd_dir), odd_dir, statement)


def test_location_counts_within_five_percent(spark, odd_dir):
    got = {r["date"]: r["locations"] for r in jobs.location_count_approx(spark, odd_dir).collect()}
    _, exact = duckdb_rows(odd_dir, f"SELECT date, COUNT(DISTINCT location) FROM ({sql.DATED_DEATHS}) GROUP BY date")
    assert len(got) == len(exact)
    for day, n in exact:
        assert abs(got[day] - n) <= 0.05 * n, (day, got[day], n)
