"""Specification SQL (DuckDB dialect) stating what each epidemic analysis returns.

The tables are views named ``outbreak_deaths`` and ``outbreak_vaccinations``. The tests
run these statements and compare them with the Spark jobs; they are specifications,
not part of the Spark execution path.
"""

from tablecraft.plans.profile_sql import null_profile_sql

# Text report date -> DATE: d/m/yy with one- or two-digit day and month; 00-69 -> 20xx.
_SHORT_DATE = """CASE WHEN regexp_full_match(date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}') THEN
  CAST(try_strptime(split_part(date, '/', 1) || '/' || split_part(date, '/', 2) || '/' ||
    CAST(CAST(split_part(date, '/', 3) AS INTEGER)
         + CASE WHEN CAST(split_part(date, '/', 3) AS INTEGER) < 70 THEN 2000 ELSE 1900 END AS VARCHAR),
    '%d/%m/%Y') AS DATE) END"""

_DEATHS_COLUMNS_AFTER_DATE = (
    "population, total_cases, new_cases, new_cases_smoothed, total_deaths, new_deaths, "
    "new_deaths_smoothed, reproduction_rate, icu_patients, hosp_patients"
)

DATED_DEATHS = (
    f"SELECT iso_code, continent, location, {_SHORT_DATE} AS date, {_DEATHS_COLUMNS_AFTER_DATE} "
    "FROM outbreak_deaths"
)

DEATHS_DATE_STANDARDIZE = DATED_DEATHS

DEATHS_DATE_REJECTS = f"""
SELECT location, date AS date_text, COUNT(*) AS n FROM outbreak_deaths
WHERE ({_SHORT_DATE}) IS NULL GROUP BY location, date"""

_ROUND2 = "round({x} * 100) / 100"

FATALITY_RATE_DAILY = f"""
WITH d AS ({DATED_DEATHS})
SELECT location, date, total_cases, total_deaths,
  {_ROUND2.format(x="(total_deaths / NULLIF(total_cases, 0)) * 100")} AS death_percentage
FROM d WHERE lower(strip_accents(location)) = lower(strip_accents('Norvalia'))
ORDER BY location NULLS FIRST, date NULLS FIRST"""

FATALITY_RATE_DAILY_LIKE = f"""
WITH d AS ({DATED_DEATHS})
SELECT location, date, total_cases, total_deaths,
  {_ROUND2.format(x="(total_deaths / NULLIF(total_cases, 0)) * 100")} AS death_percentage
FROM d WHERE location ILIKE '%valia'
ORDER BY location NULLS FIRST, date NULLS FIRST"""

INFECTION_RATE_DAILY = f"""
WITH d AS ({DATED_DEATHS})
SELECT location, date, population, total_cases,
  (total_cases / NULLIF(population, 0)) * 100 AS population_percentage
FROM d WHERE lower(strip_accents(location)) = lower(strip_accents('Norvalia'))
ORDER BY location NULLS FIRST, date NULLS FIRST"""

PEAK_INFECTION_RATE = """
SELECT location, population, MAX(total_cases) AS highest_casecount,
  MAX(total_cases / NULLIF(population, 0)) * 100 AS population_percentage
FROM outbreak_deaths GROUP BY location, population
ORDER BY population_percentage DESC NULLS LAST"""

PEAK_DEATHS_BY_LOCATION = """
SELECT location, MAX(total_deaths) AS highest_deathcount FROM outbreak_deaths
WHERE continent IS NOT NULL GROUP BY location ORDER BY highest_deathcount DESC NULLS LAST"""

PEAK_DEATHS_BY_CONTINENT = """
SELECT continent, MAX(total_deaths) AS highest_deathcount FROM outbreak_deaths
GROUP BY continent ORDER BY highest_deathcount DESC NULLS LAST"""

GLOBAL_DAILY = f"""
WITH d AS ({DATED_DEATHS})
SELECT date, CAST(SUM(new_cases) AS BIGINT) AS total_cases, CAST(SUM(new_deaths) AS BIGINT) AS total_deaths,
  (SUM(new_deaths) / NULLIF(SUM(new_cases), 0)) * 100 AS death_percentage
FROM d WHERE continent IS NOT NULL GROUP BY date ORDER BY date NULLS FIRST"""

CONTINENT_DAILY_TOTALS = f"""
WITH d AS ({DATED_DEATHS})
SELECT continent, date, CAST(SUM(new_cases) AS BIGINT) AS total_cases,
  CAST(SUM(new_deaths) AS BIGINT) AS total_deaths,
  (SUM(new_deaths) / NULLIF(SUM(new_cases), 0)) * 100 AS death_percentage
FROM d WHERE continent IS NOT NULL GROUP BY continent, date
ORDER BY continent NULLS FIRST, date NULLS FIRST"""

GLOBAL_TOTAL = """
SELECT CAST(SUM(new_cases) AS BIGINT) AS total_cases, CAST(SUM(new_deaths) AS BIGINT) AS total_deaths,
  (SUM(new_deaths) / NULLIF(SUM(new_cases), 0)) * 100 AS death_percentage
FROM outbreak_deaths WHERE continent IS NOT NULL"""

SUMMED_DEATHS_BY_LOCATION = """
SELECT location, CAST(SUM(total_deaths) AS BIGINT) AS sum_deaths FROM outbreak_deaths
WHERE continent IS NOT NULL GROUP BY location ORDER BY sum_deaths DESC NULLS LAST"""

SUMMED_DEATHS_BY_CONTINENT = """
SELECT continent, CAST(SUM(total_deaths) AS BIGINT) AS sum_deaths FROM outbreak_deaths
GROUP BY continent ORDER BY sum_deaths DESC NULLS LAST"""

_JOINED = f"""
WITH d AS ({DATED_DEATHS}),
j AS (SELECT d.continent, d.location, d.date, d.population, v.new_vaccinations, v.total_vaccinations
      FROM d JOIN outbreak_vaccinations v ON d.location = v.location AND d.date = v.date)"""

VACCINATIONS_DAILY = f"""{_JOINED}
SELECT continent, location, date, population, new_vaccinations FROM j
WHERE continent IS NOT NULL ORDER BY location, date"""

_RUNNING = f"""{_JOINED},
r AS (SELECT continent, location, date, population, new_vaccinations,
        CAST(SUM(new_vaccinations) OVER (PARTITION BY location ORDER BY date
             RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS rolling_vaccinations
      FROM j WHERE continent IS NOT NULL)"""

VACCINATIONS_RUNNING = f"""{_RUNNING}
SELECT * FROM r ORDER BY location, date"""

VACCINATION_PROGRESS = f"""{_RUNNING}
SELECT *, {_ROUND2.format(x="(rolling_vaccinations / NULLIF(population, 0)) * 100")} AS rolling_percentage
FROM r ORDER BY location, date"""

VACCINATION_PROGRESS_STORED = f"""{_RUNNING}
SELECT continent, location, date, CAST(population AS DOUBLE) AS population,
  CAST(new_vaccinations AS DOUBLE) AS new_vaccinations,
  CAST(rolling_vaccinations AS DOUBLE) AS rolling_vaccinations,
  {_ROUND2.format(x="(CAST(rolling_vaccinations AS DOUBLE) / NULLIF(CAST(population AS DOUBLE), 0)) * 100")}
    AS rolling_percentage
FROM r ORDER BY location, date"""

LATEST_VACCINATION_PROGRESS = f"""{_RUNNING},
p AS (SELECT *, {_ROUND2.format(x="(rolling_vaccinations / NULLIF(population, 0)) * 100")} AS rolling_percentage
      FROM r),
last AS (SELECT location, MAX(date) AS date FROM p GROUP BY location)
SELECT MIN(p.continent) AS continent, p.location, p.date,
  MAX(p.rolling_vaccinations) AS rolling_vaccinations, MAX(p.rolling_percentage) AS rolling_percentage
FROM p JOIN last ON p.location = last.location AND p.date = last.date
GROUP BY p.location, p.date ORDER BY rolling_percentage DESC NULLS LAST"""

PEAK_VACCINATIONS = """
SELECT location, MAX(total_vaccinations) AS highest_vaccinated FROM outbreak_vaccinations
WHERE continent IS NOT NULL GROUP BY location ORDER BY highest_vaccinated DESC NULLS LAST"""

PEAK_VACCINATION_RATE = f"""{_JOINED}
SELECT location, {_ROUND2.format(x="MAX(total_vaccinations / NULLIF(population, 0)) * 100")} AS highest_vacrate
FROM j GROUP BY location ORDER BY highest_vacrate DESC NULLS LAST"""

TOP_THREE_LOCATIONS = """
WITH deaths AS (
  SELECT location, CAST(NULL AS BIGINT) AS population, CAST(MAX(total_deaths) AS DOUBLE) AS value
  FROM outbreak_deaths WHERE continent IS NOT NULL GROUP BY location),
infection AS (
  SELECT location, population, MAX(total_cases / NULLIF(population, 0)) * 100 AS value
  FROM outbreak_deaths GROUP BY location, population),
ranked AS (
  SELECT 'highest_deathcount' AS measure, location, value,
    ROW_NUMBER() OVER (ORDER BY value DESC, location COLLATE "C", population NULLS FIRST) AS rank
  FROM deaths WHERE value IS NOT NULL
  UNION ALL
  SELECT 'population_percentage', location, value,
    ROW_NUMBER() OVER (ORDER BY value DESC, location COLLATE "C", population NULLS FIRST)
  FROM infection WHERE value IS NOT NULL)
SELECT measure, CAST(rank AS INTEGER) AS rank, location, value FROM ranked WHERE rank <= 3"""

VACCINATIONS_WITHOUT_DEATHS = f"""
WITH d AS ({DATED_DEATHS})
SELECT v.iso_code, v.continent, v.location, v.date FROM outbreak_vaccinations v
WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.location = v.location AND d.date = v.date)"""

DEATHS_REPEATED_DAYS = f"""
WITH d AS ({DATED_DEATHS}),
g AS (SELECT *, COUNT(*) AS c FROM d WHERE date IS NOT NULL GROUP BY ALL)
SELECT location, date, CAST(SUM(c) AS BIGINT) AS n, COUNT(*) AS versions FROM g
GROUP BY location, date HAVING SUM(c) > 1"""

# (name, is_floating) of the raw tables' columns, in table order.
DEATHS_COLUMNS = [
    ("iso_code", False), ("continent", False), ("location", False), ("date", False), ("population", False),
    ("total_cases", False), ("new_cases", False), ("new_cases_smoothed", True), ("total_deaths", False),
    ("new_deaths", False), ("new_deaths_smoothed", True), ("reproduction_rate", True), ("icu_patients", False),
    ("hosp_patients", False),
]
VACCINATIONS_COLUMNS = [
    ("iso_code", False), ("continent", False), ("location", False), ("date", False), ("total_tests", False),
    ("new_tests", False), ("positive_rate", True), ("total_vaccinations", False), ("people_vaccinated", False),
    ("people_fully_vaccinated", False), ("new_vaccinations", False),
]

DEATHS_NULL_PROFILE = null_profile_sql("outbreak_deaths", DEATHS_COLUMNS)

VACCINATIONS_NULL_PROFILE = null_profile_sql("outbreak_vaccinations", VACCINATIONS_COLUMNS)

LOCATION_REPORTING_SPANS = f"""
WITH d AS ({DATED_DEATHS})
SELECT location, MIN(date) AS first_report, MAX(date) AS last_report, COUNT(DISTINCT date) AS days_reported,
  COUNT(*) AS report_rows,
  CAST(datediff('day', MIN(date), MAX(date)) + 1 - COUNT(DISTINCT date) AS BIGINT) AS days_missing
FROM d WHERE date IS NOT NULL GROUP BY location ORDER BY days_missing DESC, location NULLS FIRST"""

REPORTING_CADENCE = f"""
WITH d AS ({DATED_DEATHS}),
days AS (SELECT location, date, bool_or(new_cases <> 0) AS nonzero FROM d
  WHERE continent IS NOT NULL AND date IS NOT NULL AND new_cases IS NOT NULL GROUP BY location, date),
per AS (SELECT location, CAST(year(date) AS INTEGER) AS report_year, COUNT(*) AS reported_days,
    COUNT(*) FILTER (WHERE nonzero) AS nonzero_days,
    COUNT(DISTINCT CASE WHEN nonzero THEN dayofweek(date) END) AS nonzero_weekdays
  FROM days GROUP BY location, year(date))
SELECT location, report_year, reported_days, nonzero_days, CAST(nonzero_weekdays AS BIGINT) AS nonzero_weekdays,
  nonzero_weekdays = 1 AND nonzero_days >= 2 AS weekly
FROM per ORDER BY location, report_year"""

_PANEL = f"""
stored_deaths AS (SELECT *, row_number() OVER () AS stored FROM outbreak_deaths),
d AS (SELECT continent, location, {_SHORT_DATE} AS day, population, new_cases, new_deaths, stored FROM stored_deaths),
last_deaths AS (SELECT * FROM d WHERE day IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY location, day ORDER BY stored DESC) = 1),
stored_doses AS (SELECT *, row_number() OVER () AS stored FROM outbreak_vaccinations),
last_doses AS (SELECT location, date AS day, new_vaccinations, total_vaccinations FROM stored_doses WHERE date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY location, date ORDER BY stored DESC) = 1),
panel AS (SELECT d.continent, d.location, d.day AS date, d.population, d.new_cases, d.new_deaths, v.new_vaccinations,
    (SELECT arg_max(t.total_vaccinations, t.day) FROM last_doses t
     WHERE t.location = d.location AND t.day <= d.day AND t.total_vaccinations IS NOT NULL) AS total_vaccinations
  FROM last_deaths d LEFT JOIN last_doses v ON v.location = d.location AND v.day = d.day
  WHERE d.continent IS NOT NULL)"""

COUNTRY_DAY_PANEL = f"""
WITH {_PANEL}
SELECT *, (total_vaccinations / NULLIF(population, 0)) * 100 AS doses_per_hundred FROM panel ORDER BY location, date"""


def _sums(part: str, days: str) -> str:
    cases, deaths = (f"CAST(SUM(new_{c}) FILTER (WHERE {days}) AS BIGINT)" for c in ("cases", "deaths"))
    return (
        f"{cases} AS cases_{part}, {deaths} AS deaths_{part}, "
        f"({deaths} / NULLIF({cases}, 0)) * 100 AS death_percentage_{part}"
    )


FATALITY_SINCE_VACCINATION = f"""
WITH {_PANEL},
begun AS (SELECT *, MIN(date) FILTER (WHERE total_vaccinations > 0) OVER (PARTITION BY location) AS campaign_start FROM panel)
SELECT location, campaign_start, {_sums('before', 'campaign_start IS NULL OR date < campaign_start')},
  {_sums('since', 'date >= campaign_start')}
FROM begun GROUP BY location, campaign_start ORDER BY location"""

EPIDEMIC_WAVES = f"""
WITH {_PANEL},
days AS (SELECT location, date, COALESCE(new_cases, 0) AS cases, COALESCE(new_deaths, 0) AS deaths FROM panel),
weeks AS (SELECT *, SUM(cases) OVER (PARTITION BY location ORDER BY date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING
    AND CURRENT ROW) AS weekly FROM days),
high AS (SELECT location, date, weekly FROM weeks
  QUALIFY weekly > 0 AND weekly * 10 >= MAX(weekly) OVER (PARTITION BY location)),
starts AS (SELECT *, CASE WHEN date - lag(date) OVER (PARTITION BY location ORDER BY date) <= 14 THEN 0 ELSE 1 END AS new FROM high),
numbered AS (SELECT *, CAST(SUM(new) OVER (PARTITION BY location ORDER BY date) AS INTEGER) AS wave FROM starts),
waves AS (SELECT location, wave, MIN(date) AS first_day, MAX(date) AS last_day,
    arg_min(date, [-weekly, epoch(date)]) AS peak_day, CAST(MAX(weekly) AS BIGINT) AS peak_weekly_cases
  FROM numbered GROUP BY location, wave)
SELECT w.location, wave, first_day, last_day, peak_day, peak_weekly_cases, CAST(SUM(cases) AS BIGINT) AS cases,
  CAST(SUM(deaths) AS BIGINT) AS deaths, (SUM(deaths) / NULLIF(SUM(cases), 0)) * 100 AS death_percentage
FROM waves w JOIN days d ON d.location = w.location AND d.date BETWEEN first_day AND last_day
GROUP BY ALL ORDER BY w.location, wave"""

CASE_DEATH_DELAY = f"""
WITH {_PANEL},
days AS (SELECT location, date, COALESCE(new_cases, 0) AS cases, COALESCE(new_deaths, 0) AS deaths FROM panel),
weeks AS (SELECT location, date, SUM(cases) OVER week AS cases, SUM(deaths) OVER week AS deaths FROM days
  WINDOW week AS (PARTITION BY location ORDER BY date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)),
pairs AS (SELECT a.location, CAST(k AS INTEGER) AS delay, a.cases, b.deaths FROM weeks a CROSS JOIN range(43) r(k)
  JOIN weeks b ON b.location IS NOT DISTINCT FROM a.location AND b.date = a.date + CAST(k AS INTEGER)),
fits AS (SELECT location, delay, corr(deaths, cases) AS correlation FROM pairs GROUP BY location, delay
  HAVING COUNT(*) >= 30 AND MIN(cases) < MAX(cases) AND MIN(deaths) < MAX(deaths)),
good AS (SELECT * FROM fits QUALIFY correlation >= MAX(correlation) OVER (PARTITION BY location) - 1e-9),
best AS (SELECT location, MIN(delay) AS delay_days, arg_min(correlation, delay) AS correlation FROM good GROUP BY location),
spans AS (SELECT *, MIN(date) OVER (PARTITION BY location) AS first, MAX(date) OVER (PARTITION BY location) AS last FROM days)
SELECT s.location, delay_days, correlation, SUM(deaths) FILTER (WHERE date >= first + delay_days)
  / NULLIF(SUM(cases) FILTER (WHERE date <= last - delay_days), 0) * 100 AS death_percentage
FROM spans s LEFT JOIN best b ON b.location IS NOT DISTINCT FROM s.location GROUP BY ALL ORDER BY s.location"""

# What the case forecast shows beside its forecasts.
WEEKLY_CASES = f"""
WITH {_PANEL},
weeks AS (SELECT location, CAST(date_trunc('week', date) AS DATE) AS week,
    CAST(GREATEST(SUM(COALESCE(new_cases, 0)), 0) AS BIGINT) AS cases FROM panel GROUP BY ALL HAVING COUNT(*) = 7)
SELECT w.location, w.week, w.cases, w.week + 28 AS forecast_week, l.cases AS actual_cases
FROM weeks w LEFT JOIN weeks l ON l.location IS NOT DISTINCT FROM w.location AND l.week = w.week + 28"""
