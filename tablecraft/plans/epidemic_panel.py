"""The analysis-ready epidemic table, one row per country and day, and what is read from it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablecraft.functions.arithmetic import percentage
from tablecraft.functions.util import quote
from tablecraft.plans.epidemic import with_report_date


def with_place(df: DataFrame, name: str) -> DataFrame:
    """Add where each row of a scan is stored: later files and later rows of a file revise earlier ones."""
    return df.select("*", F.struct("_metadata.file_path", "_metadata.row_index").alias(name))


def last_versions(df: DataFrame, keys: Sequence[str], stored_at: str) -> DataFrame:
    """Of the rows with equal ``keys``, the one with the highest ``stored_at``, which is dropped."""
    others = [c for c in df.columns if c not in (*keys, stored_at)]
    last = df.groupBy(*map(quote, keys)).agg(F.max_by(F.struct(*map(quote, others)), quote(stored_at)).alias("_last"))
    return last.select(*map(quote, keys), *[F.col(f"_last.{quote(c)}").alias(c) for c in others])


def latest_reports(deaths: DataFrame) -> DataFrame:
    """The last stored deaths report of each location and day with a readable date."""
    reports = with_report_date(with_place(deaths, "_at")).filter(F.col("date").isNotNull())
    reports = reports.select("location", "date", "continent", "population", "new_cases", "new_deaths", "_at")
    return last_versions(reports, ["location", "date"], "_at")


def country_reports(deaths: DataFrame) -> DataFrame:
    """The deaths columns of ``country_day_panel``, without a look at the vaccinations."""
    return latest_reports(deaths).filter(F.col("continent").isNotNull())


def country_day_panel(deaths: DataFrame, vacc: DataFrame) -> DataFrame:
    """One row per country and day with its cases, deaths and the vaccinations given so far.

    Both tables must be scans of stored files, as the last stored row of a location and day
    replaces earlier ones. ``total_vaccinations`` is the latest total reported up to that day,
    also on days without a deaths report, which add no row. ``doses_per_hundred`` is its
    share of the population. The window holds one row for each day of a location.
    """
    doses = with_place(vacc, "_at").filter(F.col("date").isNotNull())
    doses = doses.select("location", "date", "new_vaccinations", "total_vaccinations", "_at")
    days = ["location", "date"]
    joined = latest_reports(deaths).join(last_versions(doses, days, "_at"), days, "full")
    so_far = Window.partitionBy("location").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.last("total_vaccinations", ignorenulls=True).over(so_far)
    # Only a deaths report gives a continent here.
    countries = joined.withColumn("total_vaccinations", total).filter(F.col("continent").isNotNull())
    return countries.select(
        "continent", "location", "date", "population", "new_cases", "new_deaths", "new_vaccinations", "total_vaccinations",
        percentage("total_vaccinations", "population").alias("doses_per_hundred"),
    )


def fatality_since_vaccination(panel: DataFrame) -> DataFrame:
    """Each country's deaths per case before and since the first day with vaccinations.

    Without such a day, all days count as before.
    """
    start = F.min(F.when(F.col("total_vaccinations") > 0, F.col("date"))).over(Window.partitionBy("location"))
    since = F.coalesce(F.col("date") >= F.col("campaign_start"), F.lit(False))
    sums = {
        f"{name}_{part}": F.sum(F.when(days, F.col(f"new_{name}")))
        for part, days in (("before", ~since), ("since", since))
        for name in ("cases", "deaths")
    }
    countries = panel.withColumn("campaign_start", start).groupBy("location", "campaign_start")
    summed = countries.agg(*[total.alias(name) for name, total in sums.items()])
    share = lambda part: percentage(f"deaths_{part}", f"cases_{part}").alias(f"death_percentage_{part}")
    return summed.select(
        "location", "campaign_start", "cases_before", "deaths_before", share("before"), "cases_since", "deaths_since", share("since")
    ).orderBy("location")


def epidemic_waves(panel: DataFrame, high_part: int = 10, gap_days: int = 14) -> DataFrame:
    """The waves of each country's epidemic: stretches of days with many cases in the week before.

    A day is high if the cases of the seven days up to it are above 0 and at least one in
    ``high_part`` of the country's highest; high days at most ``gap_days`` apart are one wave.
    Windows hold one row for each day of a location.
    """
    by_day = Window.partitionBy("location").orderBy("date")
    week = Window.partitionBy("location").orderBy("_day").rangeBetween(-6, 0)
    cases, deaths = (F.coalesce(F.col(c), F.lit(0)) for c in ("new_cases", "new_deaths"))
    days = panel.select("location", "date", F.unix_date("date").alias("_day"), cases.alias("cases"), deaths.alias("deaths"))
    days = days.withColumn("weekly", F.sum("cases").over(week))
    most = F.max("weekly").over(Window.partitionBy("location"))
    days = days.withColumn("high", (F.col("weekly") > 0) & (F.col("weekly") * high_part >= most))
    before = F.last(F.when(F.col("high"), F.col("_day")), ignorenulls=True).over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.col("high") & F.coalesce(F.col("_day") - before > gap_days, F.lit(True))
    days = days.withColumn("begins", begins.cast("int")).withColumn("wave", F.sum("begins").over(by_day).cast("int"))
    last = F.max(F.when(F.col("high"), F.col("_day"))).over(Window.partitionBy("location", "wave"))
    inside = days.withColumn("_last", last).filter((F.col("wave") > 0) & (F.col("_day") <= F.col("_last")))
    peak = F.max(F.when(F.col("high"), F.struct("weekly", (-F.col("_day")).alias("first"))))
    return inside.groupBy("location", "wave").agg(
        F.min("date").alias("first_day"), F.max("date").alias("last_day"), F.date_from_unix_date(-peak["first"]).alias("peak_day"),
        peak["weekly"].alias("peak_weekly_cases"), F.sum("cases").alias("cases"), F.sum("deaths").alias("deaths"),
        percentage(F.sum("deaths"), F.sum("cases")).alias("death_percentage"),
    ).orderBy("location", "wave")


def case_death_delay(panel: DataFrame, longest: int = 42, least_pairs: int = 30) -> DataFrame:
    """How many days each country's deaths trail its cases, and the share that died given that delay.

    For every delay up to ``longest`` days, the cases of each day's week are correlated with the
    deaths of the week that ends so many days later. The shortest delay among the best is taken;
    a country has none if no delay has ``least_pairs`` pairs that vary. The location's days are
    shuffled once: windows hold one row for each day, and each row looks ahead ``longest`` days.
    """
    location = Window.partitionBy("location")
    by_day = location.orderBy("_day")
    cases, deaths = (F.coalesce(F.col(c), F.lit(0)) for c in ("new_cases", "new_deaths"))
    days = panel.select("location", F.unix_date("date").alias("_day"), cases.alias("cases"), deaths.alias("deaths"))
    week, ahead = by_day.rangeBetween(-6, 0), by_day.rangeBetween(0, longest)
    days = days.select("*", F.sum("cases").over(week).alias("weekly_cases"), F.sum("deaths").over(week).alias("weekly_deaths"))
    later = F.map_from_arrays(F.collect_list("_day").over(ahead), F.collect_list("weekly_deaths").over(ahead))
    days = days.select(
        "location", "_day", "cases", "deaths", "weekly_cases", later.alias("later"),
        F.min("_day").over(location).alias("first"), F.max("_day").over(location).alias("last"),
    )
    delays = F.transform(
        F.sequence(F.lit(0), F.lit(longest)),
        lambda d: F.struct(d.alias("delay"), F.try_element_at("later", F.col("_day") + d).alias("trailing")),
    )
    pairs = days.select("location", "_day", "cases", "deaths", "weekly_cases", "first", "last", F.inline(delays))
    x, y = F.col("weekly_cases"), F.col("trailing")
    spread = F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x))
    fits = pairs.groupBy("location", "delay").agg(
        F.when(F.regr_count(y, x) >= least_pairs, F.try_divide(F.regr_sxy(y, x), spread)).alias("correlation"),
        percentage(
            F.sum(F.when(F.col("_day") >= F.col("first") + F.col("delay"), F.col("deaths"))),
            F.sum(F.when(F.col("_day") <= F.col("last") - F.col("delay"), F.col("cases"))),
        ).alias("death_percentage"),
    )
    # Equally good delays may differ in their last digits.
    good = F.col("correlation") >= F.max("correlation").over(location) - 1e-9
    best = F.min(F.when(F.col("good"), F.struct("delay", "correlation", "death_percentage")))
    found = fits.withColumn("good", good).groupBy("location").agg(best.alias("best"))
    return found.select(
        "location", F.col("best.delay").alias("delay_days"), "best.correlation", "best.death_percentage"
    ).orderBy("location")
