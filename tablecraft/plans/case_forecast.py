"""Forecasts of each country's weekly cases, each made from what was known at the end of its week."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from tablecraft.sources.tables import materialize

LAGS = (0, 1, 2, 4, 8)  # weeks back between which the growth of cases is taken
PENALTY = 1.0  # pulls the weights to 0, a forecast of no change, while little is known


def full_weeks(panel: DataFrame) -> DataFrame:
    """location, week (its Monday) and cases (never below 0) of the weeks with all seven days."""
    weeks = panel.groupBy("location", F.date_trunc("week", "date").cast("date").alias("week"))
    cases = F.greatest(F.sum(F.coalesce(F.col("new_cases"), F.lit(0))), F.lit(0).cast("long"))
    return weeks.agg(cases.alias("cases"), F.count(F.lit(1)).alias("_days")).filter("_days = 7").drop("_days")


def weights_by_week(moments: Sequence[Row], features: int) -> list[tuple]:
    """For each week, the least-squares weights over all pairs known by its end.

    ``moments`` has a row for each calendar week, in any order: week and the sums of products
    of the features and the outcome, the upper triangle row by row.
    """
    size = features + 1
    upper = np.triu_indices(size)
    known, found = np.zeros((size, size)), []
    for row in sorted(moments, key=lambda r: r["week"]):
        known[upper] += [v or 0.0 for v in row["sums"]]
        whole = known + np.triu(known, 1).T
        weights = np.linalg.solve(whole[:-1, :-1] + PENALTY * np.eye(features), whole[:-1, -1])
        found.append((row["week"], weights.tolist()))
    return found


def forecast_cases(panel: DataFrame, ahead: int = 4) -> DataFrame:
    """Every country's full weeks with the cases expected ``ahead`` weeks later and what came.

    Growth on a log scale is carried forward: the change to come is a weighted sum of the last
    changes, which count less where cases are few and thus noisy. The weights of a week are
    fitted to all countries' changes up to that week, so that later reports never alter a
    forecast. Spark sums the products week by week; one small row a calendar week reaches the
    driver. A missing earlier week is taken as the next one known.
    """
    by_week = Window.partitionBy("location").orderBy("_day")
    at = lambda column, weeks: F.first(column).over(by_week.rangeBetween(7 * weeks, 7 * weeks))
    level = F.log1p(F.col("cases").cast("double"))
    weeks = full_weeks(panel).withColumn("_day", F.unix_date("week")).withColumn("level", level)
    lagged = weeks.select("*", *[at("level", -lag).alias(f"_{lag}") for lag in LAGS[1:]]).withColumn("_0", F.col("level"))
    back = [F.coalesce(*[F.col(f"_{lag}") for lag in reversed(LAGS[: i + 1])]) for i in range(len(LAGS))]
    certain = F.col("level") / (F.col("level") + 2)
    changes = F.array(*[(near - far) * certain for near, far in zip(back, back[1:])])
    weeks = lagged.select("location", "week", "_day", "cases", "level", changes.alias("changes"))
    weeks = materialize(weeks.select("*", at("cases", ahead).alias("actual_cases")), "weekly-cases")

    pairs = weeks.select("week", at("changes", -ahead).alias("x"), (F.col("level") - at("level", -ahead)).alias("y"))
    features = len(LAGS) - 1
    values = [*[F.get("x", F.lit(i)) for i in range(features)], F.col("y")]
    sums = [F.sum(values[i] * values[j]) for i in range(features + 1) for j in range(i, features + 1)]
    moments = pairs.groupBy("week").agg(F.array(*sums).alias("sums")).collect()
    weights = panel.sparkSession.createDataFrame(weights_by_week(moments, features), "week date, weights array<double>")

    change = F.aggregate(
        F.zip_with("changes", "weights", lambda x, w: x * w), F.lit(0.0), lambda total, part: total + part
    )
    expected = F.expm1(F.least(F.greatest(F.col("level") + change, F.lit(0.0)), F.lit(40.0)))
    return weeks.join(weights, "week").select(
        "location", "week", "cases", F.date_add("week", 7 * ahead).alias("forecast_week"), expected.alias("forecast"), "actual_cases"
    ).orderBy("location", "week")
