"""The case forecast by its error and by what it may know; joint effects against a dense solution."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from table_checks import assert_same_rows
from tablecraft.jobs import epidemic, films
from tablecraft.operators.effects import joint_effects
from tablecraft.plans import epidemic_sql, epidemic_panel
from tablecraft.plans.case_forecast import forecast_cases
from tablecraft.sources.tables import read_table

ROLES = ["company", "director", "writer", "star"]


def test_forecasts_beat_no_change(spark, sf_dir):
    found = epidemic.epidemic_case_forecast(spark, sf_dir)
    assert_same_rows(found.drop("forecast"), sf_dir, epidemic_sql.WEEKLY_CASES, ordered_by=["location", "week"])
    rows = found.collect()
    assert all(r["forecast"] >= 0 and math.isfinite(r["forecast"]) for r in rows)
    error = lambda guess: sum(abs(math.log((r[guess] + 1) / (r["actual_cases"] + 1))) for r in rows if r["actual_cases"] is not None)
    assert error("forecast") <= 0.85 * error("cases")


def test_forecast_columns_on_odd_rows(spark, odd_dir):
    found = epidemic.epidemic_case_forecast(spark, odd_dir)
    assert_same_rows(found.drop("forecast"), odd_dir, epidemic_sql.WEEKLY_CASES)


def test_later_days_change_no_forecast(spark, sf_dir):
    reports = epidemic_panel.country_reports(read_table(spark, sf_dir, "outbreak_deaths"))
    last = "2021-08-01"  # a Sunday
    whole = {(r["location"], r["week"]): r["forecast"] for r in forecast_cases(reports).filter(F.date_add("week", 6) <= last).collect()}
    cut = {(r["location"], r["week"]): r["forecast"] for r in forecast_cases(reports.filter(F.col("date") <= last)).collect()}
    assert cut and whole == pytest.approx(cut, rel=1e-9)


def test_no_reports_give_no_forecast(spark):
    assert forecast_cases(spark.createDataFrame([], "location string, date date, new_cases long")).count() == 0


def dense_effects(rows: list[tuple], roles: list[str], penalty: float) -> dict:
    names = sorted({(role, name) for *found, _ in rows for role, name in zip(roles, found) if name is not None})
    held = np.array([[float((role, name) in list(zip(roles, found))) for role, name in names] for *found, _ in rows])
    solved = np.linalg.solve(held.T @ held + penalty * np.eye(len(names)), held.T @ np.array([y for *_, y in rows]))
    return dict(zip(names, solved))


@pytest.mark.parametrize("penalty", [0.5, 5.0])
def test_joint_effects_by_dense_solution(spark, penalty):
    random = np.random.default_rng(1)
    pick = lambda n: None if random.random() < 0.1 else f"n{int(n * random.random() ** 3)}"
    rows = [(pick(3), pick(20), pick(30), float(random.normal())) for _ in range(300)]
    rows += [("always", "together", None, 2.0)] * 40 + [(None, None, None, 9.0)]
    df = spark.createDataFrame([*rows, ("unknown", "n1", "n1", None)], "a string, b string, c string, y double")
    found = {(r["role"], r["name"]): r["effect"] for r in joint_effects(df, ["a", "b", "c"], "y", penalty).collect()}
    assert found == pytest.approx(dense_effects(rows, ["a", "b", "c"], penalty), rel=1e-8, abs=1e-9)
    assert joint_effects(df.filter("y > 99"), ["a", "b", "c"], "y").count() == 0


def test_names_of_single_rows_take_no_steps(spark):
    rows = [("a", "b", "c", 1.0), ("d", "e", None, 2.0), ("f", None, None, -3.0), (None, None, None, 4.0)]
    df = spark.createDataFrame(rows, "a string, b string, c string, y double")
    found = {(r["role"], r["name"]): r["effect"] for r in joint_effects(df, ["a", "b", "c"], "y", most_steps=1).collect()}
    assert found == pytest.approx(dense_effects(rows, ["a", "b", "c"], 5.0), rel=1e-12)


def test_talent_effects_keep_their_law(spark, odd_dir):
    """Five times an effect is what its films have left over, by which the effects are the best ones."""
    lift = {(r["role"], r["name"]): (r["films"], math.log(r["lift"])) for r in films.film_talent_effects(spark, odd_dir).collect()}
    counted = [r for r in films.movies_prepare(spark, odd_dir).collect() if r["gross"] > 0]
    years: dict = {}
    for r in counted:
        years.setdefault(r["year"], []).append(math.log(r["gross"]))
    left = {key: [0, 0.0] for key in lift}
    for r in counted:
        keys = [(role, r[role]) for role in ROLES if r[role] is not None]
        rest = math.log(r["gross"]) - sum(years[r["year"]]) / len(years[r["year"]]) - sum(lift[k][1] for k in keys)
        for key in keys:
            left[key][0] += 1
            left[key][1] += rest
    assert {k: n for k, (n, _) in lift.items()} == {k: n for k, (n, _) in left.items()}
    assert {k: 5 * e for k, (_, e) in lift.items()} == pytest.approx({k: rest for k, (_, rest) in left.items()}, abs=1e-8)
