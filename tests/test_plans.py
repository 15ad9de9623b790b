"""Physical-plan checks: every job stays JVM-side and never pairs all rows."""

from __future__ import annotations

import inspect
import re

import pytest

from tablecraft.jobs import analysis_database, epidemic, films, property_market, property_sales

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "PythonUDF"]
JOBS = [
    (module.__name__.rsplit(".", 1)[-1], name, fn)
    for module in (epidemic, films, property_sales, property_market, analysis_database)
    for name, fn in inspect.getmembers(module, inspect.isfunction)
    if fn.__module__ == module.__name__ and not name.startswith("_") and "data_dir" in inspect.signature(fn).parameters
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module,name,fn", JOBS, ids=[f"{m}.{n}" for m, n, _ in JOBS])
def test_plan_has_no_python_or_cartesian_nodes(spark, data_root, module, name, fn):
    plan = _plan(fn(spark, f"{data_root}/sf0.001"))
    for node in FORBIDDEN:
        assert node not in plan, (name, node)
    unpartitioned = re.findall(r"Window \[.*?\], \[\], \[", plan)
    assert not unpartitioned, (name, unpartitioned)
