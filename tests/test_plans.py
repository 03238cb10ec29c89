"""Plan checks: Python runs only in the model fits and forecasts; scans read only the
columns a query uses."""

from __future__ import annotations

import inspect

import pytest

from furrow.plans import assistant, dashboard, insights, recommendation

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _queries():
    for module in (dashboard, insights, recommendation, assistant):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            # forecast_prices runs the price models, which are Python by design
            if fn.__module__ == module.__name__ and not name.startswith("_") and name not in (
                    "write_recommendations", "intent_answers", "forecast_prices"):
                yield f"{module.__name__.rsplit('.', 1)[1]}.{name}", fn


@pytest.mark.parametrize("name,fn", list(_queries()), ids=[n for n, _ in _queries()])
def test_no_python_evaluation(spark, small_root, name, fn):
    plan = fn(spark, small_root)._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in PYTHON_NODES), name


def test_scan_is_pruned_and_filtered(spark, small_root):
    df = dashboard.filter_farm_crop(spark, small_root)
    plan = df._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in plan.splitlines() if "harvest_batches" in line][0]
    assert "fertilizer_kg_per_ha" not in scan and "biogas_output_m3" not in scan
    kpis = dashboard.farm_kpis(spark, small_root)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in kpis
