"""Seasonal ARIMA helper: closed forms, parameter recovery, interval coverage, grouped fits."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from furrow.functions import arima as A
from furrow.operators import forecast as FC


def _ar1_walk(phi, n, seed, sigma=1.0):
    rng = np.random.default_rng(seed)
    e = rng.normal(0, sigma, n + 100)
    w = np.zeros(n + 100)
    for t in range(1, n + 100):
        w[t] = phi * w[t - 1] + e[t]
    return 500 + np.cumsum(w[100:])


def test_recovers_ar_coefficient():
    est = [A.fit(_ar1_walk(0.6, 300, s), 1, 1, 0).ar[0] for s in range(5)]
    assert np.mean(est) == pytest.approx(0.6, abs=0.08)


def test_random_walk_with_drift_forecast_is_closed_form():
    x = np.array([10.0, 12.0, 13.0, 17.0, 18.0, 21.0])
    m = A.fit(x, 0, 1, 0, with_intercept=True)
    pt, se = A.forecast(x, m, 3)
    drift = np.mean(np.diff(x))
    assert m.intercept == pytest.approx(drift, rel=1e-4)
    assert pt == pytest.approx(x[-1] + drift * np.arange(1, 4), rel=1e-4)
    assert se == pytest.approx(np.sqrt(m.sigma2 * np.arange(1, 4)))


def test_constant_series_gets_mean_model():
    label, m = A.fit_with_fallbacks(np.full(20, 7.0))
    assert m.kind == "constant"
    pt, se = A.forecast(np.full(20, 7.0), m, 4)
    assert list(pt) == [7.0] * 4 and list(se) == [0.0] * 4


def test_interval_coverage_is_near_95_percent():
    inside = total = 0
    for s in range(30):
        x = _ar1_walk(0.5, 90, 100 + s)
        m = A.fit(x[:-1], 1, 1, 0)
        pt, se = A.forecast(x[:-1], m, 1)
        inside += abs(x[-1] - pt[0]) <= A.Z95 * se[0]
        total += 1
    assert 0.8 <= inside / total <= 1.0


def test_short_series_falls_back_to_non_seasonal():
    x = _ar1_walk(0.3, 12, 7)
    label, m = A.fit_with_fallbacks(x)
    assert label in ("nonseasonal", "fixed_111", "drift_010") and m is not None


def test_grouped_fits_and_forecast_dates(spark):
    rows = []
    for farm in (1, 2):
        x = _ar1_walk(0.4, 30, farm)
        for i, v in enumerate(x):
            rows.append((farm, "wheat", dt.date(2019 + i // 12, i % 12 + 1, 1), float(v), True))
    rows += [(3, "wheat", dt.date(2020, m, 1), 5.0, True) for m in range(1, 13)]
    monthly = spark.createDataFrame(rows, "farm_id long, crop string, month date, price double, observed boolean")
    from furrow.operators.series import series_eligibility

    models = FC.fit_price_models(monthly, series_eligibility(monthly)).persist()
    assert {r["farm_id"]: r["status"] for r in models.collect()} == {1: "ok", 2: "ok", 3: "ok"}
    assert models.filter("farm_id = 3").first()["model_kind"] == "constant"
    serving = FC.serving_models(models)
    assert serving.first()["farm_id"] == 3
    fc = FC.price_forecast(serving, 2).orderBy("step").collect()
    assert [r["month"] for r in fc] == [dt.date(2021, 1, 1), dt.date(2021, 2, 1)]
    assert fc[0]["predicted_price"] == 5.0


def test_inverse_boxcox(spark):
    df = spark.createDataFrame([(2.0, 0.5), (2.0, 0.0), (2.0, None)], "point double, boxcox_lambda double")
    got = [r[0] for r in df.select(FC.inverse_boxcox("point")).collect()]
    assert got == pytest.approx([4.0, np.exp(2.0), 2.0])


def test_serving_models_without_fitting_everything_equal_full_fit(spark, small_root):
    from furrow.plans import forecasting as P
    from tests.compare import assert_same_rows

    monthly = P.monthly_prices(spark, small_root).persist()
    from furrow.operators.series import series_eligibility

    elig = series_eligibility(monthly)
    full = FC.serving_models(FC.fit_price_models(monthly, elig)).drop("history").toPandas()
    fast = FC.fit_serving_models(monthly, elig).drop("history")
    assert_same_rows(fast, full, ["crop"])


def _orders(m):
    return m.p, m.q, m.P, m.Q


def _seasonal(seed, sma=-0.6, n=120):
    """A seasonal random walk whose yearly changes carry a seasonal moving average."""
    e = np.random.default_rng(seed).normal(0, 20, n + 12)
    w = e[12:] + sma * e[:-12]
    x = np.full(n + 13, 2000.0)
    for t in range(13, n + 13):
        x[t] = x[t - 1] + x[t - 12] - x[t - 13] + w[t - 13]
    return x[13:]


def test_chosen_orders_do_not_depend_on_the_unit_of_the_price():
    for seed in range(4):
        x = _seasonal(seed, n=60)
        expected = _orders(A.stepwise(x, True))
        assert [_orders(A.stepwise(x * unit, True)) for unit in (0.001, 100)] == [expected] * 2


def test_recovers_seasonal_orders():
    chosen = [_orders(A.stepwise(_seasonal(seed), True)) for seed in range(8)]
    assert chosen.count((0, 0, 0, 1)) >= 5


def test_failing_model_leaves_the_other_forecasts(spark):
    good = FC._model_row((1, "wheat"), "seasonal", A.Model("constant", 0, 0, 0, intercept=5.0), np.full(12, 5.0), dt.date(2020, 12, 1), None)
    broken = {**good, "crop": "corn", "orders": None}
    models = spark.createDataFrame([good, broken], FC.MODEL_SCHEMA)
    rows = {(r["crop"], r["step"]): (r["status"], r["predicted_price"]) for r in FC.price_forecast(models, 2).collect()}
    assert rows == {("wheat", 1): ("ok", 5.0), ("wheat", 2): ("ok", 5.0), ("corn", None): ("failed", None)}


def test_backtest_reports_every_eligible_series(spark):
    months = [dt.date(2019 + i // 12, i % 12 + 1, 1) for i in range(24)]
    rows = [(1, "wheat", m, 5.0) for m in months] + [(2, "wheat", m, 5.0) for m in months[:12]]
    monthly = spark.createDataFrame(rows, "farm_id long, crop string, month date, price double")
    eligible = spark.createDataFrame([(1, "wheat", True), (2, "wheat", True)], "farm_id long, crop string, eligible boolean")
    found = {r["farm_id"]: (r["status"], r["mae"]) for r in FC.forecast_backtest(monthly, eligible).collect()}
    assert found == {1: ("ok", 0.0), 2: ("too short", None)}


def _run_counted(monkeypatch, task, xs):
    """The rows that a task's function gives for the series xs, and how often it computed residuals."""
    calls, plain = [], A._residuals
    batch = pd.DataFrame({"farm_id": range(len(xs)), "crop": "wheat", "last_month": dt.date(2023, 12, 1), "prices": xs})
    with monkeypatch.context() as patch:
        patch.setattr(A, "_residuals", lambda *given: calls.append(1) or plain(*given))
        return pd.concat(task([batch])), len(calls)


def _costs_little_more_than_one(monkeypatch, task):
    xs = [_seasonal(seed, n=48 + seed % 20) for seed in range(60)]
    together, calls = _run_counted(monkeypatch, task, xs)
    alone = [_run_counted(monkeypatch, task, [x]) for x in xs]
    assert calls < sum(n for _, n in alone) / 5
    return together, pd.concat([rows for rows, _ in alone])


def test_many_price_models_cost_little_more_than_one(monkeypatch):
    together, alone = _costs_little_more_than_one(monkeypatch, FC._fitter(False, None))
    assert list(together["orders"]) == list(alone["orders"])
    assert list(together["bic"]) == pytest.approx(list(alone["bic"]), rel=1e-6)


def test_series_of_all_kinds_get_the_model_they_would_get_alone():
    xs = [_seasonal(1, n=60), np.full(30, 7.0), _ar1_walk(0.3, 12, 7), np.array([]), np.arange(3.0) ** 2, _seasonal(2, n=400),
          np.array([5.0, np.nan, 6.0] * 8), _ar1_walk(0.5, 40, 3)]
    alone = [A.fit_with_fallbacks(x) for x in xs]
    assert [label for label, _ in alone] == ["seasonal", "ok", "nonseasonal", "empty", "failed", "seasonal", "failed", "seasonal"]
    for (label, m), (expected_label, expected) in zip(A.by_length(A.fit_each_with_fallbacks, xs), alone):
        assert label == expected_label and (m is None) == (expected is None)
        if m is not None:
            assert (_orders(m), m.n_obs) == (_orders(expected), expected.n_obs)
            assert [*m.ar, *m.ma, *m.sar, *m.sma, m.intercept] == pytest.approx([*expected.ar, *expected.ma, *expected.sar, *expected.sma, expected.intercept], abs=1e-5)


def test_many_backtests_cost_little_more_than_one(monkeypatch):
    together, alone = _costs_little_more_than_one(monkeypatch, FC._backtester(6, 12))
    assert set(together["status"]) == {"ok"}
    assert list(together["rmse"]) == pytest.approx(list(alone["rmse"]), rel=1e-5)


def test_many_seasonal_models_cost_little_more_than_one(monkeypatch):
    together, alone = _costs_little_more_than_one(monkeypatch, FC._fitter(True, None))
    assert set(together["model_kind"]) == {"sarima"}
    assert list(together["orders"]) == list(alone["orders"])


def _equal_by_series_and_by_month(monkeypatch, task):
    """The task's rows are the same to the last bit whether few series are filtered one by one or together."""
    xs = [_seasonal(seed, n=50 + seed) for seed in range(6)]
    by_month, by_series = ((monkeypatch.setattr(A, "FEW", few), _run_counted(monkeypatch, task, xs)[0])[1] for few in (0, 1_000))
    pd.testing.assert_frame_equal(by_month, by_series, check_exact=True)


def test_price_models_do_not_depend_on_how_few_series_are_filtered(monkeypatch):
    _equal_by_series_and_by_month(monkeypatch, FC._fitter(False, None))


def test_backtests_do_not_depend_on_how_few_series_are_filtered(monkeypatch):
    _equal_by_series_and_by_month(monkeypatch, FC._backtester(6, 12))


def test_seasonal_models_do_not_depend_on_how_few_series_are_filtered(monkeypatch):
    _equal_by_series_and_by_month(monkeypatch, FC._fitter(True, None))


def _steps_stay_narrow(monkeypatch, task):
    """A step works on few series at a time, and the rows are those of all series at once."""
    xs = [_seasonal(seed, n=50 + seed) for seed in range(20)]
    together = _run_counted(monkeypatch, task, xs)[0]
    widths, plain = [], A._solve
    monkeypatch.setattr(A, "AT_ONCE", 8)
    monkeypatch.setattr(A, "_solve", lambda a, b: widths.append(len(a)) or plain(a, b))
    parts = _run_counted(monkeypatch, task, xs)[0]
    assert max(widths) == 8
    assert list(parts["status"]) == list(together["status"])
    return parts, together


def test_backtests_work_on_few_series_at_a_time(monkeypatch):
    parts, together = _steps_stay_narrow(monkeypatch, FC._backtester(6, 12))
    assert list(parts["rmse"]) == pytest.approx(list(together["rmse"]), rel=1e-5)


def test_seasonal_models_work_on_few_series_at_a_time(monkeypatch):
    parts, together = _steps_stay_narrow(monkeypatch, FC._fitter(True, None))
    assert list(parts["orders"]) == list(together["orders"])
    assert list(parts["bic"]) == pytest.approx(list(together["bic"]), rel=1e-6)
