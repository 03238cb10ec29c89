"""Price fill, monthly calendar, eligibility and the drift forecast on built series."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from furrow.operators import series as SR
from tests.rows import batch_rows


def _crops(spark):
    return spark.createDataFrame([("wheat", 0, 2200.0)], "crop string, crop_ord int, default_price double")


def _ts(y, m, d):
    return dt.datetime(y, m, d)


def test_fill_and_monthly_example(spark):
    rows = [
        {"crop_type": "Wheat", "harvest_date": _ts(2020, 1, 5), "modal_price": None},
        {"crop_type": "wheat", "harvest_date": _ts(2020, 1, 20), "modal_price": 100.0},
        {"crop_type": "WHEAT", "harvest_date": _ts(2020, 1, 25), "modal_price": float("inf")},
        {"crop_type": "wheat", "harvest_date": _ts(2020, 1, 28), "modal_price": 160.0},
        {"crop_type": "wheat", "harvest_date": _ts(2020, 3, 2), "modal_price": 200.0},
        {"crop_type": " wheat ", "harvest_date": _ts(2020, 2, 2), "modal_price": 999.0},
        {"crop_type": "wheat", "harvest_date": None, "modal_price": 999.0},
    ]
    from furrow.sources.batches import current_batches

    current = current_batches(batch_rows(spark, rows))
    clean = SR.clean_prices(current, _crops(spark))
    prices = sorted((r["harvest_date"], r["price"]) for r in clean.collect())
    assert [p for _, p in prices] == [100.0, 100.0, 100.0, 160.0, 200.0]
    monthly = {r["month"]: (r["price"], r["observed"]) for r in SR.monthly_prices(clean).collect()}
    assert monthly == {dt.date(2020, 1, 1): (115.0, True), dt.date(2020, 2, 1): (115.0, False),
                       dt.date(2020, 3, 1): (200.0, True)}


def test_fill_crosses_days_both_ways(spark):
    rows = [{"crop_type": "wheat", "harvest_date": _ts(2020, 1, d), "modal_price": p}
            for d, p in [(1, None), (2, None), (3, 50.0), (4, None), (9, float("nan")), (10, 70.0), (11, None)]]
    clean = SR.clean_prices(batch_rows(spark, rows), _crops(spark))
    got = [r["price"] for r in clean.orderBy("harvest_date").collect()]
    assert got == [50.0, 50.0, 50.0, 50.0, 50.0, 70.0, 70.0]


def test_series_without_valid_price_gives_no_months(spark):
    rows = [{"crop_type": "wheat", "harvest_date": _ts(2020, 1, 1), "modal_price": None}]
    clean = SR.clean_prices(batch_rows(spark, rows), _crops(spark))
    assert clean.first()["price"] is None
    assert SR.monthly_prices(clean).count() == 0


def test_january_and_december_make_twelve_months(spark):
    rows = [{"crop_type": "wheat", "harvest_date": _ts(2020, 1, 3), "modal_price": 10.0},
            {"crop_type": "wheat", "harvest_date": _ts(2020, 12, 3), "modal_price": 10.0}]
    monthly = SR.monthly_prices(SR.clean_prices(batch_rows(spark, rows), _crops(spark)))
    e = SR.series_eligibility(monthly).first()
    assert (e["months"], e["eligible"], e["constant"]) == (12, True, True)


def test_drift_forecast_matches_numpy(spark):
    rng = np.random.default_rng(3)
    x = 100 + np.cumsum(rng.normal(1, 2, 15))
    rows = [{"crop_type": "wheat", "harvest_date": _ts(2020 + (i // 12), i % 12 + 1, 5), "modal_price": float(v)}
            for i, v in enumerate(x)]
    monthly = SR.monthly_prices(SR.clean_prices(batch_rows(spark, rows), _crops(spark)))
    fc = SR.drift_forecast(monthly, SR.series_eligibility(monthly)).orderBy("month").collect()
    d = np.diff(x)
    drift, sigma2 = d.mean(), np.mean((d - d.mean()) ** 2)
    for h, r in enumerate(fc, 1):
        assert r["predicted"] == pytest.approx(x[-1] + h * drift)
        assert r["upper"] - r["predicted"] == pytest.approx(1.959964 * np.sqrt(h * sigma2))
    assert fc[0]["month"] == dt.date(2021, 4, 1) and len(fc) == 6


def test_price_volatility_matches_numpy(spark):
    x = np.array([10.0, 12.0, 11.0, 15.0, 14.0])
    rows = [(1, "wheat", dt.date(2020, i + 1, 1), float(v), True) for i, v in enumerate(x)]
    monthly = spark.createDataFrame(rows, "farm_id long, crop string, month date, price double, observed boolean")
    r = SR.price_volatility(monthly).first()
    assert r["months"] == 5
    assert r["price_std"] == pytest.approx(np.std(x, ddof=1))
    assert r["change_std"] == pytest.approx(np.std(np.diff(x), ddof=1))
    assert r["cv"] == pytest.approx(np.std(x, ddof=1) / x.mean())
