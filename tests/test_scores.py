"""Hand-worked scores and the null rules of the three farm scores."""

from __future__ import annotations

import pytest

from furrow.operators import metrics as M
from furrow.operators import rankings as R
from tests.rows import batch_rows

EXAMPLE = {"yield_tonnes_per_ha": 8.0, "spoilage_rate_pct": 6.0, "defect_rate_pct": 3.0, "waste_pct": 5.0,
           "satisfaction_score": 8.0, "pest_risk_score": 20.0, "machinery_uptime_pct": 90.0}


def _example_farms(spark):
    # farm 1 is the worked example (delays 12 % from 3 late of 25), farm 2 sets the best yield 10
    rows = [dict(EXAMPLE, farm_id=1, delivery_delay_flag=1 if i < 3 else 0) for i in range(25)]
    rows += [dict(EXAMPLE, farm_id=2, yield_tonnes_per_ha=10.0, delivery_delay_flag=0)]
    return M.farm_metrics(batch_rows(spark, rows))


def test_leaderboard_ties_keep_farm_order(spark):
    rows = [dict(EXAMPLE, farm_id=f) for f in (5, 3, 4)]
    ranked = {r["farm_id"]: r for r in R.rank_metric(M.farm_metrics(batch_rows(spark, rows)), "yield").collect()}
    assert [ranked[f]["rank"] for f in (3, 4, 5)] == [1, 2, 3]
    assert ranked[3]["is_best"] and ranked[5]["is_worst"]


def test_worst_farm_tie_goes_to_earlier_farm(spark):
    rows = [dict(EXAMPLE, farm_id=f) for f in (7, 2, 9)]
    assert R.worst_farm(M.farm_metrics(batch_rows(spark, rows))).first()["farm_id"] == 2


def test_rounding_uses_exact_binary_value(spark):
    from furrow.functions.numeric import round_exact

    df = spark.createDataFrame([(2.675,), (0.125,), (-1.005,)], "x double")
    got = [r[0] for r in df.select(round_exact("x", 2)).collect()]
    assert got == [round(2.675, 2), round(0.125, 2), round(-1.005, 2)]
