"""Quality audit, unusual measures and predicted spoilage; all batch rows here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from furrow.operators import anomalies, quality
from furrow.plans import monitoring
from furrow.schema import MEASURES
from furrow.sources.batches import load_current_batches
from tests.rows import batch_rows


def test_anomalies_equal_numpy(spark, odd_root):
    rows = load_current_batches(spark, odd_root).select("batch_id", "farm_id", *MEASURES).toPandas()
    expected = {}
    for _, farm in rows.groupby("farm_id", dropna=False):
        for measure in MEASURES:
            known = farm[farm[measure].notna()]
            values = known[measure].to_numpy(dtype=float)
            if len(values) and (mad := np.median(abs(values - np.median(values)))):
                scores = 0.6745 * (values - np.median(values)) / mad
                for batch_id, value, score in zip(known.batch_id, values, scores):
                    if abs(score) > 3.5:
                        expected[batch_id, measure] = value, np.median(values), score
    found = {(r.batch_id, r.measure): (r.value, r.median, r.score) for r in monitoring.batch_anomalies(spark, odd_root).collect()}
    assert found.keys() == expected.keys() and len(found) > 20
    assert all(found[key] == pytest.approx(expected[key]) for key in found)


def test_farms_judged_by_one_task_and_by_many_get_equal_scores(spark, mid_root, monkeypatch):
    current = load_current_batches(spark, mid_root)
    sizes = sorted(r["count"] for r in current.groupBy("farm_id").count().collect())
    spread = anomalies.batch_anomalies(current, most_batches=sizes[len(sizes) // 2]).collect()
    monkeypatch.setattr(anomalies, "farm_medians", None)  # farms of usual size do without it
    whole = anomalies.batch_anomalies(current).collect()
    assert sorted(map(tuple, spread)) == sorted(map(tuple, whole)) and len(whole) > 100


def test_medians_of_large_farms_are_exact(spark):
    values = np.random.default_rng(1).lognormal(size=200_001)
    rows = spark.createDataFrame([(1, float(v)) for v in values[:-1]] + [(2, float(v)) for v in values], "farm_id long, x double")
    found = {r.farm_id: r.x for r in anomalies.farm_medians(rows.repartition(7), ["x"]).collect()}
    assert found == {1: np.median(values[:-1]), 2: np.median(values)}


LIMITS = [
    ("humidity_pct", [0.0, 100.0, None], [-0.1, 100.1]),
    ("satisfaction_score", [0.0, 10.0], [-0.1, 10.1]),
    ("delivery_delay_flag", [0, 1, None], [-1, 2]),
    ("latitude", [-90.0, 90.0], [-90.1, 90.1]),
    ("longitude", [-180.0, 180.0], [-180.1, 180.1]),
    ("storage_days", [0.0, 1e9], [-1.0]),
    ("temperature_c", [-50.0, 500.0], []),
    ("storage_temperature_c", [-50.0], []),
]


def test_each_limit(spark):
    rows, expected = [], set()
    for column, allowed, beyond in LIMITS:
        for value in allowed + beyond:
            if value in beyond:
                expected.add((len(rows) + 2, column, "out_of_range"))
            rows.append({column: value})
    noon = dt.datetime(2020, 1, 1, 12)
    for cells, faults in (
        ({"humidity_pct": math.nan}, [("humidity_pct", "not_finite")]),
        ({"temperature_c": -math.inf}, [("temperature_c", "not_finite")]),
        ({"min_price": 2.0, "max_price": 3.0, "modal_price": 2.0}, []),
        ({"min_price": 2.0, "max_price": 3.0, "modal_price": 3.1}, [("modal_price", "price_order")]),
        ({"min_price": 2.0, "modal_price": -1.0}, [("modal_price", "price_order"), ("modal_price", "out_of_range")]),
        ({"min_price": math.inf, "modal_price": 1.0}, [("min_price", "not_finite")]),
        ({"max_price": 1.0, "modal_price": math.nan}, [("modal_price", "not_finite")]),
        ({"harvest_date": noon, "ingested_at": noon}, []),
        ({"harvest_date": noon + dt.timedelta(seconds=1), "ingested_at": noon}, [("harvest_date", "after_arrival")]),
        ({"farm_id": 9}, [("farm_id", "unknown_farm")]),
        ({"farm_id": None}, []),
    ):
        expected |= {(len(rows) + 2, *fault) for fault in faults}
        rows.append(cells)
    landed = batch_rows(spark, rows)
    judged = quality.batch_faults(landed.union(landed), spark.createDataFrame([(1,), (1,)], "farm_id long"))
    found = quality.fault_list(judged).select("line_no", "column_name", "fault").collect()
    assert {tuple(row) for row in found} == expected and len(found) == len(expected)


def test_audit_splits_the_table(spark, odd_root, tmp_path):
    faults = monitoring.batch_quality_audit(spark, odd_root, str(tmp_path / "audit"))
    clean, bad, report = (spark.read.parquet(str(tmp_path / "audit" / name)) for name in ("clean", "quarantine", "report"))
    lines = spark.read.parquet(os.path.join(odd_root, "harvest_batches.parquet")).select("source_file", "line_no").distinct().count()
    assert tuple(report.first()) == (lines, clean.count(), bad.count()) and clean.count() + bad.count() == lines
    assert faults.select("source_file", "line_no").distinct().count() == bad.count() > 0


def test_spoilage_is_predicted_before_it_is_known(spark, mid_root, tmp_path):
    found = {r.batch_id: r for r in monitoring.spoilage_prediction(spark, mid_root, out=str(tmp_path / "a")).collect()}
    report = spark.read.parquet(str(tmp_path / "a" / "report")).first()
    assert report.rmse <= 0.6 * report.baseline_rmse and report.batches > 100
    assert all(r.predicted is not None and 0 <= r.predicted <= 100 for r in found.values())
    # The same table with other spoilage and processing figures in the later batches.
    later, changed = F.col("harvest_date") >= "2024-01-01", str(tmp_path / "changed")
    batches = spark.read.parquet(os.path.join(mid_root, "harvest_batches.parquet"))
    for column in ("spoilage_rate_pct", "defect_rate_pct", "waste_pct", "delivery_time_hr"):
        batches = batches.withColumn(column, F.when(later, 77.0).otherwise(F.col(column)))
    batches.write.parquet(f"{changed}/harvest_batches.parquet")
    again = {r.batch_id: r for r in monitoring.spoilage_prediction(spark, changed, out=str(tmp_path / "b")).collect()}
    assert {k: r.predicted for k, r in again.items()} == pytest.approx({k: r.predicted for k, r in found.items()})


def test_spoilage_without_training_batches(spark, odd_root, tmp_path):
    found = monitoring.spoilage_prediction(spark, odd_root, "1990-01-01", str(tmp_path / "none"))
    assert {r.predicted for r in found.collect()} == {0.0}
