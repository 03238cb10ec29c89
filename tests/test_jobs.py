"""Jobs that write tables: the model table round trip, dashboard refresh and JSON reports."""

from __future__ import annotations

import json
import os
import tempfile

from furrow.operators import forecast as FC
from furrow.plans import forecasting as P
from furrow.plans import jobs as J
from furrow.sources.models import load_models, save_models
from tests.compare import assert_same_rows


def test_model_table_round_trip(spark, small_root):
    out = os.path.join(tempfile.mkdtemp(prefix="furrow-models-"), "models")
    serving = P.serving_models(spark, small_root)
    save_models(serving, out)
    crops = spark.read.parquet(os.path.join(small_root, "crops.parquet"))
    loaded = load_models(spark, out, crops)
    assert loaded.count() == crops.count()
    again = FC.forecast_steps(loaded.filter("status = 'ok'").select(*serving.columns)).toPandas()
    assert_same_rows(FC.forecast_steps(serving), again, ["crop", "step"])


def test_refresh_dashboard_writes_every_table(spark, small_root):
    out = tempfile.mkdtemp(prefix="furrow-dash-")
    catalogue = {r["table_name"]: r["row_count"] for r in J.refresh_dashboard(spark, small_root, out).collect()}
    assert catalogue["farm_metrics"] == spark.read.parquet(os.path.join(out, "farm_metrics")).count() > 0
    assert set(catalogue) >= {"farm_kpis", "farm_findings", "comparison_findings", "farm_tags", "section_comparison"}


def test_dashboard_finds_the_latest_versions_once(spark, small_root):
    read = {name: df.inputFiles() for name, df in J.dashboard_tables(spark, small_root).items()}
    assert read["storage_summary"] and not [name for name, files in read.items() if any("harvest_batches" in f for f in files)]


def test_reports_are_one_json_document_per_farm(spark, small_root):
    docs = J.export_reports(spark, small_root).collect()
    farms = {r["farm_id"] for r in docs}
    assert len(farms) == len(docs)
    report = json.loads(docs[0]["report"])
    assert {"kpis", "storage", "findings", "tags", "performance"} <= set(report)
    assert report["farm_id"] == docs[0]["farm_id"]


def test_recommendations_priced_by_forecasts(spark, small_root):
    from furrow.plans import recommendation as C

    out = tempfile.mkdtemp(prefix="furrow-rec-")
    C.write_recommendations(spark, small_root, out, use_forecasts=True)
    recs = spark.read.parquet(os.path.join(out, "recommendations")).collect()
    prices = {r["crop"]: r["mean_price"] for r in C.forecast_prices(spark, small_root).collect()}
    assert recs
    for r in recs:
        expected = prices.get(r["crop"].lower())
        if expected is not None:
            assert r["price"] == round(expected, 2)
