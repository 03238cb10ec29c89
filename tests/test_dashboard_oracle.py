"""Dashboard queries against their DuckDB reference SQL, on the clean and the odd tables."""

from __future__ import annotations

import pytest

from furrow.operators import reference_sql as Q
from furrow.plans import dashboard as D
from furrow.plans import forecasting as P
from furrow.plans import history as H
from furrow.plans import recommendation as C
from tests.compare import assert_same_rows, duckdb_result

CASES = [
    (D.farm_metrics, Q.FARM_METRICS_SQL, ["farm_id"]),
    (D.farm_kpis, Q.FARM_KPIS_SQL, ["farm_id"]),
    (D.storage_summary, Q.STORAGE_SUMMARY_SQL, ["farm_id"]),
    (D.transportation_summary, Q.TRANSPORTATION_SUMMARY_SQL, ["farm_id"]),
    (D.retail_summary, Q.RETAIL_SUMMARY_SQL, ["farm_id"]),
    (D.consumption_summary, Q.CONSUMPTION_SUMMARY_SQL, ["farm_id"]),
    (D.processing_summary, Q.PROCESSING_SUMMARY_SQL, ["farm_id", "process_type"]),
    (D.waste_summary, Q.WASTE_SUMMARY_SQL, ["farm_id", "waste_type"]),
    (D.production_summary, Q.PRODUCTION_SUMMARY_SQL, ["farm_id", "crop_type"]),
    (D.crop_breakdown, Q.CROP_BREAKDOWN_SQL, ["farm_id", "crop_type"]),
    (D.crop_history, Q.CROP_HISTORY_SQL, ["farm_id", "crop"]),
    (D.yield_variability, Q.YIELD_VARIABILITY_SQL, ["farm_id"]),
    (D.days_of_inventory, Q.DAYS_OF_INVENTORY_SQL, ["farm_id"]),
    (D.chain_losses, Q.CHAIN_LOSSES_SQL, ["farm_id", "crop"]),
    (D.intent_results, Q.INTENT_RESULTS_SQL, ["intent", "farm_id", "metric"]),
    (D.late_arrivals, Q.LATE_ARRIVALS_SQL, ["farm_id"]),
    (D.upsert_batches, Q.UPSERT_BATCHES_SQL, ["batch_id"]),
    (D.ingest_batches, Q.INGEST_BATCHES_SQL, ["row_seq"]),
    (D.stage_records, Q.STAGE_RECORDS_SQL, ["batch_id"]),
    (D.filter_farm_crop, Q.FILTER_FARM_CROP_SQL, ["batch_id"]),
    (D.stage_page, Q.STAGE_PAGE_SQL, ["pos"]),
    (D.worst_process, Q.WORST_PROCESS_SQL, ["farm_id"]),
    (D.performance_score, Q.PERFORMANCE_SCORE_SQL, ["farm_id"]),
    (D.farm_overview, Q.FARM_OVERVIEW_SQL, ["farm_id"]),
    (D.overview_label, Q.OVERVIEW_LABEL_SQL, ["farm_id"]),
    (D.rank_yield, Q.RANK_YIELD_SQL, ["farm_id"]),
    (D.rank_spoilage, Q.RANK_SPOILAGE_SQL, ["farm_id"]),
    (D.rank_waste, Q.RANK_WASTE_SQL, ["farm_id"]),
    (D.rank_satisfaction, Q.RANK_SATISFACTION_SQL, ["farm_id"]),
    (D.rank_pest, Q.RANK_PEST_SQL, ["farm_id"]),
    (D.rank_machinery, Q.RANK_MACHINERY_SQL, ["farm_id"]),
    (D.rank_defects, Q.RANK_DEFECTS_SQL, ["farm_id"]),
    (D.rank_delays, Q.RANK_DELAYS_SQL, ["farm_id"]),
    (D.leaderboard_all_metrics, Q.LEADERBOARD_ALL_METRICS_SQL, ["metric", "farm_id"]),
    (D.rank_performance, Q.RANK_PERFORMANCE_SQL, ["farm_id"]),
    (D.best_farm, Q.BEST_FARM_SQL, None),
    (D.worst_farm, Q.WORST_FARM_SQL, None),
    (D.farm_scorecard, Q.FARM_SCORECARD_SQL, ["farm_id"]),
    (D.storage_conditions, Q.STORAGE_CONDITIONS_SQL, ["farm_id"]),
    (D.metric_extremes, Q.METRIC_EXTREMES_SQL, ["metric"]),
    (D.setpoint_deviation, Q.SETPOINT_DEVIATION_SQL, ["setpoint"]),
    (D.top_categories, Q.TOP_CATEGORIES_SQL, ["farm_id", "attribute", "pos"]),
    (D.stage_profile, Q.STAGE_PROFILE_SQL, ["farm_id", "column_name"]),
    (P.clean_prices, Q.CLEAN_PRICES_SQL, ["batch_id"]),
    (P.monthly_prices, Q.MONTHLY_PRICES_SQL, ["farm_id", "crop", "month"]),
    (P.series_eligibility, Q.SERIES_ELIGIBILITY_SQL, ["farm_id", "crop"]),
    (P.drift_forecast, Q.DRIFT_FORECAST_SQL, ["farm_id", "crop", "month"]),
    (H.farm_trends, Q.FARM_TRENDS_SQL, ["farm_id", "month", "metric"]),
    (H.kpi_restatements, Q.KPI_RESTATEMENTS_SQL, ["farm_id", "month", "metric"]),
    (H.storage_occupancy, Q.STORAGE_OCCUPANCY_SQL, ["farm_id", "day"]),
    (H.price_at_arrival, Q.PRICE_AT_ARRIVAL_SQL, ["batch_id"]),
    (C.effective_price, Q.EFFECTIVE_PRICE_SQL, ["crop"]),
    (C.farm_crop_grid, Q.FARM_CROP_GRID_SQL, ["farm_id", "crop"]),
    (C.crop_profitability, Q.CROP_PROFITABILITY_SQL, ["farm_id", "crop"]),
    (C.crop_alternatives, Q.CROP_ALTERNATIVES_SQL, ["farm_id", "crop"]),
]


@pytest.mark.parametrize("query,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_reference_sql(spark, small_root, odd_root, query, sql, keys, which):
    root = small_root if which == "small" else odd_root
    assert_same_rows(query(spark, root), duckdb_result(root, sql), keys)
