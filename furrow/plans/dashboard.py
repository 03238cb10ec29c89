"""Dashboard queries over a folder of stored tables.

Each function takes a session and the folder holding the tables (`harvest_batches`,
`farms`, `crops`, ...) and returns a lazy DataFrame. All start from current batches (the
latest version of every batch) and run on the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.operators import metrics as M
from furrow.operators import rankings as R
from furrow.operators import records as P
from furrow.operators import scores as S
from furrow.session import materialize
from furrow.sources import batches as B
from furrow.sources.tables import read_table


def _current(spark: SparkSession, root: str) -> DataFrame:
    return B.load_current_batches(spark, root)


def _metrics(spark: SparkSession, root: str) -> DataFrame:
    return M.farm_metrics(_current(spark, root))


def ingest_batches(spark: SparkSession, root: str) -> DataFrame:
    return B.ingest_batches(read_table(spark, root, "harvest_batches"))


def upsert_batches(spark: SparkSession, root: str) -> DataFrame:
    cols = ["batch_id", "farm_id", "source_file", "line_no", "ingested_at", "yield_tonnes_per_ha",
            "spoilage_rate_pct", "defect_rate_pct", "waste_pct", "modal_price", "crop_type", "harvest_date"]
    return B.upsert_batches(None, read_table(spark, root, "harvest_batches")).select(*cols)


def farm_metrics(spark: SparkSession, root: str) -> DataFrame:
    return _metrics(spark, root)


def farm_kpis(spark: SparkSession, root: str) -> DataFrame:
    return M.farm_kpis(_current(spark, root))


def production_summary(spark: SparkSession, root: str) -> DataFrame:
    return M.production_summary(_current(spark, root))


def storage_summary(spark: SparkSession, root: str) -> DataFrame:
    return M.storage_summary(_current(spark, root))


def processing_summary(spark: SparkSession, root: str) -> DataFrame:
    return M.processing_summary(_current(spark, root))


def transportation_summary(spark: SparkSession, root: str) -> DataFrame:
    return M.transportation_summary(_current(spark, root))


def retail_summary(spark: SparkSession, root: str) -> DataFrame:
    return M.retail_summary(_current(spark, root))


def consumption_summary(spark: SparkSession, root: str) -> DataFrame:
    return M.consumption_summary(_current(spark, root))


def waste_summary(spark: SparkSession, root: str) -> DataFrame:
    return M.waste_summary(_current(spark, root))


def section_comparison(spark: SparkSession, root: str, section: str | None = None) -> DataFrame:
    return M.section_comparison(_current(spark, root), section)


def yield_variability(spark: SparkSession, root: str) -> DataFrame:
    return M.yield_variability(_current(spark, root))


def days_of_inventory(spark: SparkSession, root: str) -> DataFrame:
    return M.days_of_inventory(_current(spark, root))


def crop_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return M.crop_breakdown(_current(spark, root))


def crop_history(spark: SparkSession, root: str) -> DataFrame:
    return M.crop_history(_current(spark, root), read_table(spark, root, "crops"))


def chain_losses(spark: SparkSession, root: str) -> DataFrame:
    return M.chain_losses(_current(spark, root), read_table(spark, root, "crops"))


def intent_results(spark: SparkSession, root: str) -> DataFrame:
    return R.intent_results(materialize(_metrics(spark, root)))


def late_arrivals(spark: SparkSession, root: str, days: float = 30) -> DataFrame:
    return M.late_arrivals(_current(spark, root), days)


def approx_yield_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return M.approx_yield_quantiles(_current(spark, root))


def approx_distinct_batches(spark: SparkSession, root: str) -> DataFrame:
    return M.approx_distinct_batches(read_table(spark, root, "harvest_batches"))


def stage_profile(spark: SparkSession, root: str, stage: str = "production") -> DataFrame:
    return M.stage_profile(_current(spark, root), stage)


def stage_records(spark: SparkSession, root: str, stage: str = "production") -> DataFrame:
    return P.stage_records(_current(spark, root), stage)


def _first_farm(spark: SparkSession, root: str) -> int:
    """The registry's first farm (smallest farm_id): the default farm of one-farm views."""
    row = read_table(spark, root, "farms").agg(F.min("farm_id")).first()
    return int(row[0])


def stage_page(spark: SparkSession, root: str, farm_id: int | None = None, stage: str = "consumption",
               page: int = 1) -> DataFrame:
    farm = _first_farm(spark, root) if farm_id is None else farm_id
    return P.stage_page(_current(spark, root), farm, stage, page)


def filter_farm_crop(spark: SparkSession, root: str, farm_id: int | None = None, crop: str = "wheat") -> DataFrame:
    farm = _first_farm(spark, root) if farm_id is None else farm_id
    return P.filter_farm_crop(_current(spark, root), farm, crop)


def farm_overview(spark: SparkSession, root: str) -> DataFrame:
    return S.farm_overview(_metrics(spark, root))


def performance_score(spark: SparkSession, root: str) -> DataFrame:
    return S.performance_score(_metrics(spark, root))


def overview_label(spark: SparkSession, root: str) -> DataFrame:
    return S.overview_label(_metrics(spark, root))


def rank_yield(spark: SparkSession, root: str) -> DataFrame:
    return R.rank_metric(_metrics(spark, root), "yield")


def rank_spoilage(spark: SparkSession, root: str) -> DataFrame:
    return R.rank_metric(_metrics(spark, root), "spoilage")


def rank_waste(spark: SparkSession, root: str) -> DataFrame:
    return R.rank_metric(_metrics(spark, root), "waste")


def rank_satisfaction(spark: SparkSession, root: str) -> DataFrame:
    return R.rank_metric(_metrics(spark, root), "satisfaction")


def rank_pest(spark: SparkSession, root: str) -> DataFrame:
    return R.rank_metric(_metrics(spark, root), "pest")


def rank_machinery(spark: SparkSession, root: str) -> DataFrame:
    return R.rank_metric(_metrics(spark, root), "machinery")


def rank_defects(spark: SparkSession, root: str) -> DataFrame:
    return R.rank_metric(_metrics(spark, root), "defects")


def rank_delays(spark: SparkSession, root: str) -> DataFrame:
    return R.rank_metric(_metrics(spark, root), "delays")


def leaderboard_all_metrics(spark: SparkSession, root: str) -> DataFrame:
    return R.leaderboard_all_metrics(_metrics(spark, root))


def rank_performance(spark: SparkSession, root: str) -> DataFrame:
    return R.rank_performance(_metrics(spark, root))


def best_farm(spark: SparkSession, root: str) -> DataFrame:
    return R.best_farm(_metrics(spark, root))


def worst_farm(spark: SparkSession, root: str) -> DataFrame:
    return R.worst_farm(_metrics(spark, root))


def farm_scorecard(spark: SparkSession, root: str) -> DataFrame:
    return R.farm_scorecard(_metrics(spark, root))


def storage_conditions(spark: SparkSession, root: str) -> DataFrame:
    return R.storage_conditions(_metrics(spark, root))


def worst_process(spark: SparkSession, root: str) -> DataFrame:
    return R.worst_process(_current(spark, root))


def top_categories(spark: SparkSession, root: str) -> DataFrame:
    return R.top_categories(_current(spark, root))


def metric_extremes(spark: SparkSession, root: str) -> DataFrame:
    return R.metric_extremes(_metrics(spark, root))


def setpoint_deviation(spark: SparkSession, root: str) -> DataFrame:
    return R.setpoint_deviation(_metrics(spark, root))
