"""Crop recommendation queries and the job that writes recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.operators import allocation as A
from furrow.operators.metrics import crop_history
from furrow.session import materialize
from furrow.sources.batches import load_current_batches
from furrow.sources.tables import read_table


def _inputs(spark: SparkSession, root: str, forecast: DataFrame | None = None):
    farms = read_table(spark, root, "farms")
    crops = read_table(spark, root, "crops")
    history = crop_history(load_current_batches(spark, root), crops)
    grid = A.farm_crop_grid(farms, crops, history)
    prices = A.effective_price(crops, forecast)
    return grid, prices


def farm_crop_grid(spark: SparkSession, root: str) -> DataFrame:
    grid, _ = _inputs(spark, root)
    return grid.drop("crop_ord")


def effective_price(spark: SparkSession, root: str) -> DataFrame:
    return A.effective_price(read_table(spark, root, "crops")).drop("crop_ord")


def _scores(spark: SparkSession, root: str, forecast: DataFrame | None = None) -> DataFrame:
    grid, prices = _inputs(spark, root, forecast)
    return A.crop_profitability(grid, prices)


def crop_profitability(spark: SparkSession, root: str) -> DataFrame:
    return _scores(spark, root).select("farm_id", "crop", "crop_ord", "score")


def crop_allocation(spark: SparkSession, root: str) -> DataFrame:
    return A.crop_allocation(materialize(_scores(spark, root)))


def crop_rotation_plan(spark: SparkSession, root: str, seasons: int = 4) -> DataFrame:
    """Which farm grows which crop in each of the coming seasons."""
    history = materialize(crop_history(load_current_batches(spark, root), read_table(spark, root, "crops")))
    crops = read_table(spark, root, "crops")
    grid = A.farm_crop_grid(read_table(spark, root, "farms"), crops, history)
    return A.crop_rotation_plan(materialize(A.crop_profitability(grid, A.effective_price(crops))), history, seasons)


def crop_recommendation(spark: SparkSession, root: str) -> DataFrame:
    scores = materialize(_scores(spark, root))
    return A.crop_recommendation(A.crop_allocation(scores), scores)


def crop_alternatives(spark: SparkSession, root: str) -> DataFrame:
    return A.crop_alternatives(_scores(spark, root))


def all_recommendations(spark: SparkSession, root: str) -> DataFrame:
    scores = materialize(_scores(spark, root))
    return A.all_recommendations(A.crop_allocation(scores), A.effective_price(read_table(spark, root, "crops")))


def recommendation_reasons(spark: SparkSession, root: str) -> DataFrame:
    scores = materialize(_scores(spark, root))
    return A.recommendation_reasons(A.crop_allocation(scores), scores)


def recommend_crops(spark: SparkSession, root: str, forecast: DataFrame | None = None) -> DataFrame:
    """One row per allocated farm: the recommendation, its reasons and every alternative.

    Scores are computed once and persisted for the three uses (allocation, the
    recommendation and the alternatives); the persisted table has one row per farm and
    crop.
    """
    scores = materialize(_scores(spark, root, forecast))
    allocation = A.crop_allocation(scores)
    rec = A.crop_recommendation(allocation, scores)
    reasons = A.recommendation_reasons(allocation, scores).groupBy("farm_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("seq", "reason"))), lambda x: x["reason"]).alias("reasons"))
    alts = A.crop_alternatives(scores).groupBy("farm_id").agg(
        F.array_sort(F.collect_list(F.struct("crop", "price", "score"))).alias("alternatives"))
    return rec.join(reasons, "farm_id", "left").join(alts, "farm_id", "left")


def forecast_prices(spark: SparkSession, root: str) -> DataFrame:
    """Mean forecast price per crop from the serving models (null for a crop without one)."""
    from furrow.plans import forecasting as P

    return P.mean_forecast_price(spark, root)


def write_recommendations(spark: SparkSession, root: str, out: str, use_forecasts: bool = False) -> None:
    """Write recommendations (with reasons and alternatives) as a Parquet table; with
    `use_forecasts`, crops are priced by their mean forecast where a model exists."""
    forecast = materialize(forecast_prices(spark, root)) if use_forecasts else None
    recommend_crops(spark, root, forecast).write.parquet(f"{out.rstrip('/')}/recommendations")
