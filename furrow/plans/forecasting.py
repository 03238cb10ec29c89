"""Price-series and forecasting queries, and the model training job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from furrow.operators import forecast as FC
from furrow.operators import series as SR
from furrow.session import materialize
from furrow.sources.batches import load_current_batches
from furrow.sources.models import save_models
from furrow.sources.tables import read_table


def clean_prices(spark: SparkSession, root: str) -> DataFrame:
    return SR.clean_prices(load_current_batches(spark, root), read_table(spark, root, "crops"))


def monthly_prices(spark: SparkSession, root: str) -> DataFrame:
    return SR.monthly_prices(clean_prices(spark, root))


def _monthly_and_eligibility(spark: SparkSession, root: str):
    monthly = materialize(monthly_prices(spark, root))
    return monthly, SR.series_eligibility(monthly)


def series_eligibility(spark: SparkSession, root: str) -> DataFrame:
    return SR.series_eligibility(monthly_prices(spark, root))


def crop_price_volatility(spark: SparkSession, root: str) -> DataFrame:
    return SR.price_volatility(monthly_prices(spark, root))


def drift_forecast(spark: SparkSession, root: str) -> DataFrame:
    monthly, elig = _monthly_and_eligibility(spark, root)
    return SR.drift_forecast(monthly, elig)


def fit_seasonal_arima(spark: SparkSession, root: str) -> DataFrame:
    monthly, elig = _monthly_and_eligibility(spark, root)
    return FC.fit_seasonal_arima(monthly, elig)


def fit_price_models(spark: SparkSession, root: str) -> DataFrame:
    monthly, elig = _monthly_and_eligibility(spark, root)
    return FC.fit_price_models(monthly, elig)


def serving_models(spark: SparkSession, root: str) -> DataFrame:
    monthly, elig = _monthly_and_eligibility(spark, root)
    return FC.fit_serving_models(monthly, elig)


def price_forecast(spark: SparkSession, root: str, horizon: int = 6) -> DataFrame:
    return FC.price_forecast(materialize(serving_models(spark, root)), horizon)


def inverse_boxcox(spark: SparkSession, root: str) -> DataFrame:
    steps = FC.forecast_steps(materialize(serving_models(spark, root)))
    return FC.back_transformed(steps)


def mean_forecast_price(spark: SparkSession, root: str) -> DataFrame:
    return FC.mean_forecast_price(read_table(spark, root, "crops"), materialize(serving_models(spark, root)))


def forecast_backtest(spark: SparkSession, root: str) -> DataFrame:
    monthly, elig = _monthly_and_eligibility(spark, root)
    return FC.forecast_backtest(monthly, elig)


def train_price_models(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Monthly series -> eligibility -> fits with fallbacks; stored as a model table at
    `out` when given (then read back from storage), else returned as computed."""
    models = fit_price_models(spark, root)
    if out is None:
        return models
    save_models(models, out)
    return spark.read.parquet(out)
