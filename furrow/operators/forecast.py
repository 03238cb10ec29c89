"""Fitting and serving monthly price models.

Series are reduced to monthly rows in Spark first, then to one row per series (one farm and
crop, at most one value per month). Spark spreads these rows over the cluster, and each task
fits them in batches, because NumPy fits thousands of short series in little more time than one.
Fitted models are rows of a model table: the orders, coefficients, residual variance, the
training series and its last month, and an optional Box-Cox lambda - enough to forecast
without refitting.
"""

from __future__ import annotations

import math
import itertools
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.functions import arima as _arima
from furrow.functions.arima import Z95, Model, by_length, fit_each_with_fallbacks, forecast, stepwise_each
from furrow.functions.numeric import round_exact

# The tasks below run this module's functions and the ARIMA helper in Python
# workers; shipping them by value means executors need NumPy and pandas, not this package.
cloudpickle.register_pickle_by_value(_arima)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SERIES = ["farm_id", "crop"]

MODEL_SCHEMA = (
    "farm_id long, crop string, status string, model_kind string, method string, orders array<int>, "
    "ar array<double>, ma array<double>, sar array<double>, sma array<double>, intercept double, "
    "sigma2 double, bic double, n_obs int, last_month date, history array<double>, boxcox_lambda double"
)

FORECAST_SCHEMA = (
    "farm_id long, crop string, step int, month date, point double, lower double, upper double, "
    "boxcox_lambda double, status string"
)

BACKTEST_SCHEMA = (
    "farm_id long, crop string, status string, model_kind string, train_months int, test_months int, mae double, "
    "rmse double, mape double, coverage double"
)


def _boxcox(x: np.ndarray, lam: float | None) -> np.ndarray:
    if lam is None:
        return x
    if lam == 0:
        return np.log(x)
    return (np.power(x, lam) - 1) / lam


def _model_row(key, label: str, m: Model | None, x: np.ndarray, last_month, lam) -> dict:
    base = {"farm_id": key[0], "crop": key[1], "last_month": last_month, "history": [float(v) for v in x],
            "boxcox_lambda": lam, "n_obs": int(len(x))}
    if m is None:
        return {**base, "status": "failed", "model_kind": None, "method": label, "orders": None, "ar": None,
                "ma": None, "sar": None, "sma": None, "intercept": None, "sigma2": None, "bic": None}
    return {**base, "status": "ok", "model_kind": m.kind, "method": label,
            "orders": [m.p, m.d, m.q, m.P, m.D, m.Q, m.s],
            "ar": [float(v) for v in m.ar], "ma": [float(v) for v in m.ma],
            "sar": [float(v) for v in m.sar], "sma": [float(v) for v in m.sma],
            "intercept": float(m.intercept), "sigma2": float(m.sigma2),
            "bic": None if not math.isfinite(m.bic) else float(m.bic)}


def _model_from_row(r) -> Model:
    o = list(r["orders"])
    return Model(r["model_kind"], o[0], o[1], o[2], o[3], o[4], o[5], o[6], list(r["ar"]), list(r["ma"]),
                   list(r["sar"]), list(r["sma"]), float(r["intercept"]), float(r["sigma2"]))


def _columns(schema: str) -> list[str]:
    return [f.split()[0] for f in schema.split(", ")]


def _fitter(seasonal_only: bool, lam: float | None):
    def fit_seasonal(xs: list[np.ndarray]) -> list[tuple[str, Model | None]]:
        return [("seasonal", m) for m in stepwise_each(xs, True)]

    def run(batches):
        for pdf in batches:
            xs = [_boxcox(np.asarray(prices, float), lam) for prices in pdf["prices"]]
            fits = by_length(fit_seasonal if seasonal_only else fit_each_with_fallbacks, xs)
            rows = [_model_row(key, label, m, x, last, lam)
                    for *key, last, x, (label, m) in zip(pdf["farm_id"], pdf["crop"], pdf["last_month"], xs, fits)]
            yield pd.DataFrame(rows, columns=_columns(MODEL_SCHEMA), dtype=object)

    return run


def _eligible(monthly: DataFrame, eligibility: DataFrame) -> DataFrame:
    """One row per eligible series, `farm_id, crop, last_month, prices` (in order of month), spread
    over the cluster for the fits.

    The table is small in bytes but each series costs a model search, so adaptive execution
    would coalesce it into a few tasks; an explicit repartition by series gives every core one
    task, with as many series to a batch as there are.
    """
    keep = eligibility.filter("eligible").select(*SERIES)
    slots = max(2, monthly.sparkSession.sparkContext.defaultParallelism)
    rows = monthly.join(keep, SERIES, "left_semi").select(*SERIES, "month", "price").repartition(slots, *SERIES)
    series = rows.groupBy(*SERIES).agg(F.array_sort(F.collect_list(F.struct("month", "price"))).alias("_months"))
    return series.select(*SERIES, F.element_at("_months.month", -1).alias("last_month"), F.col("_months.price").alias("prices"))


def fit_price_models(monthly: DataFrame, eligibility: DataFrame, boxcox_lambda: float | None = None) -> DataFrame:
    """One model row per eligible series: a constant series gets the mean model, others the
    first success of seasonal search, non-seasonal search, ARIMA(1,1,1), ARIMA(0,1,0) with
    drift; a series none of them fits gets status 'failed'."""
    return _eligible(monthly, eligibility).mapInPandas(_fitter(False, boxcox_lambda), MODEL_SCHEMA)


def fit_seasonal_arima(monthly: DataFrame, eligibility: DataFrame) -> DataFrame:
    """Seasonal ARIMA (period 12, d = D = 1) chosen by stepwise search for every eligible
    series; status 'failed' where the search finds no usable model (too short a series)."""
    return _eligible(monthly, eligibility).mapInPandas(_fitter(True, None), MODEL_SCHEMA)


def serving_models(models: DataFrame) -> DataFrame:
    """One model per crop: that of the last farm (highest farm_id) whose fit succeeded."""
    ok = models.filter(F.col("status") == "ok")
    cols = [c for c in models.columns if c != "crop"]
    g = ok.groupBy("crop").agg(F.max_by(F.struct(*cols), "farm_id").alias("m"))
    return g.select("crop", "m.*").select(*models.columns)


def fit_serving_models(monthly: DataFrame, eligibility: DataFrame, boxcox_lambda: float | None = None) -> DataFrame:
    """The serving model per crop without fitting every series.

    The serving model is the successful fit of the crop's highest farm_id, so candidates
    are tried in falling farm_id order: each round fits the next untried series of every
    crop still without a model and stops once each crop has
    one. Fits are deterministic, so the result equals fitting all series and keeping the
    last farm's success. Usually one round of one fit per crop.
    """
    from pyspark.sql import Window

    spark = monthly.sparkSession
    ranked = eligibility.filter("eligible").select(
        *SERIES, F.row_number().over(Window.partitionBy("crop").orderBy(F.col("farm_id").desc())).alias("_try"))
    ranked = ranked.persist()
    series = _eligible(monthly, eligibility).persist()
    found: list[DataFrame] = []
    open_crops = ranked.select("crop").distinct()
    for attempt in itertools.count(1):
        todo = ranked.filter(F.col("_try") == attempt).join(open_crops, "crop", "left_semi").select(*SERIES)
        if todo.isEmpty():
            break
        fitted = series.join(todo, SERIES, "left_semi").mapInPandas(_fitter(False, boxcox_lambda), MODEL_SCHEMA).persist()
        ok = fitted.filter(F.col("status") == "ok")
        found.append(ok)
        open_crops = open_crops.join(ok.select("crop"), "crop", "left_anti").persist()
        if open_crops.isEmpty():
            break
    if not found:
        return spark.createDataFrame([], MODEL_SCHEMA)
    out = found[0]
    for f in found[1:]:
        out = out.unionByName(f)
    return out


def _forecaster(horizon: int):
    def run(batches):
        for pdf in batches:
            out = []
            for r in pdf.to_dict("records"):
                try:
                    if r["status"] != "ok":
                        raise ValueError("the series has no model")
                    pt, se = forecast(np.asarray(r["history"], float), _model_from_row(r), horizon)
                    last = pd.Timestamp(r["last_month"])
                except (ArithmeticError, LookupError, TypeError, ValueError):
                    out.append({"farm_id": r["farm_id"], "crop": r["crop"], "status": "failed"})
                    continue
                for h in range(horizon):
                    out.append({"farm_id": r["farm_id"], "crop": r["crop"], "step": h + 1,
                                "month": (last + pd.DateOffset(months=h + 1)).date(),
                                "point": float(pt[h]), "lower": float(pt[h] - Z95 * se[h]),
                                "upper": float(pt[h] + Z95 * se[h]), "boxcox_lambda": r["boxcox_lambda"],
                                "status": "ok"})
            yield pd.DataFrame(out, columns=_columns(FORECAST_SCHEMA), dtype=object)

    return run


def forecast_steps(models: DataFrame, horizon: int = 6) -> DataFrame:
    """h steps per model on the model's (possibly transformed) scale, unrounded. Each model
    row carries its own history, so forecasting is a map over the model table. A model that
    cannot forecast gives one row of status 'failed' without step or values."""
    return models.mapInPandas(_forecaster(horizon), FORECAST_SCHEMA)


def inverse_boxcox(col: str, lam: str = "boxcox_lambda"):
    """Back-transform where a lambda is stored: exp(y) for lambda 0, else (1 + lambda*y)^(1/lambda)."""
    y, lm = F.col(col), F.col(lam)
    return (F.when(lm.isNull(), y).when(lm == 0, F.exp(y))
            .otherwise(F.pow(1 + lm * y, 1 / lm)))


def back_transformed(steps: DataFrame) -> DataFrame:
    return steps.select(*SERIES, "step", "month", inverse_boxcox("point").alias("point"),
                        inverse_boxcox("lower").alias("lower"), inverse_boxcox("upper").alias("upper"),
                        "boxcox_lambda", "status")


def price_forecast(serving: DataFrame, horizon: int = 6) -> DataFrame:
    """Per crop, h monthly forecasts dated at the month starts after its training ends, with
    a 95 % interval, back-transformed and rounded to two decimals. A crop whose model
    fails to forecast has one row of status 'failed' and does not stop the others."""
    steps = back_transformed(forecast_steps(serving, horizon))
    return steps.select("crop", "farm_id", "step", "month",
                        round_exact("point", 2).alias("predicted_price"),
                        round_exact("lower", 2).alias("lower_ci"), round_exact("upper", 2).alias("upper_ci"),
                        "status")


def mean_forecast_price(crops: DataFrame, serving: DataFrame, horizon: int = 6) -> DataFrame:
    """Per listed crop, the mean of its h unrounded back-transformed point forecasts; null
    for a crop without a model."""
    steps = back_transformed(forecast_steps(serving, horizon))
    means = steps.groupBy("crop").agg(F.avg("point").alias("mean_price"))
    return crops.select("crop").join(means, "crop", "left")


def _backtester(holdout: int, min_train: int):
    def judge(train: np.ndarray, test: np.ndarray, m: Model | None) -> dict:
        if m is None:
            return {"status": "failed"}
        pt, se = forecast(train, m, holdout)
        err = pt - test
        nz = test != 0
        mape = float(np.mean(np.abs(err[nz] / test[nz])) * 100) if nz.any() else None
        inside = np.mean((test >= pt - Z95 * se) & (test <= pt + Z95 * se))
        return {"status": "ok", "model_kind": m.kind, "mae": float(np.mean(np.abs(err))), "rmse": float(np.sqrt(np.mean(err ** 2))),
                "mape": mape, "coverage": float(inside)}

    def run(batches):
        for pdf in batches:
            parts = [(x[:-holdout], x[-holdout:]) for x in (np.asarray(prices, float) for prices in pdf["prices"])]
            rows = [{"farm_id": farm, "crop": crop, "status": "too short", "train_months": len(train), "test_months": len(test)}
                    for farm, crop, (train, test) in zip(pdf["farm_id"], pdf["crop"], parts)]
            enough = [i for i, (train, test) in enumerate(parts) if len(train) + len(test) >= min_train + holdout]
            fits = by_length(fit_each_with_fallbacks, [parts[i][0] for i in enough])
            for i, (_, m) in zip(enough, fits):
                rows[i].update(judge(*parts[i], m))
            yield pd.DataFrame(rows, columns=_columns(BACKTEST_SCHEMA), dtype=object)

    return run


def forecast_backtest(monthly: DataFrame, eligibility: DataFrame, holdout: int = 6, min_train: int = 12) -> DataFrame:
    """Hold out the last `holdout` months of each series, fit the earlier months with the
    same fallbacks, forecast the held-out months and report the errors per series. Every
    eligible series has a row; `status` says 'too short' or 'failed' where it has no errors."""
    return _eligible(monthly, eligibility).mapInPandas(_backtester(holdout, min_train), BACKTEST_SCHEMA)
