"""Batches whose measures lie far outside their own farm's usual range."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from furrow.schema import MEASURES
from furrow.session import materialize, store

#: The approximate quantiles around a median err by at most one in so many ranks; the bracket
#: reaches twice as far on both sides.
ACCURACY = 10_000
#: Makes the median deviation of normal values comparable to a standard deviation.
NORMAL = 0.6745
#: A farm with more batches is not judged within one task.
MOST_BATCHES = 100_000


def farm_medians(rows: DataFrame, measures: list[str] = MEASURES) -> DataFrame:
    """The exact median of every measure of each farm, one row per farm; nulls are skipped.

    Mergeable quantile sketches first give each farm a narrow bracket around its median. Only values in the
    bracket are then told apart; those below and above are merely counted. So no task
    ever sees all values of a farm, however many batches it has. The brackets are sent to every task,
    so this is meant for few farms with many batches each.
    """
    edges = [0.5 - 2 / ACCURACY, 0.5 + 2 / ACCURACY]
    brackets = rows.groupBy(F.col("farm_id").alias("of_farm")).agg(
        *[F.percentile_approx(m, edges, ACCURACY).alias(f"{m}_bracket") for m in measures]
    )
    placed = ", ".join(
        f"named_struct('measure', '{m}', 'side', CASE WHEN {m} < {m}_bracket[0] THEN -1 WHEN {m} > {m}_bracket[1] THEN 1"
        f" WHEN {m} IS NOT NULL THEN 0 END, 'value', IF({m} BETWEEN {m}_bracket[0] AND {m}_bracket[1], {m}, NULL))"
        for m in measures
    )
    counts = (
        rows.join(F.broadcast(brackets), F.col("farm_id").eqNullSafe(F.col("of_farm")))
        .select("farm_id", F.expr(f"inline(array({placed}))"))
        .where("side IS NOT NULL")
        .groupBy("farm_id", "measure", "side", "value")
        .agg(F.count("*").alias("n"))
    )
    series = Window.partitionBy("farm_id", "measure")
    running = counts.withColumn("total", F.sum("n").over(series)).withColumn(
        "through", F.sum("n").over(series.orderBy("side", "value"))
    )
    middle = [F.min(F.when(F.col("through") * 2 >= F.col("total") + more, F.col("value"))) for more in (0, 1)]
    medians = running.groupBy("farm_id", "measure").agg(((middle[0] + middle[1]) / 2).alias("median"))
    return medians.groupBy("farm_id").agg(*[F.max(F.when(F.col("measure") == m, F.col("median"))).alias(m) for m in measures])


def batch_anomalies(current: DataFrame, limit: float = 3.5, most_batches: int = MOST_BATCHES) -> DataFrame:
    """Measures whose robust score exceeds `limit`: `batch_id, measure, farm_id, value, median, score`.

    score = 0.6745 * (value - median) / mad, with the median of the farm's values and the median
    of their distances from it. A farm that reports one value more than half of the time has a
    mad of 0 and no scores for that measure.

    A farm of up to `most_batches` batches is judged by one task, which sorts its values. The medians of larger
    farms come from `farm_medians`, which spreads a farm over the cluster but costs far more for each value.
    """
    rows = store(current.select("batch_id", "farm_id", *MEASURES), "batch_anomalies")
    large = materialize(rows.groupBy(F.col("farm_id").alias("of_farm")).count().where(F.col("count") > most_batches))
    if large.isEmpty():
        return _judge_whole_farms(rows, limit)
    of_large = F.col("farm_id").eqNullSafe(F.col("of_farm"))
    usual = rows.join(F.broadcast(large), of_large, "left_anti")
    return _judge_whole_farms(usual, limit).union(_judge_large_farms(rows.join(F.broadcast(large), of_large, "left_semi"), limit))


def _judge_whole_farms(rows: DataFrame, limit: float) -> DataFrame:
    names = list(MEASURES)

    def medians(values: np.ndarray) -> np.ndarray:
        """The median of each row without its NaN, which sorting puts last."""
        ordered, known = np.sort(values, axis=1), np.count_nonzero(~np.isnan(values), axis=1)
        row = np.arange(len(values))
        return ((ordered[row, np.maximum(known - 1, 0) // 2] + ordered[row, known // 2]) / 2)[:, None]

    def judge(farm: pa.Table) -> pa.Table:
        values = np.array([farm.column(name).to_numpy() for name in names], dtype=float)
        middle = medians(values)
        spread = medians(np.abs(values - middle))
        scores = NORMAL * (values - middle) / np.where(spread == 0, np.nan, spread)
        measure, batch = np.nonzero(np.abs(scores) > limit)
        return pa.table({
            "batch_id": farm.column("batch_id").take(pa.array(batch)),
            "measure": pa.array([names[i] for i in measure], pa.string()),
            "farm_id": farm.column("farm_id").take(pa.array(batch)),
            "value": values[measure, batch],
            "median": middle[measure, 0],
            "score": scores[measure, batch],
        })

    kinds = dict(rows.dtypes)
    schema = f"batch_id {kinds['batch_id']}, measure string, farm_id {kinds['farm_id']}, value double, median double, score double"
    return rows.groupBy("farm_id").applyInArrow(judge, schema)


def _judge_large_farms(rows: DataFrame, limit: float) -> DataFrame:
    medians = materialize(farm_medians(rows))
    centred = _beside(rows, medians, "median").selectExpr("farm_id", *[f"abs({m} - {m}_median) AS {m}" for m in MEASURES])
    deviations = farm_medians(centred)
    judged = _beside(_beside(rows, medians, "median"), deviations, "mad")
    scores = ", ".join(
        f"named_struct('measure', '{m}', 'value', {m}, 'median', {m}_median,"
        f" 'score', {NORMAL} * ({m} - {m}_median) / nullif({m}_mad, 0))"
        for m in MEASURES
    )
    found = judged.select("batch_id", "farm_id", F.expr(f"inline(array({scores}))")).where(F.abs("score") > limit)
    return found.select("batch_id", "measure", "farm_id", "value", "median", "score")


def _beside(rows: DataFrame, by_farm: DataFrame, name: str) -> DataFrame:
    """Each row with its farm's figures as `<measure>_<name>`."""
    figures = by_farm.select(F.col("farm_id").alias("of_farm"), *[F.col(m).alias(f"{m}_{name}") for m in MEASURES])
    return rows.join(F.broadcast(figures), F.col("farm_id").eqNullSafe(F.col("of_farm"))).drop("of_farm")
