"""Predicting spoilage before shipping, from field and storage conditions."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TARGET = "spoilage_rate_pct"
CONDITIONS = [
    "fertilizer_kg_per_ha", "soil_moisture_pct", "temperature_c", "rainfall_mm", "yield_tonnes_per_ha",
    "pest_risk_score", "harvest_robot_uptime_pct", "storage_temperature_c", "humidity_pct",
    "predicted_shelf_life_days", "storage_days",
]
#: Groups whose own mean spoilage helps the prediction; few batches count less, as if so many
#: more batches with the overall mean were there.
GROUPS: dict[str, str] = {"farm": "farm_id", "crop": "lower(trim(crop_type))"}
PRIOR_BATCHES = 10


def _keyed(batches: DataFrame) -> DataFrame:
    return batches.selectExpr("batch_id", TARGET, *CONDITIONS, *[f"CAST({key} AS STRING) AS {name}" for name, key in GROUPS.items()])


def _with_means(batches: DataFrame, means: DataFrame) -> DataFrame:
    """Add the mean spoilage of the batch's farm and crop; null for groups never met."""
    for name in GROUPS:
        of_group = means.where(F.col("kind") == name).select(F.col("group").alias(name), F.col("mean").alias(f"{name}_mean"))
        batches = batches.join(of_group, name, "left")
    return batches


def train(batches: DataFrame, path: str) -> None:
    """Fit a linear model on batches of known spoilage and store it at `path`.

    Missing conditions count as their mean; without any batch every prediction is 0. Means and the
    model's sums are partial aggregates, so the driver only solves for one weight per condition.
    """
    known = _keyed(batches.where(F.col(TARGET).isNotNull()))
    overall = known.agg(*[F.coalesce(F.avg(c), F.lit(0.0)).alias(c) for c in (TARGET, *CONDITIONS)]).first()
    mean = (F.sum(TARGET) + PRIOR_BATCHES * overall[TARGET]) / (F.count(TARGET) + PRIOR_BATCHES)
    means = [known.groupBy(F.lit(name).alias("kind"), F.col(name).alias("group")).agg(mean.alias("mean")) for name in GROUPS]
    means[0].union(means[1]).write.parquet(f"{path}/group_means")
    means = batches.sparkSession.read.parquet(f"{path}/group_means")

    defaults = {c: overall[c] for c in CONDITIONS} | {f"{name}_mean": overall[TARGET] for name in GROUPS}
    filled = ", ".join(f"coalesce({c}, {value!r}D) AS {c}_filled" for c, value in defaults.items())
    stages = [
        SQLTransformer(statement=f"SELECT *, {filled} FROM __THIS__"),
        VectorAssembler(inputCols=[f"{c}_filled" for c in defaults], outputCol="conditions"),
    ]
    ready = PipelineModel(stages).transform(_with_means(known, means))
    if ready.isEmpty():
        estimate = SQLTransformer(statement="SELECT *, 0D AS estimate FROM __THIS__")
    else:
        estimate = LinearRegression(
            featuresCol="conditions", labelCol=TARGET, predictionCol="estimate", solver="normal", regParam=1e-3
        ).fit(ready)
    PipelineModel([*stages, estimate]).save(f"{path}/model")


def predict(spark: SparkSession, path: str, batches: DataFrame) -> DataFrame:
    """`batch_id, farm_id, actual, predicted` by the model stored at `path`, from 0 to 100 and never null.

    Of the batches' columns only farm, crop, field and storage conditions count.
    """
    means = spark.read.parquet(f"{path}/group_means")
    ready = _with_means(_keyed(batches).withColumnRenamed(TARGET, "actual"), means)
    estimated = PipelineModel.load(f"{path}/model").transform(ready)
    predicted: Column = F.least(F.greatest("estimate", F.lit(0.0)), F.lit(100.0))
    return estimated.select("batch_id", F.col("farm").cast("long").alias("farm_id"), "actual", predicted.alias("predicted"))


def prediction_error(predictions: DataFrame, training: DataFrame) -> DataFrame:
    """One row: `rmse` over batches of known spoilage, `baseline_rmse` of always predicting the
    training mean, and their number."""
    mean = training.agg(F.avg(TARGET).alias("mean"))
    known = predictions.where("actual IS NOT NULL").crossJoin(F.broadcast(mean))  # one row
    return known.agg(
        F.sqrt(F.avg(F.pow(F.col("predicted") - F.col("actual"), 2))).alias("rmse"),
        F.sqrt(F.avg(F.pow(F.col("mean") - F.col("actual"), 2))).alias("baseline_rmse"),
        F.count(F.lit(1)).alias("batches"),
    )
