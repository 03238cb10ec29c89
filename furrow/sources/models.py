"""The price-model table: saving fitted models and loading the serving model per crop."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def save_models(models: DataFrame, path: str) -> None:
    """Write the model table as Parquet, partitioned by crop; `path` must be new."""
    models.write.partitionBy("crop").parquet(path)


def load_models(spark: SparkSession, path: str, crops: DataFrame) -> DataFrame:
    """Serving models joined from the crop list: a crop without a stored (or usable) model
    gets a row with null model fields."""
    stored = spark.read.parquet(path)
    usable = stored.filter(F.col("status") == "ok")
    return crops.select("crop").join(usable, "crop", "left")
