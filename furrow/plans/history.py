"""Queries over the course of farms, loads and stores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.operators import history as H
from furrow.operators.series import clean_prices, monthly_prices
from furrow.schema import VERSION_ORDER
from furrow.session import materialize, new_run_folder
from furrow.sources.batches import clean_doubles, latest_per_key, load_current_batches
from furrow.sources.tables import read_table


def farm_trends(spark: SparkSession, root: str) -> DataFrame:
    return H.farm_trends(load_current_batches(spark, root))


def kpi_restatements(spark: SparkSession, root: str, days: int = 30) -> DataFrame:
    return H.kpi_restatements(read_table(spark, root, "harvest_batches"), days)


def first_and_latest_load(landed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """A load of each batch's first version that arrived before 2024, and one of its latest
    version unless that was harvested before 2020."""
    rows = clean_doubles(landed)
    first = latest_per_key(rows, "batch_id", [F.col(c).asc() for c in VERSION_ORDER])
    latest = latest_per_key(rows, "batch_id", [F.col(c).desc() for c in VERSION_ORDER])
    return first.where("ingested_at < '2024-01-01'"), latest.where("harvest_date IS NULL OR harvest_date >= '2020-01-01'")


def batch_changes(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """What changed between two loads; the feed with the new values is written to `out`."""
    out = out or f"{new_run_folder(spark, 'batch_changes')}/changes"
    H.batch_changes(*first_and_latest_load(read_table(spark, root, "harvest_batches"))).write.parquet(out)
    return spark.read.parquet(out).select("batch_id", "change", "changed_columns")


def storage_occupancy(spark: SparkSession, root: str) -> DataFrame:
    return H.storage_occupancy(load_current_batches(spark, root))


def price_at_arrival(spark: SparkSession, root: str) -> DataFrame:
    crops = read_table(spark, root, "crops")
    columns = ["batch_id", "farm_id", "crop_type", "harvest_date", "modal_price", *VERSION_ORDER]
    current = materialize(load_current_batches(spark, root).select(*columns))
    return H.price_at_arrival(current, crops, monthly_prices(clean_prices(current, crops)))


def kpi_rollup(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Add the landed table as a load to the summaries at `path` and total them."""
    path = path or f"{new_run_folder(spark, 'kpi_rollup')}/summaries"
    H.add_load(read_table(spark, root, "harvest_batches"), read_table(spark, root, "crops"), path)
    return H.kpi_rollup(spark, path)
