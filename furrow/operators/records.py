"""Batch record views: stage projections, file-order pages and the farm-crop filter."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from furrow.schema import stage_columns

PAGE_SIZE = 50


def stage_records(current: DataFrame, stage: str) -> DataFrame:
    """farm_id and the stage's columns for every current batch (an unknown stage raises)."""
    cols = stage_columns(stage)
    return current.select("farm_id", *[c for c in cols if c in current.columns])


def stage_page(current: DataFrame, farm_id: int, stage: str, page: int, page_size: int = PAGE_SIZE) -> DataFrame:
    """One page of a farm's stage records in file order (source_file, line_no), 1-based.

    The page is a top-N (`orderBy(...).limit(page * size)`, planned as a distributed
    TakeOrderedAndProject) so only page * size rows ever meet in one task; the record count
    is a separate aggregate joined on farm_id.
    """
    if page < 1:
        raise ValueError(f"page must be 1 or more, got {page}")
    cols = [c for c in stage_columns(stage) if c != "batch_id"]
    rows = current.filter(F.col("farm_id") == F.lit(farm_id))
    counts = rows.groupBy("farm_id").agg(F.count(F.lit(1)).alias("record_count"))
    head = rows.orderBy("source_file", "line_no").limit(page * page_size)
    numbered = head.withColumn("pos", F.row_number().over(Window.partitionBy("farm_id").orderBy("source_file", "line_no")))
    window_rows = numbered.filter(F.col("pos") > (page - 1) * page_size)
    return window_rows.join(F.broadcast(counts), "farm_id").select(
        F.col("pos").cast("long").alias("pos"),
        "record_count",
        F.ceil(F.col("record_count") / F.lit(page_size)).cast("long").alias("page_count"),
        "batch_id",
        *cols,
    )


def filter_farm_crop(current: DataFrame, farm_id: int, crop: str) -> DataFrame:
    """Current batches of one farm and one crop, crop compared lower-cased without trimming."""
    return current.filter(
        (F.col("farm_id") == F.lit(farm_id)) & (F.lower(F.col("crop_type")) == F.lower(F.lit(crop)))
    ).select("batch_id", "farm_id", "crop_type", "harvest_date", "yield_tonnes_per_ha", "modal_price")
