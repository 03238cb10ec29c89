"""Reading the stored tables: one Parquet dataset per table name under a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A stored table by name: `farms`, `crops`, `harvest_batches`, `chat_questions`, ..."""
    return spark.read.parquet(table_path(root, name))
