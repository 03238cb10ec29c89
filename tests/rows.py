"""Building small batch tables by hand for tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from furrow.schema import BATCH_COLUMNS, BATCH_SCHEMA


def batch_rows(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Rows of the batch schema; unspecified columns are null. Each row gets a distinct
    batch_id, file line and ingestion time unless given."""
    out = []
    for i, r in enumerate(rows):
        base = {
            "batch_id": f"T{i:06d}",
            "farm_id": 1,
            "source_file": "farm_1/2020-01/batches.csv",
            "line_no": i + 2,
            "ingested_at": dt.datetime(2020, 1, 1) + dt.timedelta(hours=i),
        }
        base.update(r)
        out.append(tuple(base.get(c) for c in BATCH_COLUMNS))
    return spark.createDataFrame(out, BATCH_SCHEMA)
