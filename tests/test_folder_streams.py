"""Streams over a table stored as a folder of part files, in several micro-batches."""

from __future__ import annotations

from furrow.plans import dashboard, streams


def test_farm_kpis_stream_reads_part_files(spark, small_root, tmp_path, monkeypatch):
    root = str(tmp_path)
    batches = spark.read.parquet(f"{small_root}/harvest_batches.parquet")
    batches.repartition(5).write.parquet(f"{root}/harvest_batches.parquet")
    monkeypatch.setattr(streams, "FILES_PER_BATCH", 2)
    streamed = {row.farm_id for row in streams.stream_farm_kpis(spark, root, f"{root}/state").collect()}
    assert streamed == {row.farm_id for row in dashboard.farm_kpis(spark, small_root).collect()} != set()
