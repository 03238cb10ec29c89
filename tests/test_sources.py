"""Batch sources: CSV exports in both header spellings and any column order, file order
numbering, and results that do not depend on partitioning."""

from __future__ import annotations

import csv
import os
import tempfile

from pyspark.sql import functions as F

from furrow.operators import metrics as M
from furrow.schema import CSV_HEADERS
from furrow.sources import batches as B
from tests.compare import assert_same_rows

RAW = {ours: raw for ours, raw, _ in CSV_HEADERS}
RENAMED = {ours: renamed for ours, _, renamed in CSV_HEADERS}


def _write_csv(path, header_map, columns, rows):
    with open(path, "w", newline="") as fh:
        w = csv.writer(fh)
        w.writerow([header_map[c] for c in columns])
        for r in rows:
            w.writerow([r.get(c, "") for c in columns])


def test_csv_layouts_round_trip(spark):
    base = tempfile.mkdtemp(prefix="furrow-csv-")
    cols = ["batch_id", "crop_type", "yield_tonnes_per_ha", "modal_price", "delivery_delay_flag", "harvest_date"]
    a = [{"batch_id": "B1", "crop_type": "Wheat", "yield_tonnes_per_ha": "7.5", "modal_price": "inf",
          "delivery_delay_flag": "1", "harvest_date": "2020-01-05"},
         {"batch_id": "B2", "crop_type": " corn ", "yield_tonnes_per_ha": "NaN", "modal_price": "2100",
          "delivery_delay_flag": "True", "harvest_date": "2020-01-06 10:30:00"}]
    b = [{"batch_id": "B3", "crop_type": "tomato", "yield_tonnes_per_ha": "6.25", "modal_price": "1500",
          "delivery_delay_flag": "0", "harvest_date": ""}]
    os.makedirs(os.path.join(base, "farm_11"))
    os.makedirs(os.path.join(base, "farm_12"))
    _write_csv(os.path.join(base, "farm_11", "a.csv"), RAW, cols, a)
    _write_csv(os.path.join(base, "farm_12", "b.csv"), RENAMED, list(reversed(cols)), b)
    landed = B.read_batch_csv(spark, [os.path.join(base, "farm_11", "a.csv"), os.path.join(base, "farm_12", "b.csv")])
    got = {r["batch_id"]: r for r in B.clean_doubles(landed).collect()}
    assert got["B1"]["farm_id"] == 11 and got["B3"]["farm_id"] == 12
    assert got["B1"]["yield_tonnes_per_ha"] == 7.5 and got["B1"]["modal_price"] is None
    assert got["B2"]["yield_tonnes_per_ha"] is None and got["B2"]["modal_price"] == 2100.0
    assert got["B2"]["crop_type"] == " corn "
    assert got["B2"]["delivery_delay_flag"] == 1 and got["B3"]["delivery_delay_flag"] == 0
    assert got["B3"]["harvest_date"] is None and str(got["B2"]["harvest_date"]) == "2020-01-06 10:30:00"
    assert (got["B1"]["line_no"], got["B2"]["line_no"], got["B3"]["line_no"]) == (2, 3, 2)


def test_file_order_is_a_dense_rank(spark, odd_root):
    landed = spark.read.parquet(os.path.join(odd_root, "harvest_batches.parquet"))
    ingested = B.ingest_batches(landed)
    n = landed.select("source_file", "line_no").distinct().count()
    stats = ingested.agg(F.count("*"), F.countDistinct("row_seq"), F.min("row_seq"), F.max("row_seq")).first()
    assert tuple(stats) == (n, n, 1, n)
    small_chunks = B.with_file_order(B.drop_repeated_lines(landed), chunk_lines=3)
    assert_same_rows(small_chunks.select("source_file", "line_no", "row_seq"),
                     ingested.select("source_file", "line_no", "row_seq").toPandas(), ["row_seq"])


def test_results_do_not_depend_on_partitioning(spark, odd_root):
    landed = spark.read.parquet(os.path.join(odd_root, "harvest_batches.parquet"))
    one = M.farm_metrics(B.current_batches(landed.coalesce(1))).toPandas()
    many = M.farm_metrics(B.current_batches(landed.repartition(13, "source_file")))
    assert_same_rows(many, one, ["farm_id"])


def test_merge_is_order_free_and_idempotent(spark, odd_root):
    landed = spark.read.parquet(os.path.join(odd_root, "harvest_batches.parquet"))
    a, b = landed.randomSplit([0.5, 0.5], seed=7)
    once = B.upsert_batches(None, landed).toPandas()
    split = B.upsert_batches(B.upsert_batches(None, b), a)
    again = B.upsert_batches(split, a)
    assert_same_rows(again, once, ["batch_id"])


def test_land_batches_reports_counts(spark, odd_root):
    import tempfile as tf

    landed = spark.read.parquet(os.path.join(odd_root, "harvest_batches.parquet"))
    out = os.path.join(tf.mkdtemp(prefix="furrow-land-"), "batches")
    report = B.land_batches(spark, landed, out).first()
    distinct = landed.select("source_file", "line_no").distinct().count()
    assert (report["rows_read"], report["rows_written"]) == (landed.count(), distinct)
    assert report["rows_dropped"] == landed.count() - distinct
    assert any(name.startswith("farm_id=") for name in os.listdir(out))


def test_merge_into_table_is_idempotent(spark, odd_root):
    import tempfile as tf

    landed = spark.read.parquet(os.path.join(odd_root, "harvest_batches.parquet"))
    a, b = landed.randomSplit([0.6, 0.4], seed=3)
    root = os.path.join(tf.mkdtemp(prefix="furrow-merge-"), "current")
    B.merge_into_table(spark, root, a)
    B.merge_into_table(spark, root, b)
    v = B.merge_into_table(spark, root, b)
    assert v == 3
    expected = B.current_batches(landed).toPandas()
    assert_same_rows(B.read_merged_table(spark, root).select(*expected.columns), expected, ["batch_id"])


def test_prefix_sums_match_python(spark):
    import random

    rnd = random.Random(4)
    rows = [(f"f{rnd.randint(0, 30):02d}", i, rnd.randint(1, 9)) for i in range(200)]
    rows = list({(a, b): (a, b, c) for a, b, c in rows}.values())
    df = spark.createDataFrame(rows, "file string, chunk long, n long")
    got = {(r["file"], r["chunk"]): r["start"] for r in B.prefix_sums(df, ["file", "chunk"], "n", "start", 5).collect()}
    acc = 0
    for a, b, c in sorted(rows):
        assert got[(a, b)] == acc
        acc += c
