"""The corpus pipeline from documents to training sequences, on odd and on empty tables."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

import corpus_pipeline
from furrow.llm import perplexity

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def test_stages_take_effect_and_keep_clean_documents(spark, odd_root):
    docs = spark.read.parquet(os.path.join(odd_root, "documents.parquet"))
    labels = spark.read.parquet(os.path.join(odd_root, "labels.parquet")).where("quality = 1").select("doc_id").distinct()
    passed = perplexity.quality(docs).where("NOT base_failed").select("doc_id")
    clean = passed.join(labels, "doc_id", "left_semi").distinct().cache()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, corpus_pipeline.stored(stage(spark, docs, odd_root), "test-stage")
        assert docs.columns == COLUMNS and not docs.select("doc_id").subtract(before.select("doc_id")).head(1), name
        if name == "quality rules":
            kept = clean.join(docs, "doc_id", "left_semi").count()
            # With few documents per language, texts that mix two languages can look foreign.
            assert kept >= 0.98 * clean.count() > 200 and docs.count() < before.count()
        if name == "n-gram Jaccard join":
            texts = docs.where("trim(text) != ''").groupBy("text").agg(F.count_distinct("doc_id").alias("n"))
            assert texts.where("n > 1").isEmpty() and docs.count() < before.count()
    placed = corpus_pipeline.STAGES[-1][1](spark, docs, odd_root)
    ends = placed.groupBy("sequence_id").agg(F.sum("length").alias("filled"), F.max(F.col("offset") + F.col("length")).alias("end"))
    assert ends.where("filled != end OR end > 1024").isEmpty()
    assert placed.where("piece = 0").count() == docs.count()


def test_an_empty_table_gives_no_sequences(spark, odd_root, tmp_path):
    spark.read.parquet(os.path.join(odd_root, "documents.parquet")).limit(0).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
