"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes (spark, docs, sf_dir) and returns the documents it keeps; the last returns the
places of their pieces in training sequences. `run` applies all stages to the stored documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.llm import lines, mixing, near_duplicates, packing, perplexity
from furrow.llm.queries import SEQUENCE_END_ID, SEQUENCE_LENGTH, table, tokenizer_definition
from furrow.llm.storage import stored

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the base rules and lie in their language's perplexity band."""
    kept = perplexity.quality(docs).where("kept").select("row").distinct()
    return docs.withColumn("row", F.xxhash64("doc_id", "lang", "text")).join(kept, "row", "left_semi").select(*COLUMNS)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without repeated runs of lines; those of which nothing is left go."""
    shortened = lines.remove_repeated_lines(docs).where("n_removed_lines < n_lines OR n_lines = 0")
    return shortened.withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def near_duplicate_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    judged = near_duplicates.near_duplicates(docs).groupBy("doc_id").agg(F.max("kept").alias("kept"))
    dropped = judged.where("NOT kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*COLUMNS)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sources at their target weights; a document that the mix repeats has as many rows."""
    times = (F.col("taken") / F.col("size")).cast("int").alias("times")
    taken = mixing.mix(docs).where("taken > 0").select("doc_id", "source", times).distinct()
    same = F.expr("d.doc_id <=> t.doc_id AND d.source <=> t.source")
    repeated = docs.alias("d").join(taken.alias("t"), same).select("d.*", F.explode(F.sequence(F.lit(1), "times")))
    return repeated.select(*COLUMNS)


def sequence_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every piece of every document in sequences of 1,024 tokens."""
    pieces = packing.document_pieces(docs, tokenizer_definition("byte_bpe_50k.json"), SEQUENCE_END_ID, SEQUENCE_LENGTH)
    return packing.pack(stored(pieces, "document-pieces"), SEQUENCE_LENGTH)


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("n-gram Jaccard join", near_duplicate_dedup),
    ("mixing sources to target weights", source_mix),
    ("best-fit packing", sequence_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents, each on what the one before wrote."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
