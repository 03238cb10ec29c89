"""The operators applied to a folder of stored tables, with production parameters.

Each function takes a session and the folder and returns the full result for the whole table.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.llm import languages, lines, mixing, near_duplicates, packing, passages, perplexity, surrogates, token_files, vector_codes, vectors
from furrow.llm.storage import new_folder, stored

#: Ids that end a document in the token files and in packed sequences.
FILE_END_ID, SEQUENCE_END_ID = 1, 2
SEQUENCE_LENGTH = 1_024


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def tokenizer_definition(name: str, folder: str | None = None) -> str:
    """The JSON text of a tokenizer file in `folder`, by default the one in TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix of all sources by weight takes."""
    return mixing.mix(table(spark, root, "documents"))


def token_file_index(spark: SparkSession, root: str) -> DataFrame:
    """Write the corpus as token files and return where each document lies, with a checksum."""
    path = new_folder(spark, "token-files")
    docs = table(spark, root, "documents")
    token_files.write_token_files(docs, path, tokenizer_definition("word_bpe_49k.json"), FILE_END_ID)
    files = token_files.read_token_files(spark, path)
    digests = token_files.with_start(token_files.token_digests(files), files)
    return digests.select("doc_id", "start", "n_tokens", "ids_crc32")


def sequence_packing(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1,024 tokens."""
    pieces = packing.document_pieces(
        table(spark, root, "documents"), tokenizer_definition("byte_bpe_50k.json"), SEQUENCE_END_ID, SEQUENCE_LENGTH
    )
    return packing.pack(stored(pieces, "document-pieces"), SEQUENCE_LENGTH)


def passage_dedup(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document stand in earlier ones, and a digest of the words left."""
    return passages.remove_repeated_passages(table(spark, root, "documents")).drop("kept")


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-duplicate documents, with the number of links of each document."""
    return near_duplicates.near_duplicates(table(spark, root, "documents"))


def vector_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-duplicate embeddings, with the number of links of each vector."""
    return vectors.near_vectors(table(spark, root, "embeddings"))


def vector_compression(spark: SparkSession, root: str) -> DataFrame:
    """The code of each embedding by part, its error and that of its label."""
    return vector_codes.compression_report(table(spark, root, "embeddings"))


def language_identification(spark: SparkSession, root: str) -> DataFrame:
    """The language of each document, learnt from three quarters of the labelled ones."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    docs = table(spark, root, "documents").select("doc_id", "text", "lang", held_out.alias("held_out"))
    samples = languages.learn(docs.where("NOT held_out"))
    return languages.detect(docs.select("doc_id", "held_out", "text"), samples).drop("text")


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Base counts of each document and whether it passes the quality rules."""
    return perplexity.quality(table(spark, root, "documents")).drop("row")


def line_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Each document without the lines that stand earlier in the corpus."""
    return lines.remove_repeated_lines(table(spark, root, "documents"))


def personal_data_surrogates(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its personal data replaced.

    SURROGATE_KEY holds the secret key. Without it each run draws a key of its own, so nobody can
    recompute the surrogates, and those of different runs do not match.
    """
    key = os.environ.get("SURROGATE_KEY") or secrets.token_hex(32)
    return surrogates.replace_personal_data(table(spark, root, "documents"), key)
