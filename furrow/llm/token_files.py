"""Token ids of a corpus in ORC files.

ORC stores the ids in stripes of run-length encoded integers, so tasks read stripes in parallel.
Rows lie in ascending order of `doc_id`; a filter on `doc_id` skips files and stripes by their
minima and maxima, row groups by the row index, and what is left by Bloom filters.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from furrow.llm.tokens import encoder

#: Rows between entries of the row index; documents hold many ids each.
ROW_INDEX_STRIDE = 1_000


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode every whole text and write `doc_id, first, n_tokens, tokens` to ORC files at `path`.

    `tokenizer` is the definition (the JSON text) of a `tokenizers` tokenizer. `end_id` ends each
    document. `first` counts the ids before the document in its file. A null text is empty and
    gives the end id alone; null document ids come first; repeated rows stay repeated; other
    columns are ignored. An empty table gives files without rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    end = np.array([end_id], dtype="<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, written = encoder(shared.value), 0
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = [text or "" for text in part.column("text").to_pylist()]
                ids = [document + end for document in words.encode(texts)]
                counts = np.array([len(document) // 4 for document in ids], dtype="int64")
                ends = np.cumsum(counts)
                tokens = pa.ListArray.from_arrays(
                    pa.array(np.concatenate([[0], ends]).astype("int32")),
                    pa.array(np.frombuffer(b"".join(ids), dtype="<i4")),
                )
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(written + ends - counts), pa.array(counts), tokens],
                    ["doc_id", "first", "n_tokens", "tokens"],
                )
                written += int(ends[-1])

    kind = docs.schema["doc_id"].dataType.simpleString()
    (
        docs.select("doc_id", "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(encode, f"doc_id {kind}, first long, n_tokens long, tokens array<int>")
        .write.option("orc.bloom.filter.columns", "doc_id")
        .option("orc.row.index.stride", ROW_INDEX_STRIDE)
        .orc(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """`doc_id, file, first, n_tokens, tokens` of the files at `path`."""
    return spark.read.orc(path).withColumn("file", F.col("_metadata.file_name"))


def with_start(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Replace `file` and `first` by `start`, the number of ids of all documents before this one.

    `files` are the rows as read; the counts stored beside the ids, summed to one row per file,
    give each file's base, and the ids stay unread.
    """
    totals = files.groupBy("file").agg(F.sum("n_tokens").alias("total"), F.min("doc_id").alias("lowest"))
    before = Window.orderBy("lowest", "file").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select("file", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("base"))
    joined = rows.join(bases, "file").withColumn("start", F.col("base") + F.col("first"))
    return joined.drop("file", "first", "base")


def token_digests(tokens: DataFrame) -> DataFrame:
    """`doc_id, file, first, n_tokens, ids_crc32`: length and checksum of the ids as read.

    The checksum covers the ids as little-endian unsigned 32-bit integers.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("tokens")
            offsets = np.asarray(lists.offsets)
            ids = memoryview(np.asarray(lists.values).astype("<u4", copy=False)).cast("B")
            sums = [zlib.crc32(ids[4 * a : 4 * b]) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
            read = [pa.array(np.diff(offsets).astype("int64")), pa.array(sums, pa.int64())]
            yield pa.RecordBatch.from_arrays(
                [*map(batch.column, kept), *read], [*kept, "n_tokens", "ids_crc32"]
            )

    kept = ["doc_id", "file", "first"]
    kind = tokens.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, file string, first long, n_tokens long, ids_crc32 long"
    return tokens.select(*kept, "tokens").mapInArrow(digest, schema)
