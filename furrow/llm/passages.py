"""Removing passages that already stand in an earlier document."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.llm.hashing import window_hashes, word_hashes, words_of

#: Consecutive words that make a repeated passage.
WINDOW = 13


def repeated_lengths(window: int) -> list[int]:
    """Window lengths by level, each at most twice the one before, ending at `window`."""
    lengths = [window]
    while lengths[0] > 7:
        lengths.insert(0, -(-lengths[0] // 2))
    return lengths


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Remove each word covered by a window that also starts in a document with a smaller id.

    Returns `doc_id, n_words, n_removed, kept` (the words left, joined by one space) and
    `kept_sha256`. Windows are judged on the input, not on what is left.

    Copies of a whole text are settled by its digest and take no part in the search. Short
    windows are searched first, and only those found in several documents are extended to
    twice their length, until the wanted length is reached. At the first level a text gives, for
    each window of the second level, only the short window with the smallest hash: equal windows
    choose equally, so none is lost, and a fifth of the rows suffice. Occurrences are counted by
    partial aggregates and joined back, so a passage that most documents share is never gathered
    in one task.

    A null text has no words. Rows without an id neither lose words nor cause others to; rows
    with the same id never remove each other's words. Windows are equal when their 64-bit hashes
    are. Other columns are ignored.
    """
    digest = F.unhex(F.sha2("text", 256))
    first = docs.groupBy(digest.alias("digest")).agg(F.min("doc_id").alias("first_id"), F.count("*").alias("rows"))
    originals = docs.select("doc_id", digest.alias("digest")).join(first.where("rows > 1"), "digest")
    copies = originals.where("doc_id > first_id").groupBy("doc_id").agg(F.collect_set("digest").alias("copied"))
    # The texts are dealt out by id once, for the search and for the removal.
    texts = (
        docs.where("doc_id IS NOT NULL")
        .select("doc_id", "text", digest.alias("digest"))
        .join(copies, "doc_id", "left")
        .select("doc_id", "text", F.coalesce(F.array_contains("copied", F.col("digest")), F.lit(False)).alias("is_copy"))
    )
    kind = docs.schema["doc_id"].dataType.simpleString()

    lengths = repeated_lengths(window)
    found = None
    for level, length in enumerate(lengths):
        source = texts.where("NOT is_copy")
        source = source if found is None else source.join(found, "doc_id")
        starts = source.mapInArrow(_windows(lengths, level), f"doc_id {kind}, hash long")
        if length == window:
            lowest = starts.groupBy("hash").agg(F.min("doc_id").alias("lowest"))
            again = starts.join(lowest, "hash").where("doc_id > lowest")
        else:
            again = starts.join(starts.groupBy("hash").count().where("count > 1"), "hash")
        found = again.groupBy("doc_id").agg(F.collect_list("hash").alias("repeated"))

    without_id = docs.where("doc_id IS NULL").select("doc_id", "text", F.lit(False).alias("is_copy"), F.lit(None).alias("repeated"))
    marked = texts.join(found, "doc_id", "left").unionByName(without_id)
    return marked.mapInArrow(
        _remover(window), f"doc_id {kind}, n_words long, n_removed long, kept string, kept_sha256 string"
    )


Batches = Iterator[pa.RecordBatch]


def _repeated(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    """Per row the hashes in the list column `repeated`."""
    lists = batch.column("repeated")
    values, offsets = np.asarray(lists.values).view("uint64"), np.asarray(lists.offsets).tolist()
    return (values[a:b] for a, b in zip(offsets, offsets[1:]))


def _windows(lengths: list[int], level: int) -> Callable[[Batches], Batches]:
    """A task that lists the windows of one level that may still be repeated, once per row."""
    length = lengths[level]

    def chosen(hashes: np.ndarray) -> np.ndarray:
        """For each window of the second level the smallest hash among its short windows."""
        short = window_hashes(hashes, lengths[0])
        if len(lengths) == 1:
            return short
        inside = lengths[1] - lengths[0] + 1
        if len(short) < inside:
            return short[:0]
        return np.lib.stride_tricks.sliding_window_view(short, inside).min(axis=1)

    def surviving(hashes: np.ndarray, repeated: np.ndarray) -> np.ndarray:
        windows = window_hashes(hashes, length)
        if level == 1:
            return windows[np.isin(chosen(hashes), repeated)]
        known = np.isin(window_hashes(hashes, lengths[level - 1]), repeated)
        return windows[known[: len(windows)] & known[length - lengths[level - 1] :]]

    def task(batches: Batches) -> Batches:
        for batch in batches:
            texts = map(word_hashes, words_of(batch.column("text")))
            rows = map(chosen, texts) if level == 0 else map(surviving, texts, _repeated(batch))
            hashes = [np.unique(row) for row in rows]
            owners = np.repeat(np.arange(len(hashes)), [len(row) for row in hashes])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(owners)), pa.array(np.concatenate(hashes).view("int64"))],
                ["doc_id", "hash"],
            )

    return task


def _remover(window: int) -> Callable[[Batches], Batches]:
    def task(batches: Batches) -> Batches:
        for batch in batches:
            rows = []
            copied = batch.column("is_copy").to_pylist()
            for words, repeated, is_copy in zip(words_of(batch.column("text")), _repeated(batch), copied):
                count = len(words)
                if is_copy and count >= window:
                    words = []
                elif len(repeated):
                    starts = np.flatnonzero(np.isin(window_hashes(word_hashes(words), window), repeated))
                    edges = np.bincount(starts, minlength=count + 1) - np.bincount(starts + window, minlength=count + 1)
                    words = [words[at] for at in np.flatnonzero(np.cumsum(edges[:count]) == 0)]
                kept = b" ".join(words)
                rows.append((count, count - len(words), kept.decode(), hashlib.sha256(kept).hexdigest()))
            columns = map(pa.array, zip(*rows), [pa.int64(), pa.int64(), pa.string(), pa.string()])
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), *columns], ["doc_id", "n_words", "n_removed", "kept", "kept_sha256"]
                )

    return task
