"""Removing runs of lines that already stand elsewhere in the corpus."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.llm.hashing import window_hashes, word_hashes

#: Consecutive lines that are compared as one.
WINDOW = 3


def _lines(text: str | None) -> tuple[list[str], list[int]]:
    """The lines of a text, and the places of those that hold a word."""
    lines = (text or "").split("\n")
    return lines, [at for at, line in enumerate(lines) if line and not line.isspace()]


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """Drop each line that lies in a run of three lines found earlier in the corpus.

    Returns all columns of `docs` with the shortened `text`, then `n_lines` and
    `n_removed_lines` (lines with a word, before and taken out); of clashing columns, these new
    ones stay. Runs overlap and skip blank lines; lines are compared without the white space at
    their ends. The first occurrence, by document id and place, stays. Blank lines after a
    removed line go with it.

    Texts of fewer than three lines have no runs; a null text stays null. Rows with the same id
    and text are one occurrence and are treated alike. Rows without an id come first. Only hashes
    and places are shuffled before the removal, and each hash is reduced to its first place by
    partial aggregates, so a run that most documents share does not gather in one task.
    """
    rows = docs.select(F.struct("*").alias("document"), "text", F.xxhash64("doc_id", "text").alias("row"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    runs = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row")).mapInArrow(
        _runs, f"doc_id {kind}, row long, at int, hash long"
    )
    place = F.struct("doc_id", "row", "at")
    first = runs.groupBy("hash").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first != last")
    later = runs.join(first, "hash").where(place != F.col("first"))
    marks = later.groupBy("row").agg(F.collect_set("at").alias("starts"))
    document = docs.select(F.struct("*").alias("document")).schema["document"].dataType.simpleString()
    shortened = rows.join(marks, "row", "left").select("document", "text", "starts").mapInArrow(
        _remove, f"document {document}, text string, n_lines long, n_removed_lines long"
    )
    new = ("text", "n_lines", "n_removed_lines")
    kept = [F.col("text") if c == "text" else F.col(f"document.`{c}`") for c in docs.columns if c == "text" or c not in new]
    return shortened.select(*kept, "n_lines", "n_removed_lines")


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashes, owners, places = [np.empty(0, "uint64")], [], []
        for row, text in enumerate(batch.column("text").to_pylist()):
            lines, filled = _lines(text)
            found = window_hashes(word_hashes([lines[at].strip().encode() for at in filled]), WINDOW)
            hashes.append(found)
            owners.extend([row] * len(found))
            places.extend(range(len(found)))
        rows = pa.array(owners, pa.int64())
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id").take(rows),
                batch.column("row").take(rows),
                pa.array(places, pa.int32()),
                pa.array(np.concatenate(hashes).view("int64")),
            ],
            ["doc_id", "row", "at", "hash"],
        )


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, counts, removed = [], [], []
        for text, starts in zip(batch.column("text").to_pylist(), batch.column("starts").to_pylist()):
            lines, filled = _lines(text)
            covered = {filled[start + step] for start in starts or () for step in range(WINDOW)}
            if covered:
                kept, dropping, words = [], False, set(filled)
                for at, line in enumerate(lines):
                    dropping = at in covered or dropping and at not in words
                    if not dropping:
                        kept.append(line)
                text = "\n".join(kept)
            texts.append(text)
            counts.append(len(filled))
            removed.append(len(covered))
        columns = [pa.array(texts, pa.string()), pa.array(counts, pa.int64()), pa.array(removed, pa.int64())]
        yield pa.RecordBatch.from_arrays(
            [batch.column("document"), *columns], ["document", "text", "n_lines", "n_removed_lines"]
        )
