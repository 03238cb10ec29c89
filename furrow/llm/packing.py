"""Packing documents into sequences of fixed length by patterns of few documents."""

from __future__ import annotations

import bisect
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from furrow.llm.storage import stored
from furrow.llm.tokens import encoder

Pattern = tuple[int, ...]


def document_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int, with_ids: bool = False) -> DataFrame:
    """Encode every whole text, end it with `end_id` and cut only documents above `capacity`.

    Returns per piece `doc_id, piece, start, length, ids_crc32, part, nth` (and `ids`, as
    little-endian unsigned 32-bit integers): the pieces of a document are full except the first.
    `nth` numbers the pieces of one length within the task `part`. A null text is empty; it is
    packed as the end id alone. Repeated rows give repeated pieces.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    end = np.array([end_id], dtype="<u4").tobytes()
    names = ["doc_id", "piece", "start", "length", "ids_crc32", "part", "nth", *["ids"] * with_ids]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, seen, task = encoder(shared.value), [0] * (capacity + 1), TaskContext.get().partitionId()
        for batch in batches:
            texts = [text or "" for text in batch.column("text").to_pylist()]
            rows, pieces = [], []
            for row, document in enumerate(words.encode(texts)):
                document += end
                start, stop = 0, (len(document) // 4 - 1) % capacity + 1
                for piece in range(-(-len(document) // (4 * capacity))):
                    ids, length = document[4 * start : 4 * stop], stop - start
                    pieces.append((piece, start, length, zlib.crc32(ids), task, seen[length], *[ids] * with_ids))
                    rows.append(row)
                    seen[length] += 1
                    start, stop = stop, stop + capacity
            types = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.binary()]
            columns = [pa.array(column, kind) for column, kind in zip(zip(*pieces), types)]
            if pieces:
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(rows)), *columns], names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, part int, nth long"
    return docs.select("doc_id", "text").mapInArrow(cut, schema + ", ids binary" * with_ids)


def fit_patterns(histogram: np.ndarray, capacity: int) -> list[tuple[Pattern, int]]:
    """Patterns of lengths with repeat counts that use up `histogram` (pieces by length).

    All pairs and triples of lengths that fill a sequence are weighed by non-negative least
    squares against the histogram and rounded; the pieces left over are packed best-fit, longest
    first, in whole groups of equal sequences.
    """
    left = histogram.astype("int64")
    packed = [((capacity,), int(left[capacity]))] if left[capacity] else []
    left[capacity] = 0
    patterns = _filling_patterns(np.flatnonzero(left), capacity)
    if len(patterns):
        repeats = _least_squares(patterns, left.astype("float64"))
        # Rounding running sums keeps the total of many small counts.
        counts = np.diff(np.floor(np.concatenate([[0.0], np.cumsum(repeats)]) + 0.5)).astype("int64")
        for at in np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)].tolist():
            pattern = tuple(length for length in patterns[at].tolist() if length)
            most = min(left[length] // pattern.count(length) for length in pattern)
            if count := int(min(counts[at], most)):
                packed.append((pattern, count))
                for length in pattern:
                    left[length] -= count
    return packed + _best_fit(left, capacity)


def _filling_patterns(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Rows of two or three lengths (0: none) in falling order with the sum `capacity`."""
    present = np.zeros(capacity + 1, dtype=bool)
    present[lengths] = True
    pairs = lengths[(2 * lengths >= capacity) & present[capacity - lengths]]
    found = [np.stack([pairs, capacity - pairs, 0 * pairs], axis=1)]
    for longest in lengths.tolist():
        middle = lengths[(lengths <= longest) & (longest + lengths < capacity) & (longest + 2 * lengths >= capacity)]
        middle = middle[present[capacity - longest - middle]]
        found.append(np.stack([np.full_like(middle, longest), middle, capacity - longest - middle], axis=1))
    return np.concatenate(found)


def _least_squares(patterns: np.ndarray, histogram: np.ndarray, rounds: int = 400) -> np.ndarray:
    """Repeat counts x >= 0 that bring the patterns' lengths near the histogram.

    Multiplicative updates for non-negative least squares: counts stay positive and the squared
    error never grows. Column 0 of the histogram stands for "no third document".
    """

    def gathered(values: np.ndarray) -> np.ndarray:
        values[0] = 0.0
        return values[patterns].sum(axis=1)

    wanted, size = gathered(histogram.copy()), len(histogram)
    repeats = np.full(len(patterns), histogram.sum() / (3 * len(patterns)))
    for _ in range(rounds):
        used = np.bincount(patterns.ravel(), np.repeat(repeats, 3), size)
        repeats *= wanted / np.maximum(gathered(used), 1e-12)
    return repeats


def _best_fit(left: np.ndarray, capacity: int) -> list[tuple[Pattern, int]]:
    """Pack `left` longest first, each piece where the least space remains."""
    by_space: dict[int, list[tuple[Pattern, int]]] = defaultdict(list)
    spaces: list[int] = []

    def put(pattern: Pattern, count: int, space: int) -> None:
        if not by_space[space]:
            bisect.insort(spaces, space)
        by_space[space].append((pattern, count))

    for length in np.flatnonzero(left)[::-1].tolist():
        waiting = int(left[length])
        while waiting:
            at = bisect.bisect_left(spaces, length)
            if at == len(spaces):
                each = min(capacity // length, waiting)
                put((length,) * each, waiting // each, capacity - each * length)
                waiting %= each
                continue
            space = spaces[at]
            pattern, count = by_space[space].pop()
            if not by_space[space]:
                del spaces[at]
            used = min(count, waiting)
            put((*pattern, length), used, space - length)
            if count > used:
                put(pattern, count - used, space)
            waiting -= used
    return [group for groups in by_space.values() for group in groups]


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Give every piece a `sequence_id` and its `offset` there; at most `capacity` ids a sequence.

    `pieces` comes from `document_pieces` and must be stored, so that `part` and `nth` hold. Only
    the histogram of lengths, of at most `capacity` rows, reaches the driver. The pieces of one
    length are numbered by counts per task, and ranges of these numbers belong to the places
    that the patterns have for that length.
    """
    counts = pieces.groupBy("length", "part").agg(F.count("*").alias("pieces"))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = stored(counts.withColumn("before", F.coalesce(F.sum("pieces").over(earlier), F.lit(0))), "piece-counts")
    histogram = np.zeros(capacity + 1, dtype="int64")
    for length, total in parts.groupBy("length").agg(F.sum("pieces")).collect():
        histogram[length] = total

    places, used, sequences = [], [0] * (capacity + 1), 0
    for pattern, count in fit_patterns(histogram, capacity):
        offset = 0
        for length in pattern:
            places.append((length, used[length], sequences, offset))
            used[length] += count
            offset += length
        sequences += count
    table = np.array(sorted(places), dtype="int64").reshape(-1, 4)
    shared = pieces.sparkSession.sparkContext.broadcast(table)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths, firsts, sequence, offsets = shared.value.T
        keys = (lengths << 48) + firsts
        for batch in batches:
            numbers = np.asarray(batch.column("number"))
            at = np.searchsorted(keys, (np.asarray(batch.column("length")) << 48) + numbers, side="right") - 1
            columns = [batch.column(name) for name in kept]
            placed = [pa.array(sequence[at] + numbers - firsts[at]), pa.array(offsets[at])]
            yield pa.RecordBatch.from_arrays([*columns, *placed], [*kept, "sequence_id", "offset"])

    kept = [name for name in pieces.columns if name not in ("part", "nth")]
    numbered = pieces.join(parts.drop("pieces"), ["length", "part"]).select(
        *kept, (F.col("before") + F.col("nth")).alias("number")
    )
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema if f.name in kept)
    return numbered.mapInArrow(place, f"{schema}, sequence_id long, offset long")


def packed_sequences(placed: DataFrame) -> DataFrame:
    """`sequence_id, ids`: the packed ids of each sequence, from pieces that carry their `ids`."""
    in_order = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return placed.groupBy("sequence_id").agg(
        F.aggregate(in_order, F.lit(b""), lambda all_ids, piece: F.concat(all_ids, piece["ids"])).alias("ids")
    )
