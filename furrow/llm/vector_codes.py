"""Compressing vectors to short codes by one codebook for each part of a vector."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.llm.storage import stored

PARTS, ENTRIES, ROUNDS, SCALE = 8, 16, 6, 4_096
#: Scaled components beyond this count as this, so that sums of squares fit 64 bits.
LARGEST = 1 << 27
#: Components of the vectors that share their dictionaries.
BLOCK_COMPONENTS = 1 << 20
#: Rows of one label are dealt to so many tasks where they meet the label's sum.
SALTS = 64

Batches = Iterator[pa.RecordBatch]


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """`vec_id, label, values` of vectors without null or non-finite components, all as long as
    the one with the smallest id."""
    values = F.col("embedding").cast("array<double>")
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(finite & (F.size(values) > 0)).select("vec_id", "label", values.alias("values"))
    first = usable.agg(F.min(F.struct(F.col("vec_id").isNull(), "vec_id", F.size("values").alias("length"))).alias("first"))
    return usable.where(F.size("values") == (first.first()["first"] or {"length": 0})["length"])


def compress(vectors: DataFrame) -> tuple[DataFrame, list[np.ndarray]]:
    """Encode vectors by the nearest entry of each part's codebook, and fit these codebooks.

    `vectors` holds `vec_id, embedding, label`. Components are scaled by `SCALE` and rounded down,
    and vectors are cut into `PARTS` parts, equal where the length allows. The codebooks start
    as the vectors with the `ENTRIES` smallest ids. In each of `ROUNDS` rounds every entry
    becomes the mean, rounded down, of the parts nearest to it; entries without parts stay. Of
    equally near entries the first is taken. Returns `vec_id, label, code, error`, with one byte
    per part and the sum of squared differences, and the codebooks, one (entry, component) array
    for each part.

    Vectors are stored in blocks with a dictionary of the distinct integers in each dimension. The
    squared differences of every such integer to all entries are tabulated, and distances are
    gathered from this table and added. Only the codebooks and their sums reach the driver.

    Vectors that are null or empty, hold null or non-finite components or differ in length from
    the first are left out. Repeated rows each get a row; null ids come last; other columns are ignored.
    """
    usable = usable_vectors(vectors)
    firsts = usable.orderBy(F.col("vec_id").isNull(), "vec_id", "values").limit(ENTRIES).collect()
    if not firsts:
        return usable.select("vec_id", "label", F.lit(b"").alias("code"), F.lit(0).cast("long").alias("error")), []
    entries = _scaled(np.array([row["values"] for row in firsts])).T
    kinds = [usable.schema[name].dataType.simpleString() for name in ("vec_id", "label")]
    schema = f"vec_id array<{kinds[0]}>, label array<{kinds[1]}>, sizes array<int>, integers binary, codes binary"
    blocks = stored(usable.mapInArrow(_blocks, schema), "vector-blocks")
    for _ in range(ROUNDS):
        sums = blocks.mapInArrow(_summed(entries), "dimension int, entry int, total long, vectors long")
        found = sums.groupBy("dimension", "entry").agg(F.sum("total"), F.sum("vectors")).collect()
        entries = entries.copy()
        for dimension, entry, total, count in found:
            entries[dimension, entry] = total // count
    codes = blocks.mapInArrow(_encoded(entries), f"vec_id {kinds[0]}, label {kinds[1]}, code binary, error long")
    return codes, [entries[part].T for part in _parts(len(entries))]


def compression_report(vectors: DataFrame) -> DataFrame:
    """`vec_id, code` (hexadecimal), `error, label_error` (of all vectors with an equal label) and
    `codebooks_sha256`, a digest of all entries' components as decimal text."""
    codes, codebooks = compress(vectors)
    codes = stored(codes, "vector-codes")
    text = ",".join(str(x) for codebook in codebooks for x in codebook.ravel().tolist())
    totals = codes.groupBy("label").agg(F.sum("error").alias("label_error")).select(
        F.col("label").alias("of_label"), "label_error", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("of_salt")
    )
    salted = codes.withColumn("salt", F.pmod(F.xxhash64("vec_id", "code"), F.lit(SALTS)).cast("int"))
    return salted.join(totals, F.col("label").eqNullSafe(F.col("of_label")) & (F.col("salt") == F.col("of_salt"))).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(hashlib.sha256(text.encode()).hexdigest()).alias("codebooks_sha256"),
    )


def _scaled(values: np.ndarray) -> np.ndarray:
    return np.clip(np.floor(SCALE * values), -LARGEST, LARGEST).astype("int64")


def _parts(length: int) -> list[np.ndarray]:
    return np.array_split(np.arange(length), PARTS)


def _blocks(batches: Batches) -> Batches:
    """Vectors by dimension: the distinct integers of each, and every component's place among them."""
    for batch in batches:
        length = len(batch.column("values")[0]) if batch.num_rows else 1
        for at in range(0, batch.num_rows, step := max(1, BLOCK_COMPONENTS // length)):
            block = batch.slice(at, step)
            columns = _scaled(np.asarray(block.column("values").flatten()).reshape(-1, length)).T
            found = [np.unique(column, return_inverse=True) for column in columns]
            sizes = np.array([len(integers) for integers, _ in found], dtype="int32")
            starts = np.cumsum(sizes, dtype="int32") - sizes
            codes = np.stack([places.astype("int32") + start for (_, places), start in zip(found, starts)])
            ends = pa.array([0, block.num_rows], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [
                    *[pa.ListArray.from_arrays(ends, block.column(name)) for name in ("vec_id", "label")],
                    pa.array([sizes]),
                    pa.array([np.concatenate([integers for integers, _ in found]).tobytes()]),
                    pa.array([codes.tobytes()]),
                ],
                ["vec_id", "label", "sizes", "integers", "codes"],
            )


def _nearest(batch: pa.RecordBatch, row: int, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Nearest entries and squared distances by part, with the block's integers and codes."""
    sizes = np.asarray(batch.column("sizes")[row].values)
    integers = np.frombuffer(batch.column("integers")[row].as_py(), dtype="int64")
    codes = np.frombuffer(batch.column("codes")[row].as_py(), dtype="int32").reshape(len(sizes), -1)
    squares = (integers[:, None] - np.repeat(entries, sizes, axis=0)) ** 2
    nearest, distances = [], []
    for part in _parts(len(sizes)):
        to_entries = np.zeros((codes.shape[1], entries.shape[1]), dtype="int64")
        for dimension in part:
            to_entries += squares[codes[dimension]]
        nearest.append(to_entries.argmin(axis=1))
        distances.append(to_entries.min(axis=1))
    return np.stack(nearest), np.stack(distances), integers, codes


def _summed(entries: np.ndarray):
    """A task that adds up, for each entry, the parts nearest to it."""

    def task(batches: Batches) -> Batches:
        totals, counts = np.zeros(entries.shape, dtype="int64"), np.zeros(entries.shape, dtype="int64")
        for batch in batches:
            for row in range(batch.num_rows):
                nearest, _, integers, codes = _nearest(batch, row, entries)
                for chosen, part in zip(nearest, _parts(len(entries))):
                    counts[part] += np.bincount(chosen, minlength=entries.shape[1])
                    for dimension in part:
                        weights = integers[codes[dimension]]
                        totals[dimension] += np.bincount(chosen, weights, entries.shape[1]).astype("int64")
        dimensions, chosen = np.nonzero(counts)
        columns = [dimensions.astype("int32"), chosen.astype("int32"), totals[dimensions, chosen], counts[dimensions, chosen]]
        yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["dimension", "entry", "total", "vectors"])

    return task


def _encoded(entries: np.ndarray):
    def task(batches: Batches) -> Batches:
        for batch in batches:
            for row in range(batch.num_rows):
                nearest, distances, _, _ = _nearest(batch, row, entries)
                codes = pa.array([code.tobytes() for code in nearest.T.astype("uint8")], pa.binary())
                columns = [batch.column(name)[row].values for name in ("vec_id", "label")]
                yield pa.RecordBatch.from_arrays(
                    [*columns, codes, pa.array(distances.sum(axis=0))], ["vec_id", "label", "code", "error"]
                )

    return task
