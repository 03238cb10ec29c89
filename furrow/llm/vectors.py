"""Near copies among embeddings, found by p-stable hashing for the Euclidean distance."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from furrow.llm.linking import link_report, linked_in_groups
from furrow.llm.storage import stored

COSINE = 0.98
#: Hash tables, projections in each, and the width of their cells. Unit vectors with a cosine of
#: 0.98 are 0.2 apart and share a table's bucket with probability 0.25, so 32 tables miss one
#: such pair in 10,000.
TABLES, PROJECTIONS, WIDTH = 32, 8, 1.0


def near_vectors(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """Link vectors with equal labels whose cosine is at least `cosine`.

    Takes `vec_id, embedding, label` and returns per vector `vec_id, n_links, component_id, kept`
    as `link_report` states. Normalised vectors are projected on random normal directions, cut
    into cells, and bucketed in several tables by their cells; vectors that share a bucket are
    compared by cosine in double precision. Equal vectors are one node. Vectors that are null or
    zero, that hold null or non-finite components, or whose label is null link with nothing; so
    do vectors of different length. Other columns are ignored.
    """
    values = F.col("embedding").cast("array<double>")
    usable = (
        F.col("label").isNotNull()
        & F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists(values, lambda x: x != 0)
    )
    node = F.when(usable, F.xxhash64("label", F.size(values), values))
    items = stored(vectors.select("vec_id", "label", values.alias("embedding"), node.alias("node")), "vectors")
    nodes = items.where("node IS NOT NULL").groupBy("node").agg(
        F.first("label").alias("label"), F.first("embedding").alias("embedding"), F.count("*").alias("copies")
    )
    schema = "node long, copies long, unit_vector binary, buckets array<long>"
    bucketed = stored(nodes.mapInArrow(_buckets, schema), "vector-buckets")
    placed = bucketed.select("node", F.posexplode("buckets").alias("table", "candidates"))
    members = placed.join(_buckets_to_compare(placed), "candidates").join(bucketed, "node")
    return link_report(items.select("vec_id", "node"), linked_in_groups(members, _similar(cosine)), "vec_id")


def _buckets_to_compare(placed: DataFrame) -> DataFrame:
    """The `candidates` of buckets with several nodes; of buckets with the same nodes, the first table's.

    Near copies mostly meet in many tables without other company, and are compared once. Vectors
    are joined only to the buckets that are left.
    """
    contents = [F.bit_xor(F.xxhash64("node", F.lit(seed))).alias(f"contents_{seed}") for seed in (0, 1)]
    buckets = placed.groupBy("candidates").agg(F.count("*").alias("nodes"), F.first("table").alias("table"), *contents)
    alike = buckets.where("nodes > 1").groupBy("nodes", "contents_0", "contents_1")
    return alike.agg(F.min_by("candidates", "table").alias("candidates")).select("candidates")


def _buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    directions: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for batch in batches:
        units, buckets = [], []
        for label, vector in zip(batch.column("label").to_pylist(), batch.column("embedding")):
            vector = np.asarray(vector.values, dtype="float64")
            vector = vector / np.abs(vector).max()
            vector /= np.linalg.norm(vector)
            if len(vector) not in directions:
                random = np.random.default_rng(len(vector))
                shape = (TABLES * PROJECTIONS, len(vector))
                directions[len(vector)] = random.standard_normal(shape), random.uniform(0, WIDTH, shape[0])
            projected, shifts = directions[len(vector)]
            cells = np.floor((projected @ vector + shifts) / WIDTH).astype("int32").reshape(TABLES, PROJECTIONS)
            prefix = f"{label}/{len(vector)}/".encode()
            hashes = [xxh3_64_intdigest(prefix + row.tobytes(), seed=at) for at, row in enumerate(cells)]
            units.append(vector.tobytes())
            buckets.append(np.array(hashes, dtype="uint64").view("int64"))
        columns = [pa.array(units, pa.binary()), pa.array(buckets, pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(
            [batch.column("node"), batch.column("copies"), *columns], ["node", "copies", "unit_vector", "buckets"]
        )


def _similar(cosine: float):
    def similar(rows: pa.Table) -> np.ndarray:
        """Whose cosine reaches the limit, among pairs that share no earlier table's bucket."""
        units = np.stack([np.frombuffer(x, dtype="float64") for x in rows["unit_vector"].to_pylist()])
        linked = units @ units.T >= cosine
        buckets = np.asarray(rows["buckets"].combine_chunks().flatten()).reshape(len(units), -1)
        for earlier in buckets.T[: rows["table"][0].as_py()]:
            linked &= earlier[:, None] != earlier[None, :]
        return linked

    return similar
