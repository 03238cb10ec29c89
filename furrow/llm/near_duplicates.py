"""Documents that share most of their word n-grams, found by MinHash banding."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from furrow.llm.components import components
from furrow.llm.hashing import window_hashes, word_hashes, words_of
from furrow.llm.linking import link_report, linked_in_groups
from furrow.llm.storage import stored

SHINGLE_WORDS, SIMILARITY, RECALL = 5, 0.8, 0.999
#: Most MinHash values of a document, and columns of shingles that are compared at once.
MOST_HASHES, COLUMNS = 256, 4_096


def banding(similarity: float, recall: float, most_hashes: int = MOST_HASHES) -> tuple[int, int]:
    """Bands and rows per band that find pairs at `similarity` with probability `recall`.

    More rows let fewer unlike pairs through; the most rows that fit `most_hashes` are taken.
    """
    for rows in range(most_hashes, 0, -1):
        missed = math.log1p(-(similarity**rows)) if similarity < 1 else -math.inf
        bands = max(1, math.ceil(math.log(1 - recall) / missed)) if missed else most_hashes + 1
        if bands * rows <= most_hashes:
            return bands, rows
    raise ValueError("most_hashes is too small for this recall")


def shingles(words: list[bytes], length: int = SHINGLE_WORDS) -> np.ndarray:
    """The distinct n-gram hashes of a text in rising order; a shorter text is one n-gram."""
    return np.unique(window_hashes(word_hashes(words), max(1, min(length, len(words)))))


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """Join documents whose sets of five-word n-grams have a Jaccard similarity of `similarity`.

    Returns per document `doc_id, n_links` (other documents linked directly, copies included),
    `component_id` (the smallest id reachable by links) and `kept` (it has that id).

    Documents with equal n-gram sets are one node, so copies are never paired. Nodes that share a
    band hash are candidates of each other; the groups that candidates form are checked on the
    full n-gram sets, in blocks. Texts without words (null or blank) are linked with nothing and
    kept. Rows with the same id and text count as copies and are kept or dropped together. Other
    columns are ignored.
    """
    bands, rows = banding(similarity, recall)
    docs = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    signed = stored(
        docs.mapInArrow(_signatures(bands, rows), f"doc_id {kind}, row long, node long, bands array<long>"), "signatures"
    )
    nodes = signed.where("node IS NOT NULL").groupBy("node").agg(F.min("row").alias("row"), F.count("*").alias("copies"))

    buckets = signed.select("node", F.explode("bands").alias("band"))
    shared = buckets.groupBy("band").agg(F.min("node").alias("lowest"), F.max("node").alias("highest"))
    meetings = buckets.join(shared.where("lowest < highest"), "band")
    groups = components(meetings.select(F.col("node").alias("a"), F.col("lowest").alias("b")))
    # The smallest node of a group has no row of its own among the components.
    groups = groups.union(groups.select("component", "component")).distinct()

    members = groups.withColumnRenamed("component", "candidates").join(nodes, "node")
    texts = docs.select("row", "text").join(members, "row").dropDuplicates(["node"]).drop("row")
    return link_report(signed.select("doc_id", "node"), linked_in_groups(texts, _similar(similarity)), "doc_id")


def _signatures(bands: int, rows: int):
    random = np.random.default_rng(7)
    factors = random.integers(0, 2**31, (bands * rows, 1), dtype="uint32") * np.uint32(2) + np.uint32(1)
    offsets = random.integers(0, 2**32, (bands * rows, 1), dtype="uint32")

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, signatures = [], []
            for words in words_of(batch.column("text")):
                if not words:
                    nodes.append(None)
                    signatures.append(None)
                    continue
                grams = shingles(words)
                nodes.append(int(np.int64(np.uint64(xxh3_64_intdigest(grams.tobytes())).view("int64"))))
                values, lowest = (grams >> np.uint64(32)).astype("uint32"), None
                for part in np.array_split(values, len(values) // 4_096 + 1):
                    least = (factors * part + offsets).min(axis=1)
                    lowest = least if lowest is None else np.minimum(lowest, least)
                lowest = lowest.reshape(bands, rows)
                signatures.append(
                    np.array([xxh3_64_intdigest(band.tobytes(), seed=at) for at, band in enumerate(lowest)], "uint64").view("int64")
                )
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    batch.column("row"),
                    pa.array(nodes, pa.int64()),
                    pa.array(signatures, pa.list_(pa.int64())),
                ],
                ["doc_id", "row", "node", "bands"],
            )

    return sign


def _similar(similarity: float):
    def similar(rows: pa.Table) -> np.ndarray:
        """Whose n-gram sets are at least `similarity` alike, by counts of shared n-grams."""
        sets = [shingles(words) for words in words_of(rows["text"].combine_chunks())]
        sizes = np.array([len(grams) for grams in sets], dtype="float32")
        owners = np.repeat(np.arange(len(sets)), sizes.astype(int))
        _, columns, owned = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        # N-grams that stand in one set alone are in no intersection.
        places = np.cumsum(owned > 1) - 1
        of_some = owned[columns] > 1
        owners, columns = owners[of_some], places[columns[of_some]]
        order = np.argsort(columns, kind="stable")
        owners, columns = owners[order], columns[order]
        common = np.zeros((len(sets), len(sets)), dtype="float32")
        for first in range(0, int(columns[-1]) + 1 if len(columns) else 0, COLUMNS):
            a, b = np.searchsorted(columns, [first, first + COLUMNS])
            holds = np.zeros((len(sets), COLUMNS), dtype="float32")
            holds[owners[a:b], columns[a:b] - first] = 1
            common += holds @ holds.T
        return common >= similarity * (sizes[:, None] + sizes[None, :] - common) - 1e-3

    return similar
