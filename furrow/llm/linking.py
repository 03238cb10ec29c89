"""Links between similar items: exact checks inside groups of candidates, and what follows.

Items with equal content form one node, with the number of its copies. A node is a 64-bit hash.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.llm.components import components
from furrow.llm.storage import stored

#: Nodes of a large group that are compared with each other, or with as many others, in one step.
BLOCK = 400
#: Rows that a task gathers at once: many small groups, or one pair of blocks.
TASK_ROWS = 2_000


def linked_in_groups(members: DataFrame, similar: Callable[[pa.Table], np.ndarray]) -> DataFrame:
    """Compare all nodes of each group and return `node, links, root`, never the pairs.

    `members` holds `candidates` (the group), `node`, `copies` and what `similar` reads. That
    function gets the rows of some nodes and returns the symmetric matrix of their links. `links`
    counts the linked items, copies included. `root` is a node in reach, so the rows `node, root`
    keep all components. Large groups are cut into blocks, and each pair of blocks is a unit of
    work of its own; small groups share a task.
    """
    sizes = members.groupBy("candidates").agg(F.count("*").alias("nodes")).where("nodes > 1")
    blocks = F.ceil(F.col("nodes") / BLOCK).cast("int")
    low, high = F.least("block", "partner"), F.greatest("block", "partner")
    units = stored(
        members.join(sizes, "candidates")
        .withColumn("block", F.pmod(F.xxhash64("node"), blocks).cast("int"))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .withColumn("unit", F.xxhash64("candidates", low, high))
        .withColumn("across", low < high)
        .drop("candidates", "nodes", "partner"),
        "candidates",
    )
    tasks = units.count() // TASK_ROWS + 1

    def compare(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("unit")
        found = [_links(rows.slice(a, b - a), similar) for a, b in _runs(np.asarray(rows["unit"]))]
        return pa.table(dict(zip(("node", "links", "root"), map(np.concatenate, zip(*found)))))

    return (
        units.withColumn("task", F.pmod("unit", F.lit(tasks)))
        .groupBy("task")
        .applyInArrow(compare, "node long, links long, root long")
    )


def _runs(values: np.ndarray) -> Iterator[tuple[int, int]]:
    """Start and end of each run of equal values."""
    borders = [0, *(np.flatnonzero(values[1:] != values[:-1]) + 1).tolist(), len(values)]
    return zip(borders, borders[1:])


def _links(rows: pa.Table, similar: Callable[[pa.Table], np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    nodes, copies, block = (np.asarray(rows[name]) for name in ("node", "copies", "block"))
    linked = similar(rows)
    np.fill_diagonal(linked, False)
    if rows["across"][0].as_py():  # pairs inside either block are another unit's work
        linked &= block[:, None] != block[None, :]
    roots = np.arange(len(nodes))
    while True:
        lower = np.minimum(roots, np.where(linked, roots[None, :], len(nodes)).min(axis=1))
        if (lower == roots).all():
            break
        roots = lower
    some = linked.any(axis=1)
    return nodes[some], (linked @ copies)[some], nodes[roots[some]]


def link_report(items: DataFrame, links: DataFrame, key: str) -> DataFrame:
    """`key, n_links, component_id, kept` for every item.

    `items` holds `key` and `node` (null: linked with nothing), `links` what `linked_in_groups`
    returns. Items of one node are linked with each other. `component_id` is the smallest key
    reachable by links, and the item that has it is kept.
    """
    links = stored(links, "node-links")
    totals = links.groupBy("node").agg(F.sum("links").alias("links"))
    reached = components(links.select(F.col("node").alias("a"), F.col("root").alias("b")))
    nodes = items.where("node IS NOT NULL").groupBy("node").agg(F.count("*").alias("copies"), F.min(key).alias("lowest"))
    placed = nodes.join(reached, "node", "left").withColumn("component", F.coalesce("component", "node"))
    ids = placed.groupBy("component").agg(F.min("lowest").alias("component_id"))
    summary = placed.join(ids, "component").join(totals, "node", "left").select("node", "copies", "links", "component_id")
    return items.join(summary, "node", "left").select(
        key,
        F.coalesce(F.col("copies") - 1 + F.coalesce("links", F.lit(0)), F.lit(0)).alias("n_links"),
        F.coalesce("component_id", key).alias("component_id"),
        F.coalesce(F.col(key) == F.col("component_id"), F.lit(True)).alias("kept"),
    )
