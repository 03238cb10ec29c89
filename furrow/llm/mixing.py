"""Mixing sources to target weights by thresholds on a hash of each document."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from furrow.llm.storage import stored

#: How often a mix may repeat a source.
MOST_REPEATS = 3
#: Bits of the document hash, and those that one level of the histogram tells apart.
HASH_BITS, LEVEL_BITS = 62, 12


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Add `target` to the table `source, source_size` (one row per source).

    Sources in code point order, null last, take the weights in turn and share the sum of all
    sizes. A target stops at `MOST_REPEATS` times its source's size, and the rest goes to the
    others by weight. That is one water level: sorted by size per weight, the sources filled to
    their limit come first, and the level follows from running sums.
    """
    in_order = Window.orderBy(F.col("source").isNull(), "source")
    turn = (F.row_number().over(in_order) - 1) % len(weights)
    limits = sizes.select(
        "source",
        "source_size",
        F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")).alias("weight"),
        (F.col("source_size") * MOST_REPEATS).alias("limit"),
    )
    filling = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").isNull(), "source")
    so_far = filling.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    filled = F.coalesce(F.sum("limit").over(so_far), F.lit(0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(so_far), F.lit(0))
    levels = limits.withColumn("level", (F.sum("source_size").over(everything) - filled) / open_weight)
    # The first source in that order whose share stays within its limit sets the level; the
    # values at later sources are no greater.
    reached = F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("level"))
    return levels.withColumn("level", F.max(reached).over(everything)).select(
        "source",
        "source_size",
        F.least(F.col("limit").cast("double"), F.coalesce(F.col("level") * F.col("weight"), F.lit(0.0))).alias("target"),
    )


def mix(docs: DataFrame, seed: int = 0) -> DataFrame:
    """Per document `doc_id, size, source_size, target, taken`, with `source`.

    A document's size is its number of words. A source whose target is r times its size takes
    every document floor(r) times, and once more those whose hash lies below a threshold. The
    thresholds are nested: a greater target keeps what a smaller one takes. A histogram over the
    leading bits of the hash finds the bucket in which a source's budget ends, and only that
    bucket is counted again by the bits that follow; no documents are sorted.

    A null text has size 0 and takes nothing; null sources are a source of their own. Rows that
    repeat a document id share its hash and are taken together, so reruns agree. An empty table
    gives an empty result; other columns are ignored.
    """
    sized = stored(
        docs.select(
            "doc_id",
            "source",
            word_count(F.col("text")).alias("size"),
            F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 64 - HASH_BITS).alias("hash"),
        ),
        "document-sizes",
    )
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")))
    repeats = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    budgets = stored(
        targets.withColumn("whole", F.floor(repeats))
        .withColumn("budget", F.col("target") - F.col("whole") * F.col("source_size"))
        .withColumn("below", F.lit(0).cast("long")),
        "mix-targets",
    )
    shift = HASH_BITS
    while shift > 0:
        budgets, shift = _refined(sized, budgets, shift, max(0, shift - LEVEL_BITS))
    extra = (F.col("hash") < F.col("below")).cast("long")
    return _with_source(sized, budgets).select(
        "doc_id", "source", "size", "source_size", "target", (F.col("size") * (F.col("whole") + extra)).alias("taken")
    )


def _with_source(docs: DataFrame, sources: DataFrame) -> DataFrame:
    sources = sources.withColumnRenamed("source", "of_source")
    return docs.join(sources, F.col("source").eqNullSafe(F.col("of_source"))).drop("of_source")


def _refined(sized: DataFrame, budgets: DataFrame, shift: int, finer: int) -> tuple[DataFrame, int]:
    """Move each source's threshold `below` up to the finer bucket in which its budget ends.

    `below` is the start of the source's boundary bucket, whose hashes agree in all bits above
    `shift`; `budget` is what the source may still take from there on.
    """
    boundary = _with_source(sized.where("size > 0"), budgets.select("source", "below", "budget")).where(
        (F.col("hash") >= F.col("below")) & (F.shiftright(F.col("hash"), shift) == F.shiftright(F.col("below"), shift))
    )
    counts = boundary.groupBy("source", "budget", F.shiftright("hash", finer).alias("bucket")).agg(F.sum("size").alias("words"))
    through = F.sum("words").over(Window.partitionBy("source").orderBy("bucket"))
    # A bucket is taken whole while it fits; at the last level, also if that ends nearer the target.
    slack = F.col("words") / 2 if finer == 0 else F.lit(0)
    fits = F.col("through") - slack <= F.col("budget")
    moved = (
        counts.withColumn("through", through)
        .groupBy(F.col("source").alias("of_source"))
        .agg(
            F.coalesce(F.sum(F.when(fits, F.col("words"))), F.lit(0)).alias("used"),
            F.min(F.when(~fits, F.col("bucket"))).alias("next"),
            F.max("bucket").alias("last"),
        )
    )
    start = F.coalesce(F.col("next"), F.col("last") + 1)
    refined = budgets.join(moved, F.col("source").eqNullSafe(F.col("of_source")), "left").select(
        "source",
        "source_size",
        "target",
        "whole",
        (F.col("budget") - F.coalesce(F.col("used"), F.lit(0))).alias("budget"),
        F.coalesce(F.shiftleft(start, finer), F.col("below")).alias("below"),
    )
    return stored(refined, "mix-thresholds"), finer
