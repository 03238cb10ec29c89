"""Leaderboards, best and worst farm, scorecards, extremes and category tops.

Ranking windows run only on per-farm rows (one row per farm), never on batches, so an
unpartitioned window is bounded by the number of farms.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from furrow.operators.metrics import exact_mean_sql
from furrow.operators.scores import absolute_score, score_band
from furrow.schema import MEASURES

# The eight leaderboards: (name, farm_metrics column, True when higher is better).
LEADERBOARDS: list[tuple[str, str, bool]] = [
    ("yield", "avg_yield_tonnes_per_ha", True),
    ("spoilage", "avg_spoilage_rate_pct", False),
    ("waste", "avg_waste_pct", False),
    ("satisfaction", "avg_satisfaction_score", True),
    ("pest", "avg_pest_risk_score", False),
    ("machinery", "avg_machinery_uptime_pct", True),
    ("defects", "avg_defect_rate_pct", False),
    ("delays", "delay_pct", False),
]
LEADERBOARD_COLUMN = {name: (col, high) for name, col, high in LEADERBOARDS}


def _value_order(value: Column, higher_is_better: bool) -> Column:
    return value.desc_nulls_last() if higher_is_better else value.asc_nulls_last()


def rank_metric(metrics: DataFrame, board: str) -> DataFrame:
    """One leaderboard: rank 1 is the best farm, rank N the worst; ties keep farm_id order,
    so the worst of a tie is the later farm; null values rank last."""
    column, high = LEADERBOARD_COLUMN[board]
    everyone = Window.partitionBy()
    ordered = everyone.orderBy(_value_order(F.col("value"), high), F.col("farm_id"))
    ranked = metrics.select("farm_id", F.col(column).alias("value")).withColumn("rank", F.row_number().over(ordered))
    return ranked.withColumn("is_best", F.col("rank") == 1).withColumn(
        "is_worst", F.col("rank") == F.count(F.lit(1)).over(everyone)
    )


def leaderboard_all_metrics(metrics: DataFrame) -> DataFrame:
    """All eight leaderboards as long rows (metric, farm_id, value, rank)."""
    rows = [
        F.struct(F.lit(name).alias("metric"), F.col(col).alias("value"),
                 (F.col(col) if high else -F.col(col)).alias("key"))
        for name, col, high in LEADERBOARDS
    ]
    long = metrics.select("farm_id", F.explode(F.array(*rows)).alias("r")).select("farm_id", "r.*")
    w = Window.partitionBy("metric").orderBy(F.col("key").desc_nulls_last(), F.col("farm_id"))
    return long.withColumn("rank", F.row_number().over(w)).select("metric", "farm_id", "value", "rank")


def with_performance(metrics: DataFrame) -> DataFrame:
    return metrics.withColumn("score", absolute_score())


def rank_performance(metrics: DataFrame) -> DataFrame:
    scored = with_performance(metrics)
    w = Window.partitionBy().orderBy(F.col("score").desc_nulls_last(), F.col("farm_id"))
    return scored.select(
        "farm_id", "score", F.row_number().over(w).alias("rank"), score_band(F.col("score")).alias("band")
    )


def _pick_farm(metrics: DataFrame, best: bool) -> DataFrame:
    scored = with_performance(metrics)
    order = F.col("score").desc_nulls_last() if best else F.col("score").asc_nulls_last()
    return scored.orderBy(order, F.col("farm_id")).limit(1).select(
        "farm_id", "score",
        F.col("avg_yield_tonnes_per_ha").alias("avg_yield"),
        F.col("avg_spoilage_rate_pct").alias("avg_spoilage"),
        F.col("avg_waste_pct").alias("avg_waste"),
        F.col("avg_satisfaction_score").alias("avg_satisfaction"),
    )


def best_farm(metrics: DataFrame) -> DataFrame:
    """The first farm (by farm_id) with the highest performance score."""
    return _pick_farm(metrics, best=True)


def worst_farm(metrics: DataFrame) -> DataFrame:
    """The first farm (by farm_id) with the lowest performance score."""
    return _pick_farm(metrics, best=False)


def farm_scorecard(metrics: DataFrame) -> DataFrame:
    scored = with_performance(metrics)
    return scored.select(
        "farm_id", "score", score_band(F.col("score")).alias("band"),
        F.col("avg_yield_tonnes_per_ha").alias("avg_yield"),
        F.col("avg_spoilage_rate_pct").alias("avg_spoilage"),
        F.col("avg_defect_rate_pct").alias("avg_defects"),
        F.col("avg_waste_pct").alias("avg_waste"),
        F.col("avg_satisfaction_score").alias("avg_satisfaction"),
        F.col("avg_pest_risk_score").alias("avg_pest"),
        F.col("avg_machinery_uptime_pct").alias("avg_machinery"),
        "batch_count",
    )


def storage_conditions(metrics: DataFrame) -> DataFrame:
    return metrics.select(
        "farm_id",
        F.col("avg_storage_temperature_c").alias("avg_temp"),
        F.col("avg_humidity_pct").alias("avg_humidity"),
        F.col("avg_spoilage_rate_pct").alias("avg_spoilage"),
    )


def _result_rows(results: DataFrame, intent: str) -> DataFrame:
    """Each value column of `results` as a row of its own, named without `avg_`."""
    values = [F.struct(F.lit(c.removeprefix("avg_")).alias("metric"), F.col(c).cast("double").alias("value"))
              for c in results.columns if c not in ("farm_id", "band")]
    return results.select("farm_id", F.explode(F.array(*values)).alias("r")).select(
        F.lit(intent).alias("intent"), "farm_id", "r.*", F.lit(None).cast("int").alias("rank"))


def intent_results(metrics: DataFrame) -> DataFrame:
    """All result rows behind each answer intent: `intent, farm_id, metric, value, rank`.

    Leaderboards hold every farm with its rank. A question that was routed to an intent finds
    its whole answer by `intent`, and by `farm_id` too where it names a farm. Null values keep
    their rows; `rank` is null outside the leaderboards.
    """
    boards = leaderboard_all_metrics(metrics).select(
        F.concat(F.lit("rank_"), "metric").alias("intent"), "farm_id", "metric", "value", "rank")
    scores = rank_performance(metrics).select(
        F.lit("rank_performance").alias("intent"), "farm_id", F.lit("score").alias("metric"),
        F.col("score").alias("value"), "rank")
    return (
        boards.unionByName(scores)
        .unionByName(_result_rows(best_farm(metrics), "best_farm"))
        .unionByName(_result_rows(worst_farm(metrics), "worst_farm"))
        .unionByName(_result_rows(farm_scorecard(metrics), "farm_scorecard"))
        .unionByName(_result_rows(storage_conditions(metrics), "storage_conditions"))
    )


def process_defects(current: DataFrame) -> DataFrame:
    """The process type with the highest mean defects per farm (ties: smallest name)."""
    per_type = (
        current.filter(F.col("process_type").isNotNull())
        .groupBy("farm_id", "process_type")
        .agg(F.expr(f"{exact_mean_sql('defect_rate_pct')} AS avg_defects"))
        .filter(F.col("avg_defects").isNotNull())
    )
    top = per_type.groupBy("farm_id").agg(
        F.min(F.struct((-F.col("avg_defects")).alias("k"), F.col("process_type").alias("t"))).alias("top")
    )
    return top.select("farm_id", F.col("top.t").alias("process_type"), (-F.col("top.k")).alias("avg_defects"))


def worst_process(current: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Reported only when the worst type's mean defects exceed `threshold`."""
    return process_defects(current).filter(F.col("avg_defects") > threshold)


TOP_CATEGORY_ATTRIBUTES = ["process_type", "packaging_type", "transport_mode", "waste_type"]


def top_categories(current: DataFrame, top_n: int = 3) -> DataFrame:
    """Per farm: the `top_n` most frequent values of each category attribute, and the modal
    grade ('N/A', count 0, when the farm has none).

    Counts are aggregated per (farm, attribute, value) with partial aggregation; the top-n
    window then runs over distinct values only.
    """
    attrs = TOP_CATEGORY_ATTRIBUTES + ["grading_score"]
    long = current.select(
        "farm_id",
        F.explode(F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).alias("value")) for a in attrs])).alias("r"),
    ).select("farm_id", "r.attribute", "r.value")
    # null values are counted too (last in the order), so a farm without any grade still
    # has a grading row to turn into 'N/A' - one pass, no join back to the farm list
    counts = long.groupBy("farm_id", "attribute", "value").agg(F.count(F.lit(1)).alias("count"))
    w = Window.partitionBy("farm_id", "attribute").orderBy(
        F.col("value").isNull(), F.col("count").desc(), F.col("value"))
    ranked = counts.withColumn("pos", F.row_number().over(w))
    grade = F.col("attribute") == "grading_score"
    kept = ranked.filter((grade & (F.col("pos") == 1)) | (~grade & (F.col("pos") <= top_n) & F.col("value").isNotNull()))
    none = grade & F.col("value").isNull()
    return kept.select(
        "farm_id", "attribute", F.col("pos").cast("int").alias("pos"),
        F.when(none, F.lit("N/A")).otherwise(F.col("value")).alias("value"),
        F.when(none, F.lit(0).cast("long")).otherwise(F.col("count")).alias("count"),
    )


def metric_extremes(metrics: DataFrame) -> DataFrame:
    """Per metric: lowest and highest farm (smallest farm_id among ties) and the gap."""
    names = [(m, f"avg_{m}") for m in MEASURES] + [("delay_pct", "delay_pct")]
    long = metrics.select(
        "farm_id",
        F.explode(F.array(*[F.struct(F.lit(n).alias("metric"), F.col(c).alias("value")) for n, c in names])).alias("r"),
    ).select("farm_id", "r.metric", "r.value")
    has = F.col("value").isNotNull()
    g = long.groupBy("metric").agg(
        F.min(F.when(has, F.struct(F.col("value").alias("v"), F.col("farm_id").alias("f")))).alias("lo"),
        F.min(F.when(has, F.struct((-F.col("value")).alias("v"), F.col("farm_id").alias("f")))).alias("hi"),
    )
    return g.select(
        "metric",
        F.col("lo.f").alias("min_farm"), F.col("lo.v").alias("min_value"),
        F.col("hi.f").alias("max_farm"), (-F.col("hi.v")).alias("max_value"),
        ((-F.col("hi.v")) - F.col("lo.v")).alias("gap"),
    )


# Storage set points: (name, farm_metrics column, target, nearest when True else furthest).
SETPOINTS: list[tuple[str, str, float, bool]] = [
    ("temp_nearest", "avg_storage_temperature_c", 3.5, True),
    ("temp_furthest", "avg_storage_temperature_c", 3.5, False),
    ("humidity_nearest", "avg_humidity_pct", 80.0, True),
]


def setpoint_deviation(metrics: DataFrame) -> DataFrame:
    """Farms nearest to / furthest from the storage set points (ties: smaller farm_id)."""
    aggs = []
    for name, col, target, nearest in SETPOINTS:
        dev = F.abs(F.col(col) - target)
        key = dev if nearest else -dev
        aggs.append(F.min(F.when(F.col(col).isNotNull(),
                                 F.struct(key.alias("k"), F.col("farm_id").alias("f"), F.col(col).alias("v"),
                                          dev.alias("d")))).alias(name))
    g = metrics.agg(*aggs)
    rows = [F.struct(F.lit(name).alias("setpoint"), F.col(f"{name}.f").alias("farm_id"),
                     F.col(f"{name}.v").alias("value"), F.col(f"{name}.d").alias("deviation"))
            for name, *_ in SETPOINTS]
    return g.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
