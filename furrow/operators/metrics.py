"""Per-farm aggregates over current batches.

`farm_metrics` is the hub: one hash aggregate by farm_id (partial aggregation before the
shuffle, so the shuffle carries one row per farm per task however skewed the farms are).
Scores, leaderboards and findings are expressions over its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from furrow.functions.numeric import decimal_text, safe_ratio
from furrow.schema import MEASURES, SECTIONS, check_section, stage_columns


def _delay_pct() -> Column:
    """sum(flag) / rows * 100; null flags count in the denominator, all-null gives 0."""
    return (F.coalesce(F.sum("delivery_delay_flag"), F.lit(0)).cast("double") / F.count(F.lit(1)) * 100).alias("delay_pct")


def _total_inventory() -> Column:
    return F.coalesce(F.sum("retail_inventory_units"), F.lit(0.0)).alias("total_inventory")


def exact_mean_sql(column: str) -> str:
    """SQL text for a mean computed on exact decimals, then rounded once to a double.

    Summing doubles in task order leaves the last bits of a mean to chance, so two farms
    whose means are equal could rank either way. Batch measures carry few decimals, so
    summing them as DECIMAL(38, 12) is exact; equal means give equal doubles and ties fall
    to farm_id order deterministically.
    """
    return f"CAST(avg(CAST({column} AS DECIMAL(38, 12))) AS DOUBLE)"


def farm_metric_aggregates() -> list[Column]:
    """The aggregates of farm_metrics, for use inside larger aggregates."""
    return [
        F.count(F.lit(1)).alias("batch_count"),
        _total_inventory(),
        _delay_pct(),
        *[F.expr(f"{exact_mean_sql(m)} AS avg_{m}") for m in MEASURES],
    ]


def farm_metrics(current: DataFrame) -> DataFrame:
    """Mean of all 29 stage measures per farm, with batch count, total inventory and delay %."""
    return current.groupBy("farm_id").agg(*farm_metric_aggregates())


def farm_kpis(current: DataFrame, *by: str) -> DataFrame:
    """The twelve dashboard KPIs per farm, and per further columns in `by`.

    `total_production` is the mean yield, as the dashboard labels it.
    """
    return current.groupBy("farm_id", *by).agg(
        F.avg("yield_tonnes_per_ha").alias("total_production"),
        F.avg("spoilage_rate_pct").alias("avg_spoilage"),
        F.avg("defect_rate_pct").alias("avg_defects"),
        _delay_pct(),
        _total_inventory(),
        F.avg("waste_pct").alias("avg_waste"),
        F.avg("satisfaction_score").alias("avg_satisfaction"),
        F.avg("segregation_accuracy_pct").alias("avg_segregation"),
        F.count(F.lit(1)).alias("batch_count"),
        F.avg("pest_risk_score").alias("avg_pest"),
        F.avg("machinery_uptime_pct").alias("avg_machinery"),
        F.avg("harvest_robot_uptime_pct").alias("avg_harvest_uptime"),
    )


def production_summary(current: DataFrame) -> DataFrame:
    """Mean yield per farm and crop as written, with the crop's first-appearance rank in file order."""
    per_crop = (
        current.filter(F.col("crop_type").isNotNull())
        .groupBy("farm_id", "crop_type")
        .agg(F.avg("yield_tonnes_per_ha").alias("avg_yield"),
             F.min(F.struct("source_file", "line_no")).alias("_first"))
    )
    w = Window.partitionBy("farm_id").orderBy("_first")
    return per_crop.withColumn("first_rank", F.row_number().over(w)).drop("_first")


def storage_summary(current: DataFrame) -> DataFrame:
    return current.groupBy("farm_id").agg(
        F.avg("storage_temperature_c").alias("avg_temp"),
        F.avg("humidity_pct").alias("avg_humidity"),
        F.avg("spoilage_rate_pct").alias("avg_spoilage"),
        F.avg("predicted_shelf_life_days").alias("avg_shelf_life"),
    )


def processing_summary(current: DataFrame) -> DataFrame:
    """Farm totals (process_type null) and mean defects per non-null process type, in one
    grouping-sets aggregate."""
    g = current.groupingSets([["farm_id"], ["farm_id", "process_type"]], "farm_id", "process_type").agg(
        F.avg("defect_rate_pct").alias("avg_defects"),
        F.avg("machinery_uptime_pct").alias("_machinery"),
        F.avg("packaging_speed_units_per_min").alias("_speed"),
        F.grouping("process_type").alias("_total"),
    )
    g = g.filter((F.col("_total") == 1) | F.col("process_type").isNotNull())
    return g.select(
        "farm_id", "process_type", "avg_defects",
        F.when(F.col("_total") == 1, F.col("_machinery")).alias("avg_machinery"),
        F.when(F.col("_total") == 1, F.col("_speed")).alias("avg_packaging_speed"),
    )


def transportation_summary(current: DataFrame) -> DataFrame:
    return current.groupBy("farm_id").agg(
        F.avg("transport_distance_km").alias("avg_distance"),
        F.avg("fuel_usage_l_per_100km").alias("avg_fuel"),
        F.avg("delivery_time_hr").alias("avg_delivery_time"),
        _delay_pct(),
    )


def retail_summary(current: DataFrame) -> DataFrame:
    return current.groupBy("farm_id").agg(
        _total_inventory(),
        F.avg("sales_velocity_units_per_day").alias("avg_velocity"),
        F.avg("dynamic_pricing_index").alias("avg_pricing"),
        F.avg("waste_pct").alias("avg_waste"),
    )


def consumption_summary(current: DataFrame) -> DataFrame:
    return current.groupBy("farm_id").agg(
        F.avg("household_waste_kg").alias("avg_household_waste"),
        F.avg("recipe_accuracy_pct").alias("avg_recipe"),
        F.avg("satisfaction_score").alias("avg_satisfaction"),
    )


def waste_summary(current: DataFrame) -> DataFrame:
    """Farm totals (waste_type null) and batch counts per non-null waste type."""
    g = current.groupingSets([["farm_id"], ["farm_id", "waste_type"]], "farm_id", "waste_type").agg(
        F.avg("segregation_accuracy_pct").alias("_seg"),
        F.avg("upcycling_rate_pct").alias("_up"),
        F.avg("biogas_output_m3").alias("_bio"),
        F.count(F.lit(1)).alias("batch_count"),
        F.grouping("waste_type").alias("_total"),
    )
    g = g.filter((F.col("_total") == 1) | F.col("waste_type").isNotNull())
    total = F.col("_total") == 1
    return g.select(
        "farm_id", "waste_type",
        F.when(total, F.col("_seg")).alias("avg_segregation"),
        F.when(total, F.col("_up")).alias("avg_upcycling"),
        F.when(total, F.col("_bio")).alias("avg_biogas"),
        "batch_count",
    )


# Metrics each comparison section lists per farm, as (metric name, aggregate).
def _section_totals() -> dict[str, list[tuple[str, Column]]]:
    avg = F.avg
    return {
        "production": [("yield", avg("yield_tonnes_per_ha")), ("pest", avg("pest_risk_score")),
                       ("harvest_uptime", avg("harvest_robot_uptime_pct")), ("machinery", avg("machinery_uptime_pct"))],
        "storage": [("avg_temp", avg("storage_temperature_c")), ("avg_humidity", avg("humidity_pct")),
                    ("avg_spoilage", avg("spoilage_rate_pct")), ("avg_shelf_life", avg("predicted_shelf_life_days"))],
        "processing": [("avg_defects", avg("defect_rate_pct")), ("avg_machinery", avg("machinery_uptime_pct")),
                       ("avg_packaging_speed", avg("packaging_speed_units_per_min"))],
        "transportation": [("avg_distance", avg("transport_distance_km")), ("avg_fuel", avg("fuel_usage_l_per_100km")),
                           ("avg_delivery_time", avg("delivery_time_hr")), ("delay_pct", _delay_pct())],
        "retail": [("total_inventory", _total_inventory()), ("avg_velocity", avg("sales_velocity_units_per_day")),
                   ("avg_pricing", avg("dynamic_pricing_index")), ("avg_waste", avg("waste_pct"))],
        "consumption": [("avg_household_waste", avg("household_waste_kg")), ("avg_recipe", avg("recipe_accuracy_pct")),
                        ("avg_satisfaction", avg("satisfaction_score"))],
        "waste": [("avg_segregation", avg("segregation_accuracy_pct")), ("avg_upcycling", avg("upcycling_rate_pct")),
                  ("avg_biogas", avg("biogas_output_m3")), ("batch_count", F.count(F.lit(1)))],
    }


# Per-category breakdowns: section -> (category column, metric prefix, aggregate).
_BREAKDOWNS = {
    "production": ("crop_type", "yield:", lambda: F.avg("yield_tonnes_per_ha")),
    "processing": ("process_type", "avg_defects:", lambda: F.avg("defect_rate_pct")),
    "waste": ("waste_type", "batch_count:", lambda: F.count(F.lit(1))),
}


def section_comparison(current: DataFrame, section: str | None = None) -> DataFrame:
    """All farms side by side for a section (or every section when `section` is None), as
    long rows (farm_id, section, metric, value).

    Totals and breakdowns come from one grouping-sets aggregate: one pass and one shuffle
    over the batches whatever the number of sections.
    """
    sections = SECTIONS if section is None else [check_section(section)]
    totals = _section_totals()
    aggs: list[Column] = []
    total_metrics: list[tuple[str, str, str]] = []
    for s in sections:
        for i, (metric, expr) in enumerate(totals[s]):
            alias = f"_t_{s}_{i}"
            aggs.append(expr.cast("double").alias(alias))
            total_metrics.append((s, metric, alias))
    breakdowns = [(s, *_BREAKDOWNS[s]) for s in sections if s in _BREAKDOWNS]
    cats = [b[1] for b in breakdowns]
    for s, cat, prefix, fn in breakdowns:
        aggs.append(fn().cast("double").alias(f"_b_{s}"))
    sets = [["farm_id"]] + [["farm_id", c] for c in cats]
    g = current.groupingSets(sets, "farm_id", *cats).agg(*aggs, *[F.grouping(c).alias(f"_g_{c}") for c in cats])
    is_total = F.lit(True)
    for c in cats:
        is_total = is_total & (F.col(f"_g_{c}") == 1)
    rows: list[Column] = [
        F.when(is_total, F.struct(F.lit(s).alias("section"), F.lit(m).alias("metric"), F.col(a).alias("value")))
        for s, m, a in total_metrics
    ]
    for s, cat, prefix, _ in breakdowns:
        rows.append(F.when((F.col(f"_g_{cat}") == 0) & F.col(cat).isNotNull(),
                           F.struct(F.lit(s).alias("section"), F.concat(F.lit(prefix), F.col(cat)).alias("metric"),
                                    F.col(f"_b_{s}").alias("value"))))
    exploded = g.select("farm_id", F.explode(F.array_compact(F.array(*rows))).alias("r"))
    return exploded.select("farm_id", "r.section", "r.metric", "r.value")


def yield_variability(current: DataFrame) -> DataFrame:
    """Sample standard deviation of yield per farm, flagged above 30 % of the mean."""
    g = current.groupBy("farm_id").agg(
        F.avg("yield_tonnes_per_ha").alias("avg_yield"),
        F.stddev_samp("yield_tonnes_per_ha").alias("yield_std"),
    )
    return g.withColumn("high_variability", F.coalesce(F.col("yield_std") > 0.3 * F.col("avg_yield"), F.lit(False)))


def days_of_inventory(current: DataFrame) -> DataFrame:
    """Total inventory / (mean daily sales * batch count), only where sales are positive."""
    g = current.groupBy("farm_id").agg(
        _total_inventory(),
        F.avg("sales_velocity_units_per_day").alias("avg_velocity"),
        F.count(F.lit(1)).alias("batch_count"),
    )
    return g.withColumn(
        "days_of_inventory",
        F.when(F.col("avg_velocity") > 0,
               safe_ratio(F.col("total_inventory"), F.col("avg_velocity") * F.col("batch_count"))),
    )


def crop_breakdown(current: DataFrame) -> DataFrame:
    """Means per farm and crop as written (case and spaces matter)."""
    return (
        current.filter(F.col("crop_type").isNotNull())
        .groupBy("farm_id", "crop_type")
        .agg(
            F.avg("yield_tonnes_per_ha").alias("avg_yield"),
            F.avg("spoilage_rate_pct").alias("avg_spoilage"),
            F.avg("waste_pct").alias("avg_waste"),
            F.avg("defect_rate_pct").alias("avg_defects"),
            F.count(F.lit(1)).alias("batch_count"),
        )
    )


def known_crop_batches(current: DataFrame, crops: DataFrame) -> DataFrame:
    """Batches of a listed crop, matched as lower(crop_type) = crop without trimming.

    The planner broadcasts the crop list while its size allows it; the
    `crop` column is attached to each batch.
    """
    crop_names = crops.select(F.col("crop").alias("crop"))
    return current.withColumn("crop", F.lower("crop_type")).join(crop_names, "crop", "inner")


def crop_history(current: DataFrame, crops: DataFrame) -> DataFrame:
    """Track record of each farm with each known crop."""
    return (
        known_crop_batches(current, crops)
        .groupBy("farm_id", "crop")
        .agg(
            F.expr(f"{exact_mean_sql('yield_tonnes_per_ha')} AS avg_yield"),
            F.expr(f"{exact_mean_sql('spoilage_rate_pct')} AS avg_spoilage"),
            F.expr(f"{exact_mean_sql('defect_rate_pct')} AS avg_defects"),
            F.expr(f"{exact_mean_sql('predicted_shelf_life_days')} AS avg_shelf_life"),
            F.expr(f"{exact_mean_sql('pest_risk_score')} AS avg_pest"),
            F.count(F.lit(1)).alias("batch_count"),
            F.max("harvest_date").alias("last_harvest"),
        )
    )


def chain_losses(current: DataFrame, crops: DataFrame) -> DataFrame:
    """Where each farm's harvest of a crop is lost: in storage, in transit or in retail.

    Each stage loses its percentage of what the one before left over, and the rest is delivered;
    batches that lack one of the percentages are left out. The four shares of the summed yield
    add up to 100 and are null where that sum is 0. `worst_stage` is the stage that loses most,
    the earlier one of equals.
    """
    measures = ["yield_tonnes_per_ha", "spoilage_rate_pct", "spoilage_in_transit_pct", "waste_pct"]
    left = F.col("yield_tonnes_per_ha")
    tonnes = {"harvested": left}
    for stage, lost in zip(("storage", "transit", "retail"), measures[1:]):
        tonnes[stage] = left * F.col(lost) / 100
        left = left - tonnes[stage]
    tonnes["delivered"] = left
    sums = known_crop_batches(current, crops).dropna(subset=measures).groupBy("farm_id", "crop").agg(
        F.count(F.lit(1)).alias("batch_count"),
        # decimal sums do not depend on the order of the rows
        *[F.sum(t.cast("decimal(38,12)")).cast("double").alias(name) for name, t in tonnes.items()])
    most = F.greatest("storage", "transit", "retail")
    return sums.select(
        "farm_id", "crop", "batch_count",
        *[F.try_divide(F.col(s) * 100, F.col("harvested")).alias(f"{s}_loss_pct") for s in ("storage", "transit", "retail")],
        F.try_divide(F.col("delivered") * 100, F.col("harvested")).alias("delivered_pct"),
        F.when(F.col("harvested") == 0, None).when(F.col("storage") == most, "storage")
        .when(F.col("transit") == most, "transit").otherwise("retail").alias("worst_stage"))


def late_arrivals(current: DataFrame, days: float = 30) -> DataFrame:
    """Per farm: current batches landed more than `days` after harvest, and the longest lag."""
    # difference of the zone-free timestamps, independent of the session time zone
    lag = F.expr("timestampdiff(MICROSECOND, harvest_date, ingested_at)") / 86_400_000_000.0
    return (
        current.withColumn("_lag", lag)
        .groupBy("farm_id")
        .agg(
            F.count(F.lit(1)).alias("batch_count"),
            F.count(F.when(F.col("_lag") > days, 1)).alias("late_count"),
            F.max("_lag").alias("max_lag_days"),
        )
    )


def approx_yield_quantiles(current: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate yield quartiles per farm from a bounded-memory quantile sketch.

    `percentile_approx` keeps a Greenwald-Khanna summary per group (merged across tasks), so
    a farm of any size is summarised without a sort; each returned value is an actual yield
    whose rank is within n / accuracy of the exact rank.
    """
    y = F.col("yield_tonnes_per_ha")
    g = current.filter(y.isNotNull()).groupBy("farm_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(y, [0.25, 0.5, 0.75], accuracy).alias("_q"),
    )
    return g.select("farm_id", "n", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75"))


def approx_distinct_batches(landed: DataFrame, rsd: float = 0.01, exact_below: int = 200) -> DataFrame:
    """Rows and approximate distinct batch_id per farm over all landed rows.

    HyperLogLog++ (`approx_count_distinct`) gives the count in fixed memory per farm. Farms
    whose estimate is small are recounted exactly, so small counts carry no sketch error;
    that recount touches at most `exact_below`-ish distinct ids per farm.
    """
    est = landed.groupBy("farm_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("batch_id", rsd).alias("_approx"),
    )
    small = est.filter(F.col("_approx") < exact_below).select("farm_id")
    exact = (
        landed.join(small, "farm_id", "left_semi")
        .groupBy("farm_id")
        .agg(F.count_distinct("batch_id").alias("_exact"))
    )
    return (
        est.join(exact, "farm_id", "left")
        .select("farm_id", "rows", F.coalesce("_exact", "_approx").cast("long").alias("distinct_batches"))
    )


def stage_profile(current: DataFrame, stage: str) -> DataFrame:
    """Typical value per farm and stage column: the mean (two decimals, exact rounding) of a
    numeric column, the most frequent value of a text column (ties to the smallest).

    One pass: the stage columns are exploded into (column, text, number) rows and a
    grouping-sets aggregate yields both the per-column means and the per-value counts, with
    partial aggregation, so no group's values are ever held together. batch_id is unique
    among current batches, so every id is equally frequent and its mode is the smallest id.
    """
    cols = stage_columns(stage)
    types = dict(current.dtypes)
    text = {c for c in cols if types[c] == "string"}
    rows = []
    for c in cols:
        is_text = c in text and c != "batch_id"
        rows.append(F.struct(
            F.lit(c).alias("column_name"),
            (F.col(c) if is_text else F.lit(None).cast("string")).alias("txt"),
            (F.lit(None).cast("double") if c in text else F.col(c).cast("double")).alias("num"),
            (F.col(c) if c == "batch_id" else F.lit(None).cast("string")).alias("key"),
        ))
    long = current.select("farm_id", F.explode(F.array(*rows)).alias("r")).select("farm_id", "r.*")
    g = long.groupingSets([["farm_id", "column_name"], ["farm_id", "column_name", "txt"]],
                          "farm_id", "column_name", "txt").agg(
        F.expr(f"{exact_mean_sql('num')} AS mean"),
        F.min("key").alias("key"),
        F.count(F.lit(1)).alias("n"),
        F.grouping("txt").alias("_total"),
    )
    total = F.col("_total") == 1
    per = g.groupBy("farm_id", "column_name").agg(
        F.max(F.when(total, F.col("mean"))).alias("mean"),
        F.max(F.when(total, F.col("key"))).alias("key"),
        F.min(F.when(~total & F.col("txt").isNotNull(),
                     F.struct((-F.col("n")).alias("k"), F.col("txt").alias("v")))).alias("best"),
    )
    numeric = [c for c in cols if c not in text]
    value = (F.when(F.col("column_name") == "batch_id", F.col("key"))
             .when(F.col("column_name").isin(*numeric), decimal_text(F.col("mean"), 2)) if numeric else
             F.when(F.col("column_name") == "batch_id", F.col("key")))
    value = value.otherwise(F.col("best.v"))
    return per.select("farm_id", "column_name", value.alias("value"))
