"""How farms and loads develop: monthly KPIs, restatements, differences between loads, mergeable totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from furrow.functions.numeric import finite_or_null
from furrow.operators.metrics import farm_kpis
from furrow.schema import BATCH_COLUMNS, VERSION_ORDER
from furrow.sources.batches import clean_doubles

#: Bits of the distinct-count sketch (error about 0.8 %) and size of the quantile sketch (0.7 %).
DISTINCT_BITS, QUANTILE_SIZE = 14, 400


def month_of(column: str) -> F.Column:
    return F.trunc(F.col(column).cast("date"), "month")


def monthly_kpis(batches: DataFrame) -> DataFrame:
    """`farm_id, month, metric, value`: each farm's KPIs over the batches harvested in a month."""
    kpis = farm_kpis(batches.withColumn("month", month_of("harvest_date")).where("month IS NOT NULL"), "month")
    metrics = [c for c in kpis.columns if c not in ("farm_id", "month")]
    wide = kpis.select("farm_id", "month", *[F.col(c).cast("double").alias(c) for c in metrics])
    return wide.unpivot(["farm_id", "month"], metrics, "metric", "value")


def farm_trends(current: DataFrame) -> DataFrame:
    """Monthly KPIs beside those of the same month a year earlier (null where the farm had no batch)."""
    months = monthly_kpis(current)
    earlier = months.select("farm_id", F.add_months("month", 12).alias("month"), "metric", F.col("value").alias("year_ago"))
    return months.join(earlier, ["farm_id", "month", "metric"], "left").select("farm_id", "month", "metric", "value", "year_ago")


def kpi_restatements(landed: DataFrame, days: int = 30) -> DataFrame:
    """Monthly KPIs as `reported` when the month was closed and as `restated` by all later rows.

    A month closes `days` days after the next one begins. A version of a batch was reported if it
    had arrived by then and the version that replaced it had not, so one ordered pass over a
    batch's few versions serves all months.
    """
    versions = Window.partitionBy("batch_id").orderBy(*VERSION_ORDER)
    closed = F.date_add(F.add_months(month_of("harvest_date"), 1), days).cast("timestamp_ntz")
    rows = clean_doubles(landed).withColumn("_replaced_at", F.lead("ingested_at").over(versions)).withColumn("_closed", closed)
    open_end = F.col("_replaced_at").isNull()
    reported = rows.where((F.col("ingested_at") < F.col("_closed")) & (open_end | (F.col("_replaced_at") >= F.col("_closed"))))
    then = monthly_kpis(reported).withColumnRenamed("value", "reported")
    now = monthly_kpis(rows.where(open_end)).withColumnRenamed("value", "restated")
    return then.join(now, ["farm_id", "month", "metric"], "full").select("farm_id", "month", "metric", "reported", "restated")


def batch_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """The feed that turns one load into another: `batch_id, change, changed_columns, row`.

    Both loads hold one row per batch. `change` is `added`, `withdrawn` or `changed`;
    `changed_columns` names in alphabetical order what differs, apart from where and when a row was loaded.
    `row` holds the new values (null when withdrawn).
    """
    compared = sorted(set(BATCH_COLUMNS) - {"batch_id", *VERSION_ORDER})
    sides = [load.select("batch_id", F.struct(*BATCH_COLUMNS).alias(name)) for load, name in ((old, "old"), (new, "row"))]
    differing = F.expr(f"array_compact(array({', '.join(f'''IF(old.{c} <=> row.{c}, NULL, '{c}')''' for c in compared)}))")
    change = F.when(F.col("old").isNull(), "added").when(F.col("row").isNull(), "withdrawn").when(F.size("_names") > 0, "changed")
    joined = sides[0].join(sides[1], "batch_id", "full").withColumn("_names", differing).withColumn("change", change)
    names = F.when(F.col("change") == "changed", F.array_join("_names", ","))
    return joined.where("change IS NOT NULL").select("batch_id", "change", names.alias("changed_columns"), "row")


def apply_changes(old: DataFrame, changes: DataFrame) -> DataFrame:
    """The new load, from the old one and its feed."""
    kept = old.join(changes.select("batch_id"), "batch_id", "left_anti").select(*BATCH_COLUMNS)
    return kept.unionByName(changes.where("row IS NOT NULL").select("row.*"))


def storage_occupancy(current: DataFrame) -> DataFrame:
    """`farm_id, day, batches_in_store` for each day with a batch in store, up to the latest harvest day.

    A batch counts from its harvest day for its storage days, a part of a day as a whole one. Each
    batch gives one arrival and one departure; running sums over a farm's days with any of these
    give the number in store, and only the days between are filled.
    """
    days = current.select("farm_id", F.col("harvest_date").cast("date").alias("day"), F.ceil("storage_days").alias("length"))
    last = days.agg(F.max("day").alias("last"))  # one row
    stored = days.where("length > 0 AND day IS NOT NULL").crossJoin(F.broadcast(last))
    leaves = F.date_add("day", F.least(F.col("length"), F.datediff("last", "day") + 1).cast("int"))
    moves = F.inline(F.array(F.struct(F.col("day"), F.lit(1).alias("n")), F.struct(leaves.alias("day"), F.lit(-1).alias("n"))))
    changes = stored.select("farm_id", moves).groupBy("farm_id", "day").agg(F.sum("n").alias("n"))
    of_farm = Window.partitionBy("farm_id").orderBy("day")
    spans = changes.select(
        "farm_id", "day", F.lead("day").over(of_farm).alias("next"), F.sum("n").over(of_farm).alias("batches_in_store")
    ).where("batches_in_store > 0")
    return spans.select("farm_id", F.explode(F.sequence("day", F.date_sub("next", 1))).alias("day"), "batches_in_store")


def price_at_arrival(current: DataFrame, crops: DataFrame, monthly: DataFrame) -> DataFrame:
    """Each batch with the last monthly price of its farm and crop known when it landed.

    A month's price is known once the month is over, so only the month of arrival matters. The
    price for each such month is found on the small monthly table, and batches join it by
    equality; no batch is compared with a series of prices.
    """
    names = crops.select("crop", F.col("crop").alias("_type"))
    batches = current.select("batch_id", "farm_id", F.lower("crop_type").alias("_type"), month_of("ingested_at").alias("at"))
    batches = batches.join(names, "_type", "left").drop("_type")
    known = F.struct(F.col("month").alias("price_month"), F.col("price").alias("known_price"))
    prices = monthly.where("observed").select("farm_id", "crop", F.add_months("month", 1).alias("at"), known.alias("known"))
    arrivals = batches.where("crop IS NOT NULL").select("farm_id", "crop", "at").distinct()
    series = Window.partitionBy("farm_id", "crop").orderBy("at")
    latest = (
        prices.withColumn("arrival", F.lit(False))
        .unionByName(arrivals.withColumn("arrival", F.lit(True)), allowMissingColumns=True)
        .withColumn("known", F.last("known", ignorenulls=True).over(series))
        .where("arrival")
        .select("farm_id", "crop", "at", "known.*")
    )
    return batches.join(latest, ["farm_id", "crop", "at"], "left").select("batch_id", "farm_id", "crop", "price_month", "known_price")


def add_load(landed: DataFrame, crops: DataFrame, path: str) -> None:
    """Store a load's summaries per farm, crop and month beside those of earlier loads at `path`."""
    crop = crops.select("crop", F.col("crop").alias("_type"))
    rows = landed.select("batch_id", "farm_id", F.lower("crop_type").alias("_type"), month_of("harvest_date").alias("month"),
                         finite_or_null("yield_tonnes_per_ha").alias("value"))
    rows.join(crop, "_type", "left").groupBy("farm_id", "crop", "month").agg(
        F.count(F.lit(1)).alias("landed_rows"),
        F.hll_sketch_agg("batch_id", DISTINCT_BITS).alias("batches"),
        F.kll_sketch_agg_double("value", QUANTILE_SIZE).alias("yields"),
    ).write.mode("append").parquet(path)


def kpi_rollup(spark: SparkSession, path: str) -> DataFrame:
    """Rows, distinct batches and median yield by farm, crop and month with totals.

    `level` tells how many of the three columns a row is grouped by. Everything comes from the
    summaries at `path`; landed rows are not read again.
    """
    merged = spark.read.parquet(path).rollup("farm_id", "crop", "month").agg(
        (3 - F.bit_count(F.grouping_id())).alias("level"),
        F.sum("landed_rows").alias("landed_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("batches")).alias("distinct_batches"),
        F.kll_merge_agg_double("yields", QUANTILE_SIZE).alias("yields"),
    )
    median = F.when(F.kll_sketch_get_n_double("yields") > 0, F.kll_sketch_get_quantile_double("yields", F.lit(0.5)))
    return merged.select("level", "farm_id", "crop", "month", "landed_rows", "distinct_batches", median.alias("median_yield"))
