"""Monthly crop-price series per farm and crop.

`clean_prices` fills bad batch prices from their neighbours in harvest order; `monthly_prices`
averages them per calendar month on a gap-free calendar; `series_eligibility` says which
series are long enough to model; `drift_forecast` is the closed-form random walk with drift.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from furrow.functions.numeric import finite_or_null
from furrow.operators.metrics import exact_mean_sql, known_crop_batches

ORDER = ["harvest_date", "source_file", "line_no"]
SERIES = ["farm_id", "crop"]
MIN_MONTHS = 12
Z95 = 1.959964


def clean_prices(current: DataFrame, crops: DataFrame) -> DataFrame:
    """One row per current batch of a listed crop with a harvest date: its modal price,
    or if missing (null, NaN, infinite) the last valid earlier price of the series in
    harvest order, or else the first valid later one.

    The fill is two-level so no window holds a whole series: rows are filled within their
    harvest day, then each day's last and first valid prices are carried across days by a
    window over the per-day table (one row per series and day). A later price counts only where
    no earlier one exists, so it is the first valid price of the whole frame, found in one pass.
    """
    rows = (
        known_crop_batches(current, crops)
        .filter(F.col("harvest_date").isNotNull())
        .select(*SERIES, "batch_id", *ORDER, finite_or_null("modal_price").alias("_p"))
        .withColumn("_day", F.to_date("harvest_date"))
    )
    in_day = Window.partitionBy(*SERIES, "_day").orderBy(*ORDER)
    rows = rows.withColumn(
        "_prev", F.last("_p", ignorenulls=True).over(in_day.rowsBetween(Window.unboundedPreceding, 0))
    ).withColumn(
        "_next", F.first("_p", ignorenulls=True).over(in_day.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    )
    valid = F.col("_p").isNotNull()
    key = F.struct(*[F.col(c) for c in ORDER])
    days = rows.groupBy(*SERIES, "_day").agg(
        F.max(F.when(valid, F.struct(key.alias("k"), F.col("_p").alias("p")))).getField("p").alias("_day_last"),
        F.min(F.when(valid, F.struct(key.alias("k"), F.col("_p").alias("p")))).getField("p").alias("_day_first"),
    )
    across = Window.partitionBy(*SERIES).orderBy("_day")
    days = days.select(
        *SERIES, "_day",
        F.last("_day_last", ignorenulls=True).over(across.rowsBetween(Window.unboundedPreceding, -1)).alias("_carry"),
        F.first("_day_first", ignorenulls=True).over(across.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("_ahead"),
    )
    filled = rows.join(days, [*SERIES, "_day"])
    price = F.coalesce("_p", "_prev", "_carry", "_next", "_ahead")
    return filled.select(*SERIES, "batch_id", "harvest_date", price.alias("price"))


def monthly_prices(clean: DataFrame) -> DataFrame:
    """Mean filled price per series and calendar month, from the series' first to last
    month; a month without batches takes the latest earlier month's price (observed false).
    Series without any valid price give no rows."""
    months = (
        clean.withColumn("month", F.trunc("harvest_date", "month").cast("date"))
        .groupBy(*SERIES, "month")
        .agg(F.expr(f"{exact_mean_sql('price')} AS price"))
        .filter(F.col("price").isNotNull())
    )
    w = Window.partitionBy(*SERIES).orderBy("month")
    with_next = months.withColumn("_next", F.lead("month").over(w))
    # each observed month also stands for the empty months up to the next observed one
    last = F.coalesce(F.add_months("_next", -1), F.col("month"))
    spread = with_next.select(
        *SERIES, "price", F.col("month").alias("_obs"),
        F.explode(F.sequence(F.col("month"), F.greatest(last, F.col("month")), F.expr("INTERVAL 1 MONTH"))).alias("month"),
    )
    return spread.select(*SERIES, F.col("month").cast("date").alias("month"), "price",
                         (F.col("month") == F.col("_obs")).alias("observed"))


def series_eligibility(monthly: DataFrame, min_months: int = MIN_MONTHS) -> DataFrame:
    g = monthly.groupBy(*SERIES).agg(
        F.count(F.lit(1)).cast("int").alias("months"),
        (F.min("price") == F.max("price")).alias("constant"),
    )
    return g.select(*SERIES, "months", (F.col("months") >= min_months).alias("eligible"), "constant")


def drift_forecast(monthly: DataFrame, eligibility: DataFrame, horizon: int = 6) -> DataFrame:
    """Random walk with drift for each eligible series: drift is the mean monthly change,
    sigma2 the mean squared deviation of the changes from it; h steps ahead the point is
    x_n + h * drift with a 95 % interval of +/- 1.959964 * sqrt(h * sigma2)."""
    eligible = eligibility.filter("eligible").select(*SERIES)
    series = monthly.join(eligible, SERIES, "left_semi")
    w = Window.partitionBy(*SERIES).orderBy("month")
    diffs = series.withColumn("_d", F.col("price") - F.lag("price").over(w))
    stats = diffs.groupBy(*SERIES).agg(
        F.max_by("price", "month").alias("_last"),
        F.max("month").alias("_last_month"),
        F.avg("_d").alias("_drift"),
        F.var_pop("_d").alias("_sigma2"),
    )
    steps = stats.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h"))
    point = F.col("_last") + F.col("h") * F.coalesce(F.col("_drift"), F.lit(0.0))
    width = Z95 * F.sqrt(F.col("h") * F.coalesce(F.col("_sigma2"), F.lit(0.0)))
    return steps.select(
        *SERIES, F.add_months("_last_month", F.col("h")).alias("month"),
        point.alias("predicted"), (point - width).alias("lower"), (point + width).alias("upper"),
    )


def price_volatility(monthly: DataFrame) -> DataFrame:
    """How unstable each farm-crop price series is: months, mean monthly price, standard
    deviation of the monthly price and of its month-to-month change, and the coefficient of
    variation (price spread over mean). A window over one series' months (bounded by the
    calendar) gives the changes; the rest is one aggregate per series."""
    w = Window.partitionBy(*SERIES).orderBy("month")
    changes = monthly.withColumn("_change", F.col("price") - F.lag("price").over(w))
    g = changes.groupBy(*SERIES).agg(
        F.count(F.lit(1)).cast("int").alias("months"),
        F.avg("price").alias("mean_price"),
        F.stddev_samp("price").alias("price_std"),
        F.stddev_samp("_change").alias("change_std"),
    )
    return g.withColumn("cv", F.try_divide(F.col("price_std"), F.col("mean_price")))
