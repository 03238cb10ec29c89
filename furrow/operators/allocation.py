"""Crop profitability and one-to-one crop allocation.

Scores every farm for every crop from its crop history (or fixed defaults for a crop it
never grew) and the crop's price, then allocates crops to farms by greedy matching: pairs
are walked by falling score (ties by farm_id, then crop order) and a pair is taken when
neither side is taken yet. This is the greedy matching, not the optimal assignment.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from furrow.functions.numeric import round_exact
from furrow.session import materialize

# Price used for a crop without a forecast and without a listed default price.
GENERIC_DEFAULT_PRICE = 1500.0

# Quality figures assumed for a crop the farm never grew: yield, spoilage, defects,
# shelf life and pest risk.
NO_HISTORY_DEFAULTS = {
    "avg_yield": 6.0,
    "avg_spoilage": 10.0,
    "avg_defects": 5.0,
    "avg_shelf_life": 14.0,
    "avg_pest": 30.0,
}


def effective_price(crops: DataFrame, forecast: DataFrame | None = None) -> DataFrame:
    """Per crop: `report_price` is the mean forecast price when there is one, else the
    crop's default; `scoring_price` also falls back to the default when the forecast is 0.

    `forecast` has columns (crop, mean_price); without it every forecast is null.
    """
    default = F.coalesce(F.col("default_price"), F.lit(GENERIC_DEFAULT_PRICE))
    base = crops.select("crop", "crop_ord", default.alias("default"))
    if forecast is None:
        base = base.withColumn("mean_price", F.lit(None).cast("double"))
    else:
        base = base.join(forecast.select("crop", "mean_price"), "crop", "left")
    fc = F.col("mean_price")
    return base.select(
        "crop", "crop_ord",
        F.coalesce(fc, F.col("default")).alias("report_price"),
        F.when(fc.isNotNull() & (fc != 0), fc).otherwise(F.col("default")).alias("scoring_price"),
    )


def farm_crop_grid(farms: DataFrame, crops: DataFrame, history: DataFrame) -> DataFrame:
    """Every registered farm with every crop, carrying its crop history or the defaults.

    The farm x crop product is the result itself, for crop lists of any length; history (one row per farm and grown crop) is a left equi-join.
    """
    grid = farms.select("farm_id").distinct().crossJoin(crops.select("crop", "crop_ord"))
    hist = history.select("farm_id", "crop", F.lit(True).alias("has_history"),
                          *[F.col(c) for c in NO_HISTORY_DEFAULTS])
    joined = grid.join(hist, ["farm_id", "crop"], "left")
    has = F.coalesce(F.col("has_history"), F.lit(False))
    return joined.select(
        "farm_id", "crop", "crop_ord", has.alias("has_history"),
        *[F.when(has, F.col(c)).otherwise(F.lit(d)).alias(c) for c, d in NO_HISTORY_DEFAULTS.items()],
    )


def crop_profitability(grid: DataFrame, prices: DataFrame) -> DataFrame:
    """score = max(0, p/1000*30 + Y*2 + (20-S)*1.5 + (10-D)*2 + L*0.8 + (50-P)*0.5); a null
    term scores the pair 0."""
    p = F.col("scoring_price")
    raw = (p / 1000 * 30 + F.col("avg_yield") * 2 + (20 - F.col("avg_spoilage")) * 1.5
           + (10 - F.col("avg_defects")) * 2 + F.col("avg_shelf_life") * 0.8 + (50 - F.col("avg_pest")) * 0.5)
    scored = grid.join(prices.select("crop", "scoring_price", "report_price"), "crop")
    return scored.select("farm_id", "crop", "crop_ord", F.greatest(F.lit(0.0), raw).alias("score"),
                         "has_history", "avg_yield", "report_price")


#: Turns of the matching that are planned before their result is computed and looked at.
TURNS = 3


def crop_allocation(scores: DataFrame) -> DataFrame:
    """Greedy one-to-one matching of farms and crops by falling score.

    With K crops at most K - 1 farms are taken before a crop is placed, so only the K best
    farms of a crop can win it; the others are left out before the matching.
    """
    n_crops = scores.select("crop").distinct().count()
    by_crop = Window.partitionBy("crop").orderBy(F.col("score").desc(), F.col("farm_id"))
    best = scores.withColumn("_r", F.row_number().over(by_crop)).filter(F.col("_r") <= n_crops)
    pairs = best.select("farm_id", "crop", "crop_ord", "score", F.lit(True).alias("waiting"))
    return match_pairs(pairs).filter("taken").select("farm_id", "crop", "score")


def match_pairs(pairs: DataFrame) -> DataFrame:
    """Mark as `taken` the pairs that a walk by falling score takes, among those `waiting`.

    Ties go to the smaller farm_id, then crop_ord. A pair that ranks first both for its farm and
    for its crop is taken by the walk whatever else it takes. So each turn takes all such pairs,
    and their farms and crops stop waiting. A turn takes at least one crop, so there are at most
    as many turns as crops. All work is windows over one farm's or one crop's pairs.
    """
    by_farm, by_crop = Window.partitionBy("farm_id"), Window.partitionBy("crop")
    best = [F.col("waiting").desc(), F.col("score").desc()]
    state = pairs.withColumn("taken", F.lit(False))
    while True:
        for _ in range(TURNS):
            state = (
                state.withColumn("_of_crop", F.row_number().over(by_crop.orderBy(*best, "farm_id")))
                .withColumn("_of_farm", F.row_number().over(by_farm.orderBy(*best, "crop_ord")))
                .withColumn("_won", F.col("waiting") & (F.col("_of_crop") == 1) & (F.col("_of_farm") == 1))
                .withColumn("_farm_gone", F.max("_won").over(by_farm))
                .withColumn("waiting", F.col("waiting") & ~F.col("_farm_gone") & ~F.max("_won").over(by_crop))
                .withColumn("taken", F.col("taken") | F.col("_won"))
                .select(*pairs.columns, "taken")
            )
        state = materialize(state)
        if state.filter("waiting").isEmpty():
            return state


def crop_rotation_plan(scores: DataFrame, history: DataFrame, seasons: int = 4) -> DataFrame:
    """Allocate crops to farms season by season; no farm gets the crop that it grew last.

    `history` holds `farm_id, crop, last_harvest`; a farm's first previous crop is the one
    harvested last (ties to the smaller crop_ord). In each season the pairs of other crops are
    matched as in `crop_allocation`. Returns `season, farm_id, crop, score`; a farm without a
    pair has no row in that season and keeps its previous crop.

    Only few farms can ever win a crop: with K crops and S seasons the K + S best that may grow
    it at first, and farms that were given another crop before. So K * (K + S) farms enter the plan.
    """
    crop_order = scores.select("crop", "crop_ord").distinct()
    n_crops = crop_order.count()
    latest = F.min(F.struct(-F.unix_micros(F.col("last_harvest").cast("timestamp")), "crop_ord", "crop"))
    grown = history.filter("last_harvest IS NOT NULL").join(crop_order, "crop")
    previous = grown.groupBy("farm_id").agg(latest["crop"].alias("previous"))
    allowed = F.coalesce(F.col("crop") != F.col("previous"), F.lit(True))
    by_crop = Window.partitionBy("crop").orderBy(allowed.desc(), F.col("score").desc(), "farm_id")
    ranked = scores.select("farm_id", "crop", "crop_ord", "score").join(previous, "farm_id", "left").withColumn(
        "_able", allowed & (F.row_number().over(by_crop) <= n_crops + seasons)
    )
    of_farm = Window.partitionBy("farm_id")
    state = ranked.withColumn("_able", F.max("_able").over(of_farm)).filter("_able").drop("_able")
    state, plan = materialize(state), []
    for season in range(1, seasons + 1):
        matched = match_pairs(state.withColumn("waiting", allowed))
        plan.append(matched.filter("taken").select(F.lit(season).alias("season"), "farm_id", "crop", "score"))
        given = F.max(F.when(F.col("taken"), F.col("crop"))).over(of_farm)
        state = matched.withColumn("previous", F.coalesce(given, "previous")).drop("taken", "waiting")
    return reduce(DataFrame.unionByName, plan)


def title_case(c):
    """First letter upper-case, the rest lower-case."""
    c = F.col(c) if isinstance(c, str) else c
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substring(c, 2, 1 << 20)))


def crop_recommendation(allocation: DataFrame, scores: DataFrame) -> DataFrame:
    """The allocated crop with score, price, expected yield and revenue, and confidence."""
    j = allocation.join(scores.select("farm_id", "crop", "has_history", "avg_yield", "report_price"),
                        ["farm_id", "crop"])
    return j.select(
        "farm_id",
        title_case("crop").alias("crop"),
        round_exact("score", 2).alias("score"),
        round_exact("report_price", 2).alias("price"),
        round_exact("avg_yield", 2).alias("expected_yield"),
        round_exact(F.col("avg_yield") * F.col("report_price"), 2).alias("expected_profit"),
        F.when(F.col("has_history"), "High").otherwise("Medium").alias("confidence"),
        F.when(F.col("has_history"), "Experienced").otherwise("New").alias("experience"),
    )


def crop_alternatives(scores: DataFrame) -> DataFrame:
    return scores.select("farm_id", "crop", round_exact("report_price", 2).alias("price"),
                         round_exact("score", 2).alias("score"))


def all_recommendations(allocation: DataFrame, prices: DataFrame) -> DataFrame:
    j = allocation.join(prices.select("crop", "report_price"), "crop")
    return j.select("farm_id", title_case("crop").alias("crop"), round_exact("score", 2).alias("score"),
                    round_exact("report_price", 2).alias("price"))


def recommendation_reasons(allocation: DataFrame, scores: DataFrame) -> DataFrame:
    """Ordered reasons per allocated farm: track record or market potential, expected
    price, score, and the crops the other farms received. The allocation has at most one
    row per crop, so the list of all allocated crops is bounded by the crop count."""
    rec = allocation.join(scores.select("farm_id", "crop", "has_history", "avg_yield", "report_price"),
                          ["farm_id", "crop"])
    rec = rec.withColumn("_all", F.collect_list(F.struct("farm_id", "crop")).over(Window.partitionBy()))
    others = F.array_join(F.transform(F.filter("_all", lambda x: x["farm_id"] != F.col("farm_id")),
                                      lambda x: F.concat(F.lit("farm "), x["farm_id"].cast("string"), F.lit(": "),
                                                         title_case(x["crop"]))), ", ")
    crop = title_case("crop")
    reasons = F.array(
        F.when(F.col("has_history"),
               F.format_string("Track record: %s has averaged %s t/ha on this farm", crop,
                               F.call_function("format_number", F.col("avg_yield"), F.lit("0.00"))))
        .otherwise(F.format_string("Market potential: %s is a new crop for this farm with good prospects", crop)),
        F.format_string("Expected market price: %s per quintal",
                        F.call_function("format_number", F.col("report_price"), F.lit("0.00"))),
        F.format_string("Profitability score: %s", F.call_function("format_number", F.col("score"), F.lit("0.00"))),
        F.when(F.size(F.filter("_all", lambda x: x["farm_id"] != F.col("farm_id"))) > 0,
               F.concat(F.lit("Other farms were allocated: "), others)),
    )
    return rec.select("farm_id", F.posexplode(F.array_compact(reasons)).alias("seq", "reason")).select(
        "farm_id", (F.col("seq") + 1).alias("seq"), "reason")
