"""Batch text jobs over chat questions and stored replies.

Everything is a built-in Spark expression (regular expressions, array higher-order
functions), so text is processed in whole-stage generated code on the executors, one row at
a time, whatever the text length.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Domain terms: a question containing any of them (as a lower-case substring) is on topic.
DOMAIN_TERMS: tuple[str, ...] = (
    "farm", "crop", "yield", "harvest", "soil", "fertilizer", "irrigation",
    "livestock", "cattle", "chicken", "pig", "sheep", "goat", "dairy",
    "spoilage", "waste", "storage", "transport", "delivery", "processing",
    "retail", "consumption", "satisfaction", "defect", "pest", "machinery",
    "uptime", "delay", "temperature", "humidity", "shelf", "life",
    "performance", "score", "metric", "data", "farma", "farmb", "farmc",
    "farmd", "tomato", "potato", "wheat", "corn", "rice", "vegetable",
    "fruit", "grain", "production", "supply", "chain", "comparison",
    "compare", "best", "worst", "ranking", "rank", "top", "bottom",
    "biogas", "upcycling", "segregation", "waste management", "packaging",
)

# Blocked terms: without a domain term, a question containing any of them is off topic.
BLOCKED_TERMS: tuple[str, ...] = (
    "weather forecast", "recipe", "cooking", "restaurant", "movie",
    "music", "sports", "politics", "news", "stock market", "cryptocurrency",
    "bitcoin", "programming", "code", "python", "javascript", "html",
    "css", "website", "app development", "game", "video game", "tv show",
    "celebrity", "fashion", "travel", "vacation", "hotel", "flight",
    "mathematics", "physics", "chemistry", "biology", "history", "geography",
    "philosophy", "religion", "medical", "health advice", "diagnosis",
    "legal advice", "lawyer", "court", "investment", "trading", "finance",
    "shopping", "product review", "amazon", "netflix", "youtube",
)

# Reply languages; any other requested code falls back to English.
LANGUAGES = ("en", "hi", "kn")

# Instruction added to a prompt for each reply language.
LANGUAGE_INSTRUCTIONS = {
    "en": "Reply language: English.",
    "hi": "Reply language: Hindi (हिन्दी).",
    "kn": "Reply language: Kannada (ಕನ್ನಡ).",
}

# Unicode white space as Python's str.isspace() sees it: Java's Unicode \s plus the four
# information separators U+001C..U+001F.
WS = r"[\s\x{1c}-\x{1f}]"


def _alternation(terms: tuple[str, ...] | list[str]) -> str:
    return "(?:" + "|".join(re.escape(t) for t in terms) + ")"


def strip_ws(c: Column) -> Column:
    """Trim leading and trailing Unicode white space (a no-break space counts)."""
    return F.regexp_replace(c, f"(?U)^{WS}+|{WS}+$", "")


def off_topic(message: Column, domain=DOMAIN_TERMS, blocked=BLOCKED_TERMS) -> Column:
    """True when the lower-cased text contains no domain term and at least one blocked
    term, both as plain substrings ('price' matches inside 'rice')."""
    m = F.lower(message)
    has_domain = m.rlike(_alternation(domain)) if domain else F.lit(False)
    has_blocked = m.rlike(_alternation(blocked)) if blocked else F.lit(False)
    return F.coalesce(~has_domain & has_blocked, F.lit(False))


def off_topic_filter(questions: DataFrame, domain=DOMAIN_TERMS, blocked=BLOCKED_TERMS) -> DataFrame:
    return questions.select("question_id", off_topic(F.col("message"), domain, blocked).alias("off_topic"))


def reply_language(language: Column) -> Column:
    lang = F.lower(language)
    return F.when(lang.isin(*LANGUAGES), lang).otherwise(F.lit("en"))


def question_triage(questions: DataFrame, *also: str) -> DataFrame:
    """Reply language and disposition (greet an empty message, refuse an off-topic one,
    answer the rest) with the cleaned message, and the columns named in `also`."""
    cleaned = strip_ws(F.col("message"))
    disposition = (F.when(cleaned == "", "greet").when(off_topic(cleaned), "refuse").otherwise("answer"))
    return questions.select(
        "question_id", reply_language(F.col("language")).alias("language"),
        disposition.alias("disposition"), cleaned.alias("cleaned"), *also)


# Answer intents in priority order: (intent, trigger substrings). The farm scorecard
# intent, matched by farm alias, sits after the two farm-performance intents.
INTENTS_BEFORE_ALIAS: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("worst_farm", ("worst performing",)),
    ("best_farm", ("best", "top", "highest", "excellent", "performing")),
    ("worst_farm", ("worst", "lowest", "poor", "needs attention")),
)
INTENTS_AFTER_ALIAS: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("rank_yield", ("yield", "production")),
    ("rank_spoilage", ("spoil",)),
    ("rank_waste", ("waste",)),
    ("rank_satisfaction", ("satisfaction", "customer")),
    ("rank_pest", ("pest",)),
    ("rank_machinery", ("machinery", "uptime", "downtime")),
    ("rank_defects", ("defect",)),
    ("rank_delays", ("delay", "delivery")),
    ("storage_conditions", ("storage", "temperature", "humidity")),
    ("rank_performance", ("compare", "comparison", "difference", "score", "rating")),
    ("help", ("help", "what can", "how can", "what do you")),
)


def named_farms(questions: DataFrame, farms: DataFrame) -> DataFrame:
    """(question_id, farm_id): the smallest farm whose alias occurs in the question as a
    whole word. Questions are split into words and equi-joined with the aliases, so the
    cost grows with words, not with questions x farms."""
    q = F.lower(strip_ws(F.col("message")))
    words = questions.select("question_id", F.explode(F.split(q, r"[^\p{L}\p{N}_]+")).alias("word")) \
        .filter(F.col("word") != "").distinct()
    aliases = farms.select(F.lower(F.col("alias")).alias("word"), "farm_id")
    return words.join(aliases, "word").groupBy("question_id").agg(F.min("farm_id").alias("alias_farm"))


def question_routing(questions: DataFrame, farms: DataFrame) -> DataFrame:
    """The first matching answer intent per question (farm_id set for a farm scorecard)."""
    q = F.lower(strip_ws(F.col("message")))
    matched = questions.join(named_farms(questions, farms), "question_id", "left")

    def contains_any(terms):
        cond = F.lit(False)
        for t in terms:
            cond = cond | q.contains(t)
        return cond

    expr = None
    for intent, terms in INTENTS_BEFORE_ALIAS:
        expr = F.when(contains_any(terms), intent) if expr is None else expr.when(contains_any(terms), intent)
    expr = expr.when(F.col("alias_farm").isNotNull(), "farm_scorecard")
    for intent, terms in INTENTS_AFTER_ALIAS:
        expr = expr.when(contains_any(terms), intent)
    intent_col = expr.otherwise("fallback")
    return matched.select(
        "question_id", intent_col.alias("intent"),
        F.when(intent_col == "farm_scorecard", F.col("alias_farm")).alias("farm_id"),
    )


# ---------------------------------------------------------------------------------------
# Replies: markdown to HTML, HTML to speech text.
# ---------------------------------------------------------------------------------------

_ITEM = f"(?sU)^{WS}*\\*{WS}+(.+)$"


def markdown_to_html(text: Column) -> Column:
    """Light markdown to HTML without escaping.

    '**x**' becomes <strong>x</strong> (x without '*', newlines allowed), then the text is
    split on '\\n'. Runs of '* item' lines become a <ul> list, blank lines <br>, other lines
    <p>line</p>; the output lines are joined with '\\n'.
    """
    bold = F.regexp_replace(text, r"\*\*([^*]+)\*\*", "<strong>$1</strong>")
    lines = F.split(bold, "\n", -1)
    # one record per line, computed once: the line, whether it is a list item, its item
    # text and whether it is blank
    records = F.transform(lines, lambda line: F.struct(
        line.alias("line"),
        (line.rlike(_ITEM) & ~strip_ws(line).startswith("**")).alias("item"),
        F.regexp_extract(line, _ITEM, 1).alias("txt"),
        (strip_ws(line) == "").alias("blank"),
    ))
    lit = F.lit

    def step(acc, x):
        sep = F.when(acc["first"], lit("")).otherwise(lit("\n"))
        item = F.concat(F.when(acc["open"], lit("")).otherwise(lit("<ul>\n")), lit("<li>"), x["txt"], lit("</li>"))
        other = F.concat(F.when(acc["open"], lit("</ul>\n")).otherwise(lit("")),
                         F.when(x["blank"], lit("<br>")).otherwise(F.concat(lit("<p>"), x["line"], lit("</p>"))))
        piece = F.when(x["item"], item).otherwise(other)
        return F.struct(F.concat(acc["html"], sep, piece).alias("html"), x["item"].alias("open"),
                        lit(False).alias("first"))

    start = F.struct(lit("").alias("html"), lit(False).alias("open"), lit(True).alias("first"))
    return F.aggregate(records, start, step,
                       lambda acc: F.concat(acc["html"], F.when(acc["open"], lit("\n</ul>")).otherwise(lit(""))))


SPEECH_LIMIT = 5000


def plain_text(text: Column, limit: int = SPEECH_LIMIT) -> Column:
    """Tags to spaces, white space runs to one space, trimmed; empty gives null; over
    `limit` characters, the first `limit` plus '...'."""
    no_tags = F.regexp_replace(text, "<[^>]*>", " ")
    squashed = F.regexp_replace(no_tags, f"(?U){WS}+", " ")
    trimmed = strip_ws(squashed)
    cut = F.when(F.length(trimmed) > limit, F.concat(F.substring(trimmed, 1, limit), F.lit("..."))).otherwise(trimmed)
    return F.when(trimmed == "", F.lit(None).cast("string")).otherwise(cut)


def render_replies(replies: DataFrame) -> DataFrame:
    html = markdown_to_html(F.col("text"))
    return replies.select("reply_id", html.alias("html")).withColumn("speech_text", plain_text(F.col("html")))


# ---------------------------------------------------------------------------------------
# Farm briefs and grounded prompts.
# ---------------------------------------------------------------------------------------


#: Stages of a brief: title, the category listed at the end, and what is reported as
#: (label, column of the farm metrics, decimals, unit).
BRIEF_STAGES = (
    ("Field", None, (
        ("harvest robots running", "avg_harvest_robot_uptime_pct", 0, "%"),
        ("pest risk", "avg_pest_risk_score", 0, ""),
        ("rain", "avg_rainfall_mm", 0, " mm"),
        ("fertiliser", "avg_fertilizer_kg_per_ha", 0, " kg/ha"),
        ("air", "avg_temperature_c", 1, " °C"),
        ("soil moisture", "avg_soil_moisture_pct", 0, "%"),
    )),
    ("Store", "grading_score", (
        ("kept for", "avg_storage_days", 0, " days"),
        ("keeps for", "avg_predicted_shelf_life_days", 0, " days"),
        ("air", "avg_storage_temperature_c", 1, " °C"),
        ("humidity", "avg_humidity_pct", 0, "%"),
    )),
    ("Plant", "process_type", (
        ("machines running", "avg_machinery_uptime_pct", 0, "%"),
        ("packed per minute", "avg_packaging_speed_units_per_min", 0, ""),
    )),
    ("Road", "transport_mode", (
        ("late", "delay_pct", 1, "%"),
        ("spoiled on the way", "avg_spoilage_in_transit_pct", 1, "%"),
        ("trip", "avg_transport_distance_km", 0, " km"),
        ("time", "avg_delivery_time_hr", 1, " h"),
        ("fuel per 100 km", "avg_fuel_usage_l_per_100km", 1, " l"),
    )),
    ("Shop", "packaging_type", (
        ("sold per day", "avg_sales_velocity_units_per_day", 0, ""),
        ("in stock", "avg_retail_inventory_units", 0, ""),
        ("price index", "avg_dynamic_pricing_index", 2, ""),
    )),
    ("Home", None, (
        ("thrown away", "avg_household_waste_kg", 1, " kg"),
        ("recipes matched", "avg_recipe_accuracy_pct", 0, "%"),
    )),
    ("Recovery", "waste_type", (
        ("sorted correctly", "avg_segregation_accuracy_pct", 0, "%"),
        ("made into new products", "avg_upcycling_rate_pct", 0, "%"),
        ("biogas", "avg_biogas_output_m3", 0, " m³"),
    )),
)
#: What a brief reports about the whole farm and about each of its crops.
BRIEF_RESULTS = (("yield", 1, " t/ha"), ("spoilage", 1, "%"), ("defects", 1, "%"), ("waste", 1, "%"))
_RESULT_METRICS = ("avg_yield_tonnes_per_ha", "avg_spoilage_rate_pct", "avg_defect_rate_pct", "avg_waste_pct")


def _figure(label: str, value: Column, decimals: int, unit: str) -> Column:
    """`label value unit`, or null where the farm reports no value."""
    pattern = "0." + "0" * decimals if decimals else "0"
    return F.concat(F.lit(f"{label} "), F.call_function("format_number", value, F.lit(pattern)), F.lit(unit))


def _line(title: Column, *figures: Column) -> Column:
    """The figures that exist after a title; a line without any says so."""
    listed = F.concat_ws(", ", *figures)
    return F.concat(title, F.lit(": "), F.when(listed == "", "nothing reported").otherwise(listed))


def farm_briefs(metrics: DataFrame, scores: DataFrame, tops: DataFrame, crops: DataFrame,
                farms: DataFrame | None = None) -> DataFrame:
    """One text brief per farm with batches, short enough to stand in a prompt.

    The first line names the farm and its score, the second its results. A line for each stage
    of the chain follows, with the stage's commonest categories, then a line for each crop.
    Figures that a farm does not report are left out.

    Inputs are per-farm aggregates: farm_metrics, performance scores, top categories and
    the crop breakdown. Per-farm lists (top categories, crops) are bounded by the number of
    category values and crop spellings of one farm.
    """
    ranked = F.array_sort(F.collect_list(F.struct("attribute", "pos", "value")))
    categories = tops.groupBy("farm_id").agg(ranked.alias("categories"))

    def commonest(attribute: str) -> Column:
        own = F.filter("categories", lambda x: x["attribute"] == attribute)
        return F.when(F.size(own) > 0, F.concat(F.lit("mostly "), F.array_join(F.transform(own, lambda x: x["value"]), " / ")))

    results = [_figure(label, F.col(f"avg_{label}"), *form) for label, *form in BRIEF_RESULTS]
    crop_line = F.struct("crop_type", _line(F.col("crop_type"), *results).alias("line"))
    by_crop = crops.groupBy("farm_id").agg(F.array_sort(F.collect_list(crop_line))["line"].alias("crop_lines"))

    m = metrics.join(scores.select("farm_id", "score", "band"), "farm_id")
    m = m.join(categories, "farm_id", "left").join(by_crop, "farm_id", "left")
    name = F.concat(F.lit("Farm "), F.col("farm_id").cast("string"))
    if farms is not None:
        m = m.join(farms.groupBy("farm_id").agg(F.min(F.trim("farm_name")).alias("farm_name")), "farm_id", "left")
        name = F.concat(name, F.coalesce(F.concat(F.lit(", "), F.col("farm_name")), F.lit("")))
    overall = [_figure(label, F.col(c), *form) for (label, *form), c in zip(BRIEF_RESULTS, _RESULT_METRICS)]
    lines = [
        _line(name, _figure("score", F.col("score"), 0, " of 100"), F.col("band"), _figure("batches", F.col("batch_count"), 0, "")),
        _line(F.lit("Results"), *overall, _figure("customers' rating", F.col("avg_satisfaction_score"), 1, " of 10")),
    ]
    for title, category, figures in BRIEF_STAGES:
        values = [_figure(label, F.col(c), *form) for label, c, *form in figures]
        lines.append(_line(F.lit(title), *values, *([commonest(category)] if category else [])))
    return m.select("farm_id", F.concat_ws("\n", *lines, F.col("crop_lines")).alias("brief"))


DEFAULT_TEMPLATE = (
    "{context}\n\nUse the figures above to answer a farmer's question. Say so if they do not settle it, and "
    "leave other subjects aside.\n{language_instruction}\nQuestion: {question}\n"
)


def grounded_prompts(triaged: DataFrame, routing: DataFrame, questions: DataFrame, briefs: DataFrame,
                     fallback_context: DataFrame, template: str = DEFAULT_TEMPLATE) -> DataFrame:
    """Fill the template for every answerable question.

    The context is the brief of the farm the question names (by alias) or, failing that,
    of the asking user's farm; a question tied to no farm gets `fallback_context` (a
    one-row table with column `context`, such as the best and worst farms' briefs). Each
    prompt joins one brief by farm_id, so prompt size does not grow with the farm count.
    """
    for key in ("{language_instruction}", "{context}", "{question}"):
        if key not in template:
            raise ValueError(f"template lacks the {key} placeholder")
    lang_map = F.create_map(*[x for k, v in LANGUAGE_INSTRUCTIONS.items() for x in (F.lit(k), F.lit(v))])
    q = (triaged.filter(F.col("disposition") == "answer")
         .join(questions.select("question_id", F.col("farm_id").alias("asker_farm")), "question_id")
         .join(routing.select("question_id", F.col("farm_id").alias("named_farm")), "question_id", "left")
         .withColumn("context_farm", F.coalesce("named_farm", "asker_farm")))
    with_brief = q.join(briefs.select(F.col("farm_id").alias("context_farm"), "brief"), "context_farm", "left")
    # attach the one-row fallback through a constant key
    fb = fallback_context.select(F.lit(0).alias("_one"), F.col("context").alias("_fallback"))
    with_brief = with_brief.withColumn("_one", F.lit(0)).join(F.broadcast(fb), "_one", "left")
    context = F.coalesce(F.col("brief"), F.col("_fallback"), F.lit(""))
    prompt = F.replace(F.replace(F.replace(F.lit(template), F.lit("{language_instruction}"), lang_map[F.col("language")]),
                                 F.lit("{context}"), context), F.lit("{question}"), F.col("cleaned"))
    return with_brief.select("question_id", "language", "context_farm", prompt.alias("prompt"))


def question_results(routed: DataFrame, results: DataFrame) -> DataFrame:
    """`question_id, intent, farm_id, result_rows, top_farm_id, top_value` for routed questions.

    The result rows are summed up once per intent (and farm, for scorecards) before the
    questions join them, so questions that are asked often cost no more. The top farm leads a
    leaderboard or is the one farm of the answer, with its ranked value or score; storage conditions have none.
    """
    one_farm = F.col("intent").isin("best_farm", "worst_farm", "farm_scorecard")
    leads = (F.col("rank") == 1) | (one_farm & (F.col("metric") == "score"))
    answers = results.groupBy("intent", F.when(F.col("intent") == "farm_scorecard", F.col("farm_id")).alias("of_farm")).agg(
        F.count(F.lit(1)).alias("result_rows"),
        F.min(F.when(leads, F.struct("farm_id", "value"))).alias("top"),
    )
    own = F.expr("q.intent = a.intent AND q.farm_id <=> a.of_farm")
    return routed.alias("q").join(answers.alias("a"), own, "left").select(
        "q.question_id", "q.intent", "q.farm_id", F.coalesce("result_rows", F.lit(0)).alias("result_rows"),
        F.col("top.farm_id").alias("top_farm_id"), F.col("top.value").alias("top_value"),
    )
