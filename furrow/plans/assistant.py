"""Farm assistant jobs: screen, route and answer chat questions; render stored replies.

The assistant's replies come from the dashboard itself: each routed intent is answered
from the matching query (best farm, a farm's scorecard, a leaderboard, ...). A hosted
language model is not part of the library; `grounded_prompts` builds the prompts a caller
would send to one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.operators import metrics as M
from furrow.operators import rankings as R
from furrow.operators import reuse
from furrow.operators import scores as S
from furrow.operators import text as X
from furrow.session import materialize, new_run_folder
from furrow.sources.batches import load_current_batches
from furrow.sources.tables import read_table


def off_topic_filter(spark: SparkSession, root: str) -> DataFrame:
    return X.off_topic_filter(read_table(spark, root, "chat_questions"))


def question_triage(spark: SparkSession, root: str) -> DataFrame:
    return X.question_triage(read_table(spark, root, "chat_questions"))


def question_routing(spark: SparkSession, root: str) -> DataFrame:
    return X.question_routing(read_table(spark, root, "chat_questions"), read_table(spark, root, "farms"))


def question_results(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Each question with the size and the head of the result behind its answer.

    Under `out` (by default a new folder) lie `questions` and `results`; a question finds all its
    result rows by `intent`, and by `farm_id` too where it has one.
    """
    out = out or new_run_folder(spark, "question_results")
    question_routing(spark, root).write.parquet(f"{out}/questions")
    R.intent_results(materialize(M.farm_metrics(load_current_batches(spark, root)))).write.parquet(f"{out}/results")
    return X.question_results(spark.read.parquet(f"{out}/questions"), spark.read.parquet(f"{out}/results"))


def reply_reuse(spark: SparkSession, root: str, days: int = 30) -> DataFrame:
    """The recent stored reply that each question can be answered with, so no new one need be written."""
    return reuse.reply_reuse(read_table(spark, root, "chat_questions"), read_table(spark, root, "chat_replies"), days)


def markdown_to_html(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "chat_replies").select("reply_id", X.markdown_to_html(F.col("text")).alias("html"))


def plain_text(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "chat_replies").select("reply_id", X.plain_text(F.col("text")).alias("speech_text"))


def render_replies(spark: SparkSession, root: str) -> DataFrame:
    return X.render_replies(read_table(spark, root, "chat_replies"))


def _briefs(spark: SparkSession, root: str, current: DataFrame | None = None) -> DataFrame:
    current = load_current_batches(spark, root) if current is None else current
    metrics = M.farm_metrics(current)
    return X.farm_briefs(metrics, S.performance_score(metrics), R.top_categories(current),
                         M.crop_breakdown(current), read_table(spark, root, "farms"))


def farm_briefs(spark: SparkSession, root: str) -> DataFrame:
    return _briefs(spark, root)


def _fallback_context(briefs: DataFrame, metrics: DataFrame) -> DataFrame:
    best = R.best_farm(metrics).select("farm_id")
    worst = R.worst_farm(metrics).select("farm_id")
    picked = best.unionByName(worst).distinct().join(briefs, "farm_id")
    return picked.agg(F.concat_ws("\n\n", F.array_sort(F.collect_list("brief"))).alias("context"))


def grounded_prompts(spark: SparkSession, root: str, template: str = X.DEFAULT_TEMPLATE) -> DataFrame:
    questions = read_table(spark, root, "chat_questions")
    farms = read_table(spark, root, "farms")
    current = load_current_batches(spark, root)
    briefs = materialize(_briefs(spark, root, current))
    return X.grounded_prompts(X.question_triage(questions), X.question_routing(questions, farms), questions,
                              briefs, _fallback_context(briefs, M.farm_metrics(current)), template)


def _fmt(c: str, d: int = 2):
    return F.coalesce(F.call_function("format_number", F.col(c), F.lit("0." + "0" * d)), F.lit("n/a"))


HELP_TEXT = (
    "I can answer questions about the farms: the best or worst performing farm, one farm's "
    "scorecard (name it), and leaderboards for yield, spoilage, waste, customer satisfaction, "
    "pest risk, machinery uptime, defects, delays, storage conditions and overall scores."
)
GREETING_TEXT = "Hello! Ask me about farm yields, spoilage, waste, deliveries or overall performance."
REFUSAL_TEXT = "I only talk about farming and the data from our farms. Ask me about yields, storage or waste."


def intent_answers(metrics: DataFrame, top_n: int = 3) -> DataFrame:
    """One answer text per fleet-wide intent (leaderboards report the top `top_n` farms
    and the last one)."""
    answers = []
    figures = [("avg_yield", " t/ha harvested", 2), ("avg_spoilage", " % spoilt", 2), ("avg_waste", " % wasted", 2),
               ("avg_satisfaction", " of 10 points from customers", 1)]
    for intent, title, farm in (("best_farm", "Top", R.best_farm(metrics)), ("worst_farm", "Bottom", R.worst_farm(metrics))):
        parts = [F.concat(_fmt(column, decimals), F.lit(unit)) for column, unit, decimals in figures]
        answers.append(farm.select(F.lit(intent).alias("intent"), F.concat(
            F.lit(f"{title} of the ranking: farm "), F.col("farm_id").cast("string"), F.lit(", overall score "), _fmt("score", 1),
            F.lit(" ("), F.concat_ws("; ", *parts), F.lit(").")).alias("answer")))
    board = R.leaderboard_all_metrics(metrics)
    n = metrics.count()
    shown = board.filter((F.col("rank") <= top_n) | (F.col("rank") == n))
    lines = shown.groupBy("metric").agg(F.array_join(F.transform(
        F.array_sort(F.collect_list(F.struct("rank", "farm_id", "value"))),
        lambda x: F.concat(x["rank"].cast("string"), F.lit(". farm "), x["farm_id"].cast("string"), F.lit(": "),
                           F.coalesce(F.call_function("format_number", x["value"], F.lit("0.00")), F.lit("n/a")))),
        "; ").alias("board"))
    answers.append(lines.select(F.concat(F.lit("rank_"), F.col("metric")).alias("intent"),
                                F.concat(F.initcap("metric"), F.lit(" leaderboard: "), F.col("board")).alias("answer")))
    perf = R.rank_performance(metrics).filter((F.col("rank") <= top_n) | (F.col("rank") == n))
    answers.append(perf.groupBy().agg(F.array_join(F.transform(
        F.array_sort(F.collect_list(F.struct("rank", "farm_id", "score", "band"))),
        lambda x: F.concat(x["rank"].cast("string"), F.lit(". farm "), x["farm_id"].cast("string"), F.lit(": "),
                           F.call_function("format_number", x["score"], F.lit("0.0")), F.lit(" ("), x["band"],
                           F.lit(")"))), "; ").alias("b")).select(
        F.lit("rank_performance").alias("intent"), F.concat(F.lit("Performance scores: "), F.col("b")).alias("answer")))
    store = R.storage_conditions(metrics)
    answers.append(store.agg(
        F.min_by("farm_id", F.abs(F.col("avg_temp") - 3.5)).alias("f"), F.min("avg_spoilage").alias("s")).select(
        F.lit("storage_conditions").alias("intent"),
        F.concat(F.lit("Farm "), F.col("f").cast("string"), F.lit(" stores closest to 3.5 C; the lowest storage "
                 "spoilage is "), _fmt("s"), F.lit("%.")).alias("answer")))
    out = answers[0]
    for a in answers[1:]:
        out = out.unionByName(a)
    return out


def answer_chat_questions(spark: SparkSession, root: str) -> DataFrame:
    """Triage, route and answer every chat question from the dashboard's own results.

    One row per question: language, disposition, intent, farm_id and the reply text.
    Fleet-wide answers are computed once per intent and broadcast (a handful of rows);
    scorecard answers are joined by farm_id.
    """
    questions = read_table(spark, root, "chat_questions")
    farms = read_table(spark, root, "farms")
    metrics = materialize(M.farm_metrics(load_current_batches(spark, root)))
    triage = X.question_triage(questions)
    routing = X.question_routing(questions, farms)
    fleet = intent_answers(metrics)
    cards = R.farm_scorecard(metrics).select(
        "farm_id", F.concat(F.lit("Farm "), F.col("farm_id").cast("string"), F.lit(" scorecard: score "),
                            _fmt("score", 1), F.lit("/100 ("), F.col("band"), F.lit("); yield "), _fmt("avg_yield"),
                            F.lit(" t/ha, spoilage "), _fmt("avg_spoilage"), F.lit("%, defects "), _fmt("avg_defects"),
                            F.lit("%, waste "), _fmt("avg_waste"), F.lit("%, satisfaction "),
                            _fmt("avg_satisfaction", 1), F.lit("/10, batches "),
                            F.col("batch_count").cast("string"), F.lit(".")).alias("card"))
    j = (triage.join(routing, "question_id")
         .join(F.broadcast(fleet), "intent", "left")
         .join(cards, "farm_id", "left"))
    reply = (F.when(F.col("disposition") == "greet", F.lit(GREETING_TEXT))
             .when(F.col("disposition") == "refuse", F.lit(REFUSAL_TEXT))
             .when(F.col("intent") == "farm_scorecard", F.col("card"))
             .when(F.col("intent") == "help", F.lit(HELP_TEXT))
             .when(F.col("intent") == "fallback",
                   F.concat(F.lit("You asked: '"), F.col("cleaned"), F.lit("'. "), F.lit(HELP_TEXT)))
             .otherwise(F.coalesce(F.col("answer"), F.lit(HELP_TEXT))))
    return j.select("question_id", "language", "disposition", "intent", "farm_id", reply.alias("reply"))
