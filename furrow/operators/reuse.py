"""Stored replies that answer a new question as well."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from furrow.operators.text import WS, plain_text, question_triage


def _same_question(language: Column, cleaned: Column) -> Column:
    """A digest that questions of one language share when only letter case and white space differ."""
    text = F.lower(F.regexp_replace(cleaned, f"(?U){WS}+", " "))
    return F.when(cleaned.isNotNull(), F.sha2(F.concat(language, F.lit("|"), text), 256))


def reply_reuse(questions: DataFrame, replies: DataFrame, days: int = 30) -> DataFrame:
    """For each question to be answered, the latest reply to the same text in the last `days` days.

    `reply_id` and `answered_question_id` are null without such a reply. A reply must be older than
    the question and say something; of replies written at one moment the greatest `reply_id` counts.

    A common question may hold a large share of all rows. So rows are ordered within one text and
    hour, and what earlier hours left is carried over a table with one row per text and hour.
    """
    same = _same_question(F.col("language"), F.col("cleaned")).alias("same")
    asked = question_triage(questions, "asked_at").select("question_id", "disposition", same, F.col("asked_at").alias("at"))
    reply = F.struct("created_at", "reply_id", F.col("question_id").alias("answered_question_id")).alias("reply")
    written = (
        replies.where(plain_text(F.col("text")).isNotNull() & F.col("created_at").isNotNull())
        .select("question_id", F.col("created_at").alias("at"), reply)
        .join(asked.where("same IS NOT NULL").select("question_id", "same").distinct(), "question_id")
        .select("same", "at", "reply")
    )
    events = asked.where("disposition = 'answer'").unionByName(written, allowMissingColumns=True)
    events = events.withColumn("hour", F.date_trunc("hour", "at"))

    earlier_hours = Window.partitionBy("same").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = events.where("same IS NOT NULL").groupBy("same", "hour").agg(F.max("reply").alias("latest"))
    carried = carried.select("same", "hour", F.max("latest").over(earlier_hours).alias("carried"))
    # At one moment questions come first, as they cannot use a reply written just then.
    so_far = Window.partitionBy("same", "hour").orderBy("at", F.col("reply").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    found = (
        events.withColumn("latest", F.max("reply").over(so_far))
        .where("question_id IS NOT NULL OR reply IS NULL")
        .join(carried, ["same", "hour"], "left")
        .withColumn("latest", F.coalesce("latest", "carried"))
    )
    recent = F.col("latest.created_at") >= F.col("at") - F.make_dt_interval(F.lit(days))
    return found.select("question_id", *[F.when(recent, F.col(f"latest.{name}")).alias(name) for name in ("reply_id", "answered_question_id")])
