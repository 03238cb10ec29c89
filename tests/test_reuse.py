"""Replies found for questions, against a loop over all questions and replies."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest

from furrow.operators.reuse import reply_reuse
from furrow.operators.text import plain_text, question_triage
from furrow.plans import assistant

START = datetime(2024, 3, 1, 9, 0)


def expected(questions, replies, days=30):
    """`questions`: id -> (language, cleaned, disposition, asked_at); `replies`: (id, question, created_at, plain text)."""
    result = {}
    for question_id, (language, cleaned, disposition, asked_at) in questions.items():
        if disposition != "answer":
            continue
        best = None
        for reply_id, answered, created_at, text in replies:
            other = questions.get(answered)
            if None in (text, created_at, other, cleaned, asked_at) or other[1] is None or other[0] != language:
                continue
            alike = " ".join(other[1].lower().split()) == " ".join(cleaned.lower().split())
            if alike and timedelta(0) < asked_at - created_at <= timedelta(days=days):
                best = max(best or (created_at, reply_id, answered), (created_at, reply_id, answered))
        result[question_id] = best[1:] if best else (None, None)
    return result


def check(spark, questions, replies, days=30):
    triage = {r.question_id: (r.language, r.cleaned, r.disposition) for r in question_triage(questions).collect()}
    asked = {r.question_id: (*triage[r.question_id], r.asked_at) for r in questions.collect()}
    written = replies.select("reply_id", "question_id", "created_at", plain_text(replies["text"])).collect()
    rows = reply_reuse(questions, replies, days).collect()
    found = {r.question_id: (r.reply_id, r.answered_question_id) for r in rows}
    assert len(rows) == len(found) and found == expected(asked, [tuple(r) for r in written], days)
    return found


@pytest.mark.parametrize("days", [2, 30])
def test_equals_a_nested_loop(spark, days):
    # Made-up questions; times are few, so that questions and replies often meet at one moment.
    rng = random.Random(days)
    texts = ["Best  farm?", "best farm?", " BEST FARM? ", "Which crop sells?", "movie tickets", "", None]
    time = lambda: START + timedelta(hours=12 * rng.randrange(80), minutes=20 * rng.randrange(3))
    questions = [(i, rng.choice([time(), time(), time(), None]), rng.choice(["en", "EN", "hi", None]), rng.choice(texts)) for i in range(150)]
    replies = [(i, rng.choice([None, 999, *range(150)]), rng.choice([time(), time(), None]), rng.choice(["**Farm 1**", "yes", None])) for i in range(200)]
    found = check(
        spark,
        spark.createDataFrame(questions, "question_id long, asked_at timestamp, language string, message string"),
        spark.createDataFrame(replies, "reply_id long, question_id long, created_at timestamp, text string"),
        days,
    )
    assert any(reply for reply, _ in found.values()) and not all(reply for reply, _ in found.values())


def test_a_reply_is_usable_after_its_moment_and_for_whole_days(spark):
    asked = [START, START + timedelta(microseconds=1), START + timedelta(days=30), START + timedelta(days=30, microseconds=1)]
    questions = [(i, at, "en", "Best farm?") for i, at in enumerate(asked)]
    found = check(
        spark,
        spark.createDataFrame(questions, "question_id long, asked_at timestamp, language string, message string"),
        spark.createDataFrame([(5, 3, START, "Farm 1"), (4, 0, START, "Farm 1")], "reply_id long, question_id long, created_at timestamp, text string"),
    )
    assert found == {0: (None, None), 1: (5, 3), 2: (5, 3), 3: (None, None)}


def test_stored_tables(spark, odd_root):
    questions, replies = (spark.read.parquet(f"{odd_root}/{name}.parquet") for name in ("chat_questions", "chat_replies"))
    found = check(spark, questions, replies)
    assert {r.question_id: (r.reply_id, r.answered_question_id) for r in assistant.reply_reuse(spark, odd_root).collect()} == found
