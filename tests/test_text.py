"""Text jobs against plain Python versions of the same rules, on built rows and the odd tables."""

from __future__ import annotations

import os
import re

import pytest
from pyspark.sql import functions as F

from furrow.operators import text as X


def py_markdown(text: str) -> str:
    text = re.sub(r"\*\*([^*]+)\*\*", r"<strong>\1</strong>", text)
    out, in_list = [], False
    for line in text.split("\n"):
        m = re.match(r"^\s*\*\s+(.+)$", line)
        if m and not line.strip().startswith("**"):
            if not in_list:
                out.append("<ul>")
                in_list = True
            out.append(f"<li>{m.group(1)}</li>")
        else:
            if in_list:
                out.append("</ul>")
                in_list = False
            out.append(f"<p>{line}</p>" if line.strip() else "<br>")
    if in_list:
        out.append("</ul>")
    return "\n".join(out)


def py_plain(text: str, limit: int = 5000):
    t = re.sub(r"<[^>]*>", " ", text)
    t = re.sub(r"\s+", " ", t).strip()
    if not t:
        return None
    return t[:limit] + "..." if len(t) > limit else t


def py_off_topic(message: str) -> bool:
    m = message.lower().strip()
    if any(k in m for k in X.DOMAIN_TERMS):
        return False
    return any(k in m for k in X.BLOCKED_TERMS)


# Made-up reply texts for the test, with odd white space and markup.
SAMPLES = [
    "**a**\n* b\n\nc",
    "* one\n* two\r\n*  \n- dash\n**bold** line\n   \n* **x** y",
    "<p>a</p>  <b>b</b>",
    "<br>",
    " * nbsp item\n\t*\ttab item\n*no space",
    "x < y and y > z <unclosed",
    "**multi\nline** bold **",
    "",
]


def test_markdown_example(spark):
    df = spark.createDataFrame([("**a**\n* b\n\nc",)], "text string")
    assert df.select(X.markdown_to_html(F.col("text"))).first()[0] == \
        "<p><strong>a</strong></p>\n<ul>\n<li>b</li>\n</ul>\n<br>\n<p>c</p>"


def test_markdown_and_speech_match_python(spark):
    df = spark.createDataFrame([(t,) for t in SAMPLES], "text string")
    got = df.select("text", X.markdown_to_html(F.col("text")).alias("h"), X.plain_text(F.col("text")).alias("p"))
    for r in got.collect():
        assert r["h"] == py_markdown(r["text"]), r["text"]
        assert r["p"] == py_plain(r["text"]), r["text"]


def test_speech_cut_at_limit(spark):
    df = spark.createDataFrame([("word " * 3000,)], "text string")
    out = df.select(X.plain_text(F.col("text"))).first()[0]
    assert len(out) == 5003 and out.endswith("...")


def test_replies_table_matches_python(spark, odd_root):
    replies = spark.read.parquet(os.path.join(odd_root, "chat_replies.parquet"))
    for r in X.render_replies(replies).join(replies, "reply_id").collect():
        assert r["html"] == py_markdown(r["text"])
        assert r["speech_text"] == py_plain(r["html"])


def test_off_topic_examples(spark):
    df = spark.createDataFrame([(1, "bitcoin news"), (2, "bitcoin price"), (3, "hello"), (4, "  MOVIE night "),
                                (5, "")], "question_id long, message string")
    got = {r["question_id"]: r["off_topic"] for r in X.off_topic_filter(df).collect()}
    assert got == {1: True, 2: False, 3: False, 4: True, 5: False}


def test_questions_table_matches_python(spark, odd_root):
    q = spark.read.parquet(os.path.join(odd_root, "chat_questions.parquet"))
    got = X.question_triage(q).join(q, "question_id").collect()
    for r in got:
        stripped = r["message"].strip()
        assert r["cleaned"] == stripped
        lang = (r["language"] or "")
        assert r["language"] in ("en", "hi", "kn")
        expected = "greet" if not stripped else ("refuse" if py_off_topic(stripped) else "answer")
        assert r["disposition"] == expected


def test_language_rules(spark):
    df = spark.createDataFrame([(1, "hi", "KN"), (2, "hi", "kn "), (3, "hi", None), (4, "hi", "fr"), (5, "hi", "Hi")],
                               "question_id long, message string, language string")
    got = {r["question_id"]: r["language"] for r in X.question_triage(df).collect()}
    assert got == {1: "kn", 2: "en", 3: "en", 4: "en", 5: "hi"}


@pytest.mark.parametrize("message,intent", [
    ("What is the worst performing farm?", "worst_farm"),
    ("which farm is the top performer", "best_farm"),
    ("show the lowest", "worst_farm"),
    ("how is westmere doing", "farm_scorecard"),
    ("how is westmerelands doing", "fallback"),
    ("yield please", "rank_yield"),
    ("spoiled goods", "rank_spoilage"),
    ("customer mood", "rank_satisfaction"),
    ("downtime report", "rank_machinery"),
    ("delivery times", "rank_delays"),
    ("humidity now", "storage_conditions"),
    ("give me a rating", "rank_performance"),
    ("what can you do", "help"),
    ("hello", "fallback"),
])
def test_routing(spark, message, intent):
    farms = spark.createDataFrame([(7, "westmere"), (3, "westmere"), (4, "fenvale")], "farm_id long, alias string")
    q = spark.createDataFrame([(1, message)], "question_id long, message string")
    r = X.question_routing(q, farms).first()
    assert r["intent"] == intent
    assert r["farm_id"] == (3 if intent == "farm_scorecard" else None)
