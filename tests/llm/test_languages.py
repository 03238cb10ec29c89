"""Language identification: the automaton against plain search, and held-out accuracy."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from furrow.llm import languages

SCHEMA = "doc_id long, text string, lang string, score string"


def test_phrases_are_longest_matches():
    rng = random.Random(2)
    for _ in range(300):
        sample = "".join(rng.choices("abc", k=rng.randint(1, 40)))
        text = "".join(rng.choices("abcd", k=rng.randint(0, 30)))
        at, found, unknown = 0, 0, 0
        while at < len(text):
            length = max(n for n in range(len(text) - at + 1) if text[at : at + n] in sample)
            found, unknown, at = found + (length > 0), unknown + (length == 0), at + max(length, 1)
        assert languages.phrases(text, languages.suffix_automaton(sample)) == (found, unknown)


def test_remembered_costs_equal_fresh_ones(monkeypatch):
    monkeypatch.setattr(languages, "MOST_WORDS", 24)
    monkeypatch.setattr(languages, "STEP", 7)
    samples = (("x", "abba abba cabba"), ("y", "dede fede dedo"))
    words = [a + b + c for a in "abd" for b in "aeb" for c in "dfo!"] + ["ab" * 40]
    costs = languages.WordCosts(samples)
    for count in (1, 5, 30, 37):
        total = np.sum([costs._cost(word) for word in words[:count]], axis=0)
        lang, score = costs.judge(" ".join(words[:count]))
        assert lang == "xy"[int(total.argmin())] and score == pytest.approx(1 - total.min() / total.max())


def test_held_out_documents_and_fragments(spark, mid_root):
    docs = spark.read.parquet(os.path.join(mid_root, "documents.parquet")).where("lang IS NOT NULL AND text IS NOT NULL")
    samples = languages.learn(docs.where("doc_id % 2 = 0"))
    assert all(len(text) <= languages.SAMPLE_PASSAGES * (languages.PASSAGE_CHARACTERS + 1) for _, text in samples)
    held_out = docs.where("doc_id % 2 = 1")
    # The last words of a text are harder to tell than the whole.
    fragment = F.concat_ws(" ", F.slice(F.split("text", " "), -8, 8))
    for text, least in ((F.col("text"), 0.995), (F.when(F.size(F.split("text", " ")) >= 8, fragment), 0.97)):
        judged = languages.detect(held_out.withColumn("text", text).where("text IS NOT NULL"), samples)
        right, lowest, highest = judged.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.min("score"), F.max("score")).first()
        assert right >= least and 0 <= lowest <= highest <= 1


def test_odd_texts(spark):
    labelled = [(1, "the cat sat on the mat", "en", "x"), (2, "die Katze saß auf der Matte", "de", "x"), (3, None, "fr", "x"), (4, "quel chat", None, "x")]
    samples = languages.learn(spark.createDataFrame(labelled, SCHEMA))
    assert [lang for lang, _ in samples] == ["de", "en"]
    texts = [None, "", "12 _ ½ %%", "THE CAT", "Die Katze!", "猫は" * 50, "the cat " * 50_000, "THE CAT"]
    found = languages.detect(spark.createDataFrame([(i, t, None, "x") for i, t in enumerate(texts)], SCHEMA), samples)
    assert found.columns == ["doc_id", "text", "lang", "lang_pred", "score"]
    rows = {row.doc_id: (row.lang_pred, row.score) for row in found.collect()}
    assert [rows[i] for i in range(3)] == [("und", 0.0)] * 3
    assert [rows[i][0] for i in (3, 4, 6, 7)] == ["en", "de", "en", "en"] and rows[5][0] in ("de", "en")


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert languages.learn(empty) == () and languages.detect(empty, (("en", "a b"),)).count() == 0
    assert languages.detect(spark.createDataFrame([(1, "text", None, None)], SCHEMA), ()).first().lang_pred == "und"
