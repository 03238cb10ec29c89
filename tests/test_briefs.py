"""Farm briefs, the prompts built on them, and the totals in farm reports."""

from __future__ import annotations

import json
import re
from furrow.operators import text as X
from furrow.plans import assistant, jobs


def test_prompt_holds_brief_question_and_language(spark):
    triaged = spark.createDataFrame([(1, "hi", "answer", "why rain?")], "question_id long, language string, disposition string, cleaned string")
    routing = spark.createDataFrame([(1, None)], "question_id long, farm_id long")
    questions = spark.createDataFrame([(1, 7)], "question_id long, farm_id long")
    briefs = spark.createDataFrame([(7, "Farm 7")], "farm_id long, brief string")
    fallback = spark.createDataFrame([("others",)], "context string")
    (row,) = X.grounded_prompts(triaged, routing, questions, briefs, fallback).collect()
    assert row["prompt"].startswith("Farm 7\n") and "Hindi" in row["prompt"] and "Question: why rain?" in row["prompt"]


def test_briefs_read_only_the_columns_they_need(spark, small_root):
    fields = spark.conf.get("spark.sql.debug.maxToStringFields")
    spark.conf.set("spark.sql.debug.maxToStringFields", 200)
    plan = assistant.farm_briefs(spark, small_root)._jdf.queryExecution().executedPlan().toString()
    spark.conf.set("spark.sql.debug.maxToStringFields", fields)
    scans = re.findall(r"FileScan parquet \[([^\]]*batch_id[^\]]*)\]", plan)
    assert scans and not any("market_name" in scan or "farm_location" in scan for scan in scans)


def test_reports_hold_stage_totals(spark, small_root):
    report = json.loads(jobs.export_reports(spark, small_root).first()["report"])
    assert "avg_packaging_speed" in report["processing"]
    assert {"avg_upcycling", "avg_biogas"} <= set(report["waste"])
    assert "avg_rainfall_mm" in report["production"]
