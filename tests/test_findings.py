"""Rule thresholds below, at and above their values; trimming, actions and headlines."""

from __future__ import annotations

import pytest

from furrow.operators import findings as I
from tests.rows import batch_rows


def _storage(spark, values):
    rows = [{"farm_id": i + 1, "spoilage_rate_pct": v} for i, v in enumerate(values)]
    out = I.section_findings(batch_rows(spark, rows), "storage").filter("rule = 'spoilage'").collect()
    return {r["farm_id"]: r["severity"] for r in out}


def test_spoilage_branches_at_their_thresholds(spark):
    got = _storage(spark, [4.9, 5.0, 10.0, 10.1, 15.0, 15.1])
    assert [got[i] for i in range(1, 7)] == ["positive", "info", "info", "warning", "warning", "critical"]


def test_null_metric_emits_nothing(spark):
    rows = [{"farm_id": 1, "spoilage_rate_pct": None, "yield_tonnes_per_ha": 8.0}]
    got = I.farm_findings(batch_rows(spark, rows)).collect()
    # all-null delay flags give a delay share of 0, a real value, so only delays joins yield
    assert {r["rule"] for r in got} == {"yield", "delays"}


@pytest.mark.parametrize("value,severity", [(5.5, "warning"), (5.6, "info"), (7.0, "info"), (7.01, "positive")])
def test_yield_branches(spark, value, severity):
    rows = [{"farm_id": 1, "yield_tonnes_per_ha": value}]
    got = I.section_findings(batch_rows(spark, rows), "production").filter("rule = 'yield'").first()
    assert got["severity"] == severity


def test_yield_variability_needs_two_values(spark):
    one = I.section_findings(batch_rows(spark, [{"yield_tonnes_per_ha": 8.0}]), "production")
    assert one.filter("rule = 'yield_variability'").count() == 0
    spread = batch_rows(spark, [{"yield_tonnes_per_ha": v} for v in (1.0, 9.0, 2.0, 10.0)])
    assert I.section_findings(spread, "production").filter("rule = 'yield_variability'").count() == 1


def test_upcycling_is_always_info(spark):
    rows = [{"farm_id": i + 1, "upcycling_rate_pct": v} for i, v in enumerate([10.0, 50.0, 90.0])]
    got = I.section_findings(batch_rows(spark, rows), "waste").filter("rule = 'upcycling'").collect()
    assert {r["severity"] for r in got} == {"info"}


def test_days_of_inventory_rule_needs_sales(spark):
    rows = [{"farm_id": 1, "retail_inventory_units": 100.0, "sales_velocity_units_per_day": 0.0},
            {"farm_id": 2, "retail_inventory_units": 100.0, "sales_velocity_units_per_day": 10.0},
            {"farm_id": 2, "retail_inventory_units": 300.0, "sales_velocity_units_per_day": 30.0}]
    got = I.section_findings(batch_rows(spark, rows), "retail").filter("rule = 'days_of_inventory'").collect()
    assert [(r["farm_id"], r["value"], r["severity"]) for r in got] == [(2, 10.0, "positive")]


def test_unknown_section_raises(spark):
    with pytest.raises(ValueError):
        I.section_findings(batch_rows(spark, [{}]), "marketing")


def test_trimming_keeps_quota_in_severity_order(spark):
    severities = ["critical"] + ["warning"] * 3 + ["positive"] * 4 + ["info"] * 2
    rows = [(1, "storage", i + 1, i + 1, f"r{i}", s, 1.0, f"m{i}", []) for i, s in enumerate(severities)]
    schema = ("farm_id long, section string, seq int, rule_no int, rule string, severity string, value double, "
              "message string, actions array<string>")
    kept = I.prioritized_findings(spark.createDataFrame(rows, schema)).filter("scope = 'overview'").orderBy("pos")
    got = [r["severity"] for r in kept.collect()]
    assert got == ["critical", "warning", "warning", "positive", "info"]


def test_six_or_fewer_are_all_kept_in_order(spark):
    severities = ["info", "critical", "positive"]
    rows = [(1, "storage", i + 1, i + 1, f"r{i}", s, 1.0, f"m{i}", []) for i, s in enumerate(severities)]
    schema = ("farm_id long, section string, seq int, rule_no int, rule string, severity string, value double, "
              "message string, actions array<string>")
    kept = I.prioritized_findings(spark.createDataFrame(rows, schema)).filter("scope = 'overview'").orderBy("pos")
    assert [r["severity"] for r in kept.collect()] == severities


def test_actions_in_rule_order_without_dedup(spark):
    rows = [(1, "storage", 1, 1, "a", "info", 1.0, "m", ["x", "y"]),
            (1, "storage", 2, 2, "b", "info", 1.0, "m", ["x"]),
            (1, "retail", 3, 1, "c", "info", 1.0, "m", ["z", "w", "v"])]
    schema = ("farm_id long, section string, seq int, rule_no int, rule string, severity string, value double, "
              "message string, actions array<string>")
    acts = I.recommended_actions(spark.createDataFrame(rows, schema)).filter("scope = 'overview'").orderBy("pos")
    assert [r["action"] for r in acts.collect()] == ["x", "y", "x", "z", "w"]


def test_headline_prefers_urgent_and_cuts_long_text(spark):
    long = "A" * 60
    rows = [(1, "overview", 1, "storage", 1, "a", "positive", 1.0, "fine"),
            (1, "overview", 2, "storage", 2, "b", "warning", 1.0, long)]
    schema = ("farm_id long, scope string, pos int, section string, rule_no int, rule string, severity string, "
              "value double, message string")
    h = I.headline_finding(spark.createDataFrame(rows, schema)).first()
    assert h["severity"] == "warning" and h["headline"] == "A" * 47 + "..."


def test_comparison_and_tags_run_on_the_tables(spark, small_root):
    from furrow.operators.metrics import farm_metrics
    from furrow.sources.batches import load_current_batches

    m = farm_metrics(load_current_batches(spark, small_root))
    found = I.comparison_findings(m)
    assert found.filter("section = 'production' AND rule = 'yield_leader'").count() == 1
    tags = I.farm_tags(m)
    assert tags.count() == m.count() * 8


def test_comparison_actions_first_four(spark):
    rows = [("storage", 1, ["a", "b"]), ("storage", 2, ["c", "d", "e"]), ("retail", 1, ["x"])]
    df = spark.createDataFrame(rows, "section string, seq int, actions array<string>")
    got = {}
    for r in I.comparison_actions(df).collect():
        got.setdefault(r["section"], []).append((r["pos"], r["action"]))
    assert sorted(got["storage"]) == [(1, "a"), (2, "b"), (3, "c"), (4, "d")]
    assert got["retail"] == [(1, "x")]
