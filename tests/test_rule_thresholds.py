"""Every finding rule just below, at and just above its limits; reports that compare farms."""

from __future__ import annotations

import pytest

from furrow.operators import findings as I
from tests.rows import batch_rows

# Per rule the metric, the severity (null: silent) and whether actions come with it.
FARM_LIMITS = {
    ("production", "yield"): [(5.59, "warning", True), (5.6, "info", False), (7.0, "info", False), (7.01, "positive", False)],
    # farms of this table have a mean yield of 10
    ("production", "yield_variability"): [(3.0, None, False), (3.01, "info", True)],
    ("production", "pest"): [(19.9, "positive", False), (20.0, "info", False), (50.0, "info", False), (50.1, "info", True)],
    ("production", "harvest_uptime"): [(89.9, "info", True), (90.0, "info", False), (95.0, "info", False), (95.1, "positive", False)],
    ("production", "fertilizer"): [(250.0, None, False), (250.1, "info", True)],
    ("storage", "spoilage"): [(4.9, "positive", False), (5.0, "info", False), (10.0, "info", False), (10.1, "warning", True),
                              (15.0, "warning", True), (15.1, "critical", True)],
    ("storage", "temp"): [(1.9, "info", True), (2.0, "positive", False), (5.0, "positive", False), (5.1, "info", True)],
    ("storage", "humidity"): [(74.9, "info", True), (75.0, "positive", False), (85.0, "positive", False), (85.1, "info", True)],
    ("storage", "shelf_life"): [(9.9, "info", True), (10.0, "positive", False)],
    ("processing", "defects"): [(1.9, "positive", False), (2.0, "info", False), (5.0, "info", False), (5.1, "info", True)],
    ("processing", "machinery"): [(94.9, "info", True), (95.0, "info", False), (98.0, "info", False), (98.1, "positive", False)],
    ("processing", "packaging_speed"): [(299.9, "info", True), (300.0, "positive", False)],
    ("processing", "worst_process"): [(5.0, None, False), (5.1, "info", True)],
    ("transportation", "delays"): [(4.9, "positive", False), (5.0, "info", False), (10.0, "info", False), (10.1, "warning", True),
                                   (15.0, "warning", True), (15.1, "critical", True)],
    ("transportation", "fuel"): [(30.0, "positive", False), (30.1, "info", True)],
    ("transportation", "transit_spoilage"): [(5.0, "positive", False), (5.1, "info", True)],
    ("transportation", "distance"): [(1000.0, None, False), (1000.1, "info", True)],
    ("retail", "waste"): [(4.9, "positive", False), (5.0, "info", False), (12.0, "info", False), (12.1, "info", True)],
    ("retail", "days_of_inventory"): [(6.9, "info", True), (7.0, "positive", False), (30.0, "positive", False), (30.1, "info", True)],
    ("retail", "pricing"): [(0.89, "info", True), (0.9, "positive", False)],
    ("consumption", "satisfaction"): [(6.9, "info", True), (7.0, "info", False), (8.0, "info", False), (8.1, "positive", False)],
    ("consumption", "household_waste"): [(3.0, "positive", False), (3.1, "info", True)],
    ("consumption", "recipe"): [(79.9, "info", True), (80.0, "positive", False)],
    ("waste", "segregation"): [(84.9, "info", True), (85.0, "info", False), (90.0, "info", False), (90.1, "positive", False)],
    ("waste", "upcycling"): [(44.9, "info", True), (45.0, "info", False), (70.0, "info", False), (70.1, "info", False)],
    ("waste", "biogas"): [(47.9, "info", True), (48.0, "info", False), (55.0, "info", False), (55.1, "positive", False)],
}


def test_farm_rules_at_their_limits(spark):
    metrics = {(r.section, r.rule): r.value for r in I.FARM_RULES}
    assert metrics.keys() == FARM_LIMITS.keys()
    cases = [(rule, *case) for rule, limits in FARM_LIMITS.items() for case in limits]
    columns = sorted(set(metrics.values()))
    rows = []
    for farm, (rule, value, _, _) in enumerate(cases):
        measured = {"avg_yield_tonnes_per_ha": 10.0} | {metrics[rule]: value}
        rows.append((farm, "Milling", *map(measured.get, columns)))
    inputs = spark.createDataFrame(rows, "farm_id long, worst_process string, " + ", ".join(f"{c} double" for c in columns))
    found = {(r["farm_id"], r["section"], r["rule"]): (r["severity"], bool(r["actions"])) for r in I.evaluate_rules(inputs).collect()}
    got = [(rule, value, *found.get((farm, *rule), (None, False))) for farm, (rule, value, _, _) in enumerate(cases)]
    assert got == cases


# Lowest and highest value of two farms, the first with the lower ones: every rule at its limit.
AT_LIMITS = {
    "yield": (5.0, 7.0), "pest": (20.0, 50.0), "harvest_uptime": (85.0, 95.0), "spoilage": (1.0, 10.0), "temp": (2.5, 5.0),
    "humidity": (75.0, 90.0), "shelf_life": (10.0, 20.0), "defects": (2.0, 5.0), "machinery": (85.0, 95.0),
    "delays": (5.0, 10.0), "fuel": (24.0, 30.0), "waste": (1.0, 10.0), "satisfaction": (8.0, 9.0),
    "segregation": (80.0, 80.5), "upcycling": (45.0, 47.0), "biogas": (45.0, 50.0),
}
PAST_LIMITS = AT_LIMITS | {
    "yield": (4.9, 7.0), "pest": (19.9, 50.1), "harvest_uptime": (84.9, 95.1), "spoilage": (1.0, 10.1), "temp": (2.6, 5.1),
    "humidity": (75.1, 90.0), "defects": (2.0, 5.1), "machinery": (84.9, 95.1), "delays": (5.0, 10.1), "fuel": (24.0, 30.1),
    "waste": (1.0, 10.1), "satisfaction": (7.9, 9.0), "segregation": (80.0, 80.6), "upcycling": (44.9, 50.1), "biogas": (45.0, 50.1),
}
FAR_PAST_LIMITS = PAST_LIMITS | {
    "spoilage": (1.0, 15.1), "defects": (2.0, 8.1), "delays": (5.0, 15.1), "waste": (1.0, 12.1), "satisfaction": (6.9, 9.0),
}
ALWAYS = {
    "production.yield_leader": "positive", "storage.spoilage_leader": "positive", "storage.shelf_life_leader": "info",
    "processing.defects_leader": "positive", "transportation.delays_leader": "positive", "retail.waste_leader": "positive",
    "consumption.satisfaction_leader": "positive", "waste.segregation_leader": "positive", "overview.yield_leader": "positive",
    "overview.satisfaction_leader": "positive",
}
FOUND_AT = ALWAYS | {
    "production.yield_laggard": "info", "storage.spoilage_laggard": "info", "processing.defects_laggard": "info",
    "transportation.delays_laggard": "info", "waste.segregation_laggard": "info",
    # sections with few findings are filled up
    "production.harvest_uptime_leader": "info", "storage.temp_nearest": "info", "processing.machinery_leader": "info",
}
FOUND_PAST = ALWAYS | {
    "production.yield_laggard": "warning", "production.yield_gap": "info", "production.pest_low": "positive",
    "production.pest_high": "info", "production.harvest_uptime_low": "info", "production.harvest_uptime_high": "positive",
    "storage.spoilage_laggard": "warning", "storage.temp_nearest": "info", "storage.temp_furthest": "info",
    "storage.humidity_nearest": "info", "processing.defects_laggard": "warning", "processing.defects_gap": "info",
    "processing.machinery_low": "info", "processing.machinery_high": "positive", "transportation.delays_laggard": "warning",
    "transportation.delays_gap": "info", "transportation.fuel_spread": "info", "transportation.fuel_high": "info",
    "retail.waste_laggard": "warning", "consumption.satisfaction_laggard": "warning", "waste.segregation_laggard": "warning",
    "waste.upcycling_leader": "info", "waste.upcycling_laggard": "info", "waste.biogas_leader": "info",
    "waste.biogas_laggard": "warning", "waste.circular_leader": "positive",
}
FOUND_FAR_PAST = FOUND_PAST | {
    "storage.spoilage_laggard": "critical", "overview.spoilage_alert": "critical", "processing.defects_laggard": "info",
    "transportation.delays_laggard": "critical", "retail.waste_laggard": "info", "consumption.satisfaction_laggard": "info",
}


def two_farms(spark, values):
    rows = [(farm + 1, *(values[name][farm] for name in I.COMPARED)) for farm in (0, 1)]
    return spark.createDataFrame(rows, "farm_id long, " + ", ".join(f"{c} double" for c in I.COMPARED.values()))


@pytest.mark.parametrize("values,expected", [
    (AT_LIMITS, FOUND_AT), (PAST_LIMITS, FOUND_PAST), (FAR_PAST_LIMITS, FOUND_FAR_PAST),
], ids=["at", "past", "far past"])
def test_comparison_rules_at_their_limits(spark, values, expected):
    found = I.comparison_findings(two_farms(spark, values)).collect()
    assert {f"{r['section']}.{r['rule']}": r["severity"] for r in found} == expected


def test_comparison_report_trims_findings(spark):
    rows = I.comparison_report(two_farms(spark, PAST_LIMITS)).filter("section = 'production'").orderBy("kind", "pos").collect()
    assert [r["label"] for r in rows if r["kind"] == "finding"] == ["yield_laggard", "yield_leader", "pest_high"]
    assert [r["pos"] for r in rows if r["kind"] == "action"] == [1, 2, 3, 4]
    assert {(r["farm_id"], r["label"]) for r in rows if r["kind"] == "tag"} == {(1, "lowest_yield"), (2, "highest_pest_risk")}


def test_worst_process_is_named(spark):
    rows = [{"process_type": p, "defect_rate_pct": d} for p, d in (("Milling", 4.0), ("100% Drying", 7.0), ("Washing", 7.0))]
    found = I.farm_findings(batch_rows(spark, rows)).filter("rule = 'worst_process'").first()
    assert found["message"] == "100% Drying has the most defects of all processes, 7.00%"
    assert found["actions"] == ["Review the 100% Drying process"]
