"""Rule-based findings over per-farm metrics.

Rules are data: each names a section, a metric expression and ordered branches (the first
matching branch wins; a rule with no matching branch, or whose metric is null, is silent).
All rules of a farm are evaluated as one array of `CASE` structs over the farm's metrics
row and exploded, so the work is a projection of the per-farm aggregate - no joins, no
Python, one row per farm in and one row per finding out.

Severity is one of critical, warning, positive or info. Messages and actions are our own
wording.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from furrow.schema import SECTIONS


@dataclass(frozen=True)
class Branch:
    condition: str  # SQL over `v` (the metric) and the farm's metric columns
    severity: str
    message: str  # format_string template; %s receives the shown value
    actions: tuple[str, ...] = ()
    shown: str = "v"  # SQL for the number shown in the message


@dataclass(frozen=True)
class Rule:
    section: str
    rule_no: int
    rule: str
    value: str  # SQL for the metric tested
    branches: tuple[Branch, ...] = field(default_factory=tuple)
    named: str = ""  # SQL for the text that stands in for {name} in messages and actions


def B(condition, severity, message, *actions, shown="v"):
    return Branch(condition, severity, message, tuple(actions), shown)


# Per-farm rules in emission order. Thresholds follow the dashboard's rule book.
FARM_RULES: tuple[Rule, ...] = (
    Rule("production", 1, "yield", "avg_yield_tonnes_per_ha", (
        B("v < 5.6", "warning", "Yield of %s t/ha is well below the 7 t/ha target",
          "Improve soil health and crop rotation", "Adopt precision farming for inputs"),
        B("v > 7", "positive", "Yield of %s t/ha beats the 7 t/ha target"),
        B("true", "info", "Yield of %s t/ha is near the 7 t/ha target"),
    )),
    Rule("production", 2, "yield_variability", "yield_std", (
        B("v > 0.3 * avg_yield_tonnes_per_ha", "info", "Yield varies widely between batches (std %s t/ha)",
          "Standardise field practice across plots"),
    )),
    Rule("production", 3, "pest", "avg_pest_risk_score", (
        B("v > 50", "info", "Pest risk score of %s is high",
          "Scout the fields every week and treat only the plots that pests have reached", "Settle natural predators before the next sowing"),
        B("v < 20", "positive", "Pest risk score of %s is low"),
        B("true", "info", "Pest risk score of %s is moderate"),
    )),
    Rule("production", 4, "harvest_uptime", "avg_harvest_robot_uptime_pct", (
        B("v < 90", "info", "Harvest robot uptime of %s%% is below 90%%", "Plan preventive maintenance for harvest robots"),
        B("v > 95", "positive", "Harvest robot uptime of %s%% is excellent"),
        B("true", "info", "Harvest robot uptime of %s%% is acceptable"),
    )),
    Rule("production", 5, "fertilizer", "avg_fertilizer_kg_per_ha", (
        B("v > 250", "info", "Fertilizer use of %s kg/ha is high", "Test soils before applying fertilizer"),
    )),
    Rule("storage", 1, "spoilage", "avg_spoilage_rate_pct", (
        B("v > 15", "critical", "Storage spoilage of %s%% is critical",
          "Review the cold chain end to end", "Install live temperature and humidity monitoring"),
        B("v > 10", "warning", "Storage spoilage of %s%% is high", "Tune storage temperature and humidity"),
        B("v < 5", "positive", "Storage spoilage of %s%% is low"),
        B("true", "info", "Storage spoilage of %s%% is moderate"),
    )),
    Rule("storage", 2, "temp", "avg_storage_temperature_c", (
        B("v < 2 OR v > 5", "info", "Storage temperature of %s C is outside the 2-5 C band",
          "Calibrate cooling units", "Set temperature alarms"),
        B("true", "positive", "Storage temperature of %s C is within the 2-5 C band"),
    )),
    Rule("storage", 3, "humidity", "avg_humidity_pct", (
        B("v < 75 OR v > 85", "info", "Storage humidity of %s%% is outside the 75-85%% band", "Adjust humidity control"),
        B("true", "positive", "Storage humidity of %s%% is within the 75-85%% band"),
    )),
    Rule("storage", 4, "shelf_life", "avg_predicted_shelf_life_days", (
        B("v < 10", "info", "Predicted shelf life of %s days is short", "Review harvest timing and handling"),
        B("true", "positive", "Predicted shelf life of %s days is good"),
    )),
    Rule("processing", 1, "defects", "avg_defect_rate_pct", (
        B("v > 5", "info", "Defect rate of %s%% is high", "Sample after every processing step to find where defects start", "Readjust the machines behind that step"),
        B("v < 2", "positive", "Defect rate of %s%% is low"),
        B("true", "info", "Defect rate of %s%% is moderate"),
    )),
    Rule("processing", 2, "machinery", "avg_machinery_uptime_pct", (
        B("v < 95", "info", "Machinery is down %s%% of the time", "Schedule machinery maintenance",
          "Consider upgrading old machinery", shown="100 - v"),
        B("v > 98", "positive", "Machinery uptime of %s%% is excellent"),
        B("true", "info", "Machinery uptime of %s%% is acceptable"),
    )),
    Rule("processing", 3, "packaging_speed", "avg_packaging_speed_units_per_min", (
        B("v < 300", "info", "Packaging speed of %s units/min is slow", "Streamline the packaging workflow"),
        B("true", "positive", "Packaging speed of %s units/min is good"),
    )),
    Rule("processing", 4, "worst_process", "worst_process_defects", (
        B("v > 5", "info", "{name} has the most defects of all processes, %s%%", "Review the {name} process"),
    ), "worst_process"),
    Rule("transportation", 1, "delays", "delay_pct", (
        B("v > 15", "critical", "%s%% of deliveries are delayed",
          "Re-plan routes and schedules", "Review carrier performance"),
        B("v > 10", "warning", "%s%% of deliveries are delayed", "Improve route planning"),
        B("v < 5", "positive", "%s%% of deliveries arrive on time", shown="100 - v"),
        B("true", "info", "%s%% of deliveries are delayed"),
    )),
    Rule("transportation", 2, "fuel", "avg_fuel_usage_l_per_100km", (
        B("v > 30", "info", "Fuel use of %s L/100km is high", "Optimise delivery routes", "Move to efficient vehicles"),
        B("true", "positive", "Fuel use of %s L/100km is efficient"),
    )),
    Rule("transportation", 3, "transit_spoilage", "avg_spoilage_in_transit_pct", (
        B("v > 5", "info", "Spoilage in transit of %s%% is high", "Improve handling in transit"),
        B("true", "positive", "Spoilage in transit of %s%% is low"),
    )),
    Rule("transportation", 4, "distance", "avg_transport_distance_km", (
        B("v > 1000", "info", "Average transport distance of %s km is long", "Consider closer distribution depots"),
    )),
    Rule("retail", 1, "waste", "avg_waste_pct", (
        B("v > 12", "info", "Retail waste of %s%% is high", "Use markdown pricing near expiry", "Right-size stock levels"),
        B("v < 5", "positive", "Retail waste of %s%% is low"),
        B("true", "info", "Retail waste of %s%% is moderate"),
    )),
    Rule("retail", 2, "days_of_inventory", "days_of_inventory", (
        B("v > 30", "info", "Stock covers %s days of sales", "Match purchasing to sales"),
        B("v < 7", "info", "Stock covers only %s days of sales", "Keep a safety stock"),
        B("true", "positive", "Stock covers %s days of sales"),
    )),
    Rule("retail", 3, "pricing", "avg_dynamic_pricing_index", (
        B("v < 0.9", "info", "Dynamic pricing index of %s is low", "Apply dynamic pricing"),
        B("true", "positive", "Dynamic pricing index of %s is healthy"),
    )),
    Rule("consumption", 1, "satisfaction", "avg_satisfaction_score", (
        B("v < 7", "info", "Customer satisfaction of %s/10 is low",
          "Collect customer feedback", "Improve customer service"),
        B("v > 8", "positive", "Customer satisfaction of %s/10 is high"),
        B("true", "info", "Customer satisfaction of %s/10 is fair"),
    )),
    Rule("consumption", 2, "household_waste", "avg_household_waste_kg", (
        B("v > 3", "info", "Household waste of %s kg is high", "Share meal-planning advice"),
        B("true", "positive", "Household waste of %s kg is low"),
    )),
    Rule("consumption", 3, "recipe", "avg_recipe_accuracy_pct", (
        B("v < 80", "info", "Recipe recommendation accuracy of %s%% is low", "Improve recipe matching"),
        B("true", "positive", "Recipe recommendation accuracy of %s%% is good"),
    )),
    Rule("waste", 1, "segregation", "avg_segregation_accuracy_pct", (
        B("v < 85", "info", "Waste segregation accuracy of %s%% is low", "Train staff in waste sorting"),
        B("v > 90", "positive", "Waste segregation accuracy of %s%% is excellent"),
        B("true", "info", "Waste segregation accuracy of %s%% is fair"),
    )),
    Rule("waste", 2, "upcycling", "avg_upcycling_rate_pct", (
        B("v < 45", "info", "Upcycling rate of %s%% is low", "Partner with upcycling firms", "Find new markets for by-products"),
        B("v > 70", "info", "Upcycling rate of %s%% is outstanding"),
        B("true", "info", "Upcycling rate of %s%% is fair"),
    )),
    Rule("waste", 3, "biogas", "avg_biogas_output_m3", (
        B("v < 48", "info", "Biogas output of %s m3 is low", "Tune the biogas process", "Review digester operation"),
        B("v > 55", "positive", "Biogas output of %s m3 is high"),
        B("true", "info", "Biogas output of %s m3 is fair"),
    )),
)


def _sql_text(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _rule_sql(rule: Rule, seq: int) -> str:
    v = f"({rule.value})"
    whens = []
    for b in rule.branches:
        cond = _subst(b.condition, v)
        shown = _subst(b.shown, v)
        actions = ", ".join(_named(_sql_text(a), rule.named) for a in b.actions)
        actions = f"array({actions})" if actions else "CAST(array() AS ARRAY<STRING>)"
        message = f"format_string({_sql_text(b.message)}, format_number(CAST({shown} AS DOUBLE), '0.00'))"
        whens.append(
            f"WHEN {cond} THEN named_struct('section', {_sql_text(rule.section)}, 'seq', {seq}, "
            f"'rule_no', {rule.rule_no}, 'rule', {_sql_text(rule.rule)}, 'severity', {_sql_text(b.severity)}, "
            f"'value', CAST({v} AS DOUBLE), "
            f"'message', {_named(message, rule.named)}, "
            f"'actions', {actions})"
        )
    return f"CASE WHEN {v} IS NULL THEN NULL {' '.join(whens)} END"


def _named(text_sql: str, name_sql: str) -> str:
    return f"replace({text_sql}, '{{name}}', {name_sql})" if "{name}" in text_sql else text_sql


def _subst(expr: str, v: str) -> str:
    """Replace the metric placeholder `v` (a whole word) in a rule expression."""
    return re.sub(r"(?<![\w.])v(?!\w)", v, expr)


def finding_inputs(current: DataFrame) -> DataFrame:
    """farm_metrics plus the per-farm inputs some rules need - the yield standard
    deviation, days of inventory and the worst process type with its mean defects - from one
    grouping-sets aggregate, so the batches are scanned and shuffled once."""
    from furrow.operators.metrics import exact_mean_sql, farm_metric_aggregates

    g = current.groupingSets([["farm_id"], ["farm_id", "process_type"]], "farm_id", "process_type").agg(
        *farm_metric_aggregates(),
        F.stddev_samp("yield_tonnes_per_ha").alias("yield_std"),
        F.expr(f"{exact_mean_sql('defect_rate_pct')} AS _type_defects"),
        F.grouping("process_type").alias("_total"),
    )
    total = F.col("_total") == 1
    typed = (F.col("_total") == 0) & F.col("process_type").isNotNull() & F.col("_type_defects").isNotNull()
    keep = [c for c in g.columns if c not in ("farm_id", "process_type", "_type_defects", "_total")]
    # one more aggregate over the small grouping-sets result: the farm's totals and its
    # worst process type, without branching the plan
    out = g.groupBy("farm_id").agg(
        *[F.max(F.when(total, F.col(c))).alias(c) for c in keep],
        F.min(F.when(typed, F.struct((-F.col("_type_defects")).alias("k"), F.col("process_type").alias("t"))))
        .alias("_w"),
    ).withColumn("worst_process_defects", -F.col("_w.k")).withColumn("worst_process", F.col("_w.t")).drop("_w")
    return out.withColumn(
        "days_of_inventory",
        F.expr("CASE WHEN avg_sales_velocity_units_per_day > 0 THEN try_divide(total_inventory, "
               "avg_sales_velocity_units_per_day * batch_count) END"),
    )


def evaluate_rules(inputs: DataFrame, rules: tuple[Rule, ...] = FARM_RULES) -> DataFrame:
    """One row per farm and emitted finding: farm_id, section, seq (rule order over all
    sections), rule_no, rule, severity, value, message, actions."""
    arr = "array_compact(array(" + ", ".join(_rule_sql(r, i + 1) for i, r in enumerate(rules)) + "))"
    return inputs.select("farm_id", F.explode(F.expr(arr)).alias("f")).select("farm_id", "f.*")


def farm_findings(current: DataFrame) -> DataFrame:
    """All per-farm findings of all seven sections, in emission order (the overview)."""
    return evaluate_rules(finding_inputs(current))


def section_findings(current: DataFrame, section: str) -> DataFrame:
    """Findings of one section: farm_id, rule_no, rule, severity, value."""
    if section not in SECTIONS:
        raise ValueError(f"unknown section {section!r}")
    rules = tuple(r for r in FARM_RULES if r.section == section)
    return evaluate_rules(finding_inputs(current), rules).select("farm_id", "rule_no", "rule", "severity", "value")


# Trimming quotas: with more than six findings keep these many per severity, in this order.
SEVERITY_QUOTA = (("critical", 2), ("warning", 2), ("positive", 1), ("info", 1))


def with_scopes(findings: DataFrame) -> DataFrame:
    """Each finding under its section scope and under the farm's `overview` scope, with its
    position within the scope (one pass: the scopes are an exploded pair)."""
    scoped = findings.withColumn("scope", F.explode(F.array(F.col("section"), F.lit("overview"))))
    return scoped.withColumn("scope_seq", F.row_number().over(Window.partitionBy("farm_id", "scope").orderBy("seq")))


def prioritized_findings(findings: DataFrame) -> DataFrame:
    """Per farm and scope: all findings when six or fewer, else the first 2 critical,
    2 warning, 1 positive and 1 info, in that order. Windows run per (farm, scope), whose
    size is bounded by the number of rules."""
    return _trimmed(with_scopes(findings), "farm_id", "scope").select(
        "farm_id", "scope", "pos", "section", "rule_no", "rule", "severity", "value", "message")


def _trimmed(findings: DataFrame, *group: str) -> DataFrame:
    """The findings of each group that the quotas keep, with their place `pos`; `scope_seq`
    orders them before."""
    by_group = Window.partitionBy(*group)
    by_sev = Window.partitionBy(*group, "severity").orderBy("scope_seq")
    quota = F.create_map(*[x for s, q in SEVERITY_QUOTA for x in (F.lit(s), F.lit(q))])
    rank = F.create_map(*[x for i, (s, _) in enumerate(SEVERITY_QUOTA) for x in (F.lit(s), F.lit(i))])
    t = findings.withColumn("_n", F.count(F.lit(1)).over(by_group)).withColumn("_k", F.row_number().over(by_sev))
    kept = t.filter((F.col("_n") <= 6) | (F.col("_k") <= quota[F.col("severity")]))
    severity_first = F.when(F.col("_n") <= 6, F.lit(0)).otherwise(rank[F.col("severity")])
    return kept.withColumn("_o", severity_first).withColumn(
        "pos", F.row_number().over(by_group.orderBy("_o", "scope_seq"))).drop("_n", "_k", "_o")


def recommended_actions(findings: DataFrame, limit: int = 5) -> DataFrame:
    """First `limit` actions of each farm and scope, in rule order (before trimming), not
    de-duplicated. A scope holds at most one row per rule, so its list is bounded."""
    scoped = with_scopes(findings)
    g = scoped.groupBy("farm_id", "scope").agg(
        F.array_sort(F.collect_list(F.struct("scope_seq", "actions"))).alias("_f"))
    flat = F.slice(F.flatten(F.transform("_f", lambda x: x["actions"])), 1, limit)
    return g.select("farm_id", "scope", F.posexplode(flat).alias("pos", "action")).select(
        "farm_id", "scope", (F.col("pos") + 1).alias("pos"), "action")


def shorten(text_col, limit: int = 50, keep: int = 47):
    return F.when(F.length(text_col) > limit, F.concat(F.substring(text_col, 1, keep), F.lit("..."))).otherwise(text_col)


def headline_finding(prioritized: DataFrame) -> DataFrame:
    """Per farm and scope, after trimming: the first critical or warning finding, else the
    first finding; text over 50 characters is cut to 47 plus '...'."""
    urgent = F.col("severity").isin("critical", "warning")
    g = prioritized.groupBy("farm_id", "scope").agg(
        F.min(F.struct(F.when(urgent, 0).otherwise(1).alias("u"), F.col("pos").alias("p"),
                       F.col("severity").alias("severity"), F.col("message").alias("message"))).alias("h"))
    return g.select("farm_id", "scope", F.col("h.severity").alias("severity"),
                    shorten(F.col("h.message")).alias("headline"))


# ---------------------------------------------------------------------------------------
# Cross-farm rules.
# ---------------------------------------------------------------------------------------

# Metrics compared across farms: (short name, farm_metrics column).
COMPARED = {
    "yield": "avg_yield_tonnes_per_ha", "pest": "avg_pest_risk_score",
    "harvest_uptime": "avg_harvest_robot_uptime_pct", "spoilage": "avg_spoilage_rate_pct",
    "temp": "avg_storage_temperature_c", "humidity": "avg_humidity_pct",
    "shelf_life": "avg_predicted_shelf_life_days", "defects": "avg_defect_rate_pct",
    "machinery": "avg_machinery_uptime_pct", "delays": "delay_pct", "fuel": "avg_fuel_usage_l_per_100km",
    "waste": "avg_waste_pct", "satisfaction": "avg_satisfaction_score",
    "segregation": "avg_segregation_accuracy_pct", "upcycling": "avg_upcycling_rate_pct",
    "biogas": "avg_biogas_output_m3",
}


def extremes_row(metrics: DataFrame) -> DataFrame:
    """One row: for each compared metric its min and max value and farm (earlier farm wins
    ties), and the storage set-point nearest/furthest farms."""
    aggs = []
    for name, col in COMPARED.items():
        has = f"{col} IS NOT NULL"
        aggs.append(F.expr(f"min(CASE WHEN {has} THEN named_struct('v', {col}, 'f', farm_id) END) AS lo_{name}"))
        aggs.append(F.expr(f"min(CASE WHEN {has} THEN named_struct('k', -{col}, 'v', {col}, 'f', farm_id) END) AS hi_{name}"))
    for name, col, target, nearest in (("temp_near", "avg_storage_temperature_c", 3.5, True),
                                       ("temp_far", "avg_storage_temperature_c", 3.5, False),
                                       ("hum_near", "avg_humidity_pct", 80.0, True)):
        key = f"abs({col} - {target})" if nearest else f"-abs({col} - {target})"
        aggs.append(F.expr(f"min(CASE WHEN {col} IS NOT NULL THEN named_struct('k', {key}, 'v', {col}, "
                           f"'d', abs({col} - {target}), 'f', farm_id) END) AS {name}"))
    return metrics.agg(*aggs)


@dataclass(frozen=True)
class CrossRule:
    section: str
    rule: str
    farm: str  # SQL for the credited farm
    value: str  # SQL for the value tested
    branches: tuple[Branch, ...]
    guard: str = "true"


def _lo(m):
    return f"lo_{m}.v", f"lo_{m}.f"


def _hi(m):
    return f"hi_{m}.v", f"hi_{m}.f"


def _gap(m):
    return f"(hi_{m}.v - lo_{m}.v)"


def _cross_rules() -> tuple[CrossRule, ...]:
    r = []
    add = r.append
    # production
    add(CrossRule("production", "yield_leader", _hi("yield")[1], _hi("yield")[0], (
        B("true", "positive", "Farm %%s leads on yield at %s t/ha"),)))
    add(CrossRule("production", "yield_laggard", _lo("yield")[1], _lo("yield")[0], (
        B("v < 5", "warning", "Farm %%s has the lowest yield, %s t/ha",
          "Improve soil health and crop rotation", "Adopt precision farming for inputs"),
        B("true", "info", "Farm %%s has the lowest yield, %s t/ha", "Compare field practice and soil with the leader"))))
    add(CrossRule("production", "pest_high", _hi("pest")[1], _hi("pest")[0], (
        B("v > 50", "info", "Farm %%s has the highest pest risk, %s", "Scout the fields every week and treat only the plots that pests have reached"),)))
    add(CrossRule("production", "pest_low", _lo("pest")[1], _lo("pest")[0], (
        B("v < 20", "positive", "Farm %%s has the lowest pest risk, %s"),)))
    add(CrossRule("production", "harvest_uptime_low", _lo("harvest_uptime")[1], _lo("harvest_uptime")[0], (
        B("v < 85", "info", "Farm %%s has the lowest harvest robot uptime, %s%%",
          "Plan preventive maintenance for harvest robots"),)))
    add(CrossRule("production", "harvest_uptime_high", _hi("harvest_uptime")[1], _hi("harvest_uptime")[0], (
        B("v > 95", "positive", "Farm %%s has the best harvest robot uptime, %s%%"),)))
    add(CrossRule("production", "yield_gap", _lo("yield")[1], _gap("yield"), (
        B("v > 2", "info", "Yields differ by %s t/ha between farms; farm %%s trails",
          "Share the leader's field practice"),)))
    # storage
    add(CrossRule("storage", "spoilage_leader", _lo("spoilage")[1], _lo("spoilage")[0], (
        B("true", "positive", "Farm %%s has the lowest storage spoilage, %s%%"),)))
    add(CrossRule("storage", "spoilage_laggard", _hi("spoilage")[1], _hi("spoilage")[0], (
        B("v > 15", "critical", "Farm %%s has critical storage spoilage, %s%%",
          "Review the cold chain end to end", "Install live temperature and humidity monitoring"),
        B("v > 10", "warning", "Farm %%s has high storage spoilage, %s%%", "Tune storage temperature and humidity"),
        B("true", "info", "Farm %%s has the highest storage spoilage, %s%%"))))
    add(CrossRule("storage", "temp_nearest", "temp_near.f", "temp_near.v", (
        B("temp_near.d < 1", "info", "Farm %%s stores closest to the 3.5 C set point at %s C"),)))
    add(CrossRule("storage", "temp_furthest", "temp_far.f", "temp_far.v", (
        B("v < 2 OR v > 5", "info", "Farm %%s stores furthest from the set point at %s C", "Calibrate cooling units"),)))
    add(CrossRule("storage", "humidity_nearest", "hum_near.f", "hum_near.v", (
        B("hum_near.d < 5", "info", "Farm %%s keeps humidity closest to 80%% at %s%%"),)))
    add(CrossRule("storage", "shelf_life_leader", _hi("shelf_life")[1], _hi("shelf_life")[0], (
        B("true", "info", "Farm %%s has the longest predicted shelf life, %s days"),)))
    # processing
    add(CrossRule("processing", "defects_leader", _lo("defects")[1], _lo("defects")[0], (
        B("true", "positive", "Farm %%s has the lowest defect rate, %s%%"),)))
    add(CrossRule("processing", "defects_laggard", _hi("defects")[1], _hi("defects")[0], (
        B("v > 8", "info", "Farm %%s has the highest defect rate, %s%%",
          "Sample after every processing step to find where defects start", "Readjust the machines behind that step"),
        B("v > 5", "warning", "Farm %%s has a high defect rate, %s%%", "Tighten quality control"),
        B("true", "info", "Farm %%s has the highest defect rate, %s%%"))))
    add(CrossRule("processing", "machinery_low", _lo("machinery")[1], _lo("machinery")[0], (
        B("v < 85", "info", "Farm %%s has the lowest machinery uptime, %s%%",
          "Schedule machinery maintenance", "Consider upgrading old machinery"),)))
    add(CrossRule("processing", "machinery_high", _hi("machinery")[1], _hi("machinery")[0], (
        B("v > 95", "positive", "Farm %%s has the best machinery uptime, %s%%"),)))
    add(CrossRule("processing", "defects_gap", _hi("defects")[1], _gap("defects"), (
        B("v > 3", "info", "Defect rates differ by %s points; farm %%s trails", "Share quality practice between farms"),)))
    # transportation
    add(CrossRule("transportation", "delays_leader", _lo("delays")[1], _lo("delays")[0], (
        B("true", "positive", "Farm %%s delivers %s%% on time, the best", shown="100 - v"),)))
    add(CrossRule("transportation", "delays_laggard", _hi("delays")[1], _hi("delays")[0], (
        B("v > 15", "critical", "Farm %%s has %s%% delayed deliveries",
          "Re-plan routes and schedules", "Review carrier performance"),
        B("v > 10", "warning", "Farm %%s has %s%% delayed deliveries", "Improve route planning"),
        B("true", "info", "Farm %%s has the most delays, %s%%"))))
    add(CrossRule("transportation", "fuel_spread", _lo("fuel")[1], _lo("fuel")[0], (
        B("v < 0.8 * hi_fuel.v", "info", "Farm %%s uses the least fuel, %s L/100km"),)))
    add(CrossRule("transportation", "fuel_high", _hi("fuel")[1], _hi("fuel")[0], (
        B("v > 30", "info", "Farm %%s uses the most fuel, %s L/100km", "Move to efficient vehicles and routes"),)))
    add(CrossRule("transportation", "delays_gap", _hi("delays")[1], _gap("delays"), (
        B("v > 5", "info", "Delay shares differ by %s points; farm %%s trails", "Share logistics practice between farms"),)))
    # retail
    add(CrossRule("retail", "waste_leader", _lo("waste")[1], _lo("waste")[0], (
        B("true", "positive", "Farm %%s has the lowest retail waste, %s%%"),)))
    add(CrossRule("retail", "waste_laggard", _hi("waste")[1], _hi("waste")[0], (
        B("v > 12", "info", "Farm %%s has the highest retail waste, %s%%", "Apply dynamic pricing"),
        B("v > 10", "warning", "Farm %%s has high retail waste, %s%%"))))
    # consumption
    add(CrossRule("consumption", "satisfaction_leader", _hi("satisfaction")[1], _hi("satisfaction")[0], (
        B("true", "positive", "Farm %%s has the most satisfied customers, %s/10"),)))
    add(CrossRule("consumption", "satisfaction_laggard", _lo("satisfaction")[1], _lo("satisfaction")[0], (
        B("v < 7", "info", "Farm %%s has the least satisfied customers, %s/10", "Improve product quality and service"),
        B("v < 8", "warning", "Farm %%s has the least satisfied customers, %s/10"))))
    # waste
    add(CrossRule("waste", "segregation_leader", _hi("segregation")[1], _hi("segregation")[0], (
        B("true", "positive", "Farm %%s sorts waste best, %s%% accuracy"),)))
    add(CrossRule("waste", "segregation_laggard", _lo("segregation")[1], _lo("segregation")[0], (
        B(f"{_gap('segregation')} > 0.5", "warning", "Farm %%s sorts waste least accurately, %s%%",
          "Train staff in waste sorting"),
        B("true", "info", "Farm %%s sorts waste least accurately, %s%%"))))
    add(CrossRule("waste", "upcycling_leader", _hi("upcycling")[1], _hi("upcycling")[0], (
        B("true", "info", "Farm %%s upcycles the most, %s%%"),), guard=f"{_gap('upcycling')} > 2"))
    add(CrossRule("waste", "upcycling_laggard", _lo("upcycling")[1], _lo("upcycling")[0], (
        B("v < 45", "info", "Farm %%s upcycles the least, %s%%",
          "Partner with upcycling firms", "Find new markets for by-products"),
        B("true", "info", "Farm %%s upcycles the least, %s%%")), guard=f"{_gap('upcycling')} > 2"))
    add(CrossRule("waste", "biogas_leader", _hi("biogas")[1], _hi("biogas")[0], (
        B("true", "info", "Farm %%s produces the most biogas, %s m3"),), guard=f"{_gap('biogas')} > 5"))
    add(CrossRule("waste", "biogas_laggard", _lo("biogas")[1], _lo("biogas")[0], (
        B("v < 48", "warning", "Farm %%s produces the least biogas, %s m3",
          "Tune the biogas process", "Review digester operation"),
        B("true", "info", "Farm %%s produces the least biogas, %s m3")), guard=f"{_gap('biogas')} > 5"))
    add(CrossRule("waste", "circular_leader", _hi("upcycling")[1], _hi("upcycling")[0], (
        B("v > 50 AND hi_biogas.v > 50", "positive", "Farm %%s leads the circular economy with %s%% upcycling"),)))
    # overview
    add(CrossRule("overview", "yield_leader", _hi("yield")[1], _hi("yield")[0], (
        B("true", "positive", "Farm %%s has the highest yield, %s t/ha"),)))
    add(CrossRule("overview", "spoilage_alert", _hi("spoilage")[1], _hi("spoilage")[0], (
        B("v > 15", "critical", "Farm %%s has critical spoilage, %s%%", "Review the cold chain end to end"),)))
    add(CrossRule("overview", "satisfaction_leader", _hi("satisfaction")[1], _hi("satisfaction")[0], (
        B("true", "positive", "Farm %%s has the most satisfied customers, %s/10"),)))
    return tuple(r)


# Extra finding for a short comparison (fewer than five findings) of these sections.
PADDING = {
    "production": CrossRule("production", "harvest_uptime_leader", _hi("harvest_uptime")[1], _hi("harvest_uptime")[0], (
        B("true", "info", "Farm %%s has the best harvest robot uptime, %s%%"),)),
    "storage": CrossRule("storage", "temp_nearest", "temp_near.f", "temp_near.v", (
        B("true", "info", "Farm %%s stores closest to the 3.5 C set point at %s C"),)),
    "processing": CrossRule("processing", "machinery_leader", _hi("machinery")[1], _hi("machinery")[0], (
        B("true", "info", "Farm %%s has the best machinery uptime, %s%%"),)),
}


def _cross_sql(rule: CrossRule, seq: int) -> str:
    v = f"({rule.value})"
    whens = []
    for b in rule.branches:
        cond = _subst(b.condition, v)
        shown = _subst(b.shown, v)
        actions = "array(" + ", ".join(_sql_text(a) for a in b.actions) + ")" if b.actions else "CAST(array() AS ARRAY<STRING>)"
        template = b.message.replace("%%s", "{farm}")
        msg = f"format_string({_sql_text(template)}, format_number(CAST({shown} AS DOUBLE), '0.00'))"
        msg = f"replace({msg}, '{{farm}}', CAST({rule.farm} AS STRING))"
        whens.append(
            f"WHEN {cond} THEN named_struct('section', {_sql_text(rule.section)}, 'seq', {seq}, "
            f"'rule', {_sql_text(rule.rule)}, 'severity', {_sql_text(b.severity)}, 'farm_id', {rule.farm}, "
            f"'value', CAST({v} AS DOUBLE), 'message', {msg}, 'actions', {actions})"
        )
    return f"CASE WHEN {v} IS NULL OR NOT coalesce({rule.guard}, false) THEN NULL {' '.join(whens)} END"


def comparison_findings(metrics: DataFrame) -> DataFrame:
    """Cross-farm findings per section from the one-row table of extremes: leaders,
    laggards and gaps, each credited to a farm. A section with fewer than five findings
    gets one padding finding where one is defined."""
    rules = _cross_rules()
    ext = extremes_row(metrics)
    main = [_cross_sql(r, i + 1) for i, r in enumerate(rules)]
    pads = [_cross_sql(rule, 1000 + i) for i, rule in enumerate(PADDING.values())]
    arr = "array_compact(array(" + ", ".join(main + pads) + "))"
    rows = ext.select(F.explode(F.expr(arr)).alias("f")).select("f.*")
    # a padding finding is kept only when its section has fewer than five findings
    per_section = Window.partitionBy("section")
    counted = rows.withColumn("_n", F.count(F.when(F.col("seq") < 1000, 1)).over(per_section))
    return counted.filter((F.col("seq") < 1000) | (F.col("_n") < 5)).drop("_n")


def comparison_actions(comparison: DataFrame, limit: int = 4) -> DataFrame:
    """First `limit` actions of each comparison section, in rule order."""
    g = comparison.groupBy("section").agg(F.array_sort(F.collect_list(F.struct("seq", "actions"))).alias("_f"))
    flat = F.slice(F.flatten(F.transform("_f", lambda x: x["actions"])), 1, limit)
    return g.select("section", F.posexplode(flat).alias("pos", "action")).select(
        "section", (F.col("pos") + 1).alias("pos"), "action")


def farm_tags(metrics: DataFrame) -> DataFrame:
    """One tag per farm and section, comparing the farm with all farms (first match wins;
    tied farms get the same tag). Extremes are windows over the per-farm rows."""
    everyone = Window.partitionBy()

    def mx(c):
        return F.max(c).over(everyone)

    def mn(c):
        return F.min(c).over(everyone)

    m = metrics
    cols = {k: F.col(v) for k, v in COMPARED.items()}
    t = m.select(
        "farm_id", "avg_yield_tonnes_per_ha", "avg_spoilage_rate_pct", "avg_satisfaction_score",
        *[c.alias(k) for k, c in cols.items()],
        *[mx(c).alias(f"max_{k}") for k, c in cols.items()],
        *[mn(c).alias(f"min_{k}") for k, c in cols.items()],
    )
    score3 = (F.col("avg_yield_tonnes_per_ha") / 10 * 20 + (1 - F.col("avg_spoilage_rate_pct") / 30) * 15
              + F.col("avg_satisfaction_score") / 10 * 15)
    t = t.withColumn("overview_score", score3.cast("double")).withColumn(
        "label", F.when(F.col("overview_score") > 70, "excellent").when(F.col("overview_score") > 55, "good")
        .otherwise("needs_improvement"))

    def tag(*branches, default):
        expr = None
        for cond, name, value in branches:
            expr = F.when(cond, F.struct(F.lit(name).alias("tag"), value.alias("value"))) if expr is None else \
                expr.when(cond, F.struct(F.lit(name).alias("tag"), value.alias("value")))
        return expr.otherwise(F.struct(F.lit(default[0]).alias("tag"), default[1].alias("value")))

    c = F.col
    gap_seg = c("max_segregation") - c("min_segregation")
    gap_up = c("max_upcycling") - c("min_upcycling")
    tags = {
        "production": tag((( c("yield") == c("min_yield")) & (c("yield") < 5), "lowest_yield", c("yield")),
                          ((c("pest") == c("max_pest")) & (c("pest") > 50), "highest_pest_risk", c("pest")),
                          (c("harvest_uptime") > 95, "high_harvest_uptime", c("harvest_uptime")),
                          default=("yield", c("yield"))),
        "storage": tag(((c("spoilage") == c("max_spoilage")) & (c("spoilage") > 10), "highest_spoilage", c("spoilage")),
                       (c("spoilage") == c("min_spoilage"), "lowest_spoilage", c("spoilage")),
                       default=("spoilage", c("spoilage"))),
        "processing": tag(((c("defects") == c("max_defects")) & (c("defects") > 5), "highest_defects", c("defects")),
                          ((c("machinery") == c("max_machinery")) & (c("machinery") > 95), "best_machinery", c("machinery")),
                          default=("defects", c("defects"))),
        "transportation": tag(((c("delays") == c("max_delays")) & (c("delays") > 10), "most_delays", c("delays")),
                              (c("delays") == c("min_delays"), "most_on_time", 100 - c("delays")),
                              default=("delays", c("delays"))),
        "retail": tag(((c("waste") == c("max_waste")) & (c("waste") > 10), "highest_waste", c("waste")),
                      (c("waste") == c("min_waste"), "lowest_waste", c("waste")),
                      default=("waste", c("waste"))),
        "consumption": tag((c("satisfaction") == c("max_satisfaction"), "most_satisfied", c("satisfaction")),
                           ((c("satisfaction") == c("min_satisfaction")) & (c("satisfaction") < 7), "least_satisfied",
                            c("satisfaction")),
                           default=("satisfaction", c("satisfaction"))),
        "waste": tag((c("segregation") == c("max_segregation"), "best_segregation", c("segregation")),
                     (c("upcycling") == c("max_upcycling"), "most_upcycling", c("upcycling")),
                     (c("biogas") == c("max_biogas"), "most_biogas", c("biogas")),
                     ((c("segregation") == c("min_segregation")) & (gap_seg > 0.5), "weakest_segregation", c("segregation")),
                     ((c("upcycling") == c("min_upcycling")) & (gap_up > 2), "least_upcycling", c("upcycling")),
                     default=("segregation_and_upcycling", c("segregation"))),
        "overview": F.struct(c("label").alias("tag"), c("overview_score").alias("value")),
    }
    rows = [F.struct(F.lit(s).alias("section"), e.alias("t")) for s, e in tags.items()]
    return t.select("farm_id", "upcycling", F.explode(F.array(*rows)).alias("r")).select(
        "farm_id", "r.section", F.col("r.t.tag").alias("tag"), F.col("r.t.value").cast("double").alias("value"),
        F.when(F.col("r.t.tag") == "segregation_and_upcycling", F.col("upcycling")).alias("second_value"))


def comparison_report(metrics: DataFrame) -> DataFrame:
    """What a reader needs to compare the farms in one section, as long rows: the cross-farm
    findings that the quotas keep, the first four actions, and one tag per farm.

    `kind` is finding, action or tag; `label` is the rule or the tag, `pos` the place among the
    findings or actions of the section.
    """
    comparison = comparison_findings(metrics)
    findings = _trimmed(comparison.withColumn("scope_seq", F.col("seq")), "section").select(
        "section", F.lit("finding").alias("kind"), "pos", "farm_id", F.col("rule").alias("label"), "severity", "value",
        F.col("message").alias("text"))
    actions = comparison_actions(comparison).select(
        "section", F.lit("action").alias("kind"), "pos", F.col("action").alias("text"))
    tags = farm_tags(metrics).select(
        "section", F.lit("tag").alias("kind"), "farm_id", F.col("tag").alias("label"), "value")
    return findings.unionByName(actions, allowMissingColumns=True).unionByName(tags, allowMissingColumns=True)
