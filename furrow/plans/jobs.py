"""Batch jobs that write results as tables: dashboard refresh and per-farm JSON reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.operators import allocation as A
from furrow.operators import findings as I
from furrow.operators import metrics as M
from furrow.operators import rankings as R
from furrow.operators import scores as S
from furrow.session import materialize, new_run_folder, store
from furrow.sources.batches import load_current_batches
from furrow.sources.tables import read_table

#: Farm means that a report gives for the production stage.
PRODUCTION_MEASURES = (
    "soil_moisture_pct", "temperature_c", "rainfall_mm", "fertilizer_kg_per_ha", "pest_risk_score",
    "machinery_uptime_pct", "harvest_robot_uptime_pct",
)


def dashboard_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Every farm and cross-farm dashboard result, each reading only its own columns of the
    current batches, whose latest versions are found once; those derived from farm_metrics
    share one materialized aggregate."""
    current = store(load_current_batches(spark, root), "current_batches")
    metrics = materialize(M.farm_metrics(current))
    return {
        "farm_metrics": metrics,
        "farm_kpis": M.farm_kpis(current),
        "production_summary": M.production_summary(current),
        "storage_summary": M.storage_summary(current),
        "processing_summary": M.processing_summary(current),
        "transportation_summary": M.transportation_summary(current),
        "retail_summary": M.retail_summary(current),
        "consumption_summary": M.consumption_summary(current),
        "waste_summary": M.waste_summary(current),
        "section_comparison": M.section_comparison(current),
        "crop_breakdown": M.crop_breakdown(current),
        "top_categories": R.top_categories(current),
        "farm_overview": S.farm_overview(metrics),
        "performance_score": S.performance_score(metrics),
        "overview_label": S.overview_label(metrics),
        "leaderboard_all_metrics": R.leaderboard_all_metrics(metrics),
        "rank_performance": R.rank_performance(metrics),
        "metric_extremes": R.metric_extremes(metrics),
        "setpoint_deviation": R.setpoint_deviation(metrics),
        "farm_findings": I.farm_findings(current),
        "comparison_findings": I.comparison_findings(metrics),
        "farm_tags": I.farm_tags(metrics),
        "comparison_report": I.comparison_report(metrics),
        "intent_results": R.intent_results(metrics),
    }


def refresh_dashboard(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Recompute all dashboard results and write each as a Parquet table under `out`.

    `out` must not hold them yet; without it they go to a new folder beside the session's job state. Returns a catalogue
    of the written tables: name, path and row count.
    """
    out = (out or new_run_folder(spark, "dashboard")).rstrip("/")
    tables = dashboard_tables(spark, root)
    rows = []
    for name, df in tables.items():
        path = f"{out}/{name}"
        df.write.parquet(path)
        rows.append((name, path, spark.read.parquet(path).count()))
    return spark.createDataFrame(rows, "table_name string, path string, row_count long")


def farm_reports(spark: SparkSession, root: str) -> DataFrame:
    """One nested record per farm: KPIs, stage summaries with their breakdowns, findings,
    tags and the crop recommendation. Every part is grouped per farm and joined on
    farm_id, so a report holds only its own farm's rows."""
    current = load_current_batches(spark, root)
    metrics = materialize(M.farm_metrics(current))
    farms = read_table(spark, root, "farms")
    crops = read_table(spark, root, "crops")

    def nest(df: DataFrame, name: str, order: list[str] | None = None) -> DataFrame:
        cols = [c for c in df.columns if c != "farm_id"]
        packed = F.struct(*cols)
        agg = F.collect_list(packed)
        if order:
            agg = F.array_sort(F.collect_list(F.struct(*order, packed.alias("_v"))))
            return df.groupBy("farm_id").agg(F.transform(agg, lambda x: x["_v"]).alias(name))
        return df.groupBy("farm_id").agg(agg.alias(name))

    def totals(summary: DataFrame, category: str, name: str) -> DataFrame:
        """The summary's rows for whole farms, which name no category."""
        values = F.struct(*[c for c in summary.columns if c not in ("farm_id", category)])
        return summary.filter(F.col(category).isNull()).select("farm_id", values.alias(name))

    kpis = M.farm_kpis(current)
    summaries = {
        "storage": M.storage_summary(current),
        "transportation": M.transportation_summary(current),
        "retail": M.retail_summary(current),
        "consumption": M.consumption_summary(current),
    }
    report = kpis.select("farm_id", F.struct(*[c for c in kpis.columns if c != "farm_id"]).alias("kpis"))
    for name, df in summaries.items():
        report = report.join(df.select("farm_id", F.struct(*[c for c in df.columns if c != "farm_id"]).alias(name)),
                             "farm_id", "left")
    production = metrics.select("farm_id", F.struct(*[f"avg_{c}" for c in PRODUCTION_MEASURES]).alias("production"))
    report = report.join(production, "farm_id", "left")
    proc = M.processing_summary(current)
    report = report.join(totals(proc, "process_type", "processing"), "farm_id", "left")
    report = report.join(nest(proc.filter(F.col("process_type").isNotNull()).select(
        "farm_id", "process_type", "avg_defects"), "defects_by_process", ["process_type"]), "farm_id", "left")
    waste = M.waste_summary(current)
    report = report.join(totals(waste, "waste_type", "waste"), "farm_id", "left")
    report = report.join(nest(waste.filter(F.col("waste_type").isNotNull()).select(
        "farm_id", "waste_type", "batch_count"), "batches_by_waste_type", ["waste_type"]), "farm_id", "left")
    report = report.join(nest(M.production_summary(current), "yield_by_crop", ["first_rank"]), "farm_id", "left")
    findings = I.farm_findings(current)
    report = report.join(nest(findings.select("farm_id", "seq", "section", "rule", "severity", "value", "message",
                                              "actions"), "findings", ["seq"]), "farm_id", "left")
    report = report.join(nest(I.farm_tags(metrics), "tags", ["section"]), "farm_id", "left")
    history = M.crop_history(current, crops)
    scores = materialize(A.crop_profitability(A.farm_crop_grid(farms, crops, history), A.effective_price(crops)))
    rec = A.crop_recommendation(A.crop_allocation(scores), scores)
    report = report.join(rec.select("farm_id", F.struct(*[c for c in rec.columns if c != "farm_id"])
                                    .alias("recommendation")), "farm_id", "left")
    perf = S.performance_score(metrics)
    return report.join(perf.select("farm_id", F.struct("score", "band").alias("performance")), "farm_id", "left")


def export_reports(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Per farm one JSON document (farm_id, report). With `out`, the documents are also
    written as JSON lines, partitioned across files by Spark."""
    reports = farm_reports(spark, root)
    docs = reports.select("farm_id", F.to_json(F.struct(*[c for c in reports.columns])).alias("report"))
    if out is not None:
        reports.write.json(out)
    return docs
