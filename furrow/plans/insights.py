"""Findings queries: per-farm rules, cross-farm comparisons, tags and their trimmings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from furrow.operators import findings as I
from furrow.operators.metrics import farm_metrics
from furrow.session import materialize
from furrow.sources.batches import load_current_batches


def farm_findings(spark: SparkSession, root: str) -> DataFrame:
    return I.farm_findings(load_current_batches(spark, root))


def _section(spark: SparkSession, root: str, section: str) -> DataFrame:
    return I.section_findings(load_current_batches(spark, root), section)


def production_findings(spark: SparkSession, root: str) -> DataFrame:
    return _section(spark, root, "production")


def storage_findings(spark: SparkSession, root: str) -> DataFrame:
    return _section(spark, root, "storage")


def processing_findings(spark: SparkSession, root: str) -> DataFrame:
    return _section(spark, root, "processing")


def transportation_findings(spark: SparkSession, root: str) -> DataFrame:
    return _section(spark, root, "transportation")


def retail_findings(spark: SparkSession, root: str) -> DataFrame:
    return _section(spark, root, "retail")


def consumption_findings(spark: SparkSession, root: str) -> DataFrame:
    return _section(spark, root, "consumption")


def waste_findings(spark: SparkSession, root: str) -> DataFrame:
    return _section(spark, root, "waste")


def prioritized_findings(spark: SparkSession, root: str) -> DataFrame:
    return I.prioritized_findings(farm_findings(spark, root))


def recommended_actions(spark: SparkSession, root: str) -> DataFrame:
    """First five actions per farm and scope, and first four per cross-farm comparison
    section (farm_id null, scope 'comparison:<section>')."""
    from pyspark.sql import functions as F

    farm = I.recommended_actions(farm_findings(spark, root))
    comp = I.comparison_actions(comparison_findings(spark, root)).select(
        F.lit(None).cast("long").alias("farm_id"), F.concat(F.lit("comparison:"), F.col("section")).alias("scope"),
        "pos", "action")
    return farm.unionByName(comp)


def headline_finding(spark: SparkSession, root: str) -> DataFrame:
    return I.headline_finding(prioritized_findings(spark, root))


def comparison_findings(spark: SparkSession, root: str) -> DataFrame:
    return I.comparison_findings(farm_metrics(load_current_batches(spark, root)))


def comparison_actions(spark: SparkSession, root: str) -> DataFrame:
    return I.comparison_actions(comparison_findings(spark, root))


def farm_tags(spark: SparkSession, root: str) -> DataFrame:
    return I.farm_tags(farm_metrics(load_current_batches(spark, root)))


def comparison_report(spark: SparkSession, root: str) -> DataFrame:
    return I.comparison_report(materialize(farm_metrics(load_current_batches(spark, root))))
