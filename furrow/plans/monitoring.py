"""Watching over batches: faulty rows, unusual measures and spoilage to expect."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.operators import anomalies, quality, spoilage
from furrow.session import materialize, new_run_folder
from furrow.sources.batches import load_current_batches
from furrow.sources.tables import read_table


def batch_quality_audit(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """List every fault of the landed rows.

    Under `out` (by default a new folder) lie the tables `quarantine` (faulty rows, whole),
    `clean` (all other rows) and `report` (rows read, passed and quarantined).
    """
    out = out or new_run_folder(spark, "batch_quality_audit")
    judged = materialize(quality.batch_faults(read_table(spark, root, "harvest_batches"), read_table(spark, root, "farms")))
    counts = quality.write_audited(judged, out)
    spark.createDataFrame([tuple(counts.values())], ", ".join(f"{name} long" for name in counts)).write.parquet(f"{out}/report")
    return quality.fault_list(spark.read.parquet(f"{out}/quarantine"))


def batch_anomalies(spark: SparkSession, root: str, limit: float = 3.5) -> DataFrame:
    return anomalies.batch_anomalies(load_current_batches(spark, root), limit)


def spoilage_prediction(spark: SparkSession, root: str, cutoff: str = "2024-01-01", out: str | None = None) -> DataFrame:
    """Learn spoilage from batches harvested before `cutoff` and predict it for the later ones.

    Under `out` (by default a new folder) lie the trained model and `report`, its error on the later batches.
    """
    out = out or new_run_folder(spark, "spoilage_prediction")
    columns = ["batch_id", "farm_id", "crop_type", "harvest_date", spoilage.TARGET, *spoilage.CONDITIONS]
    current = materialize(load_current_batches(spark, root).select(*columns).where("harvest_date IS NOT NULL"))
    later = F.col("harvest_date") >= F.lit(cutoff).cast("timestamp_ntz")
    training = current.where(~later)
    spoilage.train(training, f"{out}/spoilage")
    predictions = spoilage.predict(spark, f"{out}/spoilage", current.where(later))
    spoilage.prediction_error(predictions, training).write.parquet(f"{out}/report")
    return predictions
