"""Streaming queries run to completion over the stored tables.

Each reads its table as a stream (the file source, in arrival order), runs until the
available input is drained (`availableNow`), and returns the final table. State lives in a
fresh folder under the session's shared checkpoint folder; pointing a job at the same state
folder again resumes it from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from furrow.operators.metrics import farm_kpis
from furrow.operators.series import clean_prices, monthly_prices
from furrow.schema import BATCH_SCHEMA
from furrow.session import new_run_folder
from furrow.sources.tables import read_table
from furrow.streaming import batch_stream as S

INGEST_COLUMNS = ["batch_id", "farm_id", "source_file", "line_no", "ingested_at", "yield_tonnes_per_ha",
                  "modal_price", "crop_type", "harvest_date"]
KPI_INPUTS = ["farm_id", "yield_tonnes_per_ha", "spoilage_rate_pct", "defect_rate_pct", "delivery_delay_flag",
              "retail_inventory_units", "waste_pct", "satisfaction_score", "segregation_accuracy_pct", "pest_risk_score",
              "machinery_uptime_pct", "harvest_robot_uptime_pct"]
PRICE_INPUTS = ["farm_id", "crop_type", "harvest_date", "modal_price"]


#: Files that one micro-batch takes in.
FILES_PER_BATCH = 64


def _source(spark: SparkSession, root: str, table: str, schema=BATCH_SCHEMA) -> DataFrame:
    """The stored table, one file or a folder of part files, as a stream of bounded micro-batches."""
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", FILES_PER_BATCH)
    # As a pattern the path may name a single file, which a stream does not take otherwise.
    return reader.parquet(f"{root}/{table}.parque[t]")


def stream_batch_ingest(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """The merged batch table after all rows have arrived."""
    return _merged(spark, root, state or new_run_folder(spark, "stream_batch_ingest"), INGEST_COLUMNS).select(*INGEST_COLUMNS)


def _merged(spark: SparkSession, root: str, state: str, columns: list[str]) -> DataFrame:
    S.run_batch_ingest(_source(spark, root, "harvest_batches"), state, columns).awaitTermination()
    return S.read_current(spark, state)


def stream_farm_kpis(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Farm KPIs over the streamed batches; a version that a later one replaced no longer counts."""
    return farm_kpis(_merged(spark, root, state or new_run_folder(spark, "stream_farm_kpis"), KPI_INPUTS))


def stream_monthly_prices(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Monthly price series over the streamed batches, earlier months revised by late rows."""
    current = _merged(spark, root, state or new_run_folder(spark, "stream_monthly_prices"), PRICE_INPUTS)
    return monthly_prices(clean_prices(current, read_table(spark, root, "crops")))


def stream_storage_alerts(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Farms and days with storage readings outside the safe range."""
    state = state or new_run_folder(spark, "stream_storage_alerts")
    S.run_storage_alerts(_source(spark, root, "harvest_batches"), state).awaitTermination()
    return S.read_storage_alerts(spark, state)


def stream_question_triage(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    state = state or new_run_folder(spark, "stream_question_triage")
    schema = read_table(spark, root, "chat_questions").schema
    out = f"{state}/triage"
    S.run_question_triage(spark, _source(spark, root, "chat_questions", schema), out, state).awaitTermination()
    return spark.read.parquet(out).select("question_id", "language", "disposition", "cleaned")
