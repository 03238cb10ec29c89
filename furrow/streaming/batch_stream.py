"""Streaming jobs over landed batch rows and chat questions.

Spark's state store remembers what a job has seen, and its checkpoint where a stopped job goes on.
Each micro-batch appends the results that it changed to a Parquet table. After a stop Spark may
repeat the last micro-batch, so results can be written twice; the readers keep the newest result
per key, to which repeats make no difference. There is no watermark: a batch's latest version is
decided by its version key, not by when it arrives, so no row is dropped for lateness.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from furrow.schema import BATCH_SCHEMA, VERSION_ORDER
from furrow.sources.batches import clean_doubles, current_batches, version_key

#: Safe storage: lowest and highest temperature and humidity.
SAFE_TEMPERATURE_C, SAFE_HUMIDITY_PCT = (2, 5), (75, 85)


def batch_stream(spark: SparkSession, folder: str, glob: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed batch files under `folder` as a stream (files in arrival order)."""
    reader = spark.readStream.schema(BATCH_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _started(writer: DataStreamWriter, state: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", f"{state}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def _append_changes(results: DataFrame, state: str, available_now: bool) -> StreamingQuery:
    """Append the rows that each micro-batch changed to the table `state/results`."""
    out = f"{state}/results"
    # The table exists, and can be read, before any row arrives.
    results.sparkSession.createDataFrame([], results.schema).write.mode("append").parquet(out)
    writer = results.writeStream.outputMode("update").foreachBatch(lambda rows, _: rows.write.mode("append").parquet(out))
    return _started(writer, state, available_now)


def run_batch_ingest(stream: DataFrame, state: str, columns: list[str] | None = None, available_now: bool = True) -> StreamingQuery:
    """Merge batch rows continuously: whenever a newer version of a batch arrives, it is written.

    The state store holds the latest version of every batch, so a micro-batch reads only its own
    rows. `columns` limits what is kept to these columns, the batch key and the version key.
    """
    rows = clean_doubles(stream)
    kept = [c for c in rows.columns if columns is None or c in (*columns, *VERSION_ORDER)]
    latest = rows.groupBy("batch_id").agg(F.max_by(F.struct(*[c for c in kept if c != "batch_id"]), version_key()).alias("row"))
    return _append_changes(latest.select("batch_id", "row.*"), state, available_now)


def read_current(spark: SparkSession, state: str) -> DataFrame:
    """The merged batch table: per batch_id the newest version that `run_batch_ingest` wrote."""
    return current_batches(spark.read.parquet(f"{state}/results"))


def run_storage_alerts(stream: DataFrame, state: str, available_now: bool = True) -> StreamingQuery:
    """Count each farm's readings and unsafe readings per day of arrival.

    Every file line is one reading; the state store remembers its key, so a line loaded twice counts once.
    """
    temperature, humidity = F.col("storage_temperature_c"), F.col("humidity_pct")
    unsafe = ~temperature.between(*SAFE_TEMPERATURE_C) | ~humidity.between(*SAFE_HUMIDITY_PCT)
    readings = clean_doubles(
        stream.select("source_file", "line_no", "farm_id", "ingested_at", temperature, humidity)
    ).dropDuplicates(["source_file", "line_no"])
    days = readings.groupBy("farm_id", F.to_date("ingested_at").alias("day")).agg(
        F.count(F.lit(1)).alias("reading_count"),
        F.count_if(unsafe).alias("unsafe_count"),
        F.min(temperature).alias("min_temp"),
        F.max(temperature).alias("max_temp"),
    )
    return _append_changes(days, state, available_now)


def read_storage_alerts(spark: SparkSession, state: str) -> DataFrame:
    """Farm and day with at least one unsafe reading.

    Each change of a day adds readings, so of the rows written for it the one with the most is the newest.
    """
    days = spark.read.parquet(f"{state}/results")
    figures = F.struct("reading_count", "unsafe_count", "min_temp", "max_temp")
    return days.groupBy("farm_id", "day").agg(F.max(figures).alias("newest")).select("farm_id", "day", "newest.*").where("unsafe_count > 0")


def run_question_triage(spark: SparkSession, stream: DataFrame, out: str, state: str,
                        available_now: bool = True) -> StreamingQuery:
    """Stateless triage written with the Parquet file sink, whose commit log makes each
    question appear exactly once in `out`, also across restarts."""
    from furrow.operators.text import question_triage

    writer = question_triage(stream).writeStream.format("parquet").option("path", out)
    return _started(writer, state, available_now)
