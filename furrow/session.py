"""Spark session settings and the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every furrow job relies on: adaptive execution (coalesces small shuffles, splits
# skewed ones), UTC session time so timestamp_ntz arithmetic is zone-free, and Arrow for the
# grouped pandas steps of the forecasting jobs.
JOB_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "furrow", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the job settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**JOB_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    The folder comes from the session (`spark.checkpoint.dir`, or one set on the
    SparkContext). A job that needs durable intermediate state fails early when none is
    configured rather than falling back to a machine-local folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; furrow jobs keep durable state in the cluster's "
        "shared checkpoint folder"
    )


def state_root(spark: SparkSession) -> str:
    """Durable folder for job state: the shared checkpoint folder, else the session's
    streaming checkpoint location, else a folder under the session's warehouse."""
    for getter in (
        lambda: spark.sparkContext.getCheckpointDir(),
        lambda: spark.conf.get("spark.checkpoint.dir", None),
        lambda: spark.conf.get("spark.sql.streaming.checkpointLocation", None),
    ):
        value = getter()
        if value:
            return value.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_furrow_state"


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the state root for one run of a job."""
    import uuid

    return f"{state_root(spark)}/{name}/{uuid.uuid4().hex}"


def store(df, name: str):
    """Write a DataFrame that many branches of a job read once, and return it read from there.

    In columns and compressed, wide rows take a small part of the room of `materialize`, and each
    branch reads only its own columns.
    """
    folder = new_run_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def materialize(df):
    """Compute a DataFrame used by several branches of a job once.

    With a shared checkpoint folder the rows are written there (`checkpoint()`), which
    also cuts the lineage so a lost executor does not recompute the upstream shuffle;
    without one they are persisted (memory, spilling to disk).
    """
    if df.sparkSession.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    return df.persist()
