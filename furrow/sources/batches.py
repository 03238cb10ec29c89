"""Landing, cleaning and merging harvest batch rows.

Three layers:

* landed rows: one row per line of a farm's batch file, possibly loaded twice;
* ingested rows (`ingest_batches`): one row per distinct file line, bad numbers nulled, with
  `row_seq` giving file order over the whole table;
* current batches (`current_batches`): per `batch_id` only its latest version - latest
  `ingested_at`, then greatest `source_file`, then greatest `line_no`.

Every dashboard query starts from current batches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from furrow.functions.numeric import finite_or_null_sql
from furrow.schema import BATCH_COLUMNS, BATCH_FIELDS, CSV_HEADERS, DOUBLE_COLUMNS, VERSION_ORDER
from furrow.sources.tables import read_table


def clean_doubles(df: DataFrame) -> DataFrame:
    """Turn NaN and +/-infinity into null in every double column of the batch schema."""
    doubles = set(DOUBLE_COLUMNS)
    return df.selectExpr(*[
        f"{finite_or_null_sql(c)} AS `{c}`" if c in doubles else f"`{c}`" for c in df.columns
    ])


def version_key() -> Column:
    """Struct that orders versions of a batch: greater is newer."""
    return F.struct(*[F.col(c) for c in VERSION_ORDER])


def latest_per_key(df: DataFrame, key: str | list[str], order: list[Column]) -> DataFrame:
    """Keep, per key, the first row under `order`.

    Written as `row_number() = 1` so Spark inserts a partial group limit before the shuffle:
    each map task ships at most one row per key, which bounds the shuffle even when one key
    carries many copies.
    """
    keys = [key] if isinstance(key, str) else key
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_version_rank", F.row_number().over(w)).filter("_version_rank = 1").drop("_version_rank")


def current_batches(landed: DataFrame) -> DataFrame:
    """Per batch_id the latest version, bad numbers as null.

    The merge is a max over a total order, so it is associative, commutative and
    idempotent: merging loads in any split or order, or re-applying a load, gives the same
    table.
    """
    order = [F.col(c).desc() for c in VERSION_ORDER]
    return latest_per_key(clean_doubles(landed), "batch_id", order)


def load_current_batches(spark: SparkSession, root: str) -> DataFrame:
    return current_batches(read_table(spark, root, "harvest_batches"))


def drop_repeated_lines(landed: DataFrame) -> DataFrame:
    """Rows loaded twice (same source_file and line_no) are identical; keep one."""
    return landed.dropDuplicates(["source_file", "line_no"])


def file_order_index(keys: DataFrame, chunk_lines: int = 1 << 16) -> DataFrame:
    """(source_file, line_no, row_seq) for distinct file lines: the 1-based rank of
    (source_file, line_no) over the whole table.

    A global rank without a single-task window over the rows and without sampled range
    bounds (which can differ between two evaluations of the same plan): lines are grouped
    into chunks of `chunk_lines` consecutive lines of one file and numbered inside their
    chunk (a chunk is bounded, however large the file), and each chunk is offset by the row
    count of all chunks before it - a distributed prefix sum over the chunk table (one row
    per chunk). Chunk sizes do not depend on partitioning, so the numbers are deterministic.
    """
    chunked = keys.select("source_file", "line_no").withColumn(
        "_chunk", F.floor(F.col("line_no") / F.lit(chunk_lines)).cast("long"))
    sizes = chunked.groupBy("source_file", "_chunk").agg(F.count(F.lit(1)).alias("_rows"))
    offsets = prefix_sums(sizes, ["source_file", "_chunk"], "_rows", "_offset").drop("_rows")
    local = F.row_number().over(Window.partitionBy("source_file", "_chunk").orderBy("line_no"))
    return (
        chunked.withColumn("_local", local)
        .join(offsets, ["source_file", "_chunk"])
        .select("source_file", "line_no", (F.col("_offset") + F.col("_local")).cast("long").alias("row_seq"))
    )


def prefix_sums(df: DataFrame, order: list[str], value: str, out: str, parts: int | None = None) -> DataFrame:
    """Add `out`: the sum of `value` over all rows before each row in `order` (unique keys).

    With a shared checkpoint folder the sum is distributed: rows are range-partitioned on
    `order` and checkpointed, so each row's partition number is fixed on storage even if an
    executor is lost; per-partition totals (one row per partition) give each partition its
    start, and a window inside each partition adds the running sum. Without a checkpoint
    folder a recomputed range partition could differ, so one ordered window is used.
    """
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        whole = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
        return df.withColumn(out, F.coalesce(F.sum(value).over(whole), F.lit(0)))
    n = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).withColumn("_part", F.spark_partition_id()).checkpoint(eager=True)
    totals = ranged.groupBy("_part").agg(F.sum(value).alias("_total"))
    starts = totals.select(
        "_part",
        F.coalesce(F.sum("_total").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_start"),
    )
    within = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        ranged.join(F.broadcast(starts), "_part")
        .withColumn(out, F.col("_start") + F.coalesce(F.sum(value).over(within), F.lit(0)))
        .drop("_part", "_start")
    )


def with_file_order(df: DataFrame, chunk_lines: int = 1 << 16) -> DataFrame:
    """Add `row_seq` to rows with distinct (source_file, line_no).

    Only the narrow key table is numbered; the rows are joined back on (source_file,
    line_no), the keys they are already partitioned by after de-duplication, so full rows
    are not shuffled again.
    """
    return df.join(file_order_index(df, chunk_lines), ["source_file", "line_no"])


def ingest_batches(landed: DataFrame) -> DataFrame:
    """Landed file lines to the typed batch table: one row per file line, numbers cleaned,
    `row_seq` in file order. Rows of farms missing from the registry are kept."""
    typed = conform_batch_columns(landed)
    cleaned = clean_doubles(drop_repeated_lines(typed))
    ordered = with_file_order(cleaned)
    return ordered.select("row_seq", *BATCH_COLUMNS)


def conform_batch_columns(df: DataFrame) -> DataFrame:
    """Rename either header spelling to our names and cast every column to its type.

    Columns the file lacks become null; unknown columns are dropped from the batch table.
    Casting uses `try_cast`, so an unparsable token becomes null instead of failing the load.
    """
    df = normalize_columns(df)
    types = dict(df.dtypes)
    exprs = []
    for name, dtype in BATCH_FIELDS:
        target = dtype.simpleString()
        if name not in df.columns:
            exprs.append(F.lit(None).cast(dtype).alias(name))
        elif types[name] == target:
            exprs.append(F.col(name))
        elif types[name] == "string" and target == "int":
            # a delay flag may be written as a number or as true/false
            exprs.append(F.coalesce(F.col(name).try_cast("int"),
                                    F.col(name).try_cast("boolean").try_cast("int")).alias(name))
        elif types[name] == "string":
            exprs.append(F.col(name).try_cast(target).alias(name))
        else:
            exprs.append(F.col(name).cast(dtype).alias(name))
    return df.select(*exprs)


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename the known export headers (raw or renamed spelling) to snake_case names.

    Columns already in our spelling and unknown columns pass through.
    """
    mapping: dict[str, str] = {}
    for ours, raw, renamed in CSV_HEADERS:
        for header in (raw, renamed):
            if header in df.columns and header != ours and ours not in df.columns:
                mapping[header] = ours
    return df.withColumnsRenamed(mapping) if mapping else df


def read_batch_csv(spark: SparkSession, paths: list[str], farm_of_file: DataFrame | None = None) -> DataFrame:
    """Read farm batch CSV exports into landed rows.

    Files may use either header spelling and any column order. Spark binds the columns of a
    multi-file CSV read by position, so files are grouped by header line (one small
    aggregate: one row per file) and each layout is read on its own, then the layouts are
    unioned by name. `source_file` is the file path and `line_no` the record's line in the
    file (the header is line 1). `farm_of_file`, when given, maps `source_file` to
    `farm_id`; otherwise farm_id is parsed from a `farm_<id>` folder in the path.
    """
    headers = (
        spark.read.text(paths)
        .select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("start"),
                F.monotonically_increasing_id().alias("pos"), "value")
        .filter("start = 0")
        .groupBy("path")
        .agg(F.min_by("value", "pos").alias("header"))
    )
    layouts: dict[str, list[str]] = {}
    for row in headers.toLocalIterator():
        layouts.setdefault(row["header"], []).append(row["path"])
    parts = []
    for files in layouts.values():
        part = (
            spark.read.option("header", True).option("inferSchema", False).option("multiLine", True)
            .option("nullValue", "").option("nanValue", "NaN").csv(files)
            .withColumn("source_file", F.col("_metadata.file_path"))
            .withColumn("_start", F.col("_metadata.file_block_start"))
            .withColumn("_pos", F.monotonically_increasing_id())
            .withColumn("_modified", F.col("_metadata.file_modification_time"))
        )
        parts.append(normalize_columns(part))
    if not parts:
        raise ValueError("no batch files found")
    landed = parts[0]
    for part in parts[1:]:
        landed = landed.unionByName(part, allowMissingColumns=True)
    landed = _with_line_numbers(landed)
    if "farm_id" not in landed.columns:
        if farm_of_file is not None:
            landed = landed.join(F.broadcast(farm_of_file), "source_file", "left")
        else:
            landed = landed.withColumn("farm_id", F.regexp_extract("source_file", r"farm_(\d+)", 1).try_cast("long"))
    if "ingested_at" not in landed.columns:
        landed = landed.withColumn("ingested_at", F.col("_modified").cast("timestamp_ntz"))
    return conform_batch_columns(landed.drop("_modified"))


def _with_line_numbers(df: DataFrame) -> DataFrame:
    """line_no per file without a per-file window.

    Rows of one file split arrive in file order within a task, so the position inside a
    split is `pos - min(pos)` over that split; the offset of a split is the row count of the
    file's earlier splits. Both come from aggregates with one row per split.
    """
    splits = df.groupBy("source_file", "_start").agg(
        F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    splits = splits.withColumn(
        "_offset",
        F.coalesce(F.sum("_rows").over(
            Window.partitionBy("source_file").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select("source_file", "_start", "_first", "_offset")
    return (
        df.join(splits, ["source_file", "_start"])
        .withColumn("line_no", (F.col("_offset") + F.col("_pos") - F.col("_first") + 2).cast("long"))
        .drop("_start", "_pos", "_first", "_offset")
    )


def upsert_batches(stored: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Merge newly landed versions into the stored current-batch table by batch_id."""
    incoming = clean_doubles(incoming)
    if stored is None:
        return current_batches(incoming)
    merged = stored.unionByName(incoming.select(*stored.columns), allowMissingColumns=False)
    return current_batches(merged)



def land_batches(spark: SparkSession, landed: DataFrame, out: str) -> DataFrame:
    """Write the ingested batch table to the new folder `out`, partitioned by farm_id, and report
    the rows read, written and dropped as repeated loads of a file line."""
    ingested = ingest_batches(landed)
    ingested.write.partitionBy("farm_id").parquet(out)
    read = landed.count()
    written = spark.read.parquet(out).count()
    return spark.createDataFrame([(read, written, read - written)], "rows_read long, rows_written long, rows_dropped long")


def _versions(spark: SparkSession, root: str, complete: bool = True) -> list[int]:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    out = []
    for st in fs.listStatus(path):
        name = st.getPath().getName()
        done = not complete or fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS"))
        if st.isDirectory() and name.startswith("v=") and done:
            out.append(int(name[2:]))
    return sorted(out)


def merge_into_table(spark: SparkSession, root: str, incoming: DataFrame) -> int:
    """Merge a load into the stored current-batch table at `root` by batch_id.

    The table is kept as versions `v=N`; a merge reads the latest complete version and
    writes the next one, so readers never see a half-written table and a repeated load
    produces an equal table. Returns the new version number.
    """
    versions = _versions(spark, root)
    stored = spark.read.parquet(f"{root}/v={versions[-1]}") if versions else None
    merged = upsert_batches(stored, conform_batch_columns(incoming))
    # what a broken-off merge left behind keeps its number
    nxt = max(_versions(spark, root, complete=False), default=0) + 1
    merged.write.parquet(f"{root}/v={nxt}")
    return nxt


def read_merged_table(spark: SparkSession, root: str) -> DataFrame:
    """The latest complete version of a table kept by `merge_into_table`."""
    versions = _versions(spark, root)
    if not versions:
        raise FileNotFoundError(f"no complete table version under {root}")
    return spark.read.parquet(f"{root}/v={versions[-1]}")
