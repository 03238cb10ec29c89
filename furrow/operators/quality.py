"""Checking landed batch rows against the limits that their columns imply."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from furrow.functions.numeric import finite_or_null_sql
from furrow.schema import BATCH_COLUMNS, DOUBLE_COLUMNS
from furrow.sources.batches import drop_repeated_lines

#: Measures that may be below zero.
TEMPERATURES = ("temperature_c", "storage_temperature_c")


def column_limits() -> dict[str, tuple[float, float | None]]:
    """Lowest and highest value (None: no highest) of each column that has limits."""
    limits: dict[str, tuple[float, float | None]] = {
        c: (0, 100 if c.endswith("_pct") else None) for c in DOUBLE_COLUMNS if c not in TEMPERATURES
    }
    return limits | {"satisfaction_score": (0, 10), "delivery_delay_flag": (0, 1), "latitude": (-90, 90), "longitude": (-180, 180)}


def _fault(column: str, fault: str, condition: str) -> str:
    return f"CASE WHEN {condition} THEN named_struct('column_name', '{column}', 'fault', '{fault}') END"


def batch_faults(landed: DataFrame, farms: DataFrame) -> DataFrame:
    """Each landed file line once, whole, with its `faults`: an array of (column_name, fault).

    * `not_finite`: NaN or infinite; such a value has no other fault;
    * `out_of_range`: beyond the limits of `column_limits`, which are themselves allowed;
    * `price_order`: the modal price lies outside the lowest and highest price;
    * `after_arrival`: harvested after the file was loaded;
    * `unknown_farm`: not in the registry.

    Nulls are no faults. All rules are judged in one pass over the rows.
    """
    value = {c: finite_or_null_sql(c) if c in DOUBLE_COLUMNS else c for c in BATCH_COLUMNS}
    rules = [_fault(c, "not_finite", f"isnan({c} - {c})") for c in DOUBLE_COLUMNS]
    for c, (low, high) in column_limits().items():
        above = f" OR {value[c]} > {high}" if high is not None else ""
        rules.append(_fault(c, "out_of_range", f"{value[c]} < {low}{above}"))
    price, low, high = (value[c] for c in ("modal_price", "min_price", "max_price"))
    rules += [
        _fault("modal_price", "price_order", f"{price} < {low} OR {price} > {high}"),
        _fault("harvest_date", "after_arrival", "harvest_date > ingested_at"),
        _fault("farm_id", "unknown_farm", "farm_id IS NOT NULL AND registered IS NULL"),
    ]
    registry = farms.select(F.col("farm_id").alias("of_farm"), F.lit(True).alias("registered")).distinct()
    lines = drop_repeated_lines(landed).join(registry, F.col("farm_id") == F.col("of_farm"), "left")
    return lines.select(*BATCH_COLUMNS, F.expr(f"array_compact(array({', '.join(rules)}))").alias("faults"))


def write_audited(judged: DataFrame, out: str) -> dict[str, int]:
    """Write rows with faults to `out/quarantine` and all others to `out/clean`.

    Returns the numbers of rows read, passed and quarantined, observed while writing.
    """
    counts = {}
    for name, condition in (("quarantine", "size(faults) > 0"), ("clean", "size(faults) = 0")):
        seen = Observation()
        part = judged.where(condition).observe(seen, F.count(F.lit(1)).alias("rows"))
        (part if name == "quarantine" else part.drop("faults")).write.parquet(f"{out.rstrip('/')}/{name}")
        counts[name] = seen.get["rows"]
    return {"read": sum(counts.values()), "passed": counts["clean"], "quarantined": counts["quarantine"]}


def fault_list(quarantined: DataFrame) -> DataFrame:
    """One row per file line and fault."""
    return quarantined.select("source_file", "line_no", F.inline("faults"), "batch_id", "farm_id").select(
        "source_file", "line_no", "column_name", "fault", "batch_id", "farm_id"
    )
