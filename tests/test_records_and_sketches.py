"""Stage pages, section comparison parameters, and the error bounds of the sketches."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from furrow.operators import metrics as M
from furrow.operators import records as P
from furrow.sources.batches import current_batches
from tests.rows import batch_rows


def test_pages_of_125_rows(spark):
    rows = [{"farm_id": 9, "line_no": i + 2, "satisfaction_score": float(i)} for i in range(125)]
    rows += [{"farm_id": 8, "satisfaction_score": 1.0}]
    cur = current_batches(batch_rows(spark, rows))
    p3 = P.stage_page(cur, 9, "consumption", 3).orderBy("pos").collect()
    assert len(p3) == 25 and p3[0]["pos"] == 101 and p3[-1]["pos"] == 125
    assert {(r["record_count"], r["page_count"]) for r in p3} == {(125, 3)}
    assert p3[0]["satisfaction_score"] == 100.0
    assert P.stage_page(cur, 9, "consumption", 4).count() == 0
    with pytest.raises(ValueError):
        P.stage_page(cur, 9, "consumption", 0)
    with pytest.raises(ValueError):
        P.stage_page(cur, 9, "marketing", 1)


def test_section_comparison_one_section_and_unknown(spark, small_root):
    cur = current_batches(spark.read.parquet(os.path.join(small_root, "harvest_batches.parquet")))
    one = M.section_comparison(cur, "waste")
    assert {r["section"] for r in one.select("section").distinct().collect()} == {"waste"}
    every = M.section_comparison(cur)
    assert every.filter("section = 'waste'").count() == one.count()
    with pytest.raises(ValueError):
        M.section_comparison(cur, "marketing")


def test_quantile_ranks_within_one_percent(spark, odd_root):
    cur = current_batches(spark.read.parquet(os.path.join(odd_root, "harvest_batches.parquet")))
    got = {r["farm_id"]: r for r in M.approx_yield_quantiles(cur).collect()}
    yields = {}
    for r in cur.select("farm_id", "yield_tonnes_per_ha").filter(F.col("yield_tonnes_per_ha").isNotNull()).collect():
        yields.setdefault(r[0], []).append(r[1])
    for farm, ys in yields.items():
        ys.sort()
        n = len(ys)
        assert got[farm]["n"] == n
        for q, col in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            exact_rank = math.ceil(q * n)
            value = got[farm][col]
            ranks = [i + 1 for i, y in enumerate(ys) if y == value]
            assert ranks, "the quantile must be an actual yield"
            assert min(abs(r - exact_rank) for r in ranks) <= max(0.01 * n, 1)


def test_distinct_batches_within_five_percent(spark, odd_root):
    landed = spark.read.parquet(os.path.join(odd_root, "harvest_batches.parquet"))
    exact = {r[0]: (r[1], r[2]) for r in landed.groupBy("farm_id").agg(F.count("*"), F.countDistinct("batch_id")).collect()}
    for r in M.approx_distinct_batches(landed).collect():
        rows, distinct = exact[r["farm_id"]]
        assert r["rows"] == rows
        if distinct < 100:
            assert r["distinct_batches"] == distinct
        else:
            assert abs(r["distinct_batches"] - distinct) <= 0.05 * distinct


@pytest.mark.parametrize("stage", ["storage", "transportation", "waste", "overview"])
def test_profile_has_one_value_per_farm_and_column(spark, odd_root, stage):
    from furrow.schema import stage_columns

    cur = current_batches(spark.read.parquet(os.path.join(odd_root, "harvest_batches.parquet")))
    prof = M.stage_profile(cur, stage)
    farms = cur.select("farm_id").distinct().count()
    assert prof.count() == farms * len(stage_columns(stage))
    assert prof.select("farm_id", "column_name").distinct().count() == prof.count()
