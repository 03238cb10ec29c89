"""Differences between loads, mergeable totals and the results behind questions."""

from __future__ import annotations

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from furrow.operators import history as H
from furrow.plans import assistant, dashboard
from furrow.plans.history import first_and_latest_load, kpi_rollup
from furrow.schema import BATCH_COLUMNS
from furrow.sources.batches import clean_doubles
from tests.compare import assert_same_rows


def test_changes_turn_one_load_into_the_other(spark, odd_root):
    old, new = (load.cache() for load in first_and_latest_load(spark.read.parquet(os.path.join(odd_root, "harvest_batches.parquet"))))
    feed = H.batch_changes(old, new).cache()
    rows = feed.collect()
    assert {r.change for r in rows} == {"added", "changed", "withdrawn"} and len({r.batch_id for r in rows}) == len(rows)
    loads = [{r.batch_id: r.asDict() for r in load.collect()} for load in (old, new)]
    told = {r.batch_id: r for r in rows}
    for batch_id in loads[0].keys() | loads[1].keys():
        before, after = (load.get(batch_id) for load in loads)
        names = sorted(c for c in BATCH_COLUMNS if before and after and before[c] != after[c] and c not in ("source_file", "line_no", "ingested_at"))
        expected = "added" if not before else "withdrawn" if not after else "changed" if names else None
        row = told.get(batch_id)
        assert (row and row.change) == expected and (row and row.changed_columns) == (",".join(names) or None)
    applied = H.apply_changes(old, feed).drop("source_file", "line_no", "ingested_at")
    assert_same_rows(applied, new.select(*applied.columns).toPandas(), ["batch_id"])
    assert H.batch_changes(new, new).isEmpty()
    turned = {"added": "withdrawn", "withdrawn": "added", "changed": "changed"}
    assert {(r.batch_id, r.change, r.changed_columns) for r in H.batch_changes(new, old).collect()} == {
        (r.batch_id, turned[r.change], r.changed_columns) for r in rows
    }


@pytest.mark.parametrize("loads", [1, 3])
def test_rollup_stays_within_its_error(spark, mid_root, tmp_path, loads):
    crops = spark.read.parquet(os.path.join(mid_root, "crops.parquet"))
    landed = spark.read.parquet(os.path.join(mid_root, "harvest_batches.parquet"))
    for load in range(loads):
        H.add_load(landed.where(F.pmod(F.hash("source_file", "line_no"), F.lit(loads)) == load), crops, str(tmp_path / "s"))
    found = H.kpi_rollup(spark, str(tmp_path / "s")).toPandas()
    known = set(crops.toPandas().crop)
    rows = clean_doubles(landed.select("batch_id", "farm_id", "crop_type", "harvest_date", "yield_tonnes_per_ha")).toPandas()
    rows["crop"] = rows.crop_type.str.lower().where(lambda c: c.isin(known))
    rows["month"] = rows.harvest_date.dt.to_period("M").dt.to_timestamp().dt.date
    checked = 0
    for level, keys in enumerate(([], ["farm_id"], ["farm_id", "crop"], ["farm_id", "crop", "month"])):
        of_level = found[found.level == level]
        groups = rows.fillna({"crop": "-"}).assign(month=rows.month.where(rows.month.notna(), "-")).groupby(keys) if keys else [((), rows)]
        exact = {key if isinstance(key, tuple) else (key,): group for key, group in groups}
        assert len(of_level) == len(exact) and of_level.landed_rows.sum() == len(rows)
        for row in of_level.itertuples():
            group = exact[tuple("-" if pd.isna(value := getattr(row, key)) else value for key in keys)]
            distinct, yields = group.batch_id.nunique(), group.yield_tonnes_per_ha.dropna()
            assert row.landed_rows == len(group) and abs(row.distinct_batches - distinct) <= (0.05 * distinct if distinct >= 100 else 0)
            if len(yields):
                below, through = (yields < row.median_yield).sum(), (yields <= row.median_yield).sum()
                slack = max(0.02 * len(yields), 1)
                assert through > below and below - slack <= len(yields) / 2 <= through + slack
            else:
                assert pd.isna(row.median_yield)
            checked += 1
    assert checked > 300 and kpi_rollup(spark, mid_root, str(tmp_path / "q")).count() == checked


def test_questions_find_all_their_results(spark, odd_root, tmp_path):
    found = assistant.question_results(spark, odd_root, str(tmp_path / "answers")).collect()
    results = dashboard.intent_results(spark, odd_root).collect()
    routed = {r.question_id: r for r in assistant.question_routing(spark, odd_root).collect()}
    assert len(found) == len(routed) and len({r.intent for r in found}) > 10
    for row in found:
        assert (row.intent, row.farm_id) == (routed[row.question_id].intent, routed[row.question_id].farm_id)
        own = [r for r in results if r.intent == row.intent and (row.intent != "farm_scorecard" or r.farm_id == row.farm_id)]
        head = [r for r in own if r["rank"] == 1 or r.metric == "score" and row.intent in ("best_farm", "worst_farm", "farm_scorecard")]
        assert row.result_rows == len(own)
        assert (row.top_farm_id, row.top_value) == ((head[0].farm_id, head[0].value) if head else (None, None))
