"""Profitability defaults and the greedy allocation against a plain sequential greedy."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from furrow.operators import allocation as A

CROPS = [("wheat", 0, 2200.0), ("corn", 1, 1800.0), ("lettuce", 2, 1200.0), ("tomato", 3, 1500.0)]


def _crops(spark):
    return spark.createDataFrame(CROPS, "crop string, crop_ord int, default_price double")


def test_defaults_without_history(spark):
    farms = spark.createDataFrame([(1,), (2,), (3,), (4,)], "farm_id long")
    history = spark.createDataFrame([], "farm_id long, crop string, avg_yield double, avg_spoilage double, "
                                        "avg_defects double, avg_shelf_life double, avg_pest double")
    grid = A.farm_crop_grid(farms, _crops(spark), history)
    scores = A.crop_profitability(grid, A.effective_price(_crops(spark)))
    got = {r["crop"]: r["score"] for r in scores.filter("farm_id = 1").collect()}
    assert got == pytest.approx({"wheat": 124.2, "corn": 112.2, "lettuce": 94.2, "tomato": 103.2})
    alloc = {r["farm_id"]: r["crop"] for r in A.crop_allocation(scores).collect()}
    assert alloc == {1: "wheat", 2: "corn", 3: "tomato", 4: "lettuce"}


def test_greedy_is_not_optimal(spark):
    scores = spark.createDataFrame([(1, "wheat", 0, 10.0), (1, "corn", 1, 9.0), (2, "wheat", 0, 9.0),
                                    (2, "corn", 1, 1.0)], "farm_id long, crop string, crop_ord int, score double")
    got = {r["farm_id"]: r["crop"] for r in A.crop_allocation(scores).collect()}
    assert got == {1: "wheat", 2: "corn"}


def sequential_greedy(pairs):
    taken_f, taken_c, out = set(), set(), {}
    for f, c, o, s in sorted(pairs, key=lambda p: (-p[3], p[0], p[2])):
        if f not in taken_f and c not in taken_c:
            taken_f.add(f)
            taken_c.add(c)
            out[f] = (c, s)
    return out


@settings(max_examples=15, deadline=None)
@given(st.integers(1, 9), st.integers(1, 6), st.integers(0, 10_000))
def test_matches_sequential_greedy_with_ties(spark, n_farms, n_crops, seed):
    rnd = random.Random(seed)
    pairs = [(f, f"c{c}", c, float(rnd.choice([1, 2, 3, 5, 8]))) for f in range(n_farms) for c in range(n_crops)]
    df = spark.createDataFrame(pairs, "farm_id long, crop string, crop_ord int, score double").repartition(3)
    got = {r["farm_id"]: (r["crop"], r["score"]) for r in A.crop_allocation(df).collect()}
    assert got == sequential_greedy(pairs)


@settings(max_examples=8, deadline=None)
@given(st.integers(1, 12), st.integers(1, 4), st.integers(0, 10_000))
def test_rotation_matches_season_by_season_walk(spark, n_farms, n_crops, seed):
    rnd = random.Random(seed)
    pairs = [(f, f"c{c}", c, float(rnd.choice([1, 2, 3]))) for f in range(n_farms) for c in range(n_crops)]
    # Ties and nulls among the latest harvests; some farms never grew anything.
    harvests = [(f, f"c{c}", rnd.choice([None, dt.datetime(2020, 1, 1), dt.datetime(2021, 1, 1)]))
                for f in range(n_farms) for c in range(n_crops) if rnd.random() < 0.6]
    previous, expected = {}, set()
    for f, c, at in sorted((h for h in harvests if h[2]), key=lambda h: (h[2], -int(h[1][1:]))):
        previous[f] = c
    for season in (1, 2, 3):
        taken = sequential_greedy([p for p in pairs if previous.get(p[0]) != p[1]])
        expected |= {(season, f, c, s) for f, (c, s) in taken.items()}
        previous |= {f: c for f, (c, _) in taken.items()}
    scores = spark.createDataFrame(pairs, "farm_id long, crop string, crop_ord int, score double")
    history = spark.createDataFrame(harvests, "farm_id long, crop string, last_harvest timestamp_ntz")
    assert {tuple(r) for r in A.crop_rotation_plan(scores, history, 3).collect()} == expected


def test_effective_price_rules(spark):
    crops = spark.createDataFrame([("a", 0, 100.0), ("b", 1, None), ("c", 2, 300.0)],
                                  "crop string, crop_ord int, default_price double")
    fc = spark.createDataFrame([("a", 0.0), ("c", 50.0)], "crop string, mean_price double")
    got = {r["crop"]: (r["report_price"], r["scoring_price"]) for r in A.effective_price(crops, fc).collect()}
    assert got == {"a": (0.0, 100.0), "b": (1500.0, 1500.0), "c": (50.0, 50.0)}
