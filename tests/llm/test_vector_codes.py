"""Vector codes against plain loops; the vectors are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
from collections import defaultdict

import numpy as np
import pytest

from furrow.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def by_hand(rows: list[tuple]) -> dict:
    kept = sorted((i, [math.floor(4_096 * x) for x in v], label) for i, v, label, _ in rows)
    width = len(kept[0][1]) // 8
    cut = [(i, [v[at : at + width] for at in range(0, 8 * width, width)], label) for i, v, label in kept]
    codebooks = [[list(parts[p]) for _, parts, _ in cut[:16]] for p in range(8)]

    def nearest(part, codebook):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), at) for at, entry in enumerate(codebook))

    for _ in range(6):
        for p, codebook in enumerate(codebooks):
            groups = defaultdict(list)
            for _, parts, _ in cut:
                groups[nearest(parts[p], codebook)[1]].append(parts[p])
            for at, group in groups.items():
                codebook[at] = [sum(column) // len(group) for column in zip(*group)]
    digest = hashlib.sha256(",".join(str(x) for c in codebooks for e in c for x in e).encode()).hexdigest()
    found, of_label = {}, defaultdict(int)
    for i, parts, label in cut:
        best = [nearest(part, codebook) for part, codebook in zip(parts, codebooks)]
        found[i] = ("".join(f"{at:02x}" for _, at in best), sum(d for d, _ in best), label)
        of_label[label] += found[i][1]
    return {i: (code, error, of_label[label], digest) for i, (code, error, label) in found.items()}


@pytest.mark.parametrize("count", [3, 400])
def test_codes_equal_plain_loops(spark, count):
    rng = random.Random(count)
    # Coarse values give equal distances; the last vectors repeat earlier ones.
    vectors = [[float(np.float32(round(rng.gauss(0, 0.2), rng.choice([1, 6])))) for _ in range(24)] for _ in range(count)]
    vectors += vectors[:2]
    rows = [(5 * i - 7, v, rng.choice([None, 1, 2]), "x") for i, v in enumerate(vectors)]
    unusable = [(-90, None, 1, "x"), (-91, [math.nan] * 24, 1, "x"), (-92, [None] * 24, 1, "x"), (-93, [], 1, "x"), (9_999, [1.0] * 5, 1, "x")]
    table = spark.createDataFrame(rows + unusable, SCHEMA).repartition(4)
    found = vector_codes.compression_report(table).collect()
    assert {r.vec_id: (r.code, r.error, r.label_error, r.codebooks_sha256) for r in found} == by_hand(rows)
    assert len(found) == len(rows)


def test_odd_lengths_large_values_and_missing_ids(spark):
    rows = [(None, [1e30] * 11, None, "x"), (1, [-1e30] * 11, 1, "x"), (1, [-1e30] * 11, 1, "x"), (None, [0.5] * 11, None, "x")]
    codes, codebooks = vector_codes.compress(spark.createDataFrame(rows, SCHEMA))
    assert {row.error for row in codes.collect()} == {0} and [c.shape[1] for c in codebooks] == [2, 2, 2, 1, 1, 1, 1, 1]


def test_empty_table(spark):
    assert vector_codes.compression_report(spark.createDataFrame([], SCHEMA)).count() == 0
