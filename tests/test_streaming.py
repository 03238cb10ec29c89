"""Streaming jobs: drained results equal the batch queries, also across a stop and a replay."""

from __future__ import annotations

import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from furrow.operators import metrics as M
from furrow.plans import streams as PS
from furrow.sources.batches import current_batches
from furrow.streaming import batch_stream as S
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def landing(spark, odd_root):
    """The odd batch table split into arrival-ordered files: a first and a second landing."""
    rows = spark.read.parquet(os.path.join(odd_root, "harvest_batches.parquet"))
    ts = F.unix_micros(F.col("ingested_at").cast("timestamp"))
    mid = rows.select(F.percentile_approx(ts, 0.5)).first()[0]
    first = rows.filter(ts <= mid)
    second = rows.filter(ts > mid)
    base = tempfile.mkdtemp(prefix="furrow-landing-")
    part1, part2 = os.path.join(base, "a"), os.path.join(base, "b")
    first.repartition(3).write.parquet(part1)
    second.repartition(3).write.parquet(part2)
    return rows, part1, part2


def _files(folder):
    return sorted(os.path.join(folder, f) for f in os.listdir(folder) if f.endswith(".parquet"))


def _stage(files, target):
    os.makedirs(target, exist_ok=True)
    for i, f in enumerate(files):
        os.link(f, os.path.join(target, f"{len(os.listdir(target)):04d}-{i}.parquet"))


def _forget_last_commit(state):
    """Leave the checkpoint as if the job had stopped before its last micro-batch was committed."""
    commits = os.path.join(state, "checkpoint", "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))


@pytest.fixture
def streamed(spark, landing):
    """Run a job over the landings in two steps, with a restart that repeats a micro-batch."""
    def run(job, *landings):
        work = tempfile.mkdtemp(prefix="furrow-stream-")
        src, state = os.path.join(work, "in"), os.path.join(work, "state")
        for part in landings:
            _stage(_files(part), src)
            job(S.batch_stream(spark, src, max_files_per_trigger=1), state).awaitTermination()
            _forget_last_commit(state)
            job(S.batch_stream(spark, src, max_files_per_trigger=2), state).awaitTermination()
        return state

    return run


def test_ingest_resumes_without_loss_or_double(spark, landing, streamed):
    rows, part1, part2 = landing
    expected = current_batches(rows).toPandas()
    for order in ((part1, part2), (part2, part1)):
        merged = S.read_current(spark, streamed(S.run_batch_ingest, *order))
        assert_same_rows(merged.select(*expected.columns), expected, ["batch_id"])


def test_kpis_ignore_superseded_versions(spark, landing, streamed):
    rows, part1, part2 = landing
    state = streamed(lambda stream, state: S.run_batch_ingest(stream, state, PS.KPI_INPUTS), part1, part2)
    expected = M.farm_kpis(current_batches(rows)).toPandas()
    assert_same_rows(M.farm_kpis(S.read_current(spark, state)), expected, ["farm_id"], rel=1e-9)


def test_monthly_prices_stream_equals_batch(spark, odd_root):
    from furrow.plans import forecasting as P

    expected = P.monthly_prices(spark, odd_root).toPandas()
    assert_same_rows(PS.stream_monthly_prices(spark, odd_root), expected, ["farm_id", "crop", "month"])


def test_storage_alerts_equal_a_batch_count(spark, landing, streamed):
    rows, part1, part2 = landing
    lines = rows.dropDuplicates(["source_file", "line_no"]).toPandas()
    expected = {}
    for row in lines.itertuples():
        day = expected.setdefault((row.farm_id, row.ingested_at.date()), [0, 0, []])
        temperature, humidity = (None if not math.isfinite(x) else x for x in (row.storage_temperature_c, row.humidity_pct))
        day[0] += 1
        day[1] += (temperature is not None and not 2 <= temperature <= 5) or (humidity is not None and not 75 <= humidity <= 85)
        day[2] += [temperature] * (temperature is not None)
    expected = {k: (n, bad, min(t, default=None), max(t, default=None)) for k, (n, bad, t) in expected.items() if bad}
    for order in ((part1, part2), (part2, part1)):
        found = S.read_storage_alerts(spark, streamed(S.run_storage_alerts, *order)).collect()
        assert {(r.farm_id, r.day): tuple(r)[2:] for r in found} == expected


def test_question_triage_stream_emits_each_once(spark, odd_root):
    from furrow.plans import assistant as T

    got = PS.stream_question_triage(spark, odd_root)
    expected = T.question_triage(spark, odd_root).toPandas()
    assert_same_rows(got, expected, ["question_id"])
