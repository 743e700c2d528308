"""Store audits and approximate counts against brute-force versions."""

from __future__ import annotations

import collections
import math
import os

import pyarrow.parquet as pq
import pytest

from trendwatch.plans import feed_jobs as FJ
from trendwatch.plans import report_jobs as RJ

FOLDERS = ["sf0.01", "odd"]
BATCH_COLUMNS = ("entity", "code", "year", "reported_deaths", "predicted_deaths", "model_rmse", "model_r2")


@pytest.fixture(params=FOLDERS)
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def _canon(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    return v


def test_store_duplicate_batches(spark, folder):
    rows = pq.read_table(os.path.join(folder, "prediction_rows.parquet")).to_pylist()
    batches = collections.defaultdict(collections.Counter)
    for r in rows:
        batches[r["created_at"]][tuple(_canon(r[c]) for c in BATCH_COLUMNS)] += 1
    want = []
    times = sorted(batches)
    for i, t in enumerate(times):
        earlier = [u for u in times[:i] if batches[u] == batches[t]]
        if earlier:
            want.append((t, min(earlier), sum(batches[t].values())))
    got = sorted(tuple(r) for r in RJ.store_duplicate_batches(spark, folder).collect())
    assert got == sorted(want)


def test_approx_entity_count_within_bound(spark, folder):
    exact = RJ.entity_count(spark, folder).collect()[0][0]
    approx = RJ.approx_entity_count(spark, folder).collect()[0][0]
    assert abs(approx - exact) <= 0.05 * exact


def test_approx_decades_within_bound(spark, folder):
    exact = {r.decade: r for r in RJ.decade_summary(spark, folder).collect()}
    approx = {r.decade: r for r in RJ.approx_decade_summary(spark, folder).collect()}
    assert set(exact) == set(approx)
    for d, e in exact.items():
        assert approx[d].total == e.total
        assert approx[d].entities >= 1
        assert abs(approx[d].entities - e.entities) <= 0.05 * e.entities


def test_merge_is_the_same_in_chunks(spark, folder, scratch):
    once = sorted(tuple(r) for r in FJ.merge_latest_observations(spark, folder).collect())
    table = os.path.join(scratch, "current")
    FJ.merge_latest_observations(spark, folder, table)
    again = sorted(tuple(r) for r in FJ.merge_latest_observations(spark, folder, table).collect())
    assert once == again == sorted(tuple(r) for r in FJ.latest_observations(spark, folder).collect())
