"""Feed jobs against plain-Python versions of the same rules."""

from __future__ import annotations

import collections
import math
import os

import pyarrow.parquet as pq
import pytest

import brute
from compare import assert_same, normalise, spark_rows
from trendwatch.operators.observations import duplicate_payloads
from trendwatch.plans import feed_jobs as FJ

FOLDERS = ["sf0.001", "odd"]


def _records(folder):
    return pq.read_table(os.path.join(folder, "feed_messages.parquet")).to_pylist()


def _valid(folder):
    out = []
    for r in _records(folder):
        d = brute.decode(r["value"])
        if d["reason"] is None:
            out.append({"msg_id": r["msg_id"], "broker_ts": r["broker_ts"], **d})
    for o in out:
        o["is_train"] = brute.is_train(o["entity"], o["year"])
    return out


@pytest.fixture(params=FOLDERS)
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_decode_matches_plain_decoder(spark, folder):
    got = {r.msg_id: r.asDict() for r in FJ.decode_feed_messages(spark, folder).collect()}
    records = _records(folder)
    assert len(got) == len(records)
    for r in records:
        want = brute.decode(r["value"])
        have = got[r["msg_id"]]
        assert {k: have[k] for k in want} == want, r["value"]


def test_reject_reason_summary(spark, folder):
    records = _records(folder)
    counts = collections.Counter(brute.decode(r["value"])["reason"] for r in records)
    want = [(k, v, v / len(records)) for k, v in counts.items() if k is not None]
    assert_same(spark_rows(FJ.reject_reason_summary(spark, folder)), normalise(want))


def test_split_is_the_md5_rule(spark, folder):
    want = normalise((v["msg_id"], v["entity"], v["year"], v["reported_deaths"], v["is_train"])
                     for v in _valid(folder))
    assert_same(spark_rows(FJ.train_test_split(spark, folder)), want)


def test_fit_pooled_and_by_entity(spark, folder):
    valid = _valid(folder)
    train = [v for v in valid if v["is_train"]]
    slope, intercept = brute.fit([v["year"] for v in train], [v["reported_deaths"] for v in train])
    assert_same(spark_rows(FJ.fit_pooled_trend(spark, folder)), [(round(slope, 6), round(intercept, 6), len(train))])
    by = collections.defaultdict(list)
    for v in train:
        by[v["entity"]].append(v)
    want = []
    for e, rows in by.items():
        s, i = brute.fit([r["year"] for r in rows], [r["reported_deaths"] for r in rows])
        want.append((e, s, i, len(rows)))
    assert_same(spark_rows(FJ.fit_trend_by_entity(spark, folder)), normalise(want))


def _expected_scores(rows_by_group):
    out = {}
    for rows in rows_by_group.values():
        out.update(brute.score(rows))
    return out


def _check_scores(df, expected):
    got = {r.msg_id: r for r in df.collect()}
    assert set(got) == set(expected)
    for mid, (p, rmse, r2, method) in expected.items():
        g = got[mid]
        assert g.method == method
        assert math.isclose(g.predicted_deaths, p, rel_tol=1e-9, abs_tol=1e-6)
        for a, b in ((g.model_rmse, rmse), (g.model_r2, r2)):
            assert (a is None) == (b is None)
            if a is not None:
                assert math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


def test_score_with_fallback(spark, folder):
    _check_scores(FJ.score_with_fallback(spark, folder), _expected_scores({0: _valid(folder)}))


def test_score_feed_by_entity(spark, folder):
    groups = collections.defaultdict(list)
    for v in _valid(folder):
        groups[v["entity"]].append(v)
    _check_scores(FJ.score_feed_by_entity(spark, folder), _expected_scores(groups))


def test_score_feed_by_hour(spark, folder):
    groups = collections.defaultdict(list)
    for v in _valid(folder):
        groups[int(v["broker_ts"].timestamp() // 3600)].append(v)
    df = FJ.score_feed_hourly(spark, folder)
    _check_scores(df, _expected_scores(groups))
    for r in df.select("msg_id", "batch_id", "batch_hour").collect():
        assert r.batch_id * 3600 == int(r.batch_hour.timestamp())


def test_holdout_metrics(spark, folder):
    valid = _valid(folder)
    scores = brute.score(valid)
    (row,) = FJ.holdout_metrics(spark, folder).collect()
    test = [v for v in valid if not v["is_train"]]
    assert row.test_rows == len(test)
    _, rmse, r2, _ = next(iter(scores.values()))
    assert math.isclose(row.model_rmse, rmse, rel_tol=1e-9)
    assert math.isclose(row.model_r2, r2, rel_tol=1e-9, abs_tol=1e-12)


def test_fallback_predictions(spark, folder):
    want = normalise((v["msg_id"], v["entity"], v["code"], v["year"], v["reported_deaths"],
                      1.05 * v["reported_deaths"], None, None, "fallback") for v in _valid(folder))
    assert_same(spark_rows(FJ.fallback_predictions(spark, folder)), want)


def _latest_key(v):
    return (v["sent_at"] is not None, v["sent_at"] or 0, v["broker_ts"], v["msg_id"])


def test_merge_latest_and_revisions(spark, folder):
    groups = collections.defaultdict(list)
    for v in _valid(folder):
        groups[(v["entity"], v["code"], v["year"])].append(v)
    latest, revisions = [], []
    for k, rows in groups.items():
        win = max(rows, key=lambda v: (v["sent_at"] is not None,
                                       v["sent_at"].isoformat() if v["sent_at"] else "",
                                       v["broker_ts"], v["msg_id"]))
        latest.append((*k, win["reported_deaths"], win["sent_at"], win["msg_id"]))
        counts = [r["reported_deaths"] for r in rows]
        revisions.append((*k, len(rows), len(set(counts)), min(counts), max(counts), win["reported_deaths"]))
    assert_same(spark_rows(FJ.merge_latest_observations(spark, folder)), normalise(latest))
    assert_same(spark_rows(FJ.revision_summary(spark, folder)), normalise(revisions))


def test_duplicate_payloads(spark, folder):
    groups = collections.defaultdict(list)
    for r in _records(folder):
        if r["value"]:
            groups[bytes(r["value"])].append(r)
    want = []
    for v, rows in groups.items():
        if len(rows) >= 2:
            first = min(rows, key=lambda r: (r["broker_ts"], r["msg_id"]))
            want.append((v, len(rows), min(r["broker_ts"] for r in rows),
                         max(r["broker_ts"] for r in rows), first["msg_id"]))
    assert_same(spark_rows(FJ.duplicate_payloads(spark, folder)), normalise(want))


def test_copies_are_counted_without_sorting_payloads(spark):
    # Made-up payloads; two copies arrive at the same time.
    rows = spark.createDataFrame([(5, b"a", 1), (3, b"a", 1), (1, b"a", 2), (2, b"b", 1), (4, b"", 1), (6, b"", 1), (7, None, 1)],
                                 "msg_id long, value binary, day int").selectExpr(
        "msg_id", "value", "timestampadd(DAY, day, timestamp'2026-01-01') broker_ts")
    found = duplicate_payloads(rows)
    assert [(bytes(r.value), r.copies, r.first_msg_id) for r in found.collect()] == [(b"a", 3, 3)]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "SortMergeJoin" not in plan


def test_approx_top_entities_within_bounds(spark, folder):
    valid = _valid(folder)
    n = len(valid)
    true = collections.Counter(v["entity"] for v in valid)
    got = {r.entity: r.messages for r in FJ.approx_top_entities(spark, folder).collect()}
    assert len(got) <= 10
    for e, c in true.items():
        if c > 0.05 * n:
            assert e in got
    for e, est in got.items():
        assert abs(est - true[e]) <= 0.001 * n
        assert true[e] >= 0.01 * n - 0.001 * n


def test_trend_overview_is_yearly_scores_smoothed(spark, folder):
    valid = _valid(folder)
    scores = brute.score(valid)
    yearly = collections.defaultdict(lambda: [0, 0.0])
    for v in valid:
        yearly[v["year"]][0] += v["reported_deaths"]
        yearly[v["year"]][1] += scores[v["msg_id"]][0]
    years = sorted(yearly)
    want = []
    for i, y in enumerate(years):
        window = years[max(0, i - 4): i + 1]
        ok = len(years) >= 3
        want.append((y, yearly[y][0], yearly[y][1],
                     sum(yearly[w][0] for w in window) / len(window) if ok else None,
                     sum(yearly[w][1] for w in window) / len(window) if ok else None))
    assert_same(spark_rows(FJ.trend_overview(spark, folder)), normalise(want))


def test_compare_pooled_vs_entity(spark, folder):
    valid = _valid(folder)
    train = [v for v in valid if v["is_train"]]
    slope, intercept = brute.fit([v["year"] for v in train], [v["reported_deaths"] for v in train])
    by_train = collections.defaultdict(list)
    for v in train:
        by_train[v["entity"]].append(v)
    own = {e: brute.fit([r["year"] for r in rows], [r["reported_deaths"] for r in rows])
           for e, rows in by_train.items()}
    tests = collections.defaultdict(list)
    for v in valid:
        if not v["is_train"]:
            tests[v["entity"]].append(v)
    want = []
    for e, rows in tests.items():
        pooled = [max(intercept + slope * r["year"], 0.0) for r in rows]
        ys = [r["reported_deaths"] for r in rows]
        prmse = math.sqrt(sum((y - p) ** 2 for y, p in zip(ys, pooled)) / len(rows))
        ermse = None
        if e in own:
            s, i = own[e]
            ps = [max(i + s * r["year"], 0.0) for r in rows]
            ermse = math.sqrt(sum((y - p) ** 2 for y, p in zip(ys, ps)) / len(rows))
        want.append((e, len(rows), prmse, ermse))
    assert_same(spark_rows(FJ.compare_pooled_vs_entity_models(spark, folder)), normalise(want))


def test_feed_latency_summary(spark, folder):
    import datetime as dt
    days = collections.defaultdict(lambda: [0, 0, 0, 0])
    for r in _records(folder):
        d = brute.decode(r["value"])
        ts = r["broker_ts"].astimezone(dt.timezone.utc)
        row = days[ts.date()]
        row[0] += 1
        if d["reason"] is None:
            row[1] += 1
            if d["sent_at"] is not None:
                row[2] += 1
                lag = (ts.replace(tzinfo=None) - d["sent_at"]).total_seconds()
                row[3] += lag > 3600
    got = {r.broker_day: (r.messages, r.valid, r.timed, r.late) for r in FJ.feed_latency_summary(spark, folder).collect()}
    assert got == {k: tuple(v) for k, v in days.items()}


def test_score_feed_by_broker_day(spark, folder):
    groups = collections.defaultdict(list)
    for v in _valid(folder):
        groups[int(v["broker_ts"].timestamp() // 86400)].append(v)
    df = FJ.score_feed_by_broker_day(spark, folder)
    _check_scores(df, _expected_scores(groups))
    import datetime as dt
    for r in df.select("batch_day").distinct().collect():
        assert (r.batch_day - dt.date(1970, 1, 1)).days in groups
