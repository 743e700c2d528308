"""Alerts, revision history, reconciliation and recovery against plain-Python versions."""

from __future__ import annotations

import collections
import datetime as dt
import os
from fractions import Fraction

import pyarrow.parquet as pq
import pytest

import brute
from trendwatch.operators.alerts import outbreak_alerts
from trendwatch.operators.history import known_figures, reports_by_moment
from trendwatch.plans import observation_jobs as OJ
from trendwatch.streaming.tables import VersionedTable

OBSERVATIONS = "entity string, code string, year int, reported_deaths int"


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def _decoded(folder):
    return [{**r, **brute.decode(r["value"])} for r in pq.read_table(os.path.join(folder, "feed_messages.parquet")).to_pylist()]


def _valid(folder):
    return [d for d in _decoded(folder) if d["reason"] is None]


def _order(v):
    return v["sent_at"] is not None, v["sent_at"] or dt.datetime.min, v["broker_ts"], v["msg_id"]


def _latest(valid, key=lambda v: (v["entity"], v["code"], v["year"])):
    best = {}
    for v in valid:
        if key(v) not in best or _order(v) > _order(best[key(v)]):
            best[key(v)] = v
    return {k: v["reported_deaths"] for k, v in best.items()}


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_alerts_of_worked_examples(spark):
    series = {"A": [4, 6, 5, 5, 9], "B": [0, 0, 0, 0, 1], "C": [0, 0, 0, 0, 2], "D": [1, 1, 50], "E": [-2**31] * 3 + [2**31 - 1]}
    rows = [(name, "X", 2001 + k, n) for name, counts in series.items() for k, n in enumerate(counts)]
    got = {(r.entity, r.year): (r.expected, round(r.threshold, 6)) for r in outbreak_alerts(spark.createDataFrame(rows, OBSERVATIONS)).collect()}
    assert got == {("A", 2005): (5.0, 6.414214), ("C", 2005): (0.0, 0.0), ("B", 2005): (0.0, 0.0), ("E", 2004): (-2.0**31, -2.0**31)}


def test_a_count_at_the_threshold_does_not_alert(spark):
    rows = [("A", "X", 2001 + k, n) for k, n in enumerate([0, 0, 0, 0, 1, 1])]
    assert [r.year for r in outbreak_alerts(spark.createDataFrame(rows, OBSERVATIONS)).collect()] == [2005]


def test_alerts_match_exact_fractions(spark, folder):
    areas = collections.defaultdict(list)
    for (entity, code, year), count in sorted(_latest(_valid(folder)).items()):
        areas[entity, code].append((year, count))
    expected = set()
    for area, series in areas.items():
        for k, (year, count) in enumerate(series):
            base = [n for _, n in series[max(k - 5, 0):k]]
            if len(base) >= 3:
                mean = Fraction(sum(base), len(base))
                variance = sum((n - mean) ** 2 for n in base) / len(base)
                if count > mean and (count - mean) ** 2 > 4 * variance:
                    expected.add((*area, year, count))
    assert {tuple(r)[:4] for r in OJ.outbreak_alerts(spark, folder).collect()} == expected


def test_history_gives_the_figure_of_every_moment(spark, folder):
    reports = collections.defaultdict(list)
    for v in _valid(folder):
        reports[v["entity"], v["code"], v["year"]].append(v)
    expected = []
    for key, found in reports.items():
        periods = []
        for moment in sorted({v["sent_at"] or dt.datetime.min for v in found}):
            figure = max((v for v in found if (v["sent_at"] or dt.datetime.min) <= moment), key=_order)["reported_deaths"]
            if not periods or periods[-1][0] != figure:
                periods.append((figure, None if moment == dt.datetime.min else moment))
        ends = [start for _, start in periods[1:]] + [None]
        expected += [(*key, k + 1, figure, start, end) for k, ((figure, start), end) in enumerate(zip(periods, ends))]
    assert _rows(OJ.observation_history(spark, folder)) == sorted(expected, key=repr)


def test_history_does_not_depend_on_the_order_of_chunks(spark, scratch):
    at = lambda day: None if day is None else dt.datetime(2024, 1, day)
    # The report of day 2 arrives last and changes the past between days 1 and 3.
    rows = [("A", "X", 2000, 5, at(1), at(5), 1), ("A", "X", 2000, 5, at(3), at(5), 2), ("A", "X", 2000, 7, at(2), at(6), 3),
            ("A", "X", 2000, 4, at(None), at(6), 4)]
    valid = spark.createDataFrame(rows, OBSERVATIONS + ", sent_at timestamp_ntz, broker_ts timestamp_ntz, msg_id long")
    whole = _rows(known_figures(reports_by_moment(valid)))
    assert [row[3:] for row in whole] == [(1, 4, None, at(1)), (2, 5, at(1), at(2)), (3, 7, at(2), at(3)), (4, 5, at(3), None)]
    reports, periods = (VersionedTable(spark, f"{scratch}/{name}") for name in ("reports", "periods"))
    for chunk in ("msg_id in (2, 4)", "msg_id = 3", "msg_id in (1, 2)"):
        stored = OJ.update_history(reports, periods, valid.filter(chunk))
    assert _rows(stored) == whole


def test_district_totals(spark, folder):
    valid, votes = _valid(folder), collections.Counter()
    for v in valid:
        votes[v["entity"].strip().lower(), v["entity"].strip()] += 1
    names = {}
    for (area, name), n in votes.items():
        names[area] = min(names.get(area, (0, "")), (-n, name))
    key = lambda v: (names[v["entity"].strip().lower()][1], v["code"].strip().upper(), v["year"])
    totals = collections.defaultdict(lambda: ([], []))
    for (_, code, year), count in _latest(valid, key).items():
        if code.split("-")[0]:
            totals[code.split("-")[0], year]["-" in code].append(count)
    expected = []
    for group, (own, districts) in totals.items():
        a, b = (sum(part) if part else None for part in (own, districts))
        expected.append((*group, a, b, len(districts), None if None in (a, b) else a - b))
    assert _rows(OJ.reconcile_district_totals(spark, folder)) == sorted(expected, key=repr)


def test_recovered_reports_join_the_observations(spark, folder, scratch):
    decoded = _decoded(folder)
    partners = {"entity": collections.defaultdict(collections.Counter), "code": collections.defaultdict(collections.Counter)}
    for v in decoded:
        if v["reason"] is None:
            partners["entity"][v["code"]][v["entity"]] += 1
            partners["code"][v["entity"]][v["code"]] += 1
    expected = []
    for d in decoded:
        failed, other = d["reason"], {"entity": "code", "code": "entity"}.get(d["reason"])
        if other is None or d["year"] is None or d["reported_deaths"] is None:
            continue
        if d[other] is None or len(d[other]) > {"entity": 100, "code": 10}[other] or d[other] not in partners[failed]:
            continue
        value, n = partners[failed][d[other]].most_common(1)[0]
        if 10 * n >= 9 * partners[failed][d[other]].total():
            fixed = {**d, failed: value}
            expected.append((*(fixed[c] for c in ("msg_id", "entity", "code", "year", "reported_deaths", "sent_at")), failed))
    assert _rows(OJ.recover_rejected_reports(spark, folder, f"{scratch}/feed")) == sorted(expected, key=repr)
    stored = dict(map(tuple, spark.read.parquet(f"{scratch}/feed").groupBy("status").count().collect()))
    valid = sum(d["reason"] is None for d in decoded)
    found = {"valid": valid, "recovered": len(expected), "rejected": len(decoded) - valid - len(expected)}
    assert stored == {name: n for name, n in found.items() if n}
