"""Outbreak risk, and trends that are trained once and applied to a stream."""

from __future__ import annotations

import collections
import math
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import brute
from trendwatch.operators.risk import outbreak_risk
from trendwatch.plans.feed_jobs import latest_observations
from trendwatch.sources.feed import read_topic_stream, write_topic_dump
from trendwatch.sources.store import read_store
from trendwatch.streaming.saved_models import save_trends, start_saved_model_stream

OBSERVATIONS = "entity string, code string, year int, reported_deaths int"


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_risk_covers_every_known_area_and_year(spark, folder):
    observations = latest_observations(spark, folder)
    counts = {(r.entity, r.code, r.year): r.reported_deaths for r in observations.collect()}
    first = {}
    for entity, code, year in counts:
        first[entity, code] = min(year, first.get((entity, code), year))
    expected = {(*area, year): counts[*area, year] > 0 if (*area, year) in counts else None
                for area, start in first.items() for year in range(2015, 2026) if start < year}
    rows = outbreak_risk(observations).collect()
    assert len(rows) == len(expected)
    assert {(r.entity, r.code, r.year): r.outbreak for r in rows} == expected
    assert all(0 <= r.risk <= 1 for r in rows)


def test_risk_beats_a_constant(spark, data_root):
    observations = latest_observations(spark, os.path.join(data_root, "sf0.01"))
    share = observations.filter("year < 2015").agg(F.avg((F.col("reported_deaths") > 0).cast("double"))).first()[0]
    rows = outbreak_risk(observations).filter("outbreak is not null").collect()
    error = sum((r.risk - r.outbreak) ** 2 for r in rows) / len(rows)
    constant = sum((share - r.outbreak) ** 2 for r in rows) / len(rows)
    assert error <= 0.9 * constant, (error, constant, len(rows))


def test_risk_does_not_see_its_own_or_later_years(spark):
    # Made-up areas: every third one reports deaths in most years.
    rows = [(f"A{a}", "X", year, int((a % 3 == 0) ^ ((a + year) % 5 == 0))) for a in range(30) for year in range(2000, 2026)]
    changed = [(*row[:3], 1 - row[3]) if row[2] >= 2019 else row for row in rows]
    before, after = ({(r.entity, r.year): r.risk for r in outbreak_risk(spark.createDataFrame(data, OBSERVATIONS)).collect()}
                     for data in (rows, changed))
    assert len(before) == 30 * 11
    assert all(math.isclose(before[key], after[key], rel_tol=1e-9) for key in before if key[1] <= 2019)
    assert any(before[key] != after[key] for key in before if key[1] > 2019)
    often, seldom = ([risk for (name, _), risk in before.items() if (int(name[1:]) % 3 == 0) == group] for group in (True, False))
    assert sum(often) / len(often) > 0.6 > 0.4 > sum(seldom) / len(seldom)


def test_risk_without_both_outcomes(spark):
    def risks(*rows):
        return {r.year: (r.outbreak, r.risk) for r in outbreak_risk(spark.createDataFrame(rows, OBSERVATIONS)).collect()}
    assert risks() == {}
    late = risks(("A", "X", 2023, 4), ("A", "X", 2025, 0), ("B", "X", 2025, 1), ("B", "X", 2**31 - 1, 1))
    assert late == {2024: (None, 0.5), 2025: (False, 0.5)}
    assert risks(*[("A", "X", -2**31 + k, 1) for k in range(3)])[2015] == (None, 0.75)


def _drain(spark, topic, models, store, checkpoint):
    query = start_saved_model_stream(read_topic_stream(spark, topic, 1), models, store, checkpoint)
    query.awaitTermination()
    assert query.exception() is None


def test_without_training_rows_the_fallback_is_used(spark, data_root, scratch):
    models, topic, store = (f"{scratch}/{name}" for name in ("models", "topic", "store"))
    save_trends(spark.createDataFrame([], OBSERVATIONS), models)
    write_topic_dump(spark.read.parquet(f"{data_root}/odd/feed_messages.parquet"), topic)
    _drain(spark, topic, models, store, f"{scratch}/checkpoint")
    rows = read_store(spark, store).collect()
    assert rows and all(r.method == "fallback" and math.isclose(r.predicted_deaths, 1.05 * r.reported_deaths) for r in rows)
