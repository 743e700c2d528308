"""Prediction store: report rows, legacy conforming, batch writes, JDBC round trip."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from trendwatch import schema as S
from trendwatch.sources import store as ST

CURRENT = ("id bigint, entity string, code string, year int, reported_deaths int, predicted_deaths double, "
           "created_at timestamp_ntz, model_rmse double, model_r2 double")
LEGACY = ("id bigint, entity string, code string, year int, reported_deaths int, predicted_deaths double, "
          "created_at timestamp_ntz")
T0 = dt.datetime(2026, 5, 1, 12, 0, 0, 123456)


def test_report_rows_read_unusable_metrics_as_zero(spark):
    current = spark.createDataFrame([
        (1, "A", "AAA", 1990, 5, 6.0, T0, 1.5, float("nan")),
        (2, "B", "NaN", 1991, 5, 6.0, T0, None, float("-inf")),
        (3, None, None, None, None, None, T0, float("inf"), 0.25),
    ], CURRENT)
    legacy = spark.createDataFrame([(1, "C", "CCC", 1992, 10, 10.5, T0)], LEGACY)
    rows = {r.entity: r for r in ST.report_rows(current, legacy).collect()}
    assert (rows["A"].model_rmse, rows["A"].model_r2) == (1.5, 0.0)
    assert (rows["B"].model_rmse, rows["B"].model_r2, rows["B"].code) == (0.0, 0.0, "NaN")
    assert (rows[None].model_rmse, rows[None].model_r2) == (0.0, 0.25)
    assert (rows["C"].model_rmse, rows["C"].model_r2) == (0.0, 0.0)
    conformed = ST.conform_legacy(legacy)
    assert conformed.columns == ["id", *S.REPORT_COLUMNS]


def test_rewriting_a_batch_replaces_it(spark, scratch):
    path = os.path.join(scratch, "store")
    rows = spark.createDataFrame(
        [(i, "A", "AAA", 1990, i, float(i), None, None, "fallback", i % 3) for i in range(9)],
        "msg_id bigint, entity string, code string, year int, reported_deaths int, predicted_deaths double, "
        "model_rmse double, model_r2 double, method string, batch_id bigint")
    ST.write_batches(rows, path)
    ST.write_batches(rows.filter("batch_id = 1"), path)
    ST.write_batches(rows.filter("batch_id = 1 AND msg_id = 1"), path)
    back = ST.read_store(spark, path)
    assert back.count() == 7
    assert sorted(r.msg_id for r in back.collect()) == [0, 1, 2, 3, 5, 6, 8]
    assert back.columns == list(ST.STORE_COLUMNS)


def test_jdbc_round_trip_with_embedded_derby(spark, scratch):
    url = f"jdbc:derby:{os.path.join(scratch, 'derby')};create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    scored = spark.createDataFrame(
        [(1, "A", "AAA", 1990, 5, 6.0, 1.0, float("nan"), "model", 7)],
        "msg_id bigint, entity string, code string, year int, reported_deaths int, predicted_deaths double, "
        "model_rmse double, model_r2 double, method string, batch_id bigint")
    try:
        spark.sparkContext._jvm.java.lang.Class.forName(props["driver"])
    except Exception:
        pytest.skip("no embedded Derby driver on the classpath")
    ST.write_jdbc(scored, url, "PREDICTIONS", props)
    rows = ST.read_jdbc_store(spark, url, "PREDICTIONS", props, num_partitions=2).collect()
    assert len(rows) == 1
    assert rows[0].entity == "A" and rows[0].model_r2 == 0.0 and rows[0].model_rmse == 1.0
