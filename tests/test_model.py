"""Hand-computed model cases and properties of the split and the fit."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

import brute
from trendwatch.operators import model as ML


def _frame(spark, rows):
    return spark.createDataFrame(rows, "msg_id bigint, entity string, year int, reported_deaths int, is_train boolean")


def test_fit_matches_the_worked_example(spark):
    counts = [100, 80, 90, 40, 30, 5, 0, 0]
    rows = [(i, "A", 1990 + i, c, True) for i, c in enumerate(counts)]
    (fit,) = ML.fit_trend(_frame(spark, rows)).collect()
    assert math.isclose(fit.slope, -16.206767, rel_tol=1e-7)
    assert math.isclose(fit.intercept, 32351.3145, rel_tol=1e-8)
    assert fit.rows == 8
    scored = {r.year: r.predicted_deaths for r in ML.predict(_frame(spark, rows), ML.fit_trend(_frame(spark, rows))).collect()}
    assert scored[1997] == 0.0
    assert scored[1990] > 0


@pytest.mark.parametrize("rows", [
    [(1, "A", 1990, 5, True)],
    [(1, "A", 1990, 5, True), (2, "A", 1991, 5, True)],
    [(1, "A", 1990, 5, True), (2, "A", 1990, 9, True)],
])
def test_zero_deviation_gives_flat_line(spark, rows):
    (fit,) = ML.fit_trend(_frame(spark, rows)).collect()
    assert fit.slope == 0.0
    assert math.isclose(fit.intercept, sum(r[3] for r in rows) / len(rows))


def test_no_training_rows_gives_no_model(spark):
    assert ML.fit_trend(_frame(spark, [(1, "A", 1990, 5, False)])).count() == 0


def test_fallback_when_a_side_is_empty(spark):
    only_train = _frame(spark, [(1, "A", 1990, 10, True), (2, "A", 1991, -4, True)])
    got = {r.msg_id: r for r in ML.score_batch(only_train).collect()}
    assert got[1].method == "fallback" and math.isclose(got[1].predicted_deaths, 10.5)
    assert math.isclose(got[2].predicted_deaths, -4.2)
    assert got[1].model_rmse is None and got[1].model_r2 is None


def test_one_test_row_has_null_r2(spark):
    rows = [(1, "A", 1990, 10, True), (2, "A", 1991, 20, True), (3, "A", 1992, 30, False)]
    got = ML.score_batch(_frame(spark, rows)).collect()
    assert {r.method for r in got} == {"model"}
    assert all(r.model_r2 is None and r.model_rmse is not None for r in got)


def test_grouped_scores_equal_separate_batches(spark):
    rows = [(i, "A" if i % 3 else "B", 1900 + (i * 7) % 50, (i * 13) % 40, i % 5 != 0) for i in range(60)]
    df = _frame(spark, rows)
    grouped = {r.msg_id: r for r in ML.score_batch(df, by=("entity",)).collect()}
    for entity in ("A", "B"):
        part = [dict(zip(("msg_id", "entity", "year", "reported_deaths", "is_train"), r)) for r in rows if r[1] == entity]
        for mid, (p, rmse, r2, method) in brute.score(part).items():
            assert grouped[mid].method == method
            assert math.isclose(grouped[mid].predicted_deaths, p, rel_tol=1e-9, abs_tol=1e-9)
            assert math.isclose(grouped[mid].model_rmse, rmse, rel_tol=1e-9)


def test_split_ignores_partitioning(spark):
    rows = [(i, f"E{i % 17}", 1850 + i % 170, i, True) for i in range(500)]
    df = _frame(spark, rows).drop("is_train")
    one = {r.msg_id: r.is_train for r in ML.with_split(df.repartition(1)).collect()}
    many = {r.msg_id: r.is_train for r in ML.with_split(df.repartition(7, "year")).collect()}
    assert one == many
    assert all(one[i] == brute.is_train(f"E{i % 17}", 1850 + i % 170) for i in one)
    share = sum(one.values()) / len(one)
    assert 0.7 < share < 0.9


def test_split_example_digest(spark):
    df = spark.createDataFrame([("Foo", 1990)], "entity string, year int")
    (row,) = ML.with_split(df).collect()
    assert row.is_train == brute.is_train("Foo", 1990)
    assert row.is_train == (int(__import__("hashlib").md5(b"42|Foo|1990").hexdigest()[:8], 16) % 100 < 80)


def test_holdout_metrics_by_group(spark):
    df = spark.createDataFrame([("A", 10, 12.0, False), ("A", 20, 18.0, False), ("B", 5, 5.0, False),
                                ("B", 7, 0.0, True)], "entity string, reported_deaths int, predicted_deaths double, is_train boolean")
    got = {r.entity: r for r in ML.holdout_metrics(df, by=("entity",)).collect()}
    assert math.isclose(got["A"].model_rmse, 2.0)
    assert math.isclose(got["A"].model_r2, 1 - 8 / 50)
    assert got["B"].test_rows == 1 and got["B"].model_r2 is None and got["B"].model_rmse == 0.0


def test_compare_without_any_training_rows(spark):
    from trendwatch import schema as S
    rows = _frame(spark, [(1, "A", 1990, 5, False), (2, "B", 1991, 7, False)])
    stats = ML.year_stats(rows, by=(S.ENTITY,))
    pooled = ML.fit_from_stats(ML.combine_stats(stats))
    got = {r.entity: r for r in ML.models_from_stats(stats, by=(S.ENTITY,), line_by=pooled).collect()}
    assert set(got) == {"A", "B"}
    assert all(r.model_rmse is None and r.test_rows == 1 for r in got.values())


def test_length_limits_of_valid_rows(spark):
    import json

    from trendwatch.operators import messages as M

    def message(entity, code):
        return json.dumps({"Entity": entity, "Code": code, "Year": 1990, "Reported cholera deaths": 1,
                           "timestamp": "2026-05-01T00:00:00"}).encode()

    rows = [(1, message("e" * 100, "c" * 10)), (2, message("e" * 101, "c")), (3, message("e", "c" * 11)),
            (4, message("É" * 100, "")), (5, b'{"Entity": "A", "Code": "B", "Year": 1e3, "Reported cholera deaths": "7"}')]
    df = spark.createDataFrame(rows, "msg_id bigint, value binary").withColumn("broker_ts", F.current_timestamp())
    got = {r.msg_id: r for r in M.decode_messages(df).collect()}
    assert [got[i].reason for i in range(1, 6)] == [None, "entity", "code", None, None]
    assert (got[5].year, got[5].reported_deaths, got[5].sent_at) == (1000, 7, None)


def test_number_text_rules(spark):
    from trendwatch.functions.parsing import json_number_whole_int
    texts = ["12", " 12 ", "12.0", "1e3", "-4", "12.5", "12d", "0x1F", "NaN", "Infinity", "3000000000", "", None, "+7"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(json_number_whole_int(F.col("t"))).collect()]
    assert got == [12, 12, 12, 1000, -4, None, None, None, None, None, None, None, None, None]
