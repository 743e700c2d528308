"""The closed-form fit agrees with MLlib's elastic-net LinearRegression."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from trendwatch.operators import model as ML


@pytest.mark.parametrize("seed,n", [(1, 8), (2, 175), (3, 700)])
def test_fit_matches_mllib(spark, seed, n):
    rng = random.Random(seed)
    rows = [(i, "A", 1850 + rng.randrange(175), max(0, int(rng.gauss(60, 40) + 0.3 * (i % 50))), True)
            for i in range(n)]
    df = spark.createDataFrame(rows, "msg_id bigint, entity string, year int, reported_deaths int, is_train boolean")
    (ours,) = ML.fit_trend(df).collect()
    features = VectorAssembler(inputCols=["year"], outputCol="features").transform(df)
    lr = LinearRegression(featuresCol="features", labelCol="reported_deaths", regParam=0.1,
                          elasticNetParam=0.8, maxIter=200, tol=1e-12)
    model = lr.fit(features)
    assert math.isclose(ours.slope, model.coefficients[0], rel_tol=1e-6, abs_tol=1e-9)
    assert math.isclose(ours.intercept, model.intercept, rel_tol=1e-6, abs_tol=1e-6)


def test_metrics_match_evaluator(spark):
    rng = random.Random(7)
    rows = [(i, "A", 1900 + rng.randrange(100), rng.randrange(200), rng.random() < 0.8) for i in range(300)]
    df = spark.createDataFrame(rows, "msg_id bigint, entity string, year int, reported_deaths int, is_train boolean")
    scored = ML.score_batch(df)
    test = scored.filter(~F.col("is_train")).withColumn("y", F.col("reported_deaths").cast("double"))
    ev = RegressionEvaluator(labelCol="y", predictionCol="predicted_deaths")
    (row,) = scored.select("model_rmse", "model_r2").distinct().collect()
    assert math.isclose(row.model_rmse, ev.setMetricName("rmse").evaluate(test), rel_tol=1e-9)
    assert math.isclose(row.model_r2, ev.setMetricName("r2").evaluate(test), rel_tol=1e-9)
