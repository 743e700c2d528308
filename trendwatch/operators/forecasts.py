"""Forecasts of years without observations, and how such forecasts would have fared.

Both work on per-year summaries of each area, never on refitted rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendwatch import schema as S
from trendwatch.functions.numeric import clip_below
from trendwatch.operators import model as ML
from trendwatch.session import materialize

#: First forecast year, and how many years are forecast.
FIRST_YEAR = 2025
HORIZON = 10
#: Years are counted from here in sums of squares, which keeps them small and exact.
YEAR_ORIGIN = 1900


def forecast_years(observations: DataFrame, first_year: int = FIRST_YEAR, horizon: int = HORIZON) -> DataFrame:
    """Each area's trend over all its observations, continued for ``horizon`` years and clipped at 0.

    Columns: entity, year, predicted_deaths, observations (rows behind the
    trend) and last_year (the latest of them).
    """
    rows = observations.withColumn("is_train", F.lit(True))
    stats = materialize(ML.year_stats(rows, by=(S.ENTITY,)))
    lines = ML.fit_from_stats(stats, by=(S.ENTITY,))
    last = stats.groupBy(S.ENTITY).agg(F.max("_x").cast("int").alias("last_year"))
    ahead = F.explode(F.sequence(F.lit(first_year), F.lit(first_year + horizon - 1)))
    years = lines.join(last, S.ENTITY).withColumn(S.YEAR, ahead)
    return years.select(S.ENTITY, S.YEAR, clip_below(F.col("intercept") + F.col("slope") * F.col(S.YEAR)).alias(S.PREDICTED),
                        F.col("rows").cast("bigint").alias("observations"), "last_year")


def backtest_decades(observations: DataFrame) -> DataFrame:
    """Forecast every decade of each area from its earlier decades only, and measure the error.

    Observations are summed per area and year. Running sums over an area's
    years up to the previous decade give the moments of every training set at
    once, in exact whole numbers, so no model is fitted twice. Returns per
    decade the areas and rows tested, and the root mean squared errors of the
    trend and of the training rows' mean.
    """
    x = F.col(S.YEAR) - F.lit(YEAR_ORIGIN)
    y = F.col(S.REPORTED).cast("bigint")
    years = observations.groupBy(S.ENTITY, S.YEAR).agg(
        F.count(F.lit(1)).alias("n"), F.sum(y).alias("sy"), F.sum((y * y).cast("decimal(20,0)")).alias("syy"),
        (F.var_pop(y) * F.count(F.lit(1))).alias("m2"))
    decade = F.floor(F.col(S.YEAR) / F.lit(10)).cast("int")
    before = (Window.partitionBy(S.ENTITY).orderBy("decade")
              .rangeBetween(Window.unboundedPreceding, -1))

    def so_far(value):
        return F.sum(value.cast("decimal(30,0)")).over(before).cast("decimal(38,0)")

    n, sy = F.col("n"), F.col("sy")
    running = years.withColumn("decade", decade).select(
        S.ENTITY, S.YEAR, "decade", "n", "sy", "m2",
        so_far(n).alias("rows"), so_far(n * x).alias("sum_x"), so_far(n * x * x).alias("sum_xx"),
        so_far(sy).alias("sum_y"), so_far(F.col("syy")).alias("sum_yy"), so_far(sy * x).alias("sum_xy"))
    rows = F.col("rows").cast("double")

    def centred(products: str, a: str, b: str):
        exact = F.col("rows") * F.col(products) - F.col(a) * F.col(b)
        return exact.cast("double") / rows

    trained = running.filter(F.col("rows") > 0).select(
        S.ENTITY, S.YEAR, "decade", "n", "sy", "m2", "rows",
        (F.col("sum_x").cast("double") / rows + F.lit(float(YEAR_ORIGIN))).alias("_mx"),
        (F.col("sum_y").cast("double") / rows).alias("_my"), centred("sum_xx", "sum_x", "sum_x").alias("_sxx"),
        centred("sum_yy", "sum_y", "sum_y").alias("_syy"), centred("sum_xy", "sum_x", "sum_y").alias("_sxy"))
    slope, intercept = ML.line_from_moments()
    mean = F.col("sy") / F.col("n")

    def squared_error(forecast):
        return F.col("m2") + F.col("n") * (mean - forecast) ** 2

    tested = trained.select(S.ENTITY, "decade", "n",
                            squared_error(clip_below(intercept + slope * F.col(S.YEAR))).alias("trend"),
                            squared_error(F.col("_my")).alias("mean"))
    areas = tested.groupBy(S.ENTITY, "decade").agg(*[F.sum(c).alias(c) for c in ("n", "trend", "mean")])
    return areas.groupBy((F.col("decade") * 10).alias("decade")).agg(
        F.count(F.lit(1)).alias("entities"), F.sum("n").alias("test_rows"),
        F.sqrt(F.sum("trend") / F.sum("n")).alias("trend_rmse"), F.sqrt(F.sum("mean") / F.sum("n")).alias("mean_rmse"))
