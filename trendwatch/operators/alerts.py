"""Alerts: years in which an area's deaths rose clearly above its preceding years."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendwatch import schema as S

#: Preceding rows of an area that form its baseline, and how many of them an alert needs at least.
BASELINE_ROWS = 5
LEAST_ROWS = 3


def outbreak_alerts(observations: DataFrame) -> DataFrame:
    """Rows whose count lies more than two standard deviations above the mean of their baseline.

    ``observations`` has one row per (entity, code, year). The baseline is the
    area's preceding rows in year order, whatever years lie between them. With
    n baseline rows, their sum s and their sum of squares q, a count x is above
    the threshold when n*x - s is positive and its square exceeds 4*(n*q - s*s).
    Those are whole numbers, so a count equal to the threshold never alerts.
    """
    baseline = Window.partitionBy(S.ENTITY, S.CODE).orderBy(S.YEAR).rowsBetween(-BASELINE_ROWS, -1)
    count = F.col(S.REPORTED).cast("decimal(10,0)")
    rows = observations.select(
        S.ENTITY, S.CODE, S.YEAR, S.REPORTED, F.count(F.lit(1)).over(baseline).cast("decimal(1,0)").alias("_n"),
        F.sum(F.col(S.REPORTED).cast("long")).over(baseline).cast("decimal(11,0)").alias("_sum"),
        F.sum(count * count).over(baseline).cast("decimal(20,0)").alias("_squares"))
    excess = F.col("_n") * count - F.col("_sum")
    spread = F.col("_n") * F.col("_squares") - F.col("_sum") * F.col("_sum")
    n, total = F.col("_n").cast("double"), F.col("_sum").cast("double")
    return (rows.filter((F.col("_n") >= LEAST_ROWS) & (excess > 0) & (excess * excess > 4 * spread))
            .select(S.ENTITY, S.CODE, S.YEAR, S.REPORTED, (total / n).alias("expected"),
                    ((total + 2 * F.sqrt(spread.cast("double"))) / n).alias("threshold")))
