"""Outbreaks: unbroken runs of years in which an area reported deaths."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendwatch import schema as S


def outbreak_episodes(observations: DataFrame) -> DataFrame:
    """One row per outbreak: first and last year, length, deaths, and the worst year.

    ``observations`` has one row per (entity, code, year). A year without a row
    or with a count of 0 or less ends an outbreak; of equally bad years the
    first is the worst. Within a run of consecutive years, the year less its
    rank among the area's years stays the same, which names the run.
    """
    area = [S.ENTITY, S.CODE]
    rank = F.row_number().over(Window.partitionBy(*area).orderBy(S.YEAR))
    runs = observations.filter(F.col(S.REPORTED) > 0).withColumn("_run", F.col(S.YEAR) - rank)
    worst = F.max(F.struct(F.col(S.REPORTED), (-F.col(S.YEAR)).alias("first"), F.col(S.YEAR)))
    return (runs.groupBy(*area, "_run")
            .agg(F.min(S.YEAR).alias("start_year"), F.max(S.YEAR).alias("end_year"),
                 F.count(F.lit(1)).cast("int").alias("years"), F.sum(S.REPORTED).alias("deaths"), worst.alias("_worst"))
            .select(*area, "start_year", "end_year", "years", "deaths",
                    F.col(f"_worst.{S.REPORTED}").alias("peak_deaths"), F.col(f"_worst.{S.YEAR}").alias("peak_year")))
