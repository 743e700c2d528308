"""What changed between landing days: new area-years and revised counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendwatch import schema as S
from trendwatch.operators.observations import OBSERVATION_KEY


def daily_counts(rows: DataFrame) -> DataFrame:
    """One count per area-year and ingest date.

    When several files of a day hold the area-year, the one with the greatest
    path counts; when that file holds several counts, the largest.
    """
    last = F.max(F.struct("file_path", S.REPORTED))
    return (rows.groupBy("ingest_date", *OBSERVATION_KEY).agg(last.alias("_last"))
            .select("ingest_date", *OBSERVATION_KEY, F.col(f"_last.{S.REPORTED}").alias(S.REPORTED)))


def snapshot_changes(rows: DataFrame) -> DataFrame:
    """Area-years that are 'new' on an ingest date or 'revised' since the last earlier date that held them.

    ``rows`` are valid snapshot rows of any number of days. An area-year has at
    most one row per day when it is compared with its earlier days.
    """
    earlier = Window.partitionBy(*OBSERVATION_KEY).orderBy("ingest_date")
    previous = F.lag(S.REPORTED).over(earlier)
    compared = daily_counts(rows).withColumn("previous_deaths", previous)
    change = (F.when(F.col("previous_deaths").isNull(), F.lit("new"))
              .when(F.col("previous_deaths") != F.col(S.REPORTED), F.lit("revised")))
    return (compared.withColumn("change", change).filter(F.col("change").isNotNull())
            .select("ingest_date", *OBSERVATION_KEY, S.REPORTED, "previous_deaths", "change"))
