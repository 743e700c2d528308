"""One standard spelling for each area's name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendwatch import schema as S


def standard_names(observations: DataFrame, reports: str = "1") -> DataFrame:
    """Each spelling of an area's name with its standard name and its number of observations.

    Spellings that differ only in case or in white space at their ends name the
    same area. The standard name is the trimmed spelling that most observations
    use, the smallest one on ties. Observations are counted per spelling first,
    so the vote itself only sees one row per spelling. ``reports`` is the number
    of observations that a row stands for.
    """
    spellings = observations.groupBy(S.ENTITY).agg(F.sum(F.expr(reports)).cast("bigint").alias("reports")).select(
        S.ENTITY, "reports", F.regexp_replace(S.ENTITY, r"(?U)^\s+|\s+$", "").alias("_trimmed"))
    keyed = spellings.withColumn("_area", F.lower("_trimmed"))
    votes = keyed.groupBy("_area", "_trimmed").agg(F.sum("reports").alias("votes"))
    winners = votes.groupBy("_area").agg(
        F.min_by("_trimmed", F.struct(-F.col("votes"), F.col("_trimmed"))).alias("standard_name"))
    return keyed.join(winners, "_area").select(S.ENTITY, "standard_name", "reports")
