"""What was known when: the history of every area-year's figure."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendwatch import schema as S
from trendwatch.operators.observations import OBSERVATION_KEY, recency

MOMENT = (*OBSERVATION_KEY, "sent_at")


def reports_by_moment(valid: DataFrame) -> DataFrame:
    """The report that counts for each area-year and send time (null is one, the earliest).

    The winner is a maximum, so the results of several chunks can be put
    together and reduced again, in any order and with repeats.
    """
    winner = F.max_by(F.struct(S.REPORTED, "broker_ts", "msg_id"), recency())
    return valid.groupBy(*MOMENT).agg(winner.alias("_w")).select(*MOMENT, "_w.*")


def known_figures(reports: DataFrame) -> DataFrame:
    """One row per longest period in which an area-year's known figure stayed the same.

    ``reports`` is the result of ``reports_by_moment``. A figure is known from
    its send time on, without one from the start (``valid_from`` is null); the
    last period has no end. Reports that repeat the known figure add no row.
    """
    # Nulls sort first, as reports without a send time must.
    in_time = Window.partitionBy(*OBSERVATION_KEY).orderBy("sent_at")
    changed = (reports.withColumn("_before", F.lag(S.REPORTED).over(in_time))
               .filter(F.col("_before").isNull() | (F.col("_before") != F.col(S.REPORTED))))
    return changed.select(*OBSERVATION_KEY, F.row_number().over(in_time).alias("version"), S.REPORTED,
                          F.col("sent_at").alias("valid_from"), F.lead("sent_at").over(in_time).alias("valid_to"))
