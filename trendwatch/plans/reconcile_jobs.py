"""Reconciliations between the topic, the landing zone and the store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendwatch import schema as S
from trendwatch.operators import reports as R
from trendwatch.operators import observations as O
from trendwatch.operators import scope as SC
from trendwatch.plans.feed_jobs import valid_feed
from trendwatch.plans.report_jobs import load_prediction_store
from trendwatch.sources.tables import read_table

MATCH_KEY = [S.ENTITY, S.CODE, S.YEAR, S.REPORTED]


def missing_from(rows: DataFrame, reference: DataFrame, key: list[str] = MATCH_KEY) -> DataFrame:
    """Rows of ``rows`` with no exact key match in ``reference``.

    The reference side is reduced to its distinct keys first, so a key stored
    many times is one row on the build side; the anti join then shuffles each
    side once (or broadcasts the keys when adaptive execution finds them
    small), and skewed keys on the probe side are split by skew handling.
    """
    keys = reference.select(*key).dropDuplicates()
    return rows.join(keys, on=key, how="left_anti")


def unstored_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid messages with no matching row in the prediction store."""
    obs = valid_feed(spark, tables_dir).select("msg_id", *MATCH_KEY, "broker_ts")
    missing = missing_from(obs, read_table(spark, tables_dir, "prediction_rows"))
    return missing.select("msg_id", *MATCH_KEY, "broker_ts")


def feed_vs_store_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-area totals of the latest reports against the store's totals."""
    latest = O.latest_observations(valid_feed(spark, tables_dir))
    feed = (latest.filter(F.col(S.ENTITY).isNotNull()).groupBy(S.ENTITY)
            .agg(F.sum(S.REPORTED).cast("bigint").alias("feed_total")))
    store = R.totals_by_entity(SC.report_scope(load_prediction_store(spark, tables_dir)))
    both = feed.join(store.withColumnRenamed("total", "store_total"), S.ENTITY, "full_outer")
    return both.select(S.ENTITY, "feed_total", "store_total",
                       (F.col("store_total") - F.col("feed_total")).alias("difference"))
