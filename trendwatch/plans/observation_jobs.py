"""Jobs that follow up on reported figures: alerts, their history, reconciliation and recovery.

Each job takes ``(spark, tables_dir)`` where ``tables_dir`` holds the topic
dump ``feed_messages.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendwatch import schema as S
from trendwatch.operators import alerts, history, levels, recovery, risk
from trendwatch.operators.names import standard_names
from trendwatch.operators.observations import OBSERVATION_KEY, recency, upsert_latest
from trendwatch.plans.feed_jobs import latest_observations, store_decoded_feed, valid_feed
from trendwatch.session import stored_table, work_dir
from trendwatch.streaming.tables import VersionedTable

RECOVERED_COLUMNS = ("msg_id", S.ENTITY, S.CODE, S.YEAR, S.REPORTED, "sent_at", "repaired")


def outbreak_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Years in which an area's deaths rose clearly above what its preceding years let one expect."""
    return alerts.outbreak_alerts(latest_observations(spark, tables_dir))


def outbreak_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each area was to report deaths in the last ten years, as seen from the years before."""
    return risk.outbreak_risk(latest_observations(spark, tables_dir))


def update_history(reports: VersionedTable, periods: VersionedTable, chunk: DataFrame) -> DataFrame:
    """Add a chunk of valid observations to the history and return it as stored.

    ``reports`` keeps the report that counts at each moment. A late report can
    so change the past, and chunks may come in any order and repeatedly.
    ``periods`` holds the history derived from it, under the same version.
    """
    versions = reports.versions()
    version = versions[-1] + 1 if versions else 0
    known = reports.read()
    fresh = chunk.select(*OBSERVATION_KEY, S.REPORTED, "sent_at", "broker_ts", "msg_id")
    reports.write(history.reports_by_moment(fresh if known is None else known.select(*fresh.columns).union(fresh)), version)
    periods.write(history.known_figures(reports.read()), version)
    return periods.read()


def observation_history(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The revision history of every area-year, loaded up to the last broker day and then updated with that day.

    The tables ``reports`` and ``periods`` under ``root`` (by default a fresh
    folder) take up the feed; running again on one folder changes nothing.
    """
    root = root or work_dir(spark, "observation-history")
    reports, periods = VersionedTable(spark, f"{root}/reports"), VersionedTable(spark, f"{root}/periods")
    # Reduced once, so that the topic is not decoded for every chunk.
    moments = stored_table(history.reports_by_moment(valid_feed(spark, tables_dir)), "reports")
    day = F.floor(F.unix_seconds("broker_ts") / 86400)
    last_day = moments.agg(F.max(day)).first()[0]
    recent = F.coalesce(day == F.lit(last_day), F.lit(False))
    update_history(reports, periods, moments.filter(~recent))
    return update_history(reports, periods, moments.filter(recent))


def reconcile_district_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each country's yearly deaths against the sum of its districts', whatever the spelling of names and codes."""
    valid = valid_feed(spark, tables_dir)
    # The latest report per exact spelling first; names are only looked up for those.
    winner = F.max_by(F.struct(S.REPORTED, "sent_at", "msg_id", "broker_ts"), recency())
    spelled = stored_table(valid.groupBy(*OBSERVATION_KEY).agg(winner.alias("_w"), F.count(F.lit(1)).alias("n"))
                           .select(*OBSERVATION_KEY, "_w.*", "n"), "spelled-observations")
    names = standard_names(spelled, "n").select(S.ENTITY, "standard_name")
    code = F.upper(F.regexp_replace(S.CODE, r"(?U)^\s+|\s+$", ""))
    named = spelled.join(names, S.ENTITY).withColumns({S.ENTITY: F.col("standard_name"), S.CODE: code})
    return levels.country_against_districts(upsert_latest(None, named))


def recover_rejected_reports(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Recover rejected reports whose unusable name or code follows from the valid ones.

    ``out`` (by default a fresh folder) gets one partition each for reports
    that are valid, recovered and still rejected: the first two are the
    observations, the last one is the quarantine. Returns the recovered ones.
    """
    out = out or work_dir(spark, "recovered-feed")
    decoded = store_decoded_feed(spark, tables_dir, out)
    checked = stored_table(recovery.recover_reports(
        decoded.filter("reason is null"), decoded.filter("reason is not null")), "checked-reports")
    recovered = checked.filter("repaired is not null")
    recovered.write.mode("overwrite").parquet(f"{out}/status=recovered")
    # Written from the checked copy, so the partition is not read while it is replaced.
    checked.filter("repaired is null").drop("repaired").write.mode("overwrite").parquet(f"{out}/status=rejected")
    return spark.read.schema(recovered.schema).parquet(f"{out}/status=recovered").select(*RECOVERED_COLUMNS)
