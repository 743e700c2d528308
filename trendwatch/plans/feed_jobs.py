"""Jobs over the report topic: decode, validate, split, fit, score, audit.

Each job takes ``(spark, tables_dir)`` where ``tables_dir`` holds the topic
dump ``feed_messages.parquet`` (and, for reconciliations, the prediction
store tables) and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendwatch import schema as S
from trendwatch.operators import episodes, forecasts
from trendwatch.operators import messages as M
from trendwatch.operators import model as ML
from trendwatch.operators import observations as O
from trendwatch.operators import reports as R
from trendwatch.operators.names import standard_names
from trendwatch.sources.feed import read_topic_dump
from trendwatch.session import materialize, stored_table, work_dir
from trendwatch.streaming.latest import upsert_chunk
from trendwatch.streaming.tables import VersionedTable
from trendwatch.sources.tables import table_path

FEED = "feed_messages"


def decoded_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every topic record decoded into typed fields with a rejection reason (lazy)."""
    records = read_topic_dump(spark, table_path(tables_dir, FEED))
    return M.decode_messages(records)


def store_decoded_feed(spark: SparkSession, tables_dir: str, out: str) -> DataFrame:
    """Decode the topic once and store valid and rejected records apart.

    One pass writes ``<out>/status=valid`` (the observations table) and
    ``<out>/status=rejected`` (the quarantine table, with reasons). Returns
    both tables read back as one decoded feed.
    """
    decoded = decoded_feed(spark, tables_dir)
    status = F.when(F.col("reason").isNull(), F.lit("valid")).otherwise(F.lit("rejected"))
    decoded.withColumn("status", status).write.mode("overwrite").partitionBy("status").parquet(out)
    stored = spark.read.schema(S.DECODED_SCHEMA).parquet(out)
    return stored.select(*[f.name for f in S.DECODED_SCHEMA.fields])


def decode_feed_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode every topic record into an observations and a quarantine table."""
    return store_decoded_feed(spark, tables_dir, work_dir(spark, "decoded-feed"))


def valid_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid observations of the topic (replays included)."""
    return M.valid_observations(decoded_feed(spark, tables_dir))


def reject_reason_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected records per reason, with their share of all records."""
    per_reason = decoded_feed(spark, tables_dir).groupBy("reason").agg(
        F.count(F.lit(1)).alias("messages"))
    # At most six rows (five reasons and the valid rows), so one window is cheap.
    total = F.sum("messages").over(Window.partitionBy())
    return (per_reason.withColumn("share", F.col("messages") / total.cast("double"))
            .filter(F.col("reason").isNotNull()).select("reason", "messages", "share"))


def split_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid observations with the seeded train/test flag."""
    return ML.with_split(valid_feed(spark, tables_dir))


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """msg_id, entity, year, reported_deaths and is_train of each valid observation."""
    return split_feed(spark, tables_dir).select("msg_id", S.ENTITY, S.YEAR, S.REPORTED, "is_train")


def fit_pooled_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One elastic-net trend pooled over all areas (no row without training rows)."""
    return ML.fit_trend(split_feed(spark, tables_dir))


def fit_trend_by_entity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One elastic-net trend per area with training rows."""
    return ML.fit_trend(split_feed(spark, tables_dir), by=(S.ENTITY,))


def score_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid observation scored by the pooled trend, clipped at 0."""
    rows = split_feed(spark, tables_dir)
    scored = ML.predict(rows, ML.fit_trend(rows))
    return scored.select("msg_id", S.ENTITY, S.YEAR, S.REPORTED, "is_train", S.PREDICTED)


def holdout_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test size, RMSE and R² of the pooled trend on the test rows.

    Without training rows there is no model and no scored test row.
    """
    model = ML.group_models(split_feed(spark, tables_dir))
    scored = F.col("rows") > 0
    return model.select(F.when(scored, F.col("test_rows")).otherwise(F.lit(0)).cast("bigint").alias("test_rows"),
                        S.RMSE, S.R2)


def holdout_metrics_by_entity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each area's own trend evaluated on that area's test rows."""
    models = ML.group_models(split_feed(spark, tables_dir), by=(S.ENTITY,))
    return models.select(S.ENTITY, F.col("rows").cast("bigint").alias("train_rows"),
                         F.col("test_rows").cast("bigint").alias("test_rows"), S.RMSE, S.R2)


def fallback_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid observation scored by the fallback rule (1.05 × count)."""
    rows = valid_feed(spark, tables_dir).select("msg_id", S.ENTITY, S.CODE, S.YEAR, S.REPORTED)
    return ML.fallback_predict(rows)


SCORED_COLUMNS = ("msg_id", S.ENTITY, S.CODE, S.YEAR, S.REPORTED, S.PREDICTED, S.RMSE, S.R2, S.METHOD)


def score_with_fallback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All valid observations scored as one batch, with the fallback rule."""
    return ML.score_batch(split_feed(spark, tables_dir)).select(*SCORED_COLUMNS)


def score_feed_by_entity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each area scored by its own trend, falling back per area."""
    return ML.score_batch(split_feed(spark, tables_dir), by=(S.ENTITY,)).select(*SCORED_COLUMNS)


def with_batch_window(df: DataFrame, seconds: int, start_col: str) -> DataFrame:
    """Add ``batch_id`` (whole ``seconds``-long windows since 1970-01-01 UTC of
    the broker time) and the window's start as ``start_col``.

    Computed from epoch microseconds, so it does not depend on the session
    time zone.
    """
    ids = F.floor(F.unix_micros(F.col("broker_ts")) / F.lit(seconds * 1_000_000)).cast("bigint")
    return df.withColumns({"batch_id": ids,
                           start_col: F.timestamp_seconds(ids * F.lit(seconds))})


def with_batch_hour(df: DataFrame) -> DataFrame:
    """Add ``batch_hour`` (broker time truncated to the UTC hour) and ``batch_id``
    (whole hours since 1970-01-01 UTC)."""
    return with_batch_window(df, 3600, "batch_hour")


def score_feed_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly micro-batch scores with ``batch_hour`` and ``batch_id``."""
    rows = with_batch_hour(split_feed(spark, tables_dir))
    scored = ML.score_batch(rows, by=("batch_id",))
    return scored.select("msg_id", "batch_hour", *SCORED_COLUMNS[1:], "batch_id")


def score_feed_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the topic as hourly micro-batches, each with its own pooled trend."""
    return score_feed_hourly(spark, tables_dir).drop("batch_id")


def score_feed_by_broker_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the topic as one micro-batch per broker day (UTC).

    The same scoring as the hourly replay with batches 24 times larger, to
    compare hold-out quality against batch size.
    """
    rows = with_batch_window(split_feed(spark, tables_dir), 86400, "batch_start")
    scored = ML.score_batch(rows, by=("batch_id",))
    return scored.select("msg_id", F.date_from_unix_date(F.col("batch_id").cast("int")).alias("batch_day"),
                         *SCORED_COLUMNS[1:])


def trend_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly reported totals against the pooled trend, smoothed over five rows."""
    stats = materialize(ML.year_stats(split_feed(spark, tables_dir)))
    return R.moving_average(R.yearly_trend(ML.yearly_scores(stats)))


def compare_pooled_vs_entity_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per area: hold-out RMSE of the pooled trend against the area's own trend.

    One pass builds per (area, year, side) summaries; the pooled fit, each
    area's own fit and both error sums are derived from those summaries.
    """
    stats = materialize(ML.year_stats(split_feed(spark, tables_dir), by=(S.ENTITY,)))
    pooled_line = ML.fit_from_stats(ML.combine_stats(stats))
    own = ML.models_from_stats(stats, by=(S.ENTITY,))
    pooled = ML.models_from_stats(stats, by=(S.ENTITY,), line_by=pooled_line)
    both = own.select(S.ENTITY, "test_rows", F.col(S.RMSE).alias("entity_rmse")).join(
        pooled.select(S.ENTITY, F.col(S.RMSE).alias("pooled_rmse")), S.ENTITY)
    return (both.filter(F.col("test_rows") > 0)
            .select(S.ENTITY, F.col("test_rows").cast("bigint").alias("test_rows"),
                    "pooled_rmse", "entity_rmse"))


def latest_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest report per (entity, code, year) over the whole topic (lazy)."""
    return O.latest_observations(valid_feed(spark, tables_dir))


def merge_latest_observations(spark: SparkSession, tables_dir: str, table_root: str | None = None) -> DataFrame:
    """Upsert the topic's valid reports into a current-observations table.

    The table keeps, per (entity, code, year), the latest report. The feed is
    upserted as one chunk into the next version of the table at
    ``table_root`` (a fresh folder by default) and returned as stored.
    """
    table = VersionedTable(spark, table_root or work_dir(spark, "current-observations"))
    versions = table.versions()
    upsert_chunk(table, valid_feed(spark, tables_dir), (versions[-1] + 1) if versions else 0)
    return table.read().select(*O.LATEST_COLUMNS)


def revision_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each area-year was reported and how its count was revised."""
    return O.revision_summary(valid_feed(spark, tables_dir))


def duplicate_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payloads sent more than once byte for byte."""
    return O.duplicate_payloads(read_topic_dump(spark, table_path(tables_dir, FEED)))


def approx_top_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Areas sending the most valid messages, from a mergeable frequency sketch."""
    return O.approx_top_senders(valid_feed(spark, tables_dir))


#: A valid message counts as late when its send time lies more than this many
#: seconds before the broker accepted it.
LATE_AFTER_SECONDS = 3600


def feed_latency_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivery delay of report messages per broker day (UTC).

    For each day: all records, valid observations, valid observations with a
    send time, those arriving more than an hour after they were sent, and the
    approximate median and 95th percentile of the delay in seconds. Naive send
    times are read as UTC.
    """
    decoded = decoded_feed(spark, tables_dir)
    day = F.date_from_unix_date(F.floor(F.unix_seconds("broker_ts") / F.lit(86400)).cast("int"))
    valid = F.col("reason").isNull()
    lag = F.when(valid & F.col("sent_at").isNotNull(),
                 (F.unix_micros("broker_ts") - F.expr(
                     "timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', sent_at)"))
                 / F.lit(1_000_000.0))
    return (decoded.groupBy(day.alias("broker_day")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(valid, 1)).alias("valid"),
        F.count(lag).alias("timed"),
        F.count(F.when(lag > LATE_AFTER_SECONDS, 1)).alias("late"),
        F.percentile_approx(lag, 0.5, 10000).alias("lag_p50_seconds"),
        F.percentile_approx(lag, 0.95, 10000).alias("lag_p95_seconds"),
    ))


def outbreak_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each area's unbroken runs of years with reported deaths, from the latest reports."""
    return episodes.outbreak_episodes(latest_observations(spark, tables_dir))


def forecast_next_years(spark: SparkSession, tables_dir: str, first_year: int = forecasts.FIRST_YEAR,
                        horizon: int = forecasts.HORIZON) -> DataFrame:
    """Each area's deaths in the years after the reported period, from the trend of its latest reports."""
    return forecasts.forecast_years(latest_observations(spark, tables_dir), first_year, horizon)


def backtest_forecasts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How forecasts of each decade from earlier decades would have fared, against repeating the area's mean."""
    return forecasts.backtest_decades(latest_observations(spark, tables_dir))


def standardise_area_names(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Every spelling of an area's name with its standard name.

    The valid observations are written to ``out`` (by default a fresh folder)
    with their standard names in place of the reported ones.
    """
    valid = valid_feed(spark, tables_dir)
    names = stored_table(standard_names(valid), "standard-names")
    renamed = valid.join(names.select(S.ENTITY, "standard_name"), S.ENTITY)
    (renamed.withColumn(S.ENTITY, F.col("standard_name")).select(*valid.columns)
     .write.mode("overwrite").parquet(out or work_dir(spark, "named-observations")))
    return names
