"""The daily run: validate a day's snapshot, publish it, score it, store it and log it.

A run handles any set of ingest dates, each as a batch of its own, and writes
its messages, rejected rows and scores to folders of its own. The log is
written last. Its newest row for a date names the run whose results count for
that date, so running a date again replaces all of them at once, a run that
fails changes nothing, and other dates are never touched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendwatch import schema as S
from trendwatch.operators import messages as M
from trendwatch.operators import model as ML
from trendwatch.plans.landing_jobs import MESSAGE_COLUMNS, snapshot_messages
from trendwatch.session import work_dir
from trendwatch.sources.landing import is_snapshot_file
from trendwatch.sources.tables import read_table
from trendwatch.streaming.tables import committed_partitions

DAY = "ingest_date"
TYPED_SCHEMA = (f"{S.ENTITY} STRING, {S.CODE} STRING, {S.YEAR} INT, {S.REPORTED} INT, file_path STRING, ")
TABLES = {
    "messages": "topic STRING, key BINARY, value BINARY, ",
    "rejected": TYPED_SCHEMA,
    "scores": TYPED_SCHEMA + f"{S.PREDICTED} DOUBLE, {S.RMSE} DOUBLE, {S.R2} DOUBLE, {S.METHOD} STRING, ",
    "log": ("read_rows BIGINT, valid_rows BIGINT, rejected_rows BIGINT, reported_total BIGINT, predicted_total DOUBLE, "
            f"{S.METHOD} STRING, {S.RMSE} DOUBLE, {S.R2} DOUBLE, "),
}
LOG_COLUMNS = (DAY, "read_rows", "valid_rows", "rejected_rows", "reported_total", "predicted_total", S.METHOD, S.RMSE, S.R2)


def _read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.schema(TABLES[table] + f"run BIGINT, {DAY} DATE").parquet(f"{root}/{table}")


def current_log(spark: SparkSession, root: str) -> DataFrame:
    """The newest log row of every ingest date, with the ``run`` that wrote it."""
    log = _read(spark, root, "log")
    newest = log.groupBy(DAY).agg(F.max_by(F.struct(*[c for c in log.columns if c != DAY]), "run").alias("row"))
    return newest.select(DAY, "row.*")


def current_rows(spark: SparkSession, root: str, table: str) -> DataFrame:
    """The rows of 'messages', 'rejected' or 'scores' that count for each ingest date."""
    return _read(spark, root, table).join(current_log(spark, root).select("run", DAY), ["run", DAY])


def run_days(landed: DataFrame, root: str, sent_at: Column | str | None = None) -> None:
    """Process every ingest date in ``landed``: text cells with file_path and ingest_date.

    Only snapshot files count. Valid rows of a date are scored by a trend of
    their own, or the fallback; a date without valid rows is logged without a
    method. Results go to the tables in ``TABLES`` under ``root``.
    """
    spark = landed.sparkSession
    run = max(committed_partitions(spark, f"{root}/log", "run"), default=0) + 1

    def write(df: DataFrame, table: str) -> DataFrame:
        # Rows of a day are brought together first; otherwise every task writes a file for every day.
        df.hint("rebalance", DAY).write.mode("overwrite").partitionBy(DAY).parquet(f"{root}/{table}/run={run}")
        return _read(spark, root, table).filter(F.col("run") == run)

    rows = landed.filter(is_snapshot_file(F.col("file_path")))
    write(snapshot_messages(rows, sent_at).select(*MESSAGE_COLUMNS, DAY), "messages")
    typed = M.type_snapshot_cells(rows).select(S.ENTITY, S.CODE, S.YEAR, S.REPORTED, "file_path", DAY, "valid")
    rejected = write(typed.filter("not valid").drop("valid"), "rejected")
    scored = ML.score_batch(ML.with_split(typed.filter("valid")), by=(DAY,))
    scores = write(scored.drop("valid", "is_train"), "scores")

    batches = scores.groupBy(DAY).agg(
        F.count(F.lit(1)).alias("valid_rows"), F.sum(S.REPORTED).alias("reported_total"),
        F.sum(S.PREDICTED).alias("predicted_total"), *[F.max(c).alias(c) for c in (S.METHOD, S.RMSE, S.R2)])
    refused = rejected.groupBy(DAY).agg(F.count(F.lit(1)).alias("rejected_rows"))
    log = (batches.join(refused, DAY, "full_outer")
           .fillna(0, ["valid_rows", "rejected_rows", "reported_total", "predicted_total"])
           .withColumn("read_rows", F.col("valid_rows") + F.col("rejected_rows")))
    # One row per day, so one file holds the whole log of a run.
    log.select(*LOG_COLUMNS).coalesce(1).write.mode("overwrite").parquet(f"{root}/log/run={run}")


def run_daily_updates(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Run every landed day of the table ``landed_rows``; returns the log.

    Results go to ``root``, by default a fresh folder.
    """
    root = root or work_dir(spark, "daily-updates")
    run_days(read_table(spark, tables_dir, "landed_rows"), root)
    return current_log(spark, root).select(*LOG_COLUMNS)
