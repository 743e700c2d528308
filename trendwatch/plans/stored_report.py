"""The report over a prediction store that several writers append to.

A shared store keeps each writer's rows in the folder ``writer=<name>``. A
scoring stream writes its micro-batches there and replaces a batch that it
redoes, so it can never touch the batches of another writer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendwatch import schema as S
from trendwatch.functions.numeric import relative_error
from trendwatch.operators import reports as R
from trendwatch.operators import scope as SC
from trendwatch.sources.store import STORE_SCHEMA, report_rows_from_current
from trendwatch.streaming.tables import write_batch_partition


def writer_folder(store_root: str, writer: str) -> str:
    """Where ``writer`` keeps its batches; the store path to give to its scoring stream."""
    return f"{store_root.rstrip('/')}/writer={writer}"


def import_report_rows(rows: DataFrame, store_root: str, writer: str) -> None:
    """Bring report rows of another store into the shared store as one batch; importing them again replaces them."""
    known = [F.col(f.name).cast(f.dataType).alias(f.name) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name)
             for f in STORE_SCHEMA if f.name != S.BATCH_ID]
    write_batch_partition(rows.select(*known), writer_folder(store_root, writer), 0)


def read_shared_store(spark: SparkSession, store_root: str) -> DataFrame:
    """Report rows of all writers; unusable metrics are read as 0."""
    return report_rows_from_current(spark.read.schema(STORE_SCHEMA).parquet(store_root))


def area_report(rows: DataFrame) -> DataFrame:
    """Per area: stored rows, reported and predicted totals, and accuracy (null without a row to measure it on)."""
    error = F.when(F.col(S.REPORTED) > 0, relative_error(F.col(S.PREDICTED), F.col(S.REPORTED)))
    return rows.filter(F.col(S.ENTITY).isNotNull()).groupBy(S.ENTITY).agg(
        F.count(F.lit(1)).alias("stored_rows"), F.sum(S.REPORTED).alias("reported"),
        F.coalesce(F.sum(S.PREDICTED), F.lit(0.0)).alias("predicted"),
        (F.lit(100.0) - F.lit(100.0) * F.avg(error)).alias("accuracy"))


def write_store_report(spark: SparkSession, store_root: str, folder: str) -> DataFrame:
    """Report on everything stored: writes 'kpis', 'yearly', 'last_update' and 'areas' to ``folder``, returns the last."""
    rows = read_shared_store(spark, store_root)
    scoped = SC.report_scope(rows)
    outputs = {"kpis": R.kpi_summary(scoped), "yearly": R.moving_average(R.yearly_trend(scoped)),
               "last_update": R.last_updated(rows), "areas": area_report(scoped)}
    for name, output in outputs.items():
        output.write.mode("overwrite").parquet(f"{folder}/{name}")
    return spark.read.schema(outputs["areas"].schema).parquet(f"{folder}/areas")
