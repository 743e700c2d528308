"""The prediction store: read both layouts, conform, write batches.

The current layout carries the batch's hold-out metrics; the older layout
lacks them. Report rows are the union of both with unusable metrics read as
0. Batches are written one partition per ``batch_id`` with dynamic partition
overwrite, so writing a batch again replaces its rows instead of adding them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendwatch import schema as S
from trendwatch.sources.files import path_exists
from trendwatch.session import shuffle_partitions

STORE_COLUMNS = ("msg_id", S.ENTITY, S.CODE, S.YEAR, S.REPORTED, S.PREDICTED, S.RMSE, S.R2,
                 S.METHOD, S.BATCH_ID, S.CREATED_AT)


def usable_metric(c: Column) -> Column:
    """A stored metric, or 0.0 when it is null, NaN or infinite."""
    finite = c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))
    return F.when(finite, c).otherwise(F.lit(0.0))


def report_rows_from_current(current: DataFrame) -> DataFrame:
    """Report rows of the current layout: metrics read as usable numbers."""
    return current.select(S.ENTITY, S.CODE, S.YEAR, S.REPORTED, S.PREDICTED, S.CREATED_AT,
                          usable_metric(F.col(S.RMSE)).alias(S.RMSE),
                          usable_metric(F.col(S.R2)).alias(S.R2))


def conform_legacy(legacy: DataFrame, keep_id: bool = True) -> DataFrame:
    """Bring older-layout rows into the current layout, both metrics 0.0."""
    ids = ["id"] if keep_id and "id" in legacy.columns else []
    cols = [S.ENTITY, S.CODE, S.YEAR, S.REPORTED, S.PREDICTED, S.CREATED_AT]
    present = {c.lower() for c in legacy.columns}
    metrics = [(F.col(m) if m in present else F.lit(0.0)).alias(m) for m in (S.RMSE, S.R2)]
    return legacy.select(*ids, *cols, *metrics)


def report_rows(current: DataFrame, legacy: DataFrame | None = None) -> DataFrame:
    """The union of both store layouts as report rows (lazy, nothing collected)."""
    rows = report_rows_from_current(current)
    if legacy is not None:
        rows = rows.unionByName(conform_legacy(legacy, keep_id=False).select(*S.REPORT_COLUMNS))
    return rows.select(*S.REPORT_COLUMNS)


def write_batches(scored: DataFrame, store_path: str, created_at: Column | None = None,
                  group_by_batch: bool = True) -> None:
    """Write scored rows to the store, one partition per ``batch_id``.

    Only the batches present in ``scored`` are replaced (dynamic partition
    overwrite); other batches stay untouched. ``created_at`` defaults to the
    write time. With ``group_by_batch`` the rows are first range-partitioned
    on ``batch_id`` so that a write of many batches produces about one file
    per batch instead of one per task and batch; a single micro-batch should
    be written without it, so that its rows stay spread over all tasks.
    """
    stamp = created_at if created_at is not None else F.current_timestamp()
    rows = scored.withColumn(S.CREATED_AT, stamp).select(*STORE_COLUMNS)
    if group_by_batch:
        # An explicit count keeps adaptive execution from merging small
        # inputs into one task that would write every batch's file in turn.
        rows = rows.repartitionByRange(shuffle_partitions(scored.sparkSession), S.BATCH_ID, "msg_id")
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(S.BATCH_ID).parquet(store_path))


STORE_SCHEMA = T.StructType([
    T.StructField("msg_id", T.LongType()),
    T.StructField(S.ENTITY, T.StringType()),
    T.StructField(S.CODE, T.StringType()),
    T.StructField(S.YEAR, T.IntegerType()),
    T.StructField(S.REPORTED, T.IntegerType()),
    T.StructField(S.PREDICTED, T.DoubleType()),
    T.StructField(S.RMSE, T.DoubleType()),
    T.StructField(S.R2, T.DoubleType()),
    T.StructField(S.METHOD, T.StringType()),
    T.StructField(S.BATCH_ID, T.LongType()),
    T.StructField(S.CREATED_AT, T.TimestampType()),
])


def read_store(spark: SparkSession, store_path: str) -> DataFrame:
    """Read the batch-partitioned store back in its column order; a store never written to is empty."""
    if not path_exists(spark, store_path):
        return spark.createDataFrame([], STORE_SCHEMA).select(*STORE_COLUMNS)
    return spark.read.schema(STORE_SCHEMA).parquet(store_path).select(*STORE_COLUMNS)


def write_jdbc(scored: DataFrame, url: str, table: str, properties: dict[str, str]) -> None:
    """Append scored rows (with ``batch_id``) to a JDBC table.

    JDBC appends cannot replace a batch, so this sink is at-least-once; the
    ``batch_id`` column lets readers drop a batch that was written twice.
    """
    finite = {m: F.when(F.col(m).isNotNull() & ~F.isnan(m) & (F.abs(m) != F.lit(float("inf"))), F.col(m))
              for m in (S.RMSE, S.R2)}
    # SQL databases store no NaN or infinity; such metrics are stored as NULL.
    rows = scored.withColumns(finite).withColumn(S.CREATED_AT, F.current_timestamp()).select(*STORE_COLUMNS)
    rows.write.mode("append").jdbc(url, table, properties=properties)


def read_jdbc_store(spark: SparkSession, url: str, table: str, properties: dict[str, str],
                    lower_year: int = 1800, upper_year: int = 2100,
                    num_partitions: int = 16) -> DataFrame:
    """Read a JDBC prediction table as report rows, in parallel by year.

    The table is read in ``num_partitions`` year ranges (one query each); the
    metric columns may be absent (older layout) and are then read as 0.
    Unusable metric values (null, NaN, infinite) are read as 0.
    """
    raw = spark.read.jdbc(url, table, column=S.YEAR, lowerBound=lower_year, upperBound=upper_year,
                          numPartitions=num_partitions, properties=properties)
    conformed = conform_legacy(raw, keep_id=False)
    return report_rows_from_current(conformed.select(*S.REPORT_COLUMNS))
