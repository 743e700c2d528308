"""Running aggregates over the valid observations of the report stream.

Per-key totals are streaming aggregations whose state lives in the
checkpoint. In update mode each trigger emits only the keys that changed;
those rows are appended to a change table as the batch's partition, and the
current result is the newest row of each key, so redoing a batch is a no-op.
The headline indicators need a second aggregation over the per-entity
totals, which a stream cannot chain, so the per-entity state is kept in
complete mode and each trigger derives the one-row summary from it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trendwatch import schema as S
from trendwatch.operators import messages as M
from trendwatch.operators import reports as R
from trendwatch.sources.files import path_exists
from trendwatch.streaming.tables import write_batch_partition


def valid_stream(records: DataFrame) -> DataFrame:
    """Valid observations of a stream of topic records."""
    return M.valid_observations(M.decode_messages(records))


def running_totals(valid: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Streaming totals of reported counts and report numbers per key."""
    return valid.groupBy(*keys).agg(F.sum(S.REPORTED).cast("bigint").alias("total"),
                                    F.count(F.lit(1)).alias("reports"))


def start_running_totals(records: DataFrame, keys: Sequence[str], changes_path: str,
                         checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Maintain per-key totals; every changed key is appended per trigger."""
    totals = running_totals(valid_stream(records), keys)
    writer = (totals.writeStream.outputMode("update")
              .foreachBatch(lambda df, bid: write_batch_partition(df, changes_path, bid))
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_current_totals(spark: SparkSession, changes_path: str, keys: Sequence[str],
                        schema: str) -> DataFrame:
    """The current totals: the newest change row of each key."""
    changes = spark.read.schema(schema + ", batch_id BIGINT").parquet(changes_path)
    newest = F.max_by(F.struct("total", "reports"), F.col("batch_id"))
    return changes.groupBy(*keys).agg(newest.alias("_n")).select(*keys, "_n.total", "_n.reports")


def kpi_from_entity_totals(totals: DataFrame) -> DataFrame:
    """Headline indicators from per-entity totals (one row)."""
    named = F.col(S.ENTITY).isNotNull()
    key = F.struct((-F.col("total")).alias("neg"), F.col(S.ENTITY).alias("e"))
    return totals.agg(
        F.coalesce(F.sum("total"), F.lit(0)).cast("bigint").alias("total_reported"),
        F.coalesce(F.min_by(F.when(named, F.col(S.ENTITY)), F.when(named, key)),
                   F.lit(R.NO_ENTITY)).alias("top_entity"),
        F.coalesce(F.max(F.when(named, F.col("total"))), F.lit(0)).cast("bigint").alias("top_entity_total"),
        F.count(F.when(named, F.lit(1))).cast("bigint").alias("entity_count"),
    )


def start_kpi_stream(records: DataFrame, result_path: str, checkpoint: str,
                     available_now: bool = True) -> StreamingQuery:
    """Maintain the headline indicators as a complete-output result table."""
    totals = running_totals(valid_stream(records), (S.ENTITY,))

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_batch_partition(kpi_from_entity_totals(batch), result_path, batch_id)

    writer = (totals.writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


KPI_SCHEMA = ("total_reported BIGINT, top_entity STRING, top_entity_total BIGINT, "
              "entity_count BIGINT, batch_id BIGINT")


def read_current_kpis(spark: SparkSession, result_path: str) -> DataFrame:
    """The newest indicator row, or the empty-feed row (0, 'N/A', 0, 0)."""
    empty = spark.createDataFrame([(0, R.NO_ENTITY, 0, 0, -1)], KPI_SCHEMA)
    rows = (spark.read.schema(KPI_SCHEMA).parquet(result_path) if path_exists(spark, result_path)
            else empty.limit(0))
    newest = F.max_by(F.struct("total_reported", "top_entity", "top_entity_total", "entity_count"),
                      F.col("batch_id"))
    return rows.unionByName(empty).agg(newest.alias("_k")).select("_k.*")
