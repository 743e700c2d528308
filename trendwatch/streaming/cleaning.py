"""Continuous decoding into an observations table and a quarantine table."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from trendwatch import schema as S

from trendwatch.operators import messages as M
from trendwatch.sources.feed import spread
from trendwatch.streaming.tables import write_batch_partition


def clean_micro_batch(records: DataFrame, batch_id: int, observations_path: str,
                      quarantine_path: str) -> None:
    """Decode one micro-batch and write both sides as the batch's partitions."""
    decoded = M.decode_messages(spread(records)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_batch_partition(M.valid_observations(decoded), observations_path, batch_id)
        write_batch_partition(M.rejected_records(decoded), quarantine_path, batch_id)
    finally:
        decoded.unpersist()


def start_cleaning_stream(records: DataFrame, observations_path: str, quarantine_path: str,
                          checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Decode topic records continuously into the two tables (exactly once)."""
    writer = (records.writeStream
              .foreachBatch(lambda df, bid: clean_micro_batch(df, bid, observations_path, quarantine_path))
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_cleaned(spark: SparkSession, observations_path: str, quarantine_path: str) -> DataFrame:
    """Both tables as one decoded feed (valid rows have a null reason)."""
    valid_schema = T.StructType([f for f in S.DECODED_SCHEMA.fields if f.name != "reason"])
    obs = spark.read.schema(valid_schema).parquet(observations_path).withColumn(
        "reason", F.lit(None).cast("string"))
    bad = spark.read.schema(S.DECODED_SCHEMA).parquet(quarantine_path)
    cols = [f.name for f in S.DECODED_SCHEMA.fields]
    return obs.select(*cols).unionByName(bad.select(*cols))
