"""Contiguous shards of nearly equal size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendwatch.llm.storage import running_totals, stored
from trendwatch.session import shuffle_partitions


def contiguous_shards(rows: DataFrame, size: Column, shards: int, key: str = "doc_id") -> DataFrame:
    """Cut ``rows``, in the order of ``key``, into shards of nearly equal total size.

    Adds ``size``, ``shard`` (0 to shards - 1) and ``slot`` (position in the
    shard, from 0). The rows are range-partitioned, each partition is summed
    on its own, and the partition totals give every row its global offset; a
    row belongs to the shard that holds its middle. A shard so differs from
    an equal share by at most one row's size at either end. Null keys come
    first; rows with equal keys are ordered by their other columns' hash.
    ``rows`` should be narrow: it is stored twice on the way.
    """
    spark = rows.sparkSession
    sized = stored(rows.withColumn("size", size.cast("long")), "sizes")
    tie = F.xxhash64(*sized.columns)
    placed = stored(sized.repartitionByRange(shuffle_partitions(spark), key, tie)
                    .withColumn("range", F.spark_partition_id()).withColumn("one", F.lit(1)), "ranges")
    total = placed.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    located = running_totals(placed, [], "range", [F.col(key), tie], {"offset": "size", "position": "one"})
    middle = (2 * F.col("offset") + F.col("size")).cast("double") / max(2 * total, 1)
    located = located.withColumn("shard", F.least(F.floor(middle * shards), F.lit(shards - 1)).cast("int"))
    starts = located.groupBy("shard").agg(F.min("position").alias("first"))
    return (located.join(F.broadcast(starts), "shard")
            .withColumn("slot", F.col("position") - F.col("first"))
            .select(*rows.columns, "size", "shard", "slot"))
