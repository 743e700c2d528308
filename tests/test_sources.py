"""Topic record shapes and the command-line runner."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from trendwatch.__main__ import find_job, main
from trendwatch.sources.feed import from_kafka_rows, read_topic_dump, spread, write_topic_dump


def test_kafka_rows_become_topic_records(spark):
    ts = dt.datetime(2026, 5, 1, 0, 0, 0)
    # A made-up record in the layout of Spark's Kafka source.
    kafka = spark.createDataFrame(
        [(None, b'{"Entity": "A"}', "reports", 3, 17, ts, 0)],
        "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int")
    (row,) = from_kafka_rows(kafka).collect()
    assert row.msg_id == 3 * 2**40 + 17
    assert row.broker_ts == ts and row.msg_key is None and row.value == bytearray(b'{"Entity": "A"}')


def test_topic_dump_round_trip_and_spread(spark, data_root, scratch):
    records = read_topic_dump(spark, os.path.join(data_root, "sf0.001", "feed_messages.parquet"))
    assert records.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism
    folder = os.path.join(scratch, "topic")
    write_topic_dump(records, folder)
    assert read_topic_dump(spark, folder).count() == records.count()
    assert spread(records.repartition(64)).rdd.getNumPartitions() == 64


def test_one_dump_file_is_decoded_by_every_core(spark, scratch):
    # Made-up payloads of hex digits, which hardly compress.
    records = spark.range(100_000).select(
        F.col("id").alias("msg_id"), F.lit("reports").alias("topic"), F.lit(0).alias("partition"), F.col("id").alias("offset"),
        F.lit(None).cast("binary").alias("msg_key"), F.concat(*[F.sha2(F.concat("id", F.lit(f":{i}")), 256) for i in range(3)])
        .cast("binary").alias("value"), F.lit(dt.datetime(2026, 5, 1)).alias("broker_ts"))
    write_topic_dump(records.coalesce(1), scratch + "/topic")
    rows = read_topic_dump(spark, scratch + "/topic").groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in rows) == 100_000
    assert len(rows) >= spark.sparkContext.defaultParallelism


def test_command_line_runner(spark, data_root, scratch):
    assert find_job("kpi_summary").__name__ == "kpi_summary"
    out = os.path.join(scratch, "kpis")
    assert main(["kpi_summary", os.path.join(data_root, "sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).count() == 1
