"""The report topic: batch and streaming reads, offline message folders.

A topic record has the columns of Spark's Kafka source plus ``msg_id``
(partition times 2^40 plus offset), a stable key for exactly-once sinks.
Offline, the same records live in a folder of Parquet files (a topic dump),
which can be read as a batch or as a file stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendwatch import schema as S
from trendwatch.operators.messages import message_id
from trendwatch.sources.files import ANY_AGE

TOPIC_COLUMNS = ("msg_id", "topic", "partition", "offset", "msg_key", "value", "broker_ts")

#: Size of a row group in a topic dump: some ten thousand messages.
ROW_GROUP_BYTES = 2 * 1024 * 1024


def from_kafka_rows(df: DataFrame) -> DataFrame:
    """Turn rows of Spark's Kafka source into topic records."""
    return df.select(
        message_id(F.col("partition"), F.col("offset")).alias("msg_id"),
        "topic", "partition", "offset",
        F.col("key").alias("msg_key"), "value",
        F.col("timestamp").alias("broker_ts"),
    )


def read_kafka(spark: SparkSession, bootstrap_servers: str, topic: str,
               starting_offsets: str = "earliest", stream: bool = False,
               options: dict[str, str] | None = None) -> DataFrame:
    """Subscribe to ``topic`` (batch or stream), from the earliest offset by default.

    Needs the Spark Kafka connector on the classpath.
    """
    reader = spark.readStream if stream else spark.read
    reader = (reader.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return from_kafka_rows(reader.load())


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan over the cluster when it arrives in too few splits.

    Decoding is CPU-bound, and a small file with few row groups is read as
    few splits; a round-robin repartition then lets every core decode. Large
    inputs already have at least one split per core and are left alone.
    """
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without RDD access (Spark Connect) keep the scan as it is.
        return df
    return df.repartition(cores) if splits < cores else df


def read_topic_dump(spark: SparkSession, path: str) -> DataFrame:
    """Read topic records kept as Parquet (a file or a folder of files)."""
    return spread(spark.read.schema(S.TOPIC_SCHEMA).parquet(path))


def read_topic_stream(spark: SparkSession, folder: str, files_per_trigger: int | None = None) -> DataFrame:
    """Read a folder of topic record files as a stream, oldest files first."""
    reader = spark.readStream.schema(S.TOPIC_SCHEMA).option("latestFirst", "false").option("maxFileAge", ANY_AGE)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(files_per_trigger))
    return reader.parquet(folder)


def write_topic_dump(records: DataFrame, folder: str, mode: str = "append") -> None:
    """Append topic records to an offline message folder (Parquet).

    Row groups are small, because one task reads at least a whole row group:
    a micro-batch of a few files is then still decoded by every core.
    """
    (records.select(*TOPIC_COLUMNS).write.mode(mode)
     .option("parquet.block.size", str(ROW_GROUP_BYTES)).parquet(folder))


def publish_to_kafka(messages: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Publish ``key``/``value`` rows to a Kafka topic (batch write)."""
    (messages.select("key", "value").write.format("kafka")
     .option("kafka.bootstrap.servers", bootstrap_servers)
     .option("topic", topic).save())
