"""Dropping replayed payloads from the report stream.

Copies are recognised by the SHA-256 digest of the value, so the state kept
per distinct payload is a 32-byte key (in RocksDB when configured), not the
payload itself. The state lives in the checkpoint, so a restarted query still
remembers every payload it has passed on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def distinct_payloads(records: DataFrame) -> DataFrame:
    """First arrival of each distinct non-empty value (streaming or batch)."""
    rows = records.filter(F.col("value").isNotNull() & (F.length("value") > 0))
    keyed = rows.withColumn("_digest", F.sha2(F.col("value"), 256))
    return keyed.dropDuplicates(["_digest"]).select("value", "msg_id", "broker_ts")


def start_dedupe_stream(records: DataFrame, output_path: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Write each distinct payload once to a Parquet file sink (exactly once)."""
    writer = (distinct_payloads(records).writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", output_path))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
