"""The scoring stream: decode, validate, fit and score each micro-batch.

Each micro-batch is decoded once and persisted for the batch's few passes;
rejected records go to a quarantine table, valid ones are split, fitted with
the pooled trend (or the fallback) and written to the prediction store as the
batch's own partition. A batch redone after a restart replaces its rows, so
the store holds each valid message exactly once.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trendwatch import schema as S
from trendwatch.operators import messages as M
from trendwatch.operators import model as ML
from trendwatch.sources.feed import spread
from trendwatch.sources.store import STORE_COLUMNS
from trendwatch.streaming.tables import write_batch_partition


def score_micro_batch(records: DataFrame, batch_id: int, store_path: str,
                      quarantine_path: str | None = None) -> None:
    """Process one micro-batch of topic records (the ``foreachBatch`` body)."""
    decoded = M.decode_messages(spread(records)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if quarantine_path:
            write_batch_partition(M.rejected_records(decoded), quarantine_path, batch_id)
        valid = M.valid_observations(decoded)
        if valid.isEmpty():
            return
        scored = ML.score_batch(ML.with_split(valid), input_is_stored=True)
        rows = scored.withColumn(S.CREATED_AT, F.current_timestamp()).withColumn(
            S.BATCH_ID, F.lit(int(batch_id)).cast("bigint"))
        write_batch_partition(rows.select(*[c for c in STORE_COLUMNS if c != S.BATCH_ID]),
                              store_path, batch_id)
    finally:
        decoded.unpersist()


def start_scoring_stream(records: DataFrame, store_path: str, checkpoint: str,
                         quarantine_path: str | None = None, available_now: bool = False,
                         processing_time: str | None = None,
                         query_name: str | None = None) -> StreamingQuery:
    """Start the scoring stream over a streaming DataFrame of topic records.

    ``checkpoint`` must stay the same across restarts: it records which
    offsets (or files) each batch read, so a restarted query resumes after
    the last committed batch and redoes an uncommitted one with the same input.
    """
    writer = (records.writeStream
              .foreachBatch(lambda df, batch_id: score_micro_batch(df, batch_id, store_path,
                                                                   quarantine_path))
              .option("checkpointLocation", checkpoint))
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()
