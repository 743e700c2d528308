"""Upserting report messages into the current-observations table.

The table is versioned by batch id: batch ``n`` merges its messages into the
newest version below ``n`` and writes version ``n``. A redone batch rebuilds
the same version from the same inputs, so it changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from trendwatch.operators import messages as M
from trendwatch.operators import observations as O
from trendwatch.sources.feed import spread
from trendwatch.streaming.tables import VersionedTable


def upsert_chunk(table: VersionedTable, chunk: DataFrame, version: int) -> None:
    """Merge valid observations ``chunk`` into the table as ``version``."""
    current = table.read(before=version)
    table.write(O.upsert_latest(current, chunk), version)


def start_latest_stream(records: DataFrame, table_root: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Upsert each micro-batch's valid messages into the versioned table."""
    spark = records.sparkSession
    table = VersionedTable(spark, table_root)

    def merge(batch: DataFrame, batch_id: int) -> None:
        upsert_chunk(table, M.valid_observations(M.decode_messages(spread(batch))), batch_id)

    writer = records.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_latest(spark: SparkSession, table_root: str) -> DataFrame | None:
    """The newest version of the current-observations table."""
    current = VersionedTable(spark, table_root).read()
    return None if current is None else current.select(*O.LATEST_COLUMNS)
