"""Batch-keyed tables written from ``foreachBatch``.

A batch-keyed table stores each micro-batch's output in the partition
``batch_id=<id>``; writes use dynamic partition overwrite, so redoing a batch
replaces only its own partition. A versioned table keeps one complete copy
per batch id, so a batch can always rebuild its version from the previous one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendwatch.sources.files import filesystem


def write_batch_partition(df: DataFrame, path: str, batch_id: int,
                          partition_col: str = "batch_id", fmt: str = "parquet") -> None:
    """Write ``df`` as the ``batch_id`` partition of the table at ``path``."""
    (df.withColumn(partition_col, F.lit(int(batch_id)).cast("bigint"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_col).format(fmt).save(path))


def committed_partitions(spark: SparkSession, path: str, partition_col: str = "version") -> list[int]:
    """Ids of the complete ``<partition_col>=<id>`` folders under ``path``."""
    fs, root = filesystem(spark, path)
    if not fs.exists(root):
        return []
    ids = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(partition_col + "="):
            success = status.getPath().suffix("/_SUCCESS")
            if fs.exists(success):
                ids.append(int(name.split("=", 1)[1]))
    return sorted(ids)


class VersionedTable:
    """A table kept as one complete copy per version (``version=<n>`` folders).

    Readers see the newest complete version; a writer builds version ``n``
    from the newest version below ``n``, so rebuilding a version gives the
    same content and other versions are never touched.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def versions(self) -> list[int]:
        return committed_partitions(self.spark, self.root, "version")

    def read(self, before: int | None = None) -> DataFrame | None:
        """The newest complete version (below ``before`` when given), or None."""
        found = [v for v in self.versions() if before is None or v < before]
        if not found:
            return None
        return self.spark.read.parquet(f"{self.root}/version={found[-1]}")

    def write(self, df: DataFrame, version: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.root}/version={int(version)}")
