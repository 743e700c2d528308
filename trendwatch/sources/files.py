"""File-system checks through Hadoop's FileSystem (works for any scheme)."""

from __future__ import annotations

from pyspark.sql import SparkSession

#: Age up to which a file stream takes files. Spark's default of a week silently skips older ones, such
#: as backfills and copies that keep their times. A stream remembers every file name it has taken.
ANY_AGE = "36500d"


def filesystem(spark: SparkSession, path: str):
    """(Hadoop FileSystem, Hadoop Path) for ``path``."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists."""
    fs, hpath = filesystem(spark, path)
    return bool(fs.exists(hpath))
