"""Intermediate tables in the shared work folder, and prefix sums over whole tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendwatch.session import work_dir
from trendwatch.sources.files import filesystem


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to the shared work folder and read it back.

    Later steps then neither recompute it nor depend on executors that may be
    lost. The folder is removed when the application ends.
    """
    spark = df.sparkSession
    path = work_dir(spark, purpose)
    df.write.parquet(path)
    fs, hadoop_path = filesystem(spark, path)
    fs.deleteOnExit(hadoop_path)
    return spark.read.schema(df.schema).parquet(path)


def running_totals(df: DataFrame, by: Sequence[str], bucket: str, order: Sequence[Column],
                   totals: dict[str, str]) -> DataFrame:
    """Exclusive prefix sums over each ``by`` group in the order (bucket, order).

    ``totals`` maps a new column to the summed one. Each (by, bucket) is
    summed on its own; only the bucket totals meet in one window per group, so
    a group with a large part of all rows is spread over its buckets. ``df`` is
    read twice and must give the same rows both times (a stored table).
    """
    keys = [*by, bucket]
    earlier = Window.partitionBy(*by).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    sums = df.groupBy(*keys).agg(*[F.sum(value).alias(name) for name, value in totals.items()])
    offsets = sums.select(*keys, *[F.coalesce(F.sum(name).over(earlier), F.lit(0)).alias(f"{name}_before")
                                   for name in totals])
    joined = df.withColumns({name: F.coalesce(F.sum(value).over(within), F.lit(0))
                             for name, value in totals.items()}).alias("rows")
    match = [F.col(f"rows.{key}").eqNullSafe(F.col(f"offsets.{key}")) for key in keys]
    return (joined.join(offsets.alias("offsets"), match)
            .select("rows.*", *[F.col(f"offsets.{name}_before") for name in totals])
            .withColumns({name: F.col(name) + F.col(f"{name}_before") for name in totals})
            .drop(*[f"{name}_before" for name in totals]))
