"""Repair of the prediction store: one layout, no batch twice, no row left to the fallback."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendwatch import schema as S
from trendwatch.operators import model as ML
from trendwatch.operators import observations as O
from trendwatch.plans.report_jobs import CURRENT, LEGACY
from trendwatch.session import stored_table, work_dir
from trendwatch.sources.store import conform_legacy
from trendwatch.sources.tables import read_table

REBUILT_COLUMNS = ("layout", "id", S.ENTITY, S.CODE, S.YEAR, S.REPORTED, S.PREDICTED, S.CREATED_AT, S.RMSE, S.R2,
                   "rescored")


def without_repeated_batches(stored: DataFrame) -> DataFrame:
    """``stored`` without the batches that repeat an earlier one, and with ``fallback`` for batches without metrics.

    A batch is dropped as a whole; equal rows within a batch all stay.
    """
    repeated = O.store_duplicate_batches(stored).select(S.CREATED_AT)
    kept = O.model_quality_history(stored).select(S.CREATED_AT, "fallback").join(repeated, S.CREATED_AT, "left_anti")
    return stored.join(stored_table(kept, "batches"), S.CREATED_AT)


def repaired_rows(current: DataFrame, legacy: DataFrame) -> DataFrame:
    """All rows of both layouts that a repaired store holds.

    Rows that only ever had the fallback's prediction (all of the older layout,
    and batches without any metric) are scored together as one batch, if their
    area, year and count are known. All other rows keep what is stored.
    """
    new = without_repeated_batches(current).withColumn("layout", F.lit("current"))
    old = without_repeated_batches(conform_legacy(legacy)).withColumns({"layout": F.lit("legacy"), "fallback": F.lit(True)})
    known = F.col(S.ENTITY).isNotNull() & F.col(S.YEAR).isNotNull() & F.col(S.REPORTED).isNotNull()
    rows = new.unionByName(old).withColumn("rescored", F.col("fallback") & known)
    scored = ML.score_batch(ML.with_split(rows.filter("rescored")))
    return rows.filter("not rescored").select(*REBUILT_COLUMNS).unionByName(scored.select(*REBUILT_COLUMNS))


def rebuild_prediction_store(spark: SparkSession, tables_dir: str, store_path: str | None = None) -> DataFrame:
    """Write the repaired store to ``store_path`` (by default a fresh folder) and return it as stored."""
    path = store_path or work_dir(spark, "rebuilt-store")
    rows = repaired_rows(read_table(spark, tables_dir, CURRENT), read_table(spark, tables_dir, LEGACY))
    rows.write.mode("overwrite").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
