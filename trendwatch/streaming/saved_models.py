"""Trends trained once, saved, and applied to the topic as a stream.

Unlike the scoring stream that fits a trend on each micro-batch, scores here do
not depend on where one micro-batch ends and the next begins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trendwatch import schema as S
from trendwatch.functions.numeric import clip_below
from trendwatch.operators import messages as M
from trendwatch.operators import model as ML
from trendwatch.session import materialize
from trendwatch.sources.feed import spread
from trendwatch.sources.store import STORE_COLUMNS
from trendwatch.streaming.tables import write_batch_partition

LINE = "slope DOUBLE, intercept DOUBLE, rows BIGINT"


def save_trends(observations: DataFrame, path: str) -> None:
    """Fit a trend per entity and one over all rows, and save them under ``path``.

    All observations are training rows. They are read once; the pooled trend
    comes from the entities' yearly summaries.
    """
    stats = materialize(ML.year_stats(observations.withColumn("is_train", F.lit(True)), by=(S.ENTITY,)))
    ML.fit_from_stats(stats, by=(S.ENTITY,)).write.mode("overwrite").parquet(f"{path}/entity")
    ML.fit_from_stats(ML.combine_stats(stats)).write.mode("overwrite").parquet(f"{path}/pooled")


def score_with_trends(observations: DataFrame, path: str) -> DataFrame:
    """Add predicted_deaths and method from the trends saved under ``path``.

    An entity without a trend of its own gets the pooled one. If nothing was
    trained, every row gets the fallback rule.
    """
    spark = observations.sparkSession
    pooled = spark.read.schema(LINE).parquet(f"{path}/pooled").first()
    if pooled is None:
        return ML.fallback_predict(observations).drop(S.RMSE, S.R2)
    entities = spark.read.schema(f"{S.ENTITY} STRING, {LINE}").parquet(f"{path}/entity").drop("rows")
    own = F.col("slope").isNotNull()
    slope, intercept = (F.coalesce(F.col(c), F.lit(pooled[c])) for c in ("slope", "intercept"))
    return observations.join(entities, S.ENTITY, "left").withColumns({
        S.PREDICTED: clip_below(intercept + slope * F.col(S.YEAR)),
        S.METHOD: F.when(own, F.lit("entity")).otherwise(F.lit("pooled"))}).drop("slope", "intercept")


def start_saved_model_stream(records: DataFrame, models_path: str, store_path: str, checkpoint: str,
                             available_now: bool = True) -> StreamingQuery:
    """Score a stream of topic records with saved trends into the prediction store.

    Each micro-batch is a partition of the store, which a repeated batch
    replaces. The store's quality columns are null, as no rows are held out.
    """
    def score(batch: DataFrame, batch_id: int) -> None:
        valid = M.valid_observations(M.decode_messages(spread(batch)))
        rows = score_with_trends(valid, models_path).withColumns({
            S.RMSE: F.lit(None).cast("double"), S.R2: F.lit(None).cast("double"), S.CREATED_AT: F.current_timestamp()})
        write_batch_partition(rows.select(*[c for c in STORE_COLUMNS if c != S.BATCH_ID]), store_path, batch_id)

    writer = records.writeStream.foreachBatch(score).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()
