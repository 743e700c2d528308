"""Observation bookkeeping: latest reports, revisions, copies, store audits.

The latest-report rule is a commutative, associative reduction (the winner
is the maximum of an ordering key), so merging the feed at once or upserting
it chunk by chunk, in any order and with repeats, gives the same table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendwatch import schema as S

OBSERVATION_KEY = (S.ENTITY, S.CODE, S.YEAR)
LATEST_COLUMNS = (S.ENTITY, S.CODE, S.YEAR, S.REPORTED, "sent_at", "msg_id")


def recency(sent_at: str = "sent_at", broker_ts: str | None = "broker_ts",
            msg_id: str = "msg_id") -> Column:
    """Ordering key of a report: latest send time (null earliest), then the
    later broker time, then the larger record id."""
    parts = [F.col(sent_at).isNotNull().alias("has_sent"), F.col(sent_at).alias("sent")]
    if broker_ts:
        parts.append(F.col(broker_ts).alias("broker"))
    parts.append(F.col(msg_id).alias("id"))
    return F.struct(*parts)


def latest_observations(valid: DataFrame) -> DataFrame:
    """One row per (entity, code, year): the fields of its latest report.

    A grouped ``max_by`` with partial aggregation: a key reported many times
    costs one partial row per input partition before the shuffle.
    """
    winner = F.max_by(F.struct(S.REPORTED, "sent_at", "msg_id"), recency())
    return (valid.groupBy(*OBSERVATION_KEY).agg(winner.alias("_w"))
            .select(*OBSERVATION_KEY, "_w.*"))


def upsert_latest(current: DataFrame | None, chunk: DataFrame) -> DataFrame:
    """Merge a chunk of valid observations into a current-observations table.

    ``current`` holds the table's rows (``LATEST_COLUMNS`` plus ``broker_ts``);
    the result keeps, per key, the latest report of both. Re-applying a
    chunk, or applying chunks in another order, gives the same table.
    """
    incoming = chunk.select(*LATEST_COLUMNS, "broker_ts")
    merged = incoming if current is None else current.select(*LATEST_COLUMNS, "broker_ts").unionByName(incoming)
    winner = F.max_by(F.struct(S.REPORTED, "sent_at", "msg_id", "broker_ts"), recency())
    return (merged.groupBy(*OBSERVATION_KEY).agg(winner.alias("_w"))
            .select(*OBSERVATION_KEY, "_w.*"))


def revision_summary(valid: DataFrame) -> DataFrame:
    """Per (entity, code, year): reports, distinct counts, extremes, latest count."""
    latest = F.max_by(F.col(S.REPORTED), recency())
    return valid.groupBy(*OBSERVATION_KEY).agg(
        F.count(F.lit(1)).alias("reports"),
        F.count_distinct(S.REPORTED).alias("distinct_counts"),
        F.min(S.REPORTED).alias("min_count"),
        F.max(S.REPORTED).alias("max_count"),
        latest.alias("latest_count"),
    )


def duplicate_payloads(records: DataFrame) -> DataFrame:
    """Values held by two or more records, with copies and their time span.

    Copies are counted by the SHA-256 digest of the value, without the payloads:
    the counts fit a hash table, and partial aggregation leaves one row per
    partition of a value replayed very often. Only the earliest copies of
    repeated values are then looked up again for their payload. The lookup hashes
    the counts, so that payloads need not be sorted.
    """
    rows = records.filter(F.col("value").isNotNull() & (F.length("value") > 0)).select(
        F.unhex(F.sha2(F.col("value"), 256)).alias("_digest"), "value", "msg_id", "broker_ts")
    repeated = rows.groupBy("_digest").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("broker_ts").alias("first_broker_ts"),
        F.max("broker_ts").alias("last_broker_ts"),
    ).filter(F.col("copies") >= 2)
    earliest = rows.withColumnRenamed("broker_ts", "first_broker_ts").join(
        repeated.hint("shuffle_hash"), ["_digest", "first_broker_ts"])
    found = earliest.groupBy("_digest", "first_broker_ts", "copies", "last_broker_ts").agg(
        F.any_value("value").alias("value"), F.min("msg_id").alias("first_msg_id"))
    return found.select("value", "copies", "first_broker_ts", "last_broker_ts", "first_msg_id")


def approx_top_senders(valid: DataFrame, k: int = 10, min_share: float = 0.01,
                       max_items_tracked: int = 10000) -> DataFrame:
    """Entities sending the most valid messages, from a frequent-items sketch.

    The sketch is built per partition and merged, so no per-entity shuffle is
    needed; tracking ``max_items_tracked`` items bounds each estimate's error
    to a small fraction of all messages. Only entities estimated
    above ``min_share`` of all messages are returned.
    """
    sketch = valid.agg(
        F.expr(f"approx_top_k({S.ENTITY}, {int(k)}, {int(max_items_tracked)})").alias("top"),
        F.count(F.lit(1)).alias("n"))
    items = sketch.select("n", F.explode("top").alias("t"))
    return (items.filter(F.col("t.count") > F.col("n") * F.lit(min_share))
            .select(F.col("t.item").alias(S.ENTITY), F.col("t.count").cast("bigint").alias("messages")))


def _canonical(columns: tuple[str, ...]) -> Column:
    # A row rendered as JSON text with nulls kept, so that nulls and NaN compare
    # equal to themselves and the position of a null is part of the text.
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})


BATCH_ROW_COLUMNS = (S.ENTITY, S.CODE, S.YEAR, S.REPORTED, S.PREDICTED, S.RMSE, S.R2)


def batch_fingerprints(stored: DataFrame, batch: str = S.CREATED_AT,
                       columns: tuple[str, ...] = BATCH_ROW_COLUMNS) -> DataFrame:
    """Order-independent fingerprint of each stored batch's multiset of rows.

    Two 64-bit hashes of each row's canonical text are summed per batch
    (as decimals, so sums never overflow) together with the row count.
    Equal multisets give equal fingerprints; different ones collide with
    negligible probability.
    """
    text = _canonical(columns)
    h1 = F.xxhash64(text).cast("decimal(20,0)")
    h2 = F.conv(F.substring(F.sha2(text, 256), 1, 15), 16, 10).cast("decimal(20,0)")
    return stored.groupBy(batch).agg(
        F.count(F.lit(1)).alias("rows"), F.sum(h1).alias("_h1"), F.sum(h2).alias("_h2"))


def store_duplicate_batches(stored: DataFrame, batch: str = S.CREATED_AT) -> DataFrame:
    """Batches whose rows repeat an earlier batch exactly (as a multiset).

    One row per repeating batch: its time, the earliest batch it repeats and
    its size. Batches are grouped by fingerprint; each group holds only the
    copies of one batch.
    """
    prints = batch_fingerprints(stored, batch)
    same = Window.partitionBy("rows", "_h1", "_h2")
    first = F.min(batch).over(same)
    return (prints.withColumn("first_created_at", first)
            .filter(F.col(batch) > F.col("first_created_at"))
            .select(batch, "first_created_at", "rows"))


def model_quality_history(stored: DataFrame, batch: str = S.CREATED_AT) -> DataFrame:
    """One line per stored batch: size, stored metrics and a fallback flag.

    Metrics are taken as stored (NaN and infinities kept); when rows of one
    batch disagree the largest value wins, NaN counting above every number.
    """
    return stored.groupBy(batch).agg(
        F.count(F.lit(1)).alias("rows"),
        F.max(S.RMSE).alias(S.RMSE),
        F.max(S.R2).alias(S.R2),
        ((F.count(S.RMSE) == 0) & (F.count(S.R2) == 0)).alias("fallback"),
    )


def model_quality_by_entity(stored: DataFrame, batch: str = S.CREATED_AT) -> DataFrame:
    """One line per stored batch and area: rows and the stored metrics.

    Shows which areas a batch's rows (and so its error) come from. Metrics
    are taken as stored, the largest value when rows disagree (NaN above
    every number); rows without an area are left out.
    """
    named = stored.filter(F.col(S.ENTITY).isNotNull())
    return named.groupBy(batch, S.ENTITY).agg(
        F.count(F.lit(1)).alias("rows"),
        F.max(S.RMSE).alias(S.RMSE),
        F.max(S.R2).alias(S.R2),
        F.sum(S.REPORTED).cast("bigint").alias("reported"),
        F.sum(S.PREDICTED).alias("predicted"),
    )
