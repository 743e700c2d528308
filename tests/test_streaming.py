"""Streams over a topic folder equal their batch counterparts, across restarts."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from compare import assert_same, spark_rows
from trendwatch import schema as S
from trendwatch.operators import messages as M
from trendwatch.operators import model as ML
from trendwatch.operators import observations as O
from trendwatch.sources.feed import read_topic_dump, read_topic_stream, write_topic_dump
from trendwatch.sources.store import read_store
from trendwatch.streaming import aggregates as AG
from trendwatch.streaming.cleaning import read_cleaned, start_cleaning_stream
from trendwatch.streaming.dedupe import distinct_payloads, start_dedupe_stream
from trendwatch.streaming.latest import read_latest, start_latest_stream
from trendwatch.streaming.scoring import start_scoring_stream


@pytest.fixture
def records(spark, data_root):
    return read_topic_dump(spark, os.path.join(data_root, "sf0.001", "feed_messages.parquet"))


def _halves(records):
    micros = F.unix_micros("broker_ts")
    cut = records.agg(F.percentile_approx(micros, 0.5).alias("c")).collect()[0].c
    return records.filter(micros < cut), records.filter(micros >= cut)


def _run(query):
    query.awaitTermination()
    assert query.exception() is None


def _append(part, topic, files=3):
    write_topic_dump(part.repartitionByRange(files, "broker_ts", "msg_id"), topic)


def test_scoring_stream_laws_and_restart(spark, records, scratch):
    topic, store, ckpt = (os.path.join(scratch, n) for n in ("topic", "store", "ckpt"))
    early, late = _halves(records)
    _append(early, topic)
    _run(start_scoring_stream(read_topic_stream(spark, topic, 2), store, ckpt, available_now=True))
    # A run that died after writing its last batch but before recording it.
    commits = os.path.join(ckpt, "commits")
    last = str(max(int(n) for n in os.listdir(commits) if n.isdigit()))
    for name in (last, f".{last}.crc"):
        os.remove(os.path.join(commits, name))
    _append(late, topic)
    _run(start_scoring_stream(read_topic_stream(spark, topic, 2), store, ckpt, available_now=True))

    stored = read_store(spark, store)
    valid = M.valid_observations(M.decode_messages(records))
    assert stored.count() == valid.count()
    assert stored.select("msg_id").distinct().count() == stored.count()
    assert stored.join(valid, "msg_id", "left_anti").count() == 0

    rows = stored.collect()
    batches = {}
    for r in rows:
        batches.setdefault(r.batch_id, []).append(r)
    assert len(batches) >= 2
    split = {r.msg_id: r.is_train for r in ML.with_split(valid).select("msg_id", "is_train").collect()}
    for bid, members in batches.items():
        assert len({(m.model_rmse, m.model_r2, m.method) for m in members}) == 1
        # Each batch is scored exactly as a batch of its own rows.
        batch = ML.with_split(valid.filter(F.col("msg_id").isin([m.msg_id for m in members])))
        want = {r.msg_id: r for r in ML.score_batch(batch).collect()}
        for m in members:
            w = want[m.msg_id]
            assert m.method == w.method
            assert math.isclose(m.predicted_deaths, w.predicted_deaths, rel_tol=1e-9, abs_tol=1e-9)
            if m.method == "fallback":
                assert math.isclose(m.predicted_deaths, 1.05 * m.reported_deaths, rel_tol=1e-12)
    assert set(split) == {r.msg_id for r in rows}


def test_cleaning_stream_equals_decoder(spark, records, scratch):
    topic, obs, bad, ckpt = (os.path.join(scratch, n) for n in ("topic", "obs", "bad", "ckpt"))
    for part in _halves(records):
        _append(part, topic)
        _run(start_cleaning_stream(read_topic_stream(spark, topic, 2), obs, bad, ckpt))
    assert_same(spark_rows(read_cleaned(spark, obs, bad)), spark_rows(M.decode_messages(records)))


@pytest.mark.parametrize("key,key_type", [(S.ENTITY, "STRING"), (S.YEAR, "INT")])
def test_running_totals(spark, records, scratch, key, key_type):
    topic, changes, ckpt = (os.path.join(scratch, n) for n in ("topic", "changes", "ckpt"))
    for part in _halves(records):
        _append(part, topic)
        _run(AG.start_running_totals(read_topic_stream(spark, topic, 2), (key,), changes, ckpt))
    got = AG.read_current_totals(spark, changes, (key,), f"{key} {key_type}, total BIGINT, reports BIGINT")
    valid = M.valid_observations(M.decode_messages(records))
    want = valid.groupBy(key).agg(F.sum(S.REPORTED).cast("bigint"), F.count(F.lit(1)))
    assert_same(spark_rows(got), spark_rows(want))


def test_kpi_stream(spark, records, scratch):
    topic, out, ckpt = (os.path.join(scratch, n) for n in ("topic", "kpi", "ckpt"))
    _append(records, topic)
    _run(AG.start_kpi_stream(read_topic_stream(spark, topic, 2), out, ckpt))
    valid = M.valid_observations(M.decode_messages(records))
    want = AG.kpi_from_entity_totals(AG.running_totals(valid, (S.ENTITY,)))
    assert_same(spark_rows(AG.read_current_kpis(spark, out)), spark_rows(want))


def test_kpi_of_empty_stream(spark, scratch):
    assert tuple(AG.read_current_kpis(spark, os.path.join(scratch, "nothing-yet")).collect()[0]) == (0, "N/A", 0, 0)


def test_dedupe_across_restart(spark, records, scratch):
    topic, out, ckpt = (os.path.join(scratch, n) for n in ("topic", "distinct", "ckpt"))
    for part in _halves(records):
        _append(part, topic)
        _run(start_dedupe_stream(read_topic_stream(spark, topic, 2), out, ckpt))
    got = spark.read.parquet(out)
    want_values = records.filter(F.col("value").isNotNull() & (F.length("value") > 0)).select("value").distinct()
    assert got.count() == want_values.count()
    assert got.select("value").distinct().count() == got.count()
    # Every passed row is one real record holding that value.
    assert got.join(records, ["value", "msg_id", "broker_ts"], "left_anti").count() == 0
    assert distinct_payloads(records).count() == want_values.count()


def test_latest_stream_equals_batch_merge(spark, records, scratch):
    topic, table, ckpt = (os.path.join(scratch, n) for n in ("topic", "latest", "ckpt"))
    for part in _halves(records):
        _append(part, topic)
        _run(start_latest_stream(read_topic_stream(spark, topic, 2), table, ckpt))
    want = O.latest_observations(M.valid_observations(M.decode_messages(records)))
    assert_same(spark_rows(read_latest(spark, table)), spark_rows(want))


def test_upsert_order_and_repeats_do_not_matter(spark, records):
    valid = M.valid_observations(M.decode_messages(records))
    early, late = _halves(valid)
    once = O.upsert_latest(O.upsert_latest(None, early), late)
    reverse = O.upsert_latest(O.upsert_latest(None, late), early)
    again = O.upsert_latest(once, late)
    want = spark_rows(O.latest_observations(valid))
    for table in (once, reverse, again):
        assert_same(spark_rows(table.select(*O.LATEST_COLUMNS)), want)


def test_scoring_stream_from_kafka_shaped_rows(spark, records, scratch):
    from trendwatch.sources.feed import from_kafka_rows
    src, store, ckpt = (os.path.join(scratch, n) for n in ("kafka", "store", "ckpt"))
    kafka = records.select(F.col("msg_key").alias("key"), "value", "topic", "partition", "offset",
                           F.col("broker_ts").alias("timestamp"), F.lit(0).alias("timestampType"))
    kafka.repartition(3).write.parquet(src)
    stream = from_kafka_rows(spark.readStream.schema(kafka.schema).option("maxFilesPerTrigger", 1).parquet(src))
    _run(start_scoring_stream(stream, store, ckpt, available_now=True))
    stored = read_store(spark, store)
    valid = M.valid_observations(M.decode_messages(records))
    assert stored.count() == valid.count()
    assert stored.join(valid, "msg_id", "left_anti").count() == 0


def test_failed_store_write_fails_the_stream(spark, records, scratch):
    topic, ckpt = os.path.join(scratch, "topic"), os.path.join(scratch, "ckpt")
    _append(records, topic, files=1)
    blocker = os.path.join(scratch, "store-is-a-file")
    with open(blocker, "w") as fh:
        fh.write("not a folder")
    query = start_scoring_stream(read_topic_stream(spark, topic, 1), blocker, ckpt, available_now=True)
    with pytest.raises(Exception):
        query.awaitTermination()
    assert query.exception() is not None
