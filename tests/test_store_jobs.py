"""Daily updates, the shared store's report and the rebuilt store against plain-Python versions."""

from __future__ import annotations

import collections
import datetime as dt
import os
import pathlib

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import brute
from compare import assert_same, normalise, spark_rows
from trendwatch import schema as S
from trendwatch.plans import daily_updates as DU
from trendwatch.plans import stored_report as SR
from trendwatch.plans.store_repair import rebuild_prediction_store
from trendwatch.sources.feed import read_topic_stream, write_topic_dump
from trendwatch.sources.tables import read_table
from trendwatch.streaming.scoring import start_scoring_stream


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def _log(rows):
    """The expected log: one row per day of landed cells."""
    days = collections.defaultdict(list)
    for r in rows:
        if ".csv" in r["file_path"].rsplit("/", 1)[1]:
            days[r["ingest_date"]].append(r)
    for day, cells in days.items():
        valid = [{"msg_id": i, "entity": r["entity"], "year": brute.cell_int(r["year"]),
                  "reported_deaths": brute.cell_int(r["reported_deaths"]),
                  "is_train": brute.is_train(r["entity"], brute.cell_int(r["year"]))}
                 for i, r in enumerate(cells) if brute.landed_valid(r)]
        scores = brute.score(valid) if valid else {}
        _, rmse, r2, method = next(iter(scores.values()), (None,) * 4)
        yield (day, len(cells), len(valid), len(cells) - len(valid), sum(v["reported_deaths"] for v in valid),
               float(sum(s[0] for s in scores.values())), method, rmse, r2)


def test_daily_log(spark, folder):
    landed = pq.read_table(os.path.join(folder, "landed_rows.parquet")).to_pylist()
    assert_same(spark_rows(DU.run_daily_updates(spark, folder)), normalise(_log(landed)))


# Made-up snapshot cells: a day with valid rows, a day without, and a day whose only file is no snapshot.
DAYS = [dt.date(2026, 5, 1), dt.date(2026, 5, 2), dt.date(2026, 5, 3)]
CELLS = [(f"area {i}", "AAA", str(1990 + i), str(i), "/x/a.csv", DAYS[0]) for i in range(12)] + [
    ("B", None, "1990", "1", "/x/a.csv", DAYS[1]), ("B", "BBB", "x", "1", "/x/a.csv", DAYS[1]),
    ("C", "CCC", "1990", "1", "/x/notes.txt", DAYS[2])]


def test_running_a_day_again_replaces_all_its_results(spark, scratch):
    landed = spark.createDataFrame(CELLS, "entity string, code string, year string, reported_deaths string, "
                                          "file_path string, ingest_date date")
    root = os.path.join(scratch, "daily")

    def counts():
        tables = {t: dict(DU.current_rows(spark, root, t).groupBy("ingest_date").count().collect())
                  for t in ("messages", "rejected", "scores")}
        return {**tables, "log": {r.ingest_date: r.read_rows for r in DU.current_log(spark, root).collect()}}

    DU.run_days(landed, root)
    first = {"messages": {DAYS[0]: 12, DAYS[1]: 2}, "rejected": {DAYS[1]: 2}, "scores": {DAYS[0]: 12}, "log": {DAYS[0]: 12, DAYS[1]: 2}}
    assert counts() == first
    DU.run_days(landed.filter(F.col("ingest_date") == DAYS[0]), root)
    assert counts() == first
    # The day's only valid rows are gone now, and so must be its scores.
    DU.run_days(landed.filter(F.col("ingest_date") == DAYS[0]).limit(3).withColumn("code", F.lit(None).cast("string")), root)
    assert counts() == {"messages": {DAYS[0]: 3, DAYS[1]: 2}, "rejected": {DAYS[0]: 3, DAYS[1]: 2}, "scores": {},
                        "log": {DAYS[0]: 3, DAYS[1]: 2}}


def test_stream_appends_once_to_a_store_with_earlier_batches(spark, folder, scratch):
    records = read_table(spark, folder, "feed_messages")
    earlier = spark.createDataFrame([
        ("Old", "OLD", 1990, 10, 5.0, dt.datetime(2026, 1, 1), 0.0, 0.0), ("Old", "OLD", None, 10, 5.0, dt.datetime(2026, 1, 1), 0.0, 0.0),
        ("Old", "OLD", 1991, 0, None, dt.datetime(2026, 1, 1), 0.0, 0.0)], S.REPORT_SCHEMA)
    store, topic = os.path.join(scratch, "store"), os.path.join(scratch, "topic")
    SR.import_report_rows(earlier, store, "earlier")
    SR.import_report_rows(earlier, store, "earlier")
    for part in range(2):
        write_topic_dump(records.filter(F.col("msg_id") % 2 == part).coalesce(1), topic)
        start_scoring_stream(read_topic_stream(spark, topic), SR.writer_folder(store, "stream"),
                             os.path.join(scratch, "checkpoint"), available_now=True).awaitTermination()
    report = {r.entity: r for r in SR.write_store_report(spark, store, os.path.join(scratch, "report")).collect()}
    old = report.pop("Old")
    assert (old.stored_rows, old.reported, old.predicted, old.accuracy) == (2, 10, 5.0, 50.0)
    want = collections.defaultdict(list)
    for r in pq.read_table(os.path.join(folder, "feed_messages.parquet")).to_pylist():
        decoded = brute.decode(r["value"])
        if decoded["reason"] is None and decoded["reported_deaths"] >= 0:
            want[decoded["entity"]].append(decoded["reported_deaths"])
    assert {e: (r.stored_rows, r.reported) for e, r in report.items()} == {e: (len(n), sum(n)) for e, n in want.items()}
    (kpis,) = spark.read.parquet(os.path.join(scratch, "report", "kpis")).collect()
    assert kpis.total_reported == 10 + sum(map(sum, want.values()))


def _rebuilt(current, legacy):
    """Expected rows of the rebuilt store, keyed by layout and id."""
    metrics = ("model_rmse", "model_r2")
    values = ("entity", "code", "year", "reported_deaths", "predicted_deaths", *metrics)
    out, again = {}, {}
    for layout, rows in (("current", current), ("legacy", [{**r, "model_rmse": 0.0, "model_r2": 0.0} for r in legacy])):
        batches = collections.defaultdict(list)
        for r in rows:
            batches[r["created_at"]].append(r)
        seen = set()
        for at in sorted(batches):
            content = tuple(sorted(repr([r[v] for v in values]) for r in batches[at]))
            if content in seen:
                continue
            seen.add(content)
            fallback = layout == "legacy" or all(r[m] is None for r in batches[at] for m in metrics)
            for r in batches[at]:
                known = None not in (r["entity"], r["year"], r["reported_deaths"])
                out[layout, r["id"]] = [*(r[v] for v in values), fallback and known]
                if fallback and known:
                    again[layout, r["id"]] = {**r, "msg_id": (layout, r["id"]), "is_train": brute.is_train(r["entity"], r["year"])}
    for key, (predicted, rmse, r2, _) in (brute.score(list(again.values())) if again else {}).items():
        out[key][4:7] = predicted, rmse, r2
    return [(*key, *row) for key, row in out.items()]


def test_rebuilt_store(spark, folder):
    tables = [pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist() for name in ("prediction_rows", "legacy_predictions")]
    got = rebuild_prediction_store(spark, folder).drop("created_at")
    assert_same(spark_rows(got), normalise(_rebuilt(*tables)))


def test_daily_run_writes_a_day_together(spark, scratch):
    # Made-up counts of two areas, spread over many tasks.
    days = [dt.date(2026, 5, d) for d in (1, 2, 3)]
    cells = spark.createDataFrame([(f"Area {n % 2}", "ARE", str(1990 + n), str(n), "/in/a.csv", day) for day in days for n in range(40)],
                                  "entity string, code string, year string, reported_deaths string, file_path string, ingest_date date")
    DU.run_days(cells.repartition(8), scratch)
    for table in ("messages", "scores"):
        folders = list(pathlib.Path(scratch, table, "run=1").glob("ingest_date=*"))
        assert len(folders) == len(days)
        assert all(len(list(f.glob("*.parquet"))) == 1 for f in folders)
    assert sum(r.valid_rows for r in DU.current_log(spark, scratch).collect()) == 120
