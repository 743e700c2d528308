"""Landing zone: land, re-land, read one day, type cells, publish, replay."""

from __future__ import annotations

import datetime as dt
import json
import os
import pathlib
import shutil

import pytest
from pyspark.sql import functions as F

from trendwatch.functions.parsing import cell_whole_int, json_number_whole_int
from trendwatch.operators import messages as M

DAY = dt.date(2026, 5, 15)
OTHER = dt.date(2026, 5, 16)

# Made-up snapshot cells for the test, with awkward text on purpose.
CELLS = [
    ("A", "AAA", "1990", "12", "/landing/reports/2026-05-15/a.csv", DAY),
    ("B, North", "BBB", " 1990", "12.0", "/landing/reports/2026-05-15/a.csv", DAY),
    ('Say "hi"', "CCC", "1990.5", "1,234", "/landing/reports/2026-05-15/a.csv", DAY),
    (" Éllo ", None, "1991", "NaN", "/landing/reports/2026-05-15/a.csv", DAY),
    ("Entity", "Code", "Year", "Reported cholera deaths", "/landing/reports/2026-05-15/a.csv", DAY),
    ("A", "AAA", "1990", "12", "/landing/reports/2026-05-15/a.csv", DAY),
    ("Region", None, "1992", "-3", "/landing/reports/2026-05-15/b.csv.bak", DAY),
    ("Д Кириллица", "DDD", "2147483648", "5", "/landing/reports/2026-05-15/c.CSV", DAY),
    ("# provisional figures", None, None, None, "/landing/reports/2026-05-15/x_notes.txt", DAY),
    ("E", "EEE", "2000", "7", "/landing/reports/2026-05-16/a.csv", OTHER),
]
SCHEMA = "entity string, code string, year string, reported_deaths string, file_path string, ingest_date date"


@pytest.fixture
def cells(spark):
    return spark.createDataFrame(CELLS, SCHEMA)


def _key(row):
    return tuple((v is None, str(v)) for v in row)


def test_cells_hold_numbers_in_any_notation(spark):
    # Made-up cells: whole values in several notations, then text that is no whole number.
    whole = {"1e3": 1000, "1.5E1": 15, "+7": 7, "120e-1": 12, "-2147483648": -2147483648, " 3.000 ": 3}
    other = ["1e-1", "2147483648", "1e10", "e3", "1e", ".", "", "0x10", "12d", "1 2", "Infinity"]
    rows = spark.createDataFrame([("A", "AAA", cell, cell) for cell in [*whole, *other]],
                                 "entity string, code string, year string, reported_deaths string")
    typed = M.type_snapshot_cells(rows).collect()
    assert [r.year for r in typed] == [*whole.values(), *[None] * len(other)]
    sent = M.encode_snapshot_messages(M.stamp_send_time(rows, "2026-01-01T00:00:00"))
    assert [json.loads(bytes(r.value))["Year"] for r in sent.collect()] == [*whole.values(), *other]


def test_message_encoding_is_valid_json(spark):
    df = spark.createDataFrame([("A\\B \"q\"", None, "12", None)], "entity string, code string, year string, reported_deaths string")
    out = M.encode_snapshot_messages(M.stamp_send_time(df, "2026-01-01T00:00:00")).collect()[0]
    obj = json.loads(bytes(out.value).decode("utf-8"))
    assert obj == {"Entity": 'A\\B "q"', "Code": None, "Year": 12, "Reported cholera deaths": None,
                   "timestamp": "2026-01-01T00:00:00.000000"}


def test_plain_and_other_json_integers_agree(spark):
    # Made-up numbers: short plain integers beside other spellings and values around the 32-bit limits.
    texts = {"7": 7, "-7": -7, "-0": 0, "007": 7, " 7 ": 7, "7\n": 7, "7.0": 7, "7e2": 700, "7.5": None, "+7": None,
             "999999999": 999999999, "-999999999": -999999999, "2147483647": 2147483647, "2147483648": None,
             "-2147483648": -2147483648, "NaN": None, "-": None, "": None, "7d": None}
    rows = spark.createDataFrame(list(texts.items()), "text string, want int")
    assert {r.text: r.got for r in rows.withColumn("got", json_number_whole_int(F.col("text"))).collect()} == texts


def test_plain_and_other_integer_cells_agree(spark):
    # Made-up cells: short plain integers beside other spellings and lengths around the 32-bit limits.
    cells = {"7": 7, "-7": -7, "+7": 7, "007": 7, " 7 ": 7, "7\n": 7, "7.0": 7, "999999999": 999999999, "-999999999": -999999999,
             "1000000000": 1000000000, "2147483647": 2147483647, "2147483648": None, "0000000000007": 7,
             "-2147483648": -2147483648, "-": None, "": None, "1_0": None, "٧": None}
    rows = spark.createDataFrame(list(cells.items()), "cell string, want int")
    assert {r.cell: r.got for r in rows.withColumn("got", cell_whole_int(F.col("cell"))).collect()} == cells
