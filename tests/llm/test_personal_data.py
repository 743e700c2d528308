"""Personal data against the same patterns in plain Python. All addresses and numbers are made up for the test."""

import re
import time

from pyspark.sql import functions as F

from tests.llm.corpus import corpus, documents
from trendwatch.llm.personal_data import KINDS, base_spans, personal_data_report, redact, written

EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
IP = r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"
CARD = r"[0-9]([\x20-]?[0-9])+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
TEXTS = [
    "mail a.b+c@mail.example.com_x@y.org, 😀 10.0.0.1 999.1.1.1 1.2.3.4.5.6.7.8 001.0002.3.4",
    "a@b c@d.e a@b@c.de @x.y ..@-.- é@é.com x%y@z-z.zz.z",
    "4111 1111 1111 1111, 4111111111111112 4111-1111-1111-1111-0 5500000000000004",
    "+1 (743) 555-3824 +12 +123456789 +1 2 3 (((( ++49 30 1234567. +999999999999999999999",
    'token = "1eb9c654e721b4f812088970e66a6345cee33dd6" and password: 9f8e7d6c5b4a39281706f5e4',
    "4111111111111111+4111111111111111", "1.2.3.4" * 30, "@" * 3000, "a" * 60_000, "7" * 60_000, "7 " * 30_000,
    "x@y" + ".z" * 20_000, "+1" + "(" * 20_000,
]


def luhn(number):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(number))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def expected(text):
    found = []
    for rank, pattern in enumerate((EMAIL, IP, CARD, PHONE)):
        for match in re.finditer(pattern, text or ""):
            number = re.sub("[^0-9]", "", match[0])
            if (rank == 0 or rank == 1 and all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in match[0].split("."))
                    or rank == 2 and 12 <= len(number) <= 19 and luhn(number) or rank == 3 and 9 <= len(number) <= 15):
                found.append((match.start(), rank, match.end()))
    return ",".join(f"{KINDS[rank]}:{start}:{end}" for start, rank, end in sorted(found))


def test_base_spans_match_plain_python(spark):
    rows = list(enumerate(TEXTS + [text for _, text in corpus()]))
    report = personal_data_report(documents(spark, rows))
    result = {r.doc_id: (r.base, r.spans) for r in
              report.select("doc_id", written(F.col("base")).alias("base"), written(F.col("spans")).alias("spans")).collect()}
    for i, text in rows:
        assert result[i][0] == expected(text), text[:80]
        assert set(filter(None, result[i][0].split(","))) <= set(result[i][1].split(","))
    assert result[4][1] == "secret:9:49,secret:65:89"


def test_redaction(spark):
    rows = [(1, "write to me@example.org or 10.0.0.1!"), (2, None), (3, ""), (4, "nothing"), (4, "é +1 (743) 555-3824")]
    result = redact(documents(spark, rows))
    assert result.columns == documents(spark, []).columns
    assert sorted((r.doc_id, r.text or "") for r in result.collect()) == [
        (1, "write to [email] or [ip]!"), (2, ""), (3, ""), (4, "nothing"), (4, "é [phone]")]
    assert redact(documents(spark, [])).count() == 0


def test_a_text_of_very_many_spans_takes_linear_time(spark):
    # Made-up addresses between short numbers, as in a long table of values.
    text = " ".join(f"{k % 97}, user{k}@mail.example" if k % 4 == 0 else f"{k % 97}," for k in range(40_000))
    rows = spark.createDataFrame([(1, text)], "doc_id long, text string")
    expected = [(m.start(), 0, m.end()) for m in re.finditer(r"user[0-9]+@mail\.example", text)]
    start = time.monotonic()
    assert [tuple(span) for span in rows.select(base_spans(F.col("text"))).first()[0]] == expected
    assert redact(rows).first()["text"] == re.sub(r"user[0-9]+@mail\.example", "[email]", text)
    # Quadratic time would take many minutes.
    assert time.monotonic() - start < 90
