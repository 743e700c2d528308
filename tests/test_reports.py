"""Report rules on the hand-computed example rows, and on empty input."""

from __future__ import annotations

import math


from trendwatch import schema as S
from trendwatch.operators import reports as R
from trendwatch.operators import scope as SC
from trendwatch.plans.dashboard import build_dashboard

# Made-up rows for the test, with hand-computed results:
# (entity, year, reported, predicted); both metrics null, read as 0.
EXAMPLE = [("A", 1989, 100, 110.0), ("A", 1990, 50, 40.0), ("A", 1995, 0, 5.0),
           ("B", 1989, 10, 40.0), ("B", 2000, 20, 0.0), ("B", 2001, 30, 30.0), ("C", 2005, 0, 0.0)]


def _rows(spark, r2=0.0, extra=()):
    data = [(e, e * 3, y, c, p, None, 0.0, r2) for e, y, c, p in EXAMPLE] + list(extra)
    return spark.createDataFrame(data, S.REPORT_SCHEMA)


def test_kpis(spark):
    (k,) = R.kpi_summary(_rows(spark)).collect()
    assert (k.total_reported, k.top_entity, k.top_entity_total, k.entity_count) == (210, "A", 150, 3)
    assert math.isclose(k.accuracy, 17.5)
    (k,) = R.kpi_summary(_rows(spark, r2=0.5)).collect()
    assert math.isclose(k.accuracy, 50.0)


def test_kpis_of_nothing(spark):
    empty = spark.createDataFrame([], S.REPORT_SCHEMA)
    (k,) = R.kpi_summary(empty).collect()
    assert tuple(k) == (0, 0.0, "N/A", 0, 0)
    assert R.total_reported(empty).collect()[0][0] == 0
    assert R.accuracy_from_mape(empty).collect()[0][0] == 0.0
    assert R.accuracy_from_r2(empty).collect()[0][0] == 0.0
    assert tuple(R.top_entity(empty).collect()[0]) == ("N/A", 0)


def test_accuracy_by_entity(spark):
    got = {r.entity: r.accuracy for r in R.accuracy_by_entity(_rows(spark)).collect()}
    assert set(got) == {"A", "B"}
    assert math.isclose(got["A"], 85.0)
    assert math.isclose(got["B"], -33.333333333, rel_tol=1e-6)


def test_yearly_and_moving_average(spark):
    yearly = R.yearly_trend(_rows(spark))
    rows = sorted(R.moving_average(yearly).collect())
    assert [r.reported for r in rows] == [110, 50, 0, 20, 30, 0]
    want_r = [110, 80, 53.3333333, 45, 42, 20]
    want_p = [150, 95, 65, 48.75, 45, 15]
    for r, a, b in zip(rows, want_r, want_p):
        assert math.isclose(r.reported_avg, a, rel_tol=1e-6)
        assert math.isclose(r.predicted_avg, b, rel_tol=1e-6)


def test_moving_average_needs_three_rows(spark):
    two = _rows(spark).filter("year IN (1989, 1990)")
    assert all(r.reported_avg is None and r.predicted_avg is None
               for r in R.moving_average(R.yearly_trend(two)).collect())


def test_decades_and_gate(spark):
    rows = _rows(spark)
    got = sorted(tuple(r) for r in R.decade_summary(rows, rows).collect())
    assert got == [(1980, 110, 2), (1990, 50, 1), (2000, 50, 2)]
    short = rows.filter("year < 1996")
    assert R.decade_summary(short, short).count() == 0
    # The gate looks at the unfiltered rows.
    assert R.decade_summary(short, rows).count() == 2


def test_top_entity_share(spark):
    got = {r.entity: r.share for r in R.top_entity_share(_rows(spark)).collect()}
    assert math.isclose(got["A"], 71.4285714, rel_tol=1e-6)
    assert math.isclose(got["B"], 28.5714285, rel_tol=1e-6)
    assert got["C"] == 0.0


def test_top_entities_ties_by_name(spark):
    data = [(e, None, 2000, 5, 1.0, None, 0.0, 0.0) for e in ("b", "a", "c", "a ")]
    ranked = R.top_entities(spark.createDataFrame(data, S.REPORT_SCHEMA), k=2).collect()
    assert [(r.rank, r.entity) for r in ranked] == [(1, "a"), (2, "a ")]


def test_scope_rules(spark):
    extra = [(None, None, 2000, 5, 1.0, None, 0.0, 0.0), ("A", None, None, 5, 1.0, None, 0.0, 0.0),
             ("A", None, 2000, -1, 1.0, None, 0.0, 0.0), ("a", None, 2000, 1, 1.0, None, 0.0, 0.0)]
    rows = _rows(spark, extra=extra)
    assert SC.report_scope(rows).count() == 9
    assert SC.report_scope(rows, ["A"]).count() == 3
    assert SC.report_scope(rows, [], 1990, 2000, 20).count() == 2
    assert sorted(r.entity for r in SC.first_entities(rows, 2).collect()) == ["A", "B"]


def test_dashboard_default_scope(spark):
    board = build_dashboard(_rows(spark))
    (k,) = board.kpis.collect()
    assert k.entity_count == 3 and k.total_reported == 210
    assert board.decades.count() == 3
    assert board.entity_choices.count() == 3
