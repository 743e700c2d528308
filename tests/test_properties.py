"""Properties on generated rows: breakdowns agree, partitioning does not matter."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from trendwatch import schema as S
from trendwatch.operators import model as ML
from trendwatch.operators import reports as R
from trendwatch.operators import scope as SC

# Generated, made-up report rows, including nulls, negatives and non-finite metrics.
names = st.sampled_from(["A", "a", "A ", "Éllo", "B, North", None])
metric = st.one_of(st.none(), st.floats(allow_nan=True, allow_infinity=True, width=32))
report_row = st.tuples(
    names, st.sampled_from(["AAA", "NaN", "", None]),
    st.one_of(st.none(), st.integers(1850, 2024)),
    st.one_of(st.none(), st.integers(-5, 500)),
    st.one_of(st.none(), st.floats(-10, 600)),
    metric, metric)

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _report(spark, rows):
    from trendwatch.sources.store import report_rows_from_current
    data = [(e, c, y, n, p, None, r, q) for e, c, y, n, p, r, q in rows]
    return report_rows_from_current(spark.createDataFrame(data, S.REPORT_SCHEMA))


@SETTINGS
@given(rows=st.lists(report_row, max_size=40))
def test_breakdowns_agree_with_total(spark, rows):
    scoped = SC.report_scope(_report(spark, rows))
    total = R.total_reported(scoped).collect()[0][0]
    by_year = sum(r.reported for r in R.yearly_trend(scoped).collect())
    null_entity = sum(r[3] for r in rows if r[0] is None and r[2] is not None and r[3] is not None and r[3] >= 0)
    by_entity = sum(r.total for r in R.totals_by_entity(scoped).collect())
    assert total == by_year == by_entity + null_entity
    (k,) = R.kpi_summary(scoped).collect()
    assert k.total_reported == total
    assert 0.0 <= k.accuracy <= 100.0
    assert k.entity_count == R.entity_count(scoped).collect()[0][0]
    if k.entity_count:
        top = max(r.total for r in R.totals_by_entity(scoped).collect())
        assert k.top_entity_total == top
    else:
        assert (k.top_entity, k.top_entity_total) == ("N/A", 0)


obs_row = st.tuples(st.sampled_from(["A", "B", "C "]), st.integers(1900, 1930), st.integers(-3, 90))


@SETTINGS
@given(rows=st.lists(obs_row, min_size=1, max_size=60), parts=st.integers(1, 7))
def test_scores_do_not_depend_on_partitioning(spark, rows, parts):
    data = [(i, e, y, n) for i, (e, y, n) in enumerate(rows)]
    df = ML.with_split(spark.createDataFrame(data, "msg_id bigint, entity string, year int, reported_deaths int"))
    one = {r.msg_id: r for r in ML.score_batch(df.repartition(1), by=(S.ENTITY,)).collect()}
    many = {r.msg_id: r for r in ML.score_batch(df.repartition(parts, "year"), by=(S.ENTITY,)).collect()}
    assert set(one) == set(many) == {d[0] for d in data}
    for k, a in one.items():
        b = many[k]
        assert a.method == b.method
        assert math.isclose(a.predicted_deaths, b.predicted_deaths, rel_tol=1e-9, abs_tol=1e-9)
        assert (a.model_rmse is None) == (b.model_rmse is None)
        if a.model_rmse is not None:
            assert math.isclose(a.model_rmse, b.model_rmse, rel_tol=1e-9, abs_tol=1e-9)
