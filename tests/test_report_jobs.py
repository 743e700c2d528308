"""Report jobs against their reference SQL, run in DuckDB."""

from __future__ import annotations

import os

import pytest

from trendwatch.plans import report_jobs as RJ
from compare import assert_same, duck_rows, duckdb_for, spark_rows

CASES = {
    "load_prediction_store": RJ.LOAD_PREDICTION_STORE_SQL,
    "conform_legacy_predictions": RJ.CONFORM_LEGACY_PREDICTIONS_SQL,
    "default_selection": RJ.DEFAULT_SELECTION_SQL,
    "filter_report_scope": RJ.FILTER_REPORT_SCOPE_SQL,
    "relative_errors": RJ.RELATIVE_ERRORS_SQL,
    "actual_vs_predicted_long": RJ.ACTUAL_VS_PREDICTED_LONG_SQL,
    "total_reported": RJ.TOTAL_REPORTED_SQL,
    "accuracy_from_r2": RJ.ACCURACY_FROM_R2_SQL,
    "accuracy_from_mape": RJ.ACCURACY_FROM_MAPE_SQL,
    "entity_count": RJ.ENTITY_COUNT_SQL,
    "kpi_summary": RJ.KPI_SUMMARY_SQL,
    "totals_by_entity": RJ.TOTALS_BY_ENTITY_SQL,
    "totals_by_code": RJ.TOTALS_BY_CODE_SQL,
    "accuracy_by_entity": RJ.ACCURACY_BY_ENTITY_SQL,
    "yearly_trend": RJ.YEARLY_TREND_SQL,
    "moving_average": RJ.MOVING_AVERAGE_SQL,
    "decade_summary": RJ.DECADE_SUMMARY_SQL,
    "list_entities": RJ.LIST_ENTITIES_SQL,
    "filter_bounds": RJ.FILTER_BOUNDS_SQL,
    "last_updated": RJ.LAST_UPDATED_SQL,
    "top_entity": RJ.TOP_ENTITY_SQL,
    "top_entities": RJ.TOP_ENTITIES_SQL,
    "top_entity_share": RJ.TOP_ENTITY_SHARE_SQL,
    "most_accurate_entities": RJ.MOST_ACCURATE_ENTITIES_SQL,
    "model_quality_history": RJ.MODEL_QUALITY_HISTORY_SQL,
    "ordered_predictions": RJ.ORDERED_PREDICTIONS_SQL,
    "model_quality_by_entity_history": RJ.MODEL_QUALITY_BY_ENTITY_HISTORY_SQL,
    "store_duplicate_batches": RJ.STORE_DUPLICATE_BATCHES_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_root, folder, name):
    tables = os.path.normpath(os.path.join(data_root, folder))
    got = spark_rows(getattr(RJ, name)(spark, tables))
    want = duck_rows(duckdb_for(tables), CASES[name])
    assert_same(got, want, name)


def test_list_entities_is_sorted_by_code_point(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    names = [r.entity for r in RJ.list_entities(spark, tables).collect()]
    assert names == sorted(names)


def test_ordered_predictions_order(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    rows = RJ.ordered_predictions(spark, tables).collect()
    keys = [((r.entity is None, r.entity or ""), (r.year is None, r.year or 0)) for r in rows]
    assert keys == sorted(keys)
    assert len(rows) == RJ.load_prediction_store(spark, tables).count()
