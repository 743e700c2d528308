"""The report as a whole: every dashboard output for one scope.

Each output is a lazy DataFrame over the store, so a report never loads the
store into one process; only the outputs a caller asks for are computed.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession

from trendwatch import schema as S
from trendwatch.operators import reports as R
from trendwatch.operators import scope as SC
from trendwatch.plans.report_jobs import load_prediction_store
from trendwatch.session import work_dir
from trendwatch.sources.export import export_csv, read_exported_csv


@dataclass
class Dashboard:
    """Every output of the report for one scope."""

    scoped: DataFrame
    entity_choices: DataFrame
    bounds: DataFrame
    kpis: DataFrame
    yearly: DataFrame
    decades: DataFrame
    top_shares: DataFrame
    accuracy: DataFrame
    most_accurate: DataFrame
    totals_by_code: DataFrame
    last_update: DataFrame


def build_dashboard(rows: DataFrame, entities: Sequence[str] | None = None, lo: int | None = None,
                    hi: int | None = None, minimum: int = 0) -> Dashboard:
    """All report outputs for a scope of ``rows``.

    ``entities=None`` selects the default scope, the first five entities in
    sorted order; an empty list keeps every entity.
    """
    chosen = SC.default_selection(rows) if entities is None else SC.filter_entities(rows, entities)
    scoped = SC.filter_min_count(SC.filter_years(chosen, lo, hi), minimum)
    return Dashboard(
        scoped=scoped,
        entity_choices=R.list_entities(rows),
        bounds=R.filter_bounds(rows),
        kpis=R.kpi_summary(scoped),
        yearly=R.moving_average(R.yearly_trend(scoped)),
        decades=R.decade_summary(scoped, rows),
        top_shares=R.top_entity_share(scoped),
        accuracy=R.accuracy_by_entity(scoped),
        most_accurate=R.most_accurate_entities(scoped),
        totals_by_code=R.totals_by_code(scoped),
        last_update=R.last_updated(rows),
    )


def write_dashboard(board: Dashboard, folder: str) -> None:
    """Write the scoped rows as CSV and every other output as Parquet, each to its own folder in ``folder``."""
    export_csv(board.scoped, f"{folder}/scoped")
    for output in fields(board):
        if output.name != "scoped":
            getattr(board, output.name).write.parquet(f"{folder}/{output.name}")


def dashboard_report(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Headline indicators of the default scope, after writing every output of the report.

    The outputs go to ``folder``, by default a fresh one under the checkpoint
    root. The store is read once and kept while they are computed.
    """
    folder = folder or work_dir(spark, "dashboard")
    rows = load_prediction_store(spark, tables_dir).persist()
    try:
        board = build_dashboard(rows)
        write_dashboard(board, folder)
        return spark.read.schema(board.kpis.schema).parquet(f"{folder}/kpis")
    finally:
        rows.unpersist()


def export_report_csv(spark: SparkSession, tables_dir: str, entities: Sequence[str] | None = (),
                      lo: int | None = None, hi: int | None = None, minimum: int = 0) -> DataFrame:
    """Export the rows in scope as CSV and return the written files read back."""
    rows = load_prediction_store(spark, tables_dir)
    scoped = SC.report_scope(rows, entities, lo, hi, minimum)
    path = work_dir(spark, "report-export")
    if not export_csv(scoped, path):
        return spark.createDataFrame([], S.REPORT_SCHEMA)
    return read_exported_csv(spark, path, S.REPORT_SCHEMA)
