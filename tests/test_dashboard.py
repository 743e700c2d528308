"""Report outputs as written, and reading a store before its first write."""

from trendwatch import schema as S
from trendwatch.plans import dashboard
from trendwatch.plans.report_jobs import load_prediction_store
from trendwatch.sources.store import read_store


def test_every_output_of_the_report_is_written(spark, data_root, scratch):
    tables = f"{data_root}/sf0.001"
    kpis = dashboard.dashboard_report(spark, tables, f"{scratch}/report").collect()
    board = dashboard.build_dashboard(load_prediction_store(spark, tables))
    assert kpis == board.kpis.collect()
    for name in ("entity_choices", "bounds", "yearly", "decades", "top_shares", "accuracy", "most_accurate",
                 "totals_by_code", "last_update"):
        written = spark.read.parquet(f"{scratch}/report/{name}").collect()
        assert sorted(map(str, written)) == sorted(map(str, getattr(board, name).collect())), name
    assert spark.read.option("header", True).csv(f"{scratch}/report/scoped").count() == board.scoped.count()


def test_a_store_never_written_to_is_empty(spark, scratch):
    store = read_store(spark, f"{scratch}/nothing")
    assert store.count() == 0 and S.PREDICTED in store.columns
