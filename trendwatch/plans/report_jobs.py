"""Report jobs over the prediction store (both layouts).

Each job takes ``(spark, tables_dir)``, where ``tables_dir`` holds
``prediction_rows.parquet`` (current layout) and ``legacy_predictions.parquet``
(older layout), and returns a lazy DataFrame. "Report rows" are both layouts
with unusable metrics read as 0; "scoped rows" are report rows inside the
default scope (every entity, every non-null year, counts of at least 0).

The ``*_SQL`` constants state the same results in plain SQL over the two
tables; the tests run them in DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trendwatch.operators import observations as O
from trendwatch.operators import reports as R
from trendwatch.operators import scope as SC
from trendwatch.sources import store as ST
from trendwatch.sources.tables import read_table

CURRENT = "prediction_rows"
LEGACY = "legacy_predictions"


def load_prediction_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both store layouts as report rows; unusable metrics read as 0."""
    return ST.report_rows(read_table(spark, tables_dir, CURRENT), read_table(spark, tables_dir, LEGACY))


def scoped_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report rows inside the default scope."""
    return SC.report_scope(load_prediction_store(spark, tables_dir))


def conform_legacy_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Older-layout rows in the current layout, metrics 0, ids kept."""
    return ST.conform_legacy(read_table(spark, tables_dir, LEGACY))


def ordered_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report rows ordered by entity, then year (nulls last)."""
    return R.ordered_predictions(load_prediction_store(spark, tables_dir))


def default_selection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report rows of the first five entities in code-point order."""
    return SC.default_selection(load_prediction_store(spark, tables_dir))


def filter_report_scope(spark: SparkSession, tables_dir: str, entities: list[str] | None = None,
                        lo: int | None = None, hi: int | None = None, minimum: int = 0) -> DataFrame:
    """Report rows inside a scope; the defaults keep every usable row."""
    return SC.report_scope(load_prediction_store(spark, tables_dir), entities, lo, hi, minimum)


def relative_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Relative error of each scoped row with a positive count."""
    return R.relative_errors(scoped_rows(spark, tables_dir))


def actual_vs_predicted_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scoped rows in long form, one row per series value."""
    return R.actual_vs_predicted(scoped_rows(spark, tables_dir))


def total_reported(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum of reported counts of the scoped rows."""
    return R.total_reported(scoped_rows(spark, tables_dir))


def accuracy_from_r2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean stored R² of the scoped rows as a percentage."""
    return R.accuracy_from_r2(scoped_rows(spark, tables_dir))


def accuracy_from_mape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy from the mean relative error of positive predictions."""
    return R.accuracy_from_mape(scoped_rows(spark, tables_dir))


def entity_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct areas among the scoped rows."""
    return R.entity_count(scoped_rows(spark, tables_dir))


def approx_entity_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of the distinct areas among the scoped rows."""
    return R.approx_entity_count(scoped_rows(spark, tables_dir))


def kpi_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report's four headline indicators for the scoped rows."""
    return R.kpi_summary(scoped_rows(spark, tables_dir))


def totals_by_entity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reported totals per area."""
    return R.totals_by_entity(scoped_rows(spark, tables_dir))


def totals_by_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reported totals per area code."""
    return R.totals_by_code(scoped_rows(spark, tables_dir))


def accuracy_by_entity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-area accuracy, 100 minus the mean relative error in percent."""
    return R.accuracy_by_entity(scoped_rows(spark, tables_dir))


def yearly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reported and predicted sums per year."""
    return R.yearly_trend(scoped_rows(spark, tables_dir))


def moving_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The yearly sums smoothed by a trailing five-row mean."""
    return R.moving_average(R.yearly_trend(scoped_rows(spark, tables_dir)))


def decade_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reported total and distinct areas per decade, when the years span 10."""
    rows = load_prediction_store(spark, tables_dir)
    return R.decade_summary(SC.report_scope(rows), rows)


def approx_decade_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decade totals with an approximate count of distinct areas."""
    rows = load_prediction_store(spark, tables_dir)
    return R.decade_summary(SC.report_scope(rows), rows, approximate=True)


def list_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct areas of the whole store, sorted."""
    return R.list_entities(load_prediction_store(spark, tables_dir))


def filter_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year bounds and the largest count of the whole store."""
    return R.filter_bounds(load_prediction_store(spark, tables_dir))


def last_updated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When the store last received rows."""
    return R.last_updated(load_prediction_store(spark, tables_dir))


def top_entity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hardest-hit area with its total."""
    return R.top_entity(scoped_rows(spark, tables_dir))


def top_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten areas with the largest totals, ranked."""
    return R.top_entities(scoped_rows(spark, tables_dir))


def top_entity_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each top-ten area's share of the top ten's combined total."""
    return R.top_entity_share(scoped_rows(spark, tables_dir))


def most_accurate_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most accurate areas, ranked."""
    return R.most_accurate_entities(scoped_rows(spark, tables_dir))


def model_quality_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One line per stored batch of the current layout with its metrics."""
    return O.model_quality_history(read_table(spark, tables_dir, CURRENT))


def model_quality_by_entity_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stored batch and area: rows, stored metrics, reported and predicted sums."""
    return O.model_quality_by_entity(read_table(spark, tables_dir, CURRENT))


def store_duplicate_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored batches that repeat an earlier batch row for row."""
    return O.store_duplicate_batches(read_table(spark, tables_dir, CURRENT))


# Reference SQL. Report rows and scoped rows, shared by the statements below.
REPORT_ROWS_SQL = """
WITH report AS (
  SELECT entity, code, year, reported_deaths, predicted_deaths, created_at,
         CASE WHEN model_rmse IS NULL OR isnan(model_rmse) OR isinf(model_rmse) THEN 0.0 ELSE model_rmse END AS model_rmse,
         CASE WHEN model_r2 IS NULL OR isnan(model_r2) OR isinf(model_r2) THEN 0.0 ELSE model_r2 END AS model_r2
  FROM prediction_rows
  UNION ALL
  SELECT entity, code, year, reported_deaths, predicted_deaths, created_at,
         CAST(0.0 AS DOUBLE), CAST(0.0 AS DOUBLE)
  FROM legacy_predictions
),
scoped AS (
  SELECT * FROM report WHERE year IS NOT NULL AND reported_deaths >= 0
)
"""

LOAD_PREDICTION_STORE_SQL = REPORT_ROWS_SQL + "SELECT * FROM report"

CONFORM_LEGACY_PREDICTIONS_SQL = """
SELECT id, entity, code, year, reported_deaths, predicted_deaths, created_at,
       CAST(0.0 AS DOUBLE) AS model_rmse, CAST(0.0 AS DOUBLE) AS model_r2
FROM legacy_predictions
"""

DEFAULT_SELECTION_SQL = REPORT_ROWS_SQL + """
SELECT * FROM report
WHERE entity IN (SELECT DISTINCT entity FROM report WHERE entity IS NOT NULL ORDER BY entity LIMIT 5)
"""

FILTER_REPORT_SCOPE_SQL = REPORT_ROWS_SQL + "SELECT * FROM scoped"

RELATIVE_ERRORS_SQL = REPORT_ROWS_SQL + """
SELECT entity, code, year, reported_deaths, predicted_deaths,
       abs(predicted_deaths - reported_deaths) / reported_deaths AS relative_error,
       predicted_deaths > 0 AS positive_prediction
FROM scoped WHERE reported_deaths > 0 AND predicted_deaths IS NOT NULL
"""

ACTUAL_VS_PREDICTED_LONG_SQL = REPORT_ROWS_SQL + """
SELECT entity, code, year, 'reported_deaths' AS variable, CAST(reported_deaths AS DOUBLE) AS value FROM scoped
UNION ALL
SELECT entity, code, year, 'predicted_deaths', predicted_deaths FROM scoped
"""

TOTAL_REPORTED_SQL = REPORT_ROWS_SQL + """
SELECT CAST(coalesce(sum(reported_deaths), 0) AS BIGINT) AS total_reported FROM scoped
"""

ACCURACY_FROM_R2_SQL = REPORT_ROWS_SQL + """
SELECT least(greatest(coalesce(100 * avg(model_r2), 0.0), 0.0), 100.0) AS accuracy FROM scoped
"""

ACCURACY_FROM_MAPE_SQL = REPORT_ROWS_SQL + """
SELECT least(greatest(coalesce(100 * (1 - avg(abs(predicted_deaths - reported_deaths) / reported_deaths)), 0.0), 0.0), 100.0) AS accuracy
FROM scoped WHERE reported_deaths > 0 AND predicted_deaths > 0
"""

ENTITY_COUNT_SQL = REPORT_ROWS_SQL + """
SELECT CAST(count(DISTINCT entity) AS BIGINT) AS entity_count FROM scoped
"""

TOTALS_BY_ENTITY_SQL = REPORT_ROWS_SQL + """
SELECT entity, CAST(sum(reported_deaths) AS BIGINT) AS total
FROM scoped WHERE entity IS NOT NULL GROUP BY entity
"""

TOTALS_BY_CODE_SQL = REPORT_ROWS_SQL + """
SELECT code, CAST(sum(reported_deaths) AS BIGINT) AS total
FROM scoped WHERE code IS NOT NULL GROUP BY code
"""

TOP_ENTITY_SQL = REPORT_ROWS_SQL + """
, totals AS (SELECT entity, sum(reported_deaths) AS total FROM scoped WHERE entity IS NOT NULL GROUP BY entity)
SELECT coalesce((SELECT entity FROM totals ORDER BY total DESC, entity LIMIT 1), 'N/A') AS top_entity,
       CAST(coalesce((SELECT max(total) FROM totals), 0) AS BIGINT) AS top_entity_total
"""

TOP_ENTITIES_SQL = REPORT_ROWS_SQL + """
, totals AS (SELECT entity, sum(reported_deaths) AS total FROM scoped WHERE entity IS NOT NULL GROUP BY entity)
SELECT CAST(row_number() OVER (ORDER BY total DESC, entity) AS INTEGER) AS rank, entity,
       CAST(total AS BIGINT) AS total
FROM totals ORDER BY total DESC, entity LIMIT 10
"""

TOP_ENTITY_SHARE_SQL = REPORT_ROWS_SQL + """
, totals AS (SELECT entity, sum(reported_deaths) AS total FROM scoped WHERE entity IS NOT NULL GROUP BY entity),
top AS (SELECT entity, total FROM totals ORDER BY total DESC, entity LIMIT 10)
SELECT entity, CAST(total AS BIGINT) AS total,
       CASE WHEN sum(total) OVER () = 0 THEN NULL ELSE 100.0 * total / sum(total) OVER () END AS share
FROM top
"""

ACCURACY_BY_ENTITY_SQL = REPORT_ROWS_SQL + """
SELECT entity, 100 - 100 * avg(abs(predicted_deaths - reported_deaths) / reported_deaths) AS accuracy
FROM scoped WHERE entity IS NOT NULL AND reported_deaths > 0 AND predicted_deaths IS NOT NULL
GROUP BY entity
"""

MOST_ACCURATE_ENTITIES_SQL = REPORT_ROWS_SQL + """
, acc AS (
  SELECT entity, 100 - 100 * avg(abs(predicted_deaths - reported_deaths) / reported_deaths) AS accuracy
  FROM scoped WHERE entity IS NOT NULL AND reported_deaths > 0 AND predicted_deaths IS NOT NULL
  GROUP BY entity)
SELECT CAST(row_number() OVER (ORDER BY accuracy DESC, entity) AS INTEGER) AS rank, entity, accuracy
FROM acc ORDER BY accuracy DESC, entity LIMIT 10
"""

YEARLY_TREND_SQL = REPORT_ROWS_SQL + """
SELECT year, CAST(sum(reported_deaths) AS BIGINT) AS reported, coalesce(sum(predicted_deaths), 0.0) AS predicted
FROM scoped GROUP BY year
"""

MOVING_AVERAGE_SQL = REPORT_ROWS_SQL + """
, yearly AS (
  SELECT year, CAST(sum(reported_deaths) AS BIGINT) AS reported, coalesce(sum(predicted_deaths), 0.0) AS predicted
  FROM scoped GROUP BY year)
SELECT year, reported, predicted,
       CASE WHEN count(*) OVER () >= 3 THEN avg(reported) OVER (ORDER BY year ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) END AS reported_avg,
       CASE WHEN count(*) OVER () >= 3 THEN avg(predicted) OVER (ORDER BY year ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) END AS predicted_avg
FROM yearly
"""

DECADE_SUMMARY_SQL = REPORT_ROWS_SQL + """
SELECT CAST(floor(year / 10) * 10 AS INTEGER) AS decade,
       CAST(sum(reported_deaths) AS BIGINT) AS total,
       CAST(count(DISTINCT entity) AS BIGINT) AS entities
FROM scoped
WHERE (SELECT max(year) - min(year) FROM report) >= 10
GROUP BY 1
"""

LIST_ENTITIES_SQL = REPORT_ROWS_SQL + """
SELECT DISTINCT entity FROM report WHERE entity IS NOT NULL ORDER BY entity
"""

FILTER_BOUNDS_SQL = REPORT_ROWS_SQL + """
SELECT min(year) AS min_year, max(year) AS max_year, max(reported_deaths) AS max_reported FROM report
"""

LAST_UPDATED_SQL = REPORT_ROWS_SQL + """
SELECT max(created_at) AS last_update FROM report
"""

KPI_SUMMARY_SQL = REPORT_ROWS_SQL + """
, totals AS (SELECT entity, sum(reported_deaths) AS total FROM scoped WHERE entity IS NOT NULL GROUP BY entity),
r2 AS (SELECT avg(model_r2) AS m FROM scoped),
mape AS (SELECT avg(abs(predicted_deaths - reported_deaths) / reported_deaths) AS m
         FROM scoped WHERE reported_deaths > 0 AND predicted_deaths > 0)
SELECT CAST(coalesce((SELECT sum(reported_deaths) FROM scoped), 0) AS BIGINT) AS total_reported,
       CASE WHEN (SELECT m FROM r2) > 0
            THEN least(greatest(100 * (SELECT m FROM r2), 0.0), 100.0)
            ELSE least(greatest(coalesce(100 * (1 - (SELECT m FROM mape)), 0.0), 0.0), 100.0) END AS accuracy,
       coalesce((SELECT entity FROM totals ORDER BY total DESC, entity LIMIT 1), 'N/A') AS top_entity,
       CAST(coalesce((SELECT max(total) FROM totals), 0) AS BIGINT) AS top_entity_total,
       CAST((SELECT count(DISTINCT entity) FROM scoped) AS BIGINT) AS entity_count
"""

MODEL_QUALITY_HISTORY_SQL = """
SELECT created_at, count(*) AS rows,
       max(model_rmse) AS model_rmse, max(model_r2) AS model_r2,
       count(model_rmse) = 0 AND count(model_r2) = 0 AS fallback
FROM prediction_rows GROUP BY created_at
"""

ORDERED_PREDICTIONS_SQL = REPORT_ROWS_SQL + """
SELECT * FROM report ORDER BY entity NULLS LAST, year NULLS LAST
"""

# Each stored batch as the sorted list of its rows' text (null marked as \\N,
# NaN as its text), so equal multisets give equal text.
STORE_DUPLICATE_BATCHES_SQL = r"""
WITH rows AS (
  SELECT created_at,
         concat_ws(chr(31),
                   coalesce(entity, '\N'), coalesce(code, '\N'),
                   coalesce(CAST(year AS VARCHAR), '\N'), coalesce(CAST(reported_deaths AS VARCHAR), '\N'),
                   coalesce(CAST(predicted_deaths AS VARCHAR), '\N'), coalesce(CAST(model_rmse AS VARCHAR), '\N'),
                   coalesce(CAST(model_r2 AS VARCHAR), '\N')) AS r
  FROM prediction_rows
),
batches AS (
  SELECT created_at, count(*) AS rows, string_agg(r, chr(30) ORDER BY r) AS content
  FROM rows GROUP BY created_at
)
SELECT later.created_at, min(earlier.created_at) AS first_created_at, later.rows
FROM batches later JOIN batches earlier
  ON later.content = earlier.content AND earlier.created_at < later.created_at
GROUP BY later.created_at, later.rows
"""

MODEL_QUALITY_BY_ENTITY_HISTORY_SQL = """
SELECT created_at, entity, count(*) AS rows, max(model_rmse) AS model_rmse, max(model_r2) AS model_r2,
       CAST(sum(reported_deaths) AS BIGINT) AS reported, sum(predicted_deaths) AS predicted
FROM prediction_rows WHERE entity IS NOT NULL GROUP BY created_at, entity
"""
