"""Report indicators over scoped report rows.

Every function is a lazy aggregate. Per-entity work is a grouped aggregate
(partial aggregation before the shuffle, so a hot entity costs one row per
partition); global indicators combine those per-entity partial results, whose
size is the number of entities, not the number of rows. Windows run only on
inputs of bounded size: one row per year, or at most ``k`` ranked rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendwatch import schema as S
from trendwatch.functions.numeric import relative_error

NO_ENTITY = "N/A"


def _clamp_percent(value: Column) -> Column:
    # Coalesce first: least/greatest skip nulls, which would turn null into 100.
    return F.least(F.greatest(F.coalesce(value, F.lit(0.0)), F.lit(0.0)), F.lit(100.0))


def total_reported(df: DataFrame) -> DataFrame:
    """Sum of reported counts; 0 when there are no rows."""
    return df.agg(F.coalesce(F.sum(S.REPORTED), F.lit(0)).cast("bigint").alias("total_reported"))


def accuracy_from_r2(df: DataFrame) -> DataFrame:
    """``100 * mean(model_r2)`` clamped to [0, 100]; 0 without rows."""
    return df.agg(_clamp_percent(F.lit(100.0) * F.avg(S.R2)).alias("accuracy"))


def _mape_rows(df: DataFrame) -> Column:
    return (F.col(S.REPORTED) > 0) & (F.col(S.PREDICTED) > 0)


def accuracy_from_mape(df: DataFrame) -> DataFrame:
    """``100 * (1 - mean relative error)`` over rows with y > 0 and p > 0.

    Clamped to [0, 100]; 0 when no row qualifies.
    """
    err = F.when(_mape_rows(df), relative_error(F.col(S.PREDICTED), F.col(S.REPORTED)))
    m = F.avg(err)
    acc = F.when(m.isNotNull(), F.lit(100.0) * (F.lit(1.0) - m))
    return df.agg(_clamp_percent(acc).alias("accuracy"))


def entity_count(df: DataFrame) -> DataFrame:
    """Number of distinct non-null entities."""
    return df.agg(F.count_distinct(S.ENTITY).alias("entity_count"))


def totals_by_entity(df: DataFrame) -> DataFrame:
    """Sum of reported counts per non-null entity."""
    return (df.filter(F.col(S.ENTITY).isNotNull()).groupBy(S.ENTITY)
            .agg(F.sum(S.REPORTED).cast("bigint").alias("total")))


def totals_by_code(df: DataFrame) -> DataFrame:
    """Sum of reported counts per non-null code (the text 'NaN' is a code)."""
    return (df.filter(F.col(S.CODE).isNotNull()).groupBy(S.CODE)
            .agg(F.sum(S.REPORTED).cast("bigint").alias("total")))


def top_entity(df: DataFrame) -> DataFrame:
    """Entity with the largest total and that total; ('N/A', 0) when none.

    Ties go to the smallest entity in code-point order.
    """
    key = F.struct((-F.col("total")).alias("neg"), F.col(S.ENTITY).alias("e"))
    name, total = F.min_by(S.ENTITY, key), F.max("total")
    return totals_by_entity(df).agg(
        F.coalesce(name, F.lit(NO_ENTITY)).alias("top_entity"),
        F.coalesce(total, F.lit(0)).cast("bigint").alias("top_entity_total"))


def _ranked(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_entities(df: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest entity totals, ranked 1..k (ties by entity)."""
    ranked = _ranked(totals_by_entity(df), [F.desc("total"), F.asc(S.ENTITY)], k)
    return ranked.select("rank", S.ENTITY, "total")


def top_entity_share(df: DataFrame, k: int = 10) -> DataFrame:
    """Each top-``k`` entity's percentage of the top-``k`` combined total."""
    top = top_entities(df, k)
    share = F.lit(100.0) * F.try_divide(F.col("total").cast("double"),
                                         F.sum("total").over(Window.partitionBy()).cast("double"))
    return top.select(S.ENTITY, "total", share.alias("share"))


def relative_errors(df: DataFrame) -> DataFrame:
    """Relative error of each row with y > 0 and a non-null prediction."""
    rows = df.filter((F.col(S.REPORTED) > 0) & F.col(S.PREDICTED).isNotNull())
    return rows.select(
        S.ENTITY, S.CODE, S.YEAR, S.REPORTED, S.PREDICTED,
        relative_error(F.col(S.PREDICTED), F.col(S.REPORTED)).alias("relative_error"),
        (F.col(S.PREDICTED) > 0).alias("positive_prediction"))


def accuracy_by_entity(df: DataFrame) -> DataFrame:
    """``100 - 100 * mean relative error`` per entity, not clamped.

    Uses rows with y > 0 and a non-null prediction, predictions of 0 included.
    """
    rows = df.filter(F.col(S.ENTITY).isNotNull() & (F.col(S.REPORTED) > 0)
                     & F.col(S.PREDICTED).isNotNull())
    err = relative_error(F.col(S.PREDICTED), F.col(S.REPORTED))
    return rows.groupBy(S.ENTITY).agg((F.lit(100.0) - F.lit(100.0) * F.avg(err)).alias("accuracy"))


def most_accurate_entities(df: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most accurate entities, ranked (ties by entity)."""
    ranked = _ranked(accuracy_by_entity(df), [F.desc("accuracy"), F.asc(S.ENTITY)], k)
    return ranked.select("rank", S.ENTITY, "accuracy")


def kpi_summary(df: DataFrame) -> DataFrame:
    """The four headline indicators in one row.

    total_reported, accuracy (from mean R² when it is positive, otherwise from
    the mean relative error), the hardest-hit entity with its total, and the
    number of entities. One grouped pass builds per-entity partial sums; the
    final row combines them, so the last step sees one row per entity.
    """
    y = F.col(S.REPORTED)
    err = F.when(_mape_rows(df), relative_error(F.col(S.PREDICTED), y))
    per_entity = df.groupBy(S.ENTITY).agg(
        F.sum(y).alias("total"),
        F.count(F.lit(1)).alias("n"),
        F.sum(S.R2).alias("r2_sum"),
        F.count(S.R2).alias("r2_n"),
        F.sum(err).alias("err_sum"),
        F.count(err).alias("err_n"),
    )
    named = F.col(S.ENTITY).isNotNull()
    mean_r2 = F.try_divide(F.sum("r2_sum"), F.sum("r2_n").cast("double"))
    mean_err = F.try_divide(F.sum("err_sum"), F.sum("err_n").cast("double"))
    mape_acc = F.when(mean_err.isNotNull(), F.lit(100.0) * (F.lit(1.0) - mean_err))
    accuracy = F.when(mean_r2 > 0, _clamp_percent(F.lit(100.0) * mean_r2)).otherwise(_clamp_percent(mape_acc))
    key = F.struct((-F.col("total")).alias("neg"), F.col(S.ENTITY).alias("e"))
    return per_entity.agg(
        F.coalesce(F.sum("total"), F.lit(0)).cast("bigint").alias("total_reported"),
        F.coalesce(accuracy, F.lit(0.0)).alias("accuracy"),
        F.coalesce(F.min_by(F.when(named, F.col(S.ENTITY)), F.when(named, key)),
                   F.lit(NO_ENTITY)).alias("top_entity"),
        F.coalesce(F.max(F.when(named, F.col("total"))), F.lit(0)).cast("bigint").alias("top_entity_total"),
        F.count(F.when(named, F.lit(1))).cast("bigint").alias("entity_count"),
    )


def yearly_trend(df: DataFrame) -> DataFrame:
    """Reported and predicted sums per year (predicted 0.0 when all null)."""
    return (df.filter(F.col(S.YEAR).isNotNull()).groupBy(S.YEAR).agg(
        F.sum(S.REPORTED).cast("bigint").alias("reported"),
        F.coalesce(F.sum(S.PREDICTED), F.lit(0.0)).alias("predicted")))


def moving_average(yearly: DataFrame, width: int = 5, min_points: int = 3) -> DataFrame:
    """Trailing mean of both yearly series over ``width`` rows.

    Rows, not calendar years: missing years are skipped and the first rows
    use shorter frames. With fewer than ``min_points`` rows both averages are
    null. The input has one row per year, so the single ordered window is
    bounded by the number of distinct years.
    """
    ordered = Window.orderBy(S.YEAR)
    frame = ordered.rowsBetween(-(width - 1), Window.currentRow)
    n = F.count(F.lit(1)).over(Window.partitionBy())
    enough = n >= F.lit(min_points)
    return yearly.select(
        S.YEAR, "reported", "predicted",
        F.when(enough, F.avg(F.col("reported").cast("double")).over(frame)).alias("reported_avg"),
        F.when(enough, F.avg("predicted").over(frame)).alias("predicted_avg"),
    )


def year_span(df: DataFrame) -> DataFrame:
    """One row: largest minus smallest non-null year (null without years)."""
    return df.agg((F.max(S.YEAR) - F.min(S.YEAR)).alias("span"))


def decade_summary(scoped: DataFrame, unfiltered: DataFrame, min_span: int = 10,
                   approximate: bool = False, rsd: float = 0.01) -> DataFrame:
    """Reported total and distinct entities per decade.

    Produced only when the year span of ``unfiltered`` is at least
    ``min_span``; the span is a scalar subquery, so the gate costs one small
    aggregate. Decades floor (1989 is 1980). With ``approximate`` the entity
    count is a HyperLogLog++ estimate with relative deviation ``rsd``.
    """
    decade = (F.floor(F.col(S.YEAR) / F.lit(10)) * F.lit(10)).cast("int")
    distinct = (F.greatest(F.approx_count_distinct(S.ENTITY, rsd), F.lit(1)) if approximate
                else F.count_distinct(S.ENTITY))
    gate = year_span(unfiltered).select("span").scalar()
    summary = (scoped.filter(F.col(S.YEAR).isNotNull()).groupBy(decade.alias("decade"))
               .agg(F.sum(S.REPORTED).cast("bigint").alias("total"),
                    distinct.cast("bigint").alias("entities")))
    return summary.filter(F.coalesce(gate, F.lit(-1)) >= F.lit(min_span))


def list_entities(df: DataFrame) -> DataFrame:
    """Distinct non-null entities in code-point order."""
    return df.select(S.ENTITY).filter(F.col(S.ENTITY).isNotNull()).distinct().orderBy(S.ENTITY)


def filter_bounds(df: DataFrame) -> DataFrame:
    """Smallest and largest year, and the largest reported count."""
    return df.agg(F.min(S.YEAR).alias("min_year"), F.max(S.YEAR).alias("max_year"),
                  F.max(S.REPORTED).alias("max_reported"))


def last_updated(df: DataFrame) -> DataFrame:
    """Latest insert time of the store."""
    return df.agg(F.max(S.CREATED_AT).alias("last_update"))


def ordered_predictions(df: DataFrame) -> DataFrame:
    """Rows sorted by entity, then year, nulls last.

    Rows equal in both keys have no required order; a hash of the whole row
    breaks the tie, so that range partitioning can split an (entity, year)
    holding a large share of the rows over several tasks.
    """
    tie = F.xxhash64(*[F.col(c) for c in df.columns])
    return df.orderBy(F.asc_nulls_last(S.ENTITY), F.asc_nulls_last(S.YEAR), tie)


def actual_vs_predicted(df: DataFrame, ids: tuple[str, ...] = (S.ENTITY, S.CODE, S.YEAR)) -> DataFrame:
    """Long form: one row per (row, series) with variable and value."""
    wide = df.select(*ids, F.col(S.REPORTED).cast("double").alias(S.REPORTED),
                     F.col(S.PREDICTED).cast("double").alias(S.PREDICTED))
    return wide.unpivot(list(ids), [S.REPORTED, S.PREDICTED], "variable", "value")


def approx_entity_count(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the distinct non-null entities."""
    return df.agg(F.approx_count_distinct(S.ENTITY, rsd).cast("bigint").alias("entity_count"))
