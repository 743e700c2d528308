"""Trend model: seeded split, elastic-net fit, scoring, hold-out metrics.

With a single feature the elastic-net linear regression (regularisation
``reg``, L1 ratio ``l1_ratio``, year and count standardised) has a closed form
in population moments of the training rows::

    z         = covar_pop(x, y) / stddev_pop(x)
    slope     = sign(z) * max(|z| - reg * l1_ratio, 0)
                / (stddev_pop(x) * (1 + reg * (1 - l1_ratio) / stddev_pop(y)))
    intercept = avg(y) - slope * avg(x)

so a fit is a distributed aggregate instead of an iterative optimiser. One
pass over the rows builds per (group, year, side) summaries; every group's
fit, its clipped test predictions and its hold-out errors follow exactly from
those small summaries. small summaries. With no group columns the fitted one-row model is read once
and applied as literals, as an MLlib model's coefficients are; with group
columns the model table is stored and joined on the group key, and Spark picks
the join from the table's size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendwatch import schema as S
from trendwatch.session import materialize, stored_table
from trendwatch.functions.numeric import SPLIT_SEED, TRAIN_PERCENT, clip_below, train_flag

#: Elastic-net parameters of the trend model.
REG_PARAM = 0.1
L1_RATIO = 0.8
#: Prediction factor used when no model can be fitted and evaluated.
FALLBACK_FACTOR = 1.05

MODEL = "model"
FALLBACK = "fallback"


def assemble_features(df: DataFrame, cols: Sequence[str] = (S.YEAR,), out: str = "features") -> DataFrame:
    """Add an MLlib feature vector of ``cols``, for use with MLlib estimators."""
    from pyspark.ml.feature import VectorAssembler

    return VectorAssembler(inputCols=list(cols), outputCol=out).transform(df)


def with_split(df: DataFrame, seed: int = SPLIT_SEED, train_percent: int = TRAIN_PERCENT,
               entity: str = S.ENTITY, year: str = S.YEAR, out: str = "is_train") -> DataFrame:
    """Add the seeded, partition-independent train/test flag."""
    return df.withColumn(out, train_flag(F.col(entity), F.col(year), seed, train_percent))


def year_stats(df: DataFrame, by: Sequence[str] = (), x: str = S.YEAR, y: str = S.REPORTED,
               train: str = "is_train") -> DataFrame:
    """Per (group, year, side): row count, sum, mean and centred sum of squares of the counts.

    This is the only pass over the rows a fit and its evaluation need: a
    prediction depends on the row only through its group and year, so every
    moment and error sum can be rebuilt exactly from these summaries. The
    result has at most groups × distinct years × 2 rows, whatever the input size.
    """
    yy = F.col(y).cast("double")
    return df.groupBy(*by, F.col(x).cast("double").alias("_x"), F.col(train).alias("_train")).agg(
        F.count(F.lit(1)).alias("_n"), F.sum(y).alias("_sum"), F.avg(yy).alias("_my"),
        (F.var_pop(yy) * F.count(F.lit(1))).alias("_m2"))


def _moments_from_stats(stats: DataFrame, by: Sequence[str]) -> DataFrame:
    """Training moments and test summaries per group, from :func:`year_stats`.

    Centred sums are combined with the parallel (Chan) formulas, which are as
    stable as a single-pass variance over the rows.
    """
    n_side = F.sum("_n").over(Window.partitionBy(*by, "_train"))
    mx = F.sum(F.col("_n") * F.col("_x")).over(Window.partitionBy(*by, "_train")) / n_side
    my = F.sum(F.col("_n") * F.col("_my")).over(Window.partitionBy(*by, "_train")) / n_side
    centred = stats.withColumns({"_side_n": n_side, "_side_mx": mx, "_side_my": my})
    dx = F.col("_x") - F.col("_side_mx")
    dy = F.col("_my") - F.col("_side_my")
    tr = F.col("_train")
    agg = [
        F.coalesce(F.sum(F.when(tr, F.col("_n"))), F.lit(0)).alias("rows"),
        F.max(F.when(tr, F.col("_side_mx"))).alias("_mx"),
        F.max(F.when(tr, F.col("_side_my"))).alias("_my"),
        F.sum(F.when(tr, F.col("_n") * dx * dx)).alias("_sxx"),
        F.sum(F.when(tr, F.col("_m2") + F.col("_n") * dy * dy)).alias("_syy"),
        F.sum(F.when(tr, F.col("_n") * dx * dy)).alias("_sxy"),
        F.coalesce(F.sum(F.when(~tr, F.col("_n"))), F.lit(0)).alias("test_rows"),
        F.sum(F.when(~tr, F.col("_m2") + F.col("_n") * dy * dy)).alias("_sst"),
    ]
    return centred.groupBy(*by).agg(*agg) if by else centred.agg(*agg)


def line_from_moments(reg: float = REG_PARAM, l1_ratio: float = L1_RATIO) -> tuple[Column, Column]:
    """Slope and intercept from the columns rows, _mx, _my (means) and _sxx, _syy, _sxy (centred sums)."""
    n = F.col("rows").cast("double")
    sx = F.sqrt(F.try_divide(F.col("_sxx"), n))
    sy = F.sqrt(F.try_divide(F.col("_syy"), n))
    cxy = F.try_divide(F.col("_sxy"), n)
    z = F.try_divide(cxy, sx)
    shrunk = F.greatest(F.abs(z) - F.lit(reg * l1_ratio), F.lit(0.0))
    denom = sx * (F.lit(1.0) + F.try_divide(F.lit(reg * (1.0 - l1_ratio)), sy))
    degenerate = (sx == 0) | (sy == 0)
    slope = F.when(degenerate, F.lit(0.0)).otherwise(F.signum(z) * F.try_divide(shrunk, denom))
    intercept = F.col("_my") - slope * F.col("_mx")
    return slope, intercept


def _metric_columns(n: Column, sse: Column, sst: Column) -> list[Column]:
    rmse = F.when(n > 0, F.sqrt(F.try_divide(sse, n.cast("double"))))
    r2 = F.when((n >= 2) & (sst > 0), F.lit(1.0) - F.try_divide(sse, sst))
    return [rmse.alias(S.RMSE), r2.alias(S.R2)]


def models_from_stats(stats: DataFrame, by: Sequence[str] = (), reg: float = REG_PARAM,
                      l1_ratio: float = L1_RATIO, line_by: DataFrame | None = None) -> DataFrame:
    """Fit and evaluate one trend per group from :func:`year_stats` summaries.

    Columns: ``by``, slope, intercept, rows (training rows), test_rows,
    model_rmse, model_r2 and usable (both sides non-empty). Slope and
    intercept are null without training rows. The test error of each group
    is summed per year from the test summaries: with the clipped prediction
    ``p`` of a year, ``SSE = sum(m2 + n * (mean - p)^2)``. With ``line_by``
    (one row of slope and intercept) the test rows are scored by that line
    instead of their group's own fit.
    """
    moments = _moments_from_stats(stats, by)
    slope, intercept = line_from_moments(reg, l1_ratio)
    fitted = moments.select(*by, F.when(F.col("rows") > 0, slope).alias("slope"),
                            F.when(F.col("rows") > 0, intercept).alias("intercept"),
                            "rows", "test_rows", "_sst")
    scorer = fitted if line_by is None else _attach(fitted.drop("slope", "intercept"), line_by, (),
                                                    ("slope", "intercept"), how="left", small=True)
    test = stats.filter(~F.col("_train"))
    keyed = _attach(test, scorer.select(*by, "slope", "intercept"), by, ("slope", "intercept"),
                    small=True)
    pred = clip_below(F.col("intercept") + F.col("slope") * F.col("_x"))
    err = F.col("_m2") + F.col("_n") * (F.col("_my") - pred) ** 2
    sse = (keyed.groupBy(*by).agg(F.sum(err).alias("_sse")) if by
           else keyed.agg(F.sum(err).alias("_sse")))
    evaluated = _attach(scorer, sse, by, ("_sse",), how="left", small=True)
    return evaluated.select(
        *by, "slope", "intercept", "rows", "test_rows",
        *_metric_columns(F.col("test_rows"), F.col("_sse"), F.col("_sst")),
        ((F.col("rows") > 0) & (F.col("test_rows") > 0)).alias("usable"))


def group_models(df: DataFrame, by: Sequence[str] = (), x: str = S.YEAR, y: str = S.REPORTED,
                 train: str = "is_train", reg: float = REG_PARAM,
                 l1_ratio: float = L1_RATIO, input_in_memory: bool = False) -> DataFrame:
    """Fit and evaluate one trend per group in a single pass over ``df``.

    The per-year summaries are checkpointed, so the rows are read once here;
    the models derived from them are small and cheap to recompute. When
    ``df`` is already held in memory the summaries are recomputed from it
    instead of being written out.
    """
    stats = year_stats(df, by, x, y, train)
    if not input_in_memory:
        stats = materialize(stats)
    return models_from_stats(stats, by, reg, l1_ratio)


def combine_stats(stats: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Roll :func:`year_stats` summaries up to coarser groups ``by``.

    Counts add up, means are count-weighted, and centred sums of squares
    combine with the spread of the finer groups' means around the new mean.
    """
    side = Window.partitionBy(*by, "_x", "_train")
    n = F.sum("_n").over(side)
    mean = F.sum(F.col("_n") * F.col("_my")).over(side) / n
    spread = stats.withColumn("_group_mean", mean)
    return spread.groupBy(*by, "_x", "_train").agg(
        F.sum("_n").alias("_n"), F.max("_group_mean").alias("_my"),
        F.sum(F.col("_m2") + F.col("_n") * (F.col("_my") - F.col("_group_mean")) ** 2).alias("_m2"))


def fit_from_stats(stats: DataFrame, by: Sequence[str] = (), reg: float = REG_PARAM,
                   l1_ratio: float = L1_RATIO) -> DataFrame:
    """Slope, intercept and training rows per group with training rows."""
    moments = _moments_from_stats(stats.filter(F.col("_train")), by)
    slope, intercept = line_from_moments(reg, l1_ratio)
    return (moments.filter(F.col("rows") > 0)
            .select(*by, slope.alias("slope"), intercept.alias("intercept"), "rows"))


def fit_trend(df: DataFrame, by: Sequence[str] = (), x: str = S.YEAR, y: str = S.REPORTED,
              train: str = "is_train", reg: float = REG_PARAM,
              l1_ratio: float = L1_RATIO) -> DataFrame:
    """Fit the elastic-net trend on the training rows, one row per group.

    Groups without training rows are absent. With a zero deviation of year
    or count the slope is 0 and the intercept is the mean count.
    Columns: ``by``, slope, intercept, rows (training rows).
    """
    stats = materialize(year_stats(df.filter(F.col(train)), by, x, y, train))
    return fit_from_stats(stats, by, reg, l1_ratio)


def _attach(df: DataFrame, table: DataFrame, by: Sequence[str], columns: Sequence[str],
            how: str = "inner", small: bool = False) -> DataFrame:
    """Attach per-group columns of ``table`` to the rows of ``df``.

    Without group columns ``table`` is a one-row model (a fitted line and
    its metrics): it is read once and its values become literals, as a
    fitted estimator's coefficients do, so nothing is joined.
    With group columns the per-group table is joined on the key. It is stored
    first, so that Spark knows its size and broadcasts it only when it is
    small; otherwise both sides are shuffled, and adaptive execution splits the
    partitions of hot groups.
    """
    if not by and small:
        # Both sides are small summaries: the one-row table is broadcast to
        # a join on a constant group key instead of being read eagerly.
        one = table.select(*columns).withColumn("_all", F.lit(0))
        return df.withColumn("_all", F.lit(0)).join(F.broadcast(one), "_all", how).drop("_all")
    if not by:
        rows = table.select(*columns).take(2)
        if len(rows) > 1:
            raise ValueError("a table attached without group columns must have one row")
        values = rows[0].asDict() if rows else {c: None for c in columns}
        types = dict(table.select(*columns).dtypes)
        return df.withColumns({c: F.lit(values[c]).cast(types[c]) for c in columns})
    side = table.select(*by, *columns)
    return df.join(side if small else stored_table(side, "models"), on=list(by), how=how)


def predict(df: DataFrame, model: DataFrame, by: Sequence[str] = (), x: str = S.YEAR,
            out: str = S.PREDICTED, floor: float | None = 0.0,
            keep_unscored: bool = False) -> DataFrame:
    """Score rows with their group's line, clipping negatives to ``floor``.

    Rows whose group has no model are dropped, or kept with a null
    prediction when ``keep_unscored`` is set.
    """
    joined = _attach(df, model, by, ("slope", "intercept"), how="left" if keep_unscored else "inner")
    if not by and not keep_unscored:
        joined = joined.filter(F.col("slope").isNotNull())
    line = F.col("intercept") + F.col("slope") * F.col(x).cast("double")
    value = clip_below(line, floor) if floor is not None else line
    return joined.withColumn(out, value).drop("slope", "intercept")


def holdout_metrics(scored: DataFrame, by: Sequence[str] = (), y: str = S.REPORTED,
                    p: str = S.PREDICTED, train: str = "is_train") -> DataFrame:
    """RMSE and R² of scored rows' predictions on their test rows, per group.

    ``model_r2 = 1 - SSE / SST`` may be negative; it is null when there are
    fewer than two test rows or the test counts are constant. Both metrics
    are null without test rows. Columns: ``by``, test_rows, model_rmse,
    model_r2.
    """
    test = scored.filter(~F.col(train))
    err = (F.col(y).cast("double") - F.col(p)) ** 2
    yy = F.col(y).cast("double")
    aggs = [F.count(F.lit(1)).alias("test_rows"), F.sum(err).alias("_sse"),
            (F.var_pop(yy) * F.count(F.lit(1))).alias("_sst")]
    agg = test.groupBy(*by).agg(*aggs) if by else test.agg(*aggs)
    return agg.select(*by, "test_rows", *_metric_columns(F.col("test_rows"), F.col("_sse"),
                                                         F.col("_sst")))


def fallback_predict(df: DataFrame, y: str = S.REPORTED, factor: float = FALLBACK_FACTOR) -> DataFrame:
    """The fallback rule: ``factor * y``, unclipped, with null metrics."""
    return df.withColumns({
        S.PREDICTED: F.col(y).cast("double") * F.lit(float(factor)),
        S.RMSE: F.lit(None).cast("double"),
        S.R2: F.lit(None).cast("double"),
        S.METHOD: F.lit(FALLBACK),
    })


def yearly_scores(stats: DataFrame, factor: float = FALLBACK_FACTOR) -> DataFrame:
    """Reported and predicted totals per year of one batch, as :func:`score_batch` would score its rows.

    ``stats`` are the batch's :func:`year_stats` without group columns. All rows
    of a year get the same prediction, so the rows themselves are not needed.
    Columns: year, reported_deaths and predicted_deaths (sums).
    """
    scored = _attach(stats, models_from_stats(stats), (), ("slope", "intercept", "usable"), small=True)
    line = clip_below(F.col("intercept") + F.col("slope") * F.col("_x"))
    total = F.when(F.col("usable"), F.col("_n") * line).otherwise(F.col("_sum") * F.lit(float(factor)))
    return scored.select(F.col("_x").cast("int").alias(S.YEAR), F.col("_sum").alias(S.REPORTED),
                         total.alias(S.PREDICTED))


def score_batch(df: DataFrame, by: Sequence[str] = (), x: str = S.YEAR, y: str = S.REPORTED,
                train: str = "is_train", reg: float = REG_PARAM, l1_ratio: float = L1_RATIO,
                factor: float = FALLBACK_FACTOR, input_is_stored: bool = False) -> DataFrame:
    """Score every row of each group end to end, with the fallback.

    For each group (the whole input when ``by`` is empty): fit on the group's
    training rows, predict every row (training rows included) clipped at 0,
    and attach the hold-out RMSE and R² of the group's test rows, with method
    'model'. When the group's training or test part is empty every row gets
    the fallback ``factor * y`` with null metrics and method 'fallback'.
    Adds predicted_deaths, model_rmse, model_r2 and method to the input.

    Only the per-year summaries that the models are built from are stored. The
    rows are read once for them and again when the scores are, so storage does
    not grow with the batch. ``input_is_stored`` says that the caller holds the
    rows in memory, and the summaries are then taken from there as needed.
    """
    models = group_models(df, by, x, y, train, reg, l1_ratio, input_in_memory=input_is_stored)
    carried = ("slope", "intercept", S.RMSE, S.R2, "usable")
    with_model = _attach(df, models, by, carried)
    usable = F.col("usable")
    line = clip_below(F.col("intercept") + F.col("slope") * F.col(x).cast("double"))
    fallback = F.col(y).cast("double") * F.lit(float(factor))
    return with_model.withColumns({
        S.PREDICTED: F.when(usable, line).otherwise(fallback),
        S.RMSE: F.when(usable, F.col(S.RMSE)),
        S.R2: F.when(usable, F.col(S.R2)),
        S.METHOD: F.when(usable, F.lit(MODEL)).otherwise(F.lit(FALLBACK)),
    }).drop("slope", "intercept", "usable")
