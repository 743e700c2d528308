"""How likely an area is to report deaths in a coming year, learnt from all areas' histories."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendwatch import schema as S
from trendwatch.session import stored_table

#: Years that are predicted; the model learns from the years before them.
FIRST_YEAR = 2015
LAST_YEAR = 2025
RECENT_ROWS = 5
#: Rows that a history is thought to hold on top of its own, half of them with deaths.
PRIOR_ROWS = 2
REGULARISATION = 1e-3
AREA = (S.ENTITY, S.CODE)
FEATURES = ("area_odds", "recent_odds", "name_odds", "name_rows", "last_count")


def _log_odds(positive: Column, rows: Column) -> Column:
    """Log odds of deaths in a history; 0 without rows."""
    return F.log((positive + PRIOR_ROWS / 2) / (rows - positive + PRIOR_ROWS / 2))


def area_years(observations: DataFrame, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR) -> DataFrame:
    """Each area's observed years, and the years to predict that follow its first one.

    Columns: entity, code, year (bigint), reported_deaths and outbreak; the last
    two are null for years without a row.
    """
    year = F.col(S.YEAR).cast("bigint")
    seen = observations.select(*AREA, year.alias(S.YEAR), S.REPORTED)
    start = F.greatest(F.col("_first") + 1, F.lit(first_year))
    ahead = (seen.groupBy(*AREA).agg(F.min(S.YEAR).alias("_first")).filter(F.col("_first") < last_year)
             .select(*AREA, F.explode(F.sequence(start, F.lit(last_year).cast("bigint"))).alias(S.YEAR),
                     F.lit(None).cast("int").alias(S.REPORTED)))
    years = seen.unionByName(ahead).groupBy(*AREA, S.YEAR).agg(F.max(S.REPORTED).alias(S.REPORTED))
    return years.withColumn("outbreak", F.col(S.REPORTED) > 0)


def with_history(years: DataFrame) -> DataFrame:
    """Add ``FEATURES``, taken from earlier years only, and ``earlier``, the number of the area's earlier rows.

    Spellings of one name that differ in case or outer white space share the
    name's history, which helps areas with few rows of their own. It is summed
    per name and year before it is accumulated, so a name with very many codes
    does not gather its rows in one task.
    """
    named = years.withColumn("_name", F.lower(F.regexp_replace(S.ENTITY, r"(?U)^\s+|\s+$", "")))
    before = Window.partitionBy("_name").orderBy(S.YEAR).rowsBetween(Window.unboundedPreceding, -1)
    names = named.groupBy("_name", S.YEAR).agg(F.count("outbreak").alias("_n"), F.count_if("outbreak").alias("_k")).select(
        "_name", S.YEAR, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_name_rows"),
        F.coalesce(F.sum("_k").over(before), F.lit(0)).alias("_name_positive"))
    own = Window.partitionBy(*AREA).orderBy(S.YEAR)
    earlier = own.rowsBetween(Window.unboundedPreceding, -1)
    # Years without a row count for nothing, so the latest rows are kept as a list of the observed ones.
    seen = F.collect_list(F.when(F.col("outbreak").isNotNull(), F.col("outbreak").cast("int"))).over(earlier)
    histories = named.select(
        "*", F.count("outbreak").over(earlier).alias("earlier"), F.count_if("outbreak").over(earlier).alias("_positive"),
        F.last(S.REPORTED, ignorenulls=True).over(earlier).alias("_last"),
        F.slice(F.reverse(seen), 1, RECENT_ROWS).alias("_recent"))
    recent = F.aggregate("_recent", F.lit(0), lambda total, one: total + one)
    return histories.join(names, ["_name", S.YEAR]).select(
        *years.columns, "earlier", _log_odds(F.col("_positive"), F.col("earlier")).alias("area_odds"),
        _log_odds(recent, F.size("_recent")).alias("recent_odds"),
        _log_odds(F.col("_name_positive"), F.col("_name_rows")).alias("name_odds"),
        F.log1p(F.col("_name_rows").cast("double")).alias("name_rows"),
        F.log1p(F.greatest(F.coalesce("_last", F.lit(0)), F.lit(0)).cast("double")).alias("last_count"))


def fit_risk(training: DataFrame) -> Column:
    """The probability of an outbreak as a column over ``FEATURES``.

    If the training rows do not hold both outcomes there is nothing to tell
    apart, and the probability is their share of outbreaks, drawn towards one half.
    """
    rows, positive = training.agg(F.count("outbreak"), F.count_if("outbreak")).first()
    if positive in (0, rows):
        return F.lit((positive + PRIOR_ROWS / 2) / (rows + PRIOR_ROWS))
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(
        training.withColumn("label", F.col("outbreak").cast("double")))
    model = LogisticRegression(regParam=REGULARISATION, maxIter=50).fit(vectors.select("features", "label"))
    score = F.lit(float(model.intercept))
    for name, weight in zip(FEATURES, model.coefficients, strict=True):
        score += F.lit(float(weight)) * F.col(name)
    return 1 / (1 + F.exp(-score))


def outbreak_risk(observations: DataFrame, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR) -> DataFrame:
    """Risk of reported deaths for every year from ``first_year`` to ``last_year`` and area known before that year.

    ``observations`` has one row per (entity, code, year). A row's risk follows
    from earlier years' counts only, and the model from years before
    ``first_year``. Columns: entity, code, year, outbreak (null for a year without a row), risk.
    """
    rows = stored_table(with_history(area_years(observations, first_year, last_year)).filter("earlier > 0"), "area-histories")
    risk = fit_risk(rows.filter((F.col(S.YEAR) < first_year) & F.col("outbreak").isNotNull()))
    return rows.filter(F.col(S.YEAR).between(first_year, last_year)).select(
        *AREA, F.col(S.YEAR).cast("int").alias(S.YEAR), "outbreak", risk.alias("risk"))
