"""The report scope: listed entities, an inclusive year range, a minimum count."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendwatch import schema as S


def filter_entities(df: DataFrame, entities: Sequence[str] | None = None) -> DataFrame:
    """Keep rows of the listed entities; an empty list keeps every row."""
    if not entities:
        return df
    return df.filter(F.col(S.ENTITY).isin(list(entities)))


def filter_years(df: DataFrame, lo: int | None = None, hi: int | None = None) -> DataFrame:
    """Keep rows with ``lo <= year <= hi``; a null year never passes.

    A missing bound is the smallest (largest) year of the input, which keeps
    every non-null year, so no extra pass over the data is needed for it.
    """
    cond = F.col(S.YEAR).isNotNull()
    if lo is not None:
        cond = cond & (F.col(S.YEAR) >= F.lit(int(lo)))
    if hi is not None:
        cond = cond & (F.col(S.YEAR) <= F.lit(int(hi)))
    return df.filter(cond)


def filter_min_count(df: DataFrame, minimum: int = 0) -> DataFrame:
    """Keep rows with ``reported_deaths >= minimum``; nulls never pass."""
    return df.filter(F.col(S.REPORTED) >= F.lit(int(minimum)))


def report_scope(df: DataFrame, entities: Sequence[str] | None = None, lo: int | None = None,
                 hi: int | None = None, minimum: int = 0) -> DataFrame:
    """Apply the three report filters; the defaults keep every usable row."""
    return filter_min_count(filter_years(filter_entities(df, entities), lo, hi), minimum)


def first_entities(df: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` smallest distinct non-null entities (code-point order)."""
    return (df.select(S.ENTITY).filter(F.col(S.ENTITY).isNotNull()).distinct()
            .orderBy(S.ENTITY).limit(n))


def default_selection(df: DataFrame, n: int = 5) -> DataFrame:
    """Rows of the first ``n`` entities in sorted order, the default scope.

    The selected list has at most ``n`` rows, so it is broadcast to a semi
    join and the rows are never shuffled.
    """
    chosen = first_entities(df, n)
    return df.join(F.broadcast(chosen), on=S.ENTITY, how="left_semi")
