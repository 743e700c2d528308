"""Arithmetic on predictions: clipping, relative error and the seeded split."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Seed and training share of the repeatable train/test split.
SPLIT_SEED = 42
TRAIN_PERCENT = 80


def clip_below(value: Column, floor: float = 0.0) -> Column:
    """Replace values under ``floor`` by ``floor``; null stays null."""
    return F.when(value < F.lit(floor), F.lit(float(floor))).otherwise(value)


def relative_error(predicted: Column, reported: Column) -> Column:
    """``|p - y| / y``; null when ``y`` is 0 or either side is null."""
    return F.try_divide(F.abs(predicted - reported), reported.cast("double"))


def train_flag(entity: Column, year: Column, seed: int = SPLIT_SEED,
               train_percent: int = TRAIN_PERCENT) -> Column:
    """True for training rows of the seeded split.

    The MD5 hex digest of ``seed|entity|year`` is computed; its first 8 hex
    digits, read as an unsigned integer, modulo 100 decide the side. The rule
    depends only on the row's own values, so it is the same under any
    partitioning, and equal (entity, year) pairs always share a side.
    """
    digest = F.md5(F.concat_ws("|", F.lit(str(seed)), entity, year.cast("string")))
    bucket = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % 100
    return bucket < F.lit(train_percent)
