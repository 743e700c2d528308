"""Column expressions on texts, built from Spark's own functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: ASCII white space; every other character belongs to a word.
SPACES = " \t\n\x0b\x0c\r"
SPACE_RUN = r"[\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, also where lambdas inside ``body`` use it."""
    return F.transform(F.array(value), body)[0]


#: Steps of a scan whose results are put together at once.
SCAN_BLOCK = 256


def scan(count: Column, kind: str, step: Callable[[Column, Column], tuple[Column, Column]]) -> Column:
    """The results of ``step(state, i)`` for i from 0 to ``count`` - 1, an array of SQL type ``kind``.

    A step returns the next state, an int that starts at 0, and a result.
    Results are gathered block by block: appending each to one long array would
    copy that array every time, and take quadratic time.
    """
    def gather(state: Column, steps: Column) -> Column:
        def one(done: Column, i: Column) -> Column:
            after, result = step(done["state"], i)
            return F.struct(after.cast("int").alias("state"), F.array_append(done["found"], result).alias("found"))

        return F.aggregate(steps, F.struct(state.alias("state"), F.array().cast(f"array<{kind}>").alias("found")), one)

    def block(done: Column, first: Column) -> Column:
        steps = F.sequence(first, F.least(first + SCAN_BLOCK, count) - 1)
        return let(gather(done["state"], steps), lambda part: F.struct(
            part["state"].alias("state"), F.array_append(done["blocks"], part["found"]).alias("blocks")))

    start = F.struct(F.lit(0).alias("state"), F.array().cast(f"array<array<{kind}>>").alias("blocks"))
    whole = F.aggregate(F.sequence(F.lit(0), count - 1, F.lit(SCAN_BLOCK)), start, block, lambda done: F.flatten(done["blocks"]))
    return F.when(count > 0, whole).otherwise(F.array().cast(f"array<{kind}>"))


def word_array(text: Column) -> Column:
    """The words of a text in order; an empty array for null."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), SPACE_RUN), lambda word: word != "")


def word_count(text: Column) -> Column:
    """Number of words of a text (long; null and empty texts have none)."""
    text = F.coalesce(text, F.lit(""))
    parts = F.size(F.split(text, SPACE_RUN))
    edges = (F.substring(text, 1, 1).isin(*SPACES).cast("int") + F.substring(text, -1, 1).isin(*SPACES).cast("int"))
    return F.when(text == "", F.lit(0)).otherwise(parts - edges).cast("long")
