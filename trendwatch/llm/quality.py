"""Quality rules as a short-circuit cascade, cheapest rejection first."""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendwatch.llm.storage import stored
from trendwatch.llm.text import SPACES, let, word_array

SYMBOLS = "#*$%&|<>"
INDEX_BITS = 31
SAMPLE_ROWS = 2_000


def repeated_window_words(words: Column) -> Column:
    """Words that lie in a window of three words found at least twice in the text.

    Windows are hashed, hashes are sorted with their positions packed into the
    low bits, and neighbours that agree are compared again on all 64 bits.
    """
    def positions(windows: Column) -> Column:
        packed = F.sort_array(F.transform(windows, lambda h, i: F.shiftleft(h, INDEX_BITS).bitwiseOR(i.cast("long"))))

        def likely(ordered: Column) -> Column:
            top = lambda k: F.shiftright(F.get(ordered, k), INDEX_BITS)
            same = F.filter(F.sequence(F.lit(0), F.size(ordered) - 1), lambda k: F.coalesce(
                top(k) == top(k - 1), F.lit(False)) | F.coalesce(top(k) == top(k + 1), F.lit(False)))
            return F.transform(same, lambda k: F.get(ordered, k).bitwiseAND((1 << INDEX_BITS) - 1).cast("int"))

        def certain(pairs: Column) -> Column:
            same = lambda x, k: F.coalesce(x["h"] == F.get(pairs, k)["h"], F.lit(False))
            return F.transform(F.filter(pairs, lambda x, k: same(x, k - 1) | same(x, k + 1)), lambda x: x["i"])

        chosen = let(packed, likely)
        return let(F.array_sort(F.transform(chosen, lambda i: F.struct(F.get(windows, i).alias("h"), i.alias("i")))),
                   certain)

    def covered(found: Column) -> Column:
        return F.size(F.array_union(F.array_union(found, F.transform(found, lambda i: i + 1)),
                                    F.transform(found, lambda i: i + 2)))

    def count(hashes: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(hashes) - 3)
        windows = F.transform(starts, lambda i: F.xxhash64(
            F.get(hashes, i), F.get(hashes, i + 1), F.get(hashes, i + 2)))
        return F.when(F.size(hashes) < 4, F.lit(0)).otherwise(let(let(windows, positions), covered))

    return let(F.transform(words, lambda word: F.xxhash64(word)), count).cast("long")


def text_measures(text: Column, words: Column | None = None) -> dict[str, Column]:
    """Counts on one text that rules refer to; pass ``words`` where the word array is already a column."""
    text = F.coalesce(text, F.lit(""))
    words = word_array(text) if words is None else words
    filled = F.filter(F.split(text, "\n"), lambda line: F.translate(line, SPACES, "") != "")
    without = lambda characters: F.length(F.translate(text, characters, ""))
    return {
        "n_words": F.size(words).cast("long"),
        "word_chars": without(SPACES).cast("long"),
        "n_symbols": (F.length(text) - without(SYMBOLS)).cast("long"),
        "n_exclamations": (F.length(text) - without("!")).cast("long"),
        "n_lines": F.size(filled).cast("long"),
        "n_dup_lines": let(filled, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))).cast("long"),
        "n_repeat_words": repeated_window_words(words),
    }


@dataclass(frozen=True)
class Rule:
    """A text fails the rule where ``fails``, given the measures by name, is true."""

    name: str
    fails: Callable[[dict[str, Column]], Column]


#: A text must pass all rules. The limits leave prose of any language alone.
RULES = (
    Rule("too_short", lambda m: m["n_words"] < 50),
    Rule("repetitive", lambda m: 100 * m["n_repeat_words"] > 50 * m["n_words"]),
    Rule("symbols", lambda m: 5 * m["n_symbols"] > m["n_words"]),
    Rule("repeated_lines", lambda m: 2 * m["n_dup_lines"] > m["n_lines"]),
    Rule("shouting", lambda m: 2 * m["n_exclamations"] > m["n_words"]),
    Rule("word_length", lambda m: m["word_chars"] > 25 * m["n_words"]),
)


def order_rules(documents: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text",
                sample_rows: int = SAMPLE_ROWS) -> tuple[Rule, ...]:
    """Rules by rejections per second, highest first, measured on at most ``sample_rows`` texts.

    The order decides how soon a text is rejected, never whether it is.
    """
    sample = stored(documents.select(F.col(text).alias("text")).limit(sample_rows), "rule-sample")
    measures = text_measures(F.col("text"))
    worth = {}
    for rule in rules:
        began = time.monotonic()
        rejected, rows = sample.agg(F.count_if(rule.fails(measures)), F.count("*")).first()
        worth[rule.name] = (rejected + 0.5) / (rows + 1) / (time.monotonic() - began)
    return tuple(sorted(rules, key=lambda rule: -worth[rule.name]))


def first_failed_rule(rules: tuple[Rule, ...], measures: dict[str, Column]) -> Column:
    """Name of the first of ``rules`` that a text fails, null where it passes all.

    ``CASE`` stops at the first rule that holds, so with the measures of
    ``text_measures`` a rejected text never reaches the rules behind it.
    """
    verdict = F.when(rules[0].fails(measures), F.lit(rules[0].name))
    for rule in rules[1:]:
        verdict = verdict.when(rule.fails(measures), F.lit(rule.name))
    return verdict


def passing(documents: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text") -> DataFrame:
    """The documents that pass all rules; null texts count as empty and so fail as too short."""
    ordered = order_rules(documents, rules, text)
    return documents.where(first_failed_rule(ordered, text_measures(F.col(text))).isNull())


def quality_report(documents: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text") -> DataFrame:
    """All measures of every document with the first rule it fails (``failed_rule``, null if none).

    Returns doc_id, the measures and failed_rule. Null and empty texts have no words.
    """
    ordered = order_rules(documents, rules, text)
    words = documents.select("doc_id", F.col(text).alias("text"), word_array(F.col(text)).alias("words"))
    measures = text_measures(F.col("text"), F.col("words"))
    measured = words.select("doc_id", *[column.alias(name) for name, column in measures.items()])
    return measured.withColumn("failed_rule", first_failed_rule(ordered, {name: F.col(name) for name in measures}))
