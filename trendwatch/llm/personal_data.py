"""Personal data by weak supervision, in Spark's own functions throughout.

Four kinds follow fixed patterns: email, ip, card and phone. Further
candidates (long codes and long numbers) get votes from simple labelers: the shape of the
value, lists of words before it, and the characters around it. Expectation
maximisation estimates how reliable each labeler is from the counts of vote
patterns, and its verdicts train a logistic classifier on the span's features.
Only such counts, bounded by the number of possible patterns, reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendwatch.llm.storage import stored
from trendwatch.llm.text import SCAN_BLOCK, let, scan

#: Base patterns in the order in which equal starts are listed. Repeats are possessive and starts
#: are anchored, which changes no match but keeps the search linear on very long runs.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Codes of at least 16 letters and digits with a digit among the first, or numbers of at least 9 digits.
CANDIDATE = r"(?<![A-Za-z0-9])(?:[0-9](?:[\x20-]?[0-9]){8,}+(?![A-Za-z0-9])|(?=[A-Za-z]{0,15}[0-9])[A-Za-z0-9_-]{16,}+)"
KINDS = [*PATTERNS, "secret", "number"]
CONTEXT = 24

PRIVATE_WORDS = "token|secret|password|passwd|pwd|key|auth|bearer|account|iban|card|passport|ssn|phone|tel|mobile"
PUBLIC_WORDS = "version|isbn|issn|doi|page|figure|commit|build|sha256|md5|http|https|www|id|order"


def spans(text: Column, pattern: str, before: int = 0) -> Column:
    """All matches of ``pattern`` from left to right: value, start, end (code points) and text before."""
    def located(matches: Column) -> Column:
        def placed(gaps: Column) -> Column:
            def step(at: Column, i: Column) -> tuple[Column, Column]:
                start = at + F.length(F.get(gaps, i))
                end = start + F.length(F.get(matches, i))
                return end, F.struct(F.get(matches, i).alias("value"), start.alias("start"), end.alias("end"),
                                     F.right(F.get(gaps, i), F.lit(before)).alias("before"))

            return scan(F.size(matches), SPAN, step)

        return F.when(F.size(matches) > 0, let(F.split(text, pattern, -1), placed)).otherwise(F.array().cast(f"array<{SPAN}>"))

    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), located)


SPAN = "struct<value: string, start: int, end: int, before: string>"
PLACE = "struct<start: int, rank: int, end: int>"


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """Whether a string of digits has a valid check digit."""
    def add(total: Column, i: Column) -> Column:
        digit = F.substring(number, -i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
        return total + digit - F.when(digit > 9, 9).otherwise(0)

    return F.aggregate(F.sequence(F.lit(1), F.length(number)), F.lit(0), add) % 10 == 0


def _valid(kind: str, span: Column) -> Column:
    if kind == "ip":
        parts = F.split(span["value"], r"\.")
        return F.forall(parts, lambda part: F.length(F.ltrim(part, F.lit("0"))) <= 3) & F.forall(
            parts, lambda part: F.right(part, F.lit(3)).cast("int") <= 255)
    count = F.length(digits(span["value"]))
    if kind == "card":
        return F.when(count.between(12, 19), passes_luhn(digits(span["value"]))).otherwise(F.lit(False))
    return count.between(9, 15) if kind == "phone" else F.lit(True)


def base_spans(text: Column) -> Column:
    """Spans of the four fixed kinds as an array of (start, rank, end), ordered; rank is the place in KINDS."""
    found = [_base_kind(text, rank, kind) for rank, kind in enumerate(PATTERNS)]
    needed = {0: F.contains(text, F.lit("@")), 3: F.contains(text, F.lit("+"))}
    none = F.array().cast(f"array<{PLACE}>")
    found = [F.when(needed[k], part).otherwise(none) if k in needed else part for k, part in enumerate(found)]
    return F.array_sort(F.concat(*found))


def _base_kind(text: Column, rank: int, kind: str) -> Column:
    valid = F.filter(spans(text, PATTERNS[kind]), lambda span: _valid(kind, span))
    return F.transform(valid, lambda span: _place(span, F.lit(rank)))


def _place(span: Column, rank: Column) -> Column:
    return F.struct(span["start"].alias("start"), rank.cast("int").alias("rank"), span["end"].alias("end"))


def _candidates(text: Column) -> Column:
    """Candidate spans with the labelers' votes (1 personal, -1 not, 0 no opinion) and the classifier's features."""
    def judge(span: Column) -> Column:
        value, before = span["value"], F.lower(span["before"])
        numeric = ~value.rlike("[A-Za-z]")
        count = F.length(digits(value))
        private, public = (before.rlike(rf"\b({words})\b[^a-z]*$") for words in (PRIVATE_WORDS, PUBLIC_WORDS))
        assigned, joined = before.rlike(r"[=:]\s*[\"']?$"), before.rlike(r"[/#@.&?-]$")
        vote = lambda yes, no: F.when(yes, 1).when(no, -1).otherwise(0)
        shape = vote(F.when(numeric, count.between(13, 19)).otherwise((count >= 4) & (F.length(value) >= 20)),
                     F.when(numeric, (count < 10) | (count > 19)).otherwise(~value.rlike("[0-9].*[A-Za-z].*[0-9]")))
        size = F.when(F.length(value) < 20, 0).when(F.length(value) < 36, 1).otherwise(2)
        return F.struct(
            span["start"].alias("start"), F.when(numeric, KINDS.index("number")).otherwise(KINDS.index("secret")).alias("rank"),
            span["end"].alias("end"),
            F.array(shape, vote(private, public), vote(assigned, joined)).alias("votes"),
            F.array(numeric.cast("int"), (size == 1).cast("int"), (size == 2).cast("int"), private.cast("int"),
                    public.cast("int"), assigned.cast("int"), joined.cast("int"),
                    (count * 2 > F.length(value)).cast("int")).alias("features"))

    return F.transform(spans(text, CANDIDATE, CONTEXT), judge)


def find_spans(documents: DataFrame, text: str = "text") -> DataFrame:
    """``documents`` with the columns ``base`` (certain spans) and ``candidates`` (voted on); null texts have none."""
    content = F.coalesce(F.col(text), F.lit(""))
    return documents.withColumns({"base": base_spans(content), "candidates": _candidates(content)})


@dataclass(frozen=True)
class SpanClassifier:
    """Logistic weights on the span features, the last one for the constant."""

    weights: tuple[float, ...]

    def accepts(self, features: Column) -> Column:
        score = F.lit(self.weights[-1])
        for k, weight in enumerate(self.weights[:-1]):
            score = score + F.get(features, F.lit(k)) * weight
        return score > 0


def label_reliabilities(votes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability that each vote pattern marks personal data, by expectation maximisation.

    Each labeler has a chance of every vote given the truth; votes are taken as
    independent given the truth. The start is the majority vote.
    """
    belief = 1 / (1 + np.exp(-2.0 * votes.sum(axis=1)))
    for _ in range(rounds):
        logs = np.zeros((len(votes), 2))
        for side, share in enumerate((1 - belief, belief)):
            weight = counts * share
            logs[:, side] = np.log(weight.sum() + 1)
            for labeler in votes.T:
                chance = np.array([weight[labeler == value].sum() + 1 for value in (-1, 0, 1)])
                logs[:, side] += np.log(chance / chance.sum())[labeler + 1]
        belief = 1 / (1 + np.exp(np.clip(logs[:, 0] - logs[:, 1], -50, 50)))
    return belief


def train_span_classifier(found: DataFrame) -> SpanClassifier:
    """Train on all candidates of ``find_spans``; without any, nothing is accepted."""
    patterns = (found.select(F.explode("candidates").alias("span"))
                .groupBy("span.votes", "span.features").agg(F.count("*").alias("n")).orderBy("votes", "features").collect())
    if not patterns:
        return SpanClassifier((0.0,) * 8 + (-1.0,))
    votes = np.array([row.votes for row in patterns])
    features = np.array([[*row.features, 1] for row in patterns], float)
    counts = np.array([row.n for row in patterns], float)
    belief = label_reliabilities(votes, counts)
    weights = np.zeros(features.shape[1])
    share = counts / counts.sum()
    for _ in range(2_000):
        error = belief - 1 / (1 + np.exp(-np.clip(features @ weights, -50, 50)))
        weights += features.T @ (share * error) - 1e-4 * weights
    return SpanClassifier(tuple(float(w) for w in weights))


def all_spans(classifier: SpanClassifier) -> Column:
    """Base spans and accepted candidates that overlap none of them, ordered, for rows of ``find_spans``."""
    accepted = F.filter("candidates", lambda span: classifier.accepts(span["features"]))

    def clear(found: Column) -> Column:
        def step(reach: Column, i: Column) -> tuple[Column, Column]:
            span, after = F.get(found, i), F.get(found, i + 1)
            base = span["rank"] < len(PATTERNS)
            # Candidates do not overlap each other, so of the later spans only the next one can reach into this one.
            free = (reach <= span["start"]) & F.coalesce(
                (after["rank"] >= len(PATTERNS)) | (after["start"] >= span["end"]), F.lit(True))
            return F.when(base, F.greatest(reach, span["end"])).otherwise(reach), F.when(base | free, span)

        return F.filter(scan(F.size(found), PLACE, step), lambda span: span.isNotNull())

    return let(F.array_sort(F.concat("base", F.transform(accepted, lambda span: _place(span, span["rank"])))), clear)


def count_of(found: Column, kind: str) -> Column:
    """Number of spans of one kind."""
    return F.size(F.filter(found, lambda span: span["rank"] == KINDS.index(kind))).cast("long")


def written(found: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", F.get(kinds, s["rank"]), s["start"], s["end"])), ",")


def redact(documents: DataFrame, text: str = "text") -> DataFrame:
    """``documents`` with personal data replaced by its kind in brackets, such as ``[email]``.

    Overlapping spans are replaced as one. Null texts stay null; all rows and columns are kept.
    """
    columns = documents.columns
    found = find_spans(documents.select(F.col(text).alias("text"), F.struct("*").alias("row")))
    classifier = train_span_classifier(found.select("candidates"))
    kinds = F.array(*map(F.lit, KINDS))

    def clean(spans: Column) -> Column:
        def disjoint(reach: Column, i: Column) -> tuple[Column, Column]:
            """The kind of each span that starts a new stretch, with the end of the stretch before it."""
            span = F.get(spans, i)
            return F.greatest(reach, span["end"]), F.when(span["start"] >= reach, F.struct(
                span["start"].alias("start"), span["rank"].alias("rank"), reach.alias("end")))

        def written_out(stretches: Column) -> Column:
            # A text is cut into blocks first, as every substring is counted off from the start of its string.
            def block(first: Column) -> Column:
                own = F.slice(stretches, first + 1, F.lit(SCAN_BLOCK))
                start, stop = F.get(stretches, first)["end"], F.element_at(own, -1)["start"]
                return let(F.substring(F.col("text"), start + 1, stop - start), lambda part: F.array_join(F.transform(
                    own, lambda s: F.concat(F.substring(part, s["end"] - start + 1, s["start"] - s["end"]),
                                            F.lit("["), F.get(kinds, s["rank"]), F.lit("]"))), ""))

            blocks = F.transform(F.sequence(F.lit(0), F.size(stretches) - 1, F.lit(SCAN_BLOCK)), block)
            rest = F.substring(F.col("text"), F.array_max(F.transform(spans, lambda s: s["end"])) + 1, F.length("text"))
            return F.concat(F.array_join(blocks, ""), rest)

        stretches = F.filter(scan(F.size(spans), PLACE, disjoint), lambda s: s.isNotNull())
        return F.when(F.size(spans) > 0, let(stretches, written_out)).otherwise(F.col("text"))

    cleaned = found.withColumn("cleaned", let(all_spans(classifier), clean))
    return cleaned.select(*[F.col("cleaned").alias(name) if name == text else F.col(f"row.{name}") for name in columns])


def personal_data_report(documents: DataFrame, text: str = "text") -> DataFrame:
    """Personal data of every document: doc_id, ``base`` and ``spans`` (arrays of start, rank, end)."""
    found = stored(find_spans(documents.select("doc_id", F.col(text).alias("text"))).drop("text"), "spans")
    return found.select("doc_id", "base", all_spans(train_span_classifier(found)).alias("spans"))
