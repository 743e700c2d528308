"""Licence notices found by a trained paragraph classifier.

A sparse logistic regression on word pairs and single words tells licence families and
ordinary paragraphs apart. It is trained on notice templates, with words left
out, against a bounded sample of paragraphs. A prediction counts if its
probability passes a threshold set on held-out paragraphs, and if the paragraph
holds most of the words of a template of that family. Scoring uses Spark's own
functions, and only on paragraphs with a word that a notice cannot do without.
"""

from __future__ import annotations

import random
import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Usual short notices of each family.
TEMPLATES = {
    "mit": ("Released under the MIT License.", "Licensed under the MIT License.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    "apache-2.0": ("Licensed under the Apache License, Version 2.0.", "Released under the Apache License 2.0.",
                   "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    "gpl": ("This work is licensed under the GNU General Public License, version 3.",
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            "General Public License as published by the Free Software Foundation"),
    "bsd": ("Released under the BSD License.", "Licensed under the BSD 3-Clause License.",
            "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    "cc-by-nc": ("Licensed under CC BY-NC 4.0.",
                 "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    "cc-by": ("Licensed under CC BY 4.0.",
              "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    "public-domain": ("This work is in the public domain.", "Dedicated to the public domain under CC0 1.0."),
    "all-rights-reserved": ("All rights reserved.", "Copyright. All rights reserved."),
}
FAMILIES = list(TEMPLATES)
WORD = "[a-z0-9][a-z0-9.+-]*[a-z0-9]|[a-z0-9]"
SAMPLE_DOCUMENTS = 500
SAMPLE_PARAGRAPHS = 5_000
VARIANTS = 12
SMALLEST_WEIGHT = 0.05
LEAST_OVERLAP = 0.6
#: Share of held-out ordinary paragraphs that may pass the threshold.
FALSE_ALARMS = 0.0


def terms(text: str) -> set[str]:
    """Single words and pairs of neighbouring words."""
    words = re.findall(WORD, text.lower())
    return {*words, *map(" ".join, zip(words, words[1:], strict=False))}


@dataclass(frozen=True)
class LicenseModel:
    """Weights by term and family against an ordinary paragraph, one bias per family, and the threshold.

    A paragraph without any of the ``telling`` words cannot pass as a notice.
    """

    weights: dict[str, tuple[float, ...]]
    bias: tuple[float, ...]
    threshold: float
    telling: tuple[str, ...]


def telling_words(weights: dict[str, tuple[float, ...]], bias: np.ndarray, common: Counter) -> tuple[str, ...]:
    """The words left when common ones go for as long as those alone cannot outweigh an ordinary paragraph."""
    words = {word for term in weights for word in term.split()}
    harmless: set[str] = set()
    for word in sorted(words, key=lambda word: (-common[word], word)):
        allowed = harmless | {word}
        reach = sum((np.maximum(values, 0) for term, values in weights.items() if allowed.issuperset(term.split())),
                    np.zeros(len(bias)))
        if (reach + bias < 0).all():
            harmless = allowed
    return tuple(sorted(words - harmless))


def train_license_model(paragraphs: list[str], seed: int = 1) -> LicenseModel:
    """Train on templates and ordinary ``paragraphs``; those that hold a whole template are left out."""
    rng = random.Random(seed)
    positive = []
    for family, notices in enumerate(TEMPLATES.values()):
        for notice in notices:
            words = notice.split()
            positive.append((notice, family))
            for _ in range(VARIANTS):
                positive.append((" ".join(word for word in words if rng.random() > 0.1), family))
    notices = [terms(notice) for family in TEMPLATES.values() for notice in family]
    ordinary = [found for found in map(terms, paragraphs) if not any(notice <= found for notice in notices)]
    held_out, ordinary = ordinary[::5], [found for k, found in enumerate(ordinary) if k % 5]
    vocabulary = {term: k for k, term in enumerate(sorted({term for text, _ in positive for term in terms(text)}))}

    def matrix(rows: list[set[str]]) -> np.ndarray:
        values = np.zeros((len(rows), len(vocabulary)))
        for k, row in enumerate(rows):
            values[k, [vocabulary[term] for term in row if term in vocabulary]] = 1
        return values

    features = matrix([terms(text) for text, _ in positive] + ordinary)
    target = np.zeros((len(features), len(FAMILIES) + 1))
    target[range(len(features)), [family for _, family in positive] + [len(FAMILIES)] * len(ordinary)] = 1
    weights, bias = np.zeros((len(vocabulary), len(FAMILIES) + 1)), np.zeros(len(FAMILIES) + 1)
    share = np.where(target[:, -1] == 1, 0.5 / max(len(ordinary), 1), 0.5 / len(positive))[:, None]

    def chances(values: np.ndarray) -> np.ndarray:
        scores = values @ weights + bias
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True)

    for _ in range(600):
        error = share * (target - chances(features))
        weights += 4 * features.T @ error
        weights = np.sign(weights) * np.maximum(np.abs(weights) - 4e-4, 0)
        bias += 4 * error.sum(axis=0)
    weights -= weights[:, -1:]
    bias -= bias[-1]
    weights[np.abs(weights) < SMALLEST_WEIGHT] = 0
    false = np.sort(1 - chances(matrix(held_out))[:, -1])[::-1]
    allowed = false[min(int(FALSE_ALARMS * len(false)), len(false) - 1)] if len(false) else 0.0
    found = {term: tuple(weights[k, :-1]) for term, k in vocabulary.items() if weights[k, :-1].any()}
    return LicenseModel(found, tuple(bias[:-1]), float(min(max(allowed, 0.5), 0.95)),
                        telling_words(found, bias[:-1], Counter(term for row in ordinary for term in row)))


def sample_paragraphs(documents: DataFrame, text: str = "text") -> list[str]:
    """Lines of a bounded, repeatable sample of documents."""
    texts = documents.select("doc_id", F.col(text).alias("text")).where("text is not null")
    chosen = texts.orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCUMENTS)
    lines = chosen.select(F.explode(F.split("text", "\n")).alias("line")).where("line <> ''")
    return [row.line for row in lines.orderBy(F.xxhash64("line"), "line").limit(SAMPLE_PARAGRAPHS).collect()]


def find_licenses(documents: DataFrame, model: LicenseModel, text: str = "text") -> DataFrame:
    """Licence family of each document: doc_id, license, probability, overlap and notices.

    ``license`` is the family of the likeliest confirmed paragraph (a line of the
    text), ``overlap`` the share of its closest template's words in it, and
    ``notices`` the number of confirmed paragraphs. Documents without one,
    null and empty texts included, have a null licence and 0 notices. Rows that
    share a doc_id share their result.
    """
    spark = documents.sparkSession
    alarm = "(?i)(?<![a-z0-9])(?:" + "|".join(map(re.escape, model.telling)) + ")(?![a-z0-9])"
    lines = (documents.select("doc_id", F.col(text).alias("text")).where("doc_id is not null")
             .where(F.col("text").rlike(alarm))
             .select("doc_id", F.posexplode(F.split("text", "\n")).alias("line", "text")).where(F.col("text").rlike(alarm)))
    words = F.regexp_extract_all(F.lower("text"), F.lit(f"({WORD})"), F.lit(1))
    pairs = F.transform(F.sequence(F.lit(0), F.size("words") - 2), lambda i: F.concat_ws(
        " ", F.get("words", i), F.get("words", i + 1)))
    found = lines.withColumn("words", words).where("size(words) > 0").withColumn(
        "terms", F.array_distinct(F.when(F.size("words") > 1, F.concat("words", pairs)).otherwise(F.col("words"))))
    columns = [f"w{k}" for k in range(len(FAMILIES))]
    weights = spark.createDataFrame([(term, *map(float, values)) for term, values in model.weights.items()],
                                    "term string, " + ", ".join(f"{c} double" for c in columns))
    scored = (found.select("doc_id", "line", "words", F.explode("terms").alias("term")).join(F.broadcast(weights), "term")
              .groupBy("doc_id", "line").agg(F.first("words").alias("words"), *[F.sum(c).alias(c) for c in columns]))
    odds = [F.exp(F.col(c) + bias) for c, bias in zip(columns, model.bias, strict=True)]
    total = sum(odds, F.lit(1.0))
    best = F.array_max(F.array(*[F.struct((odd / total).alias("probability"), F.lit(name).alias("license"))
                                 for odd, name in zip(odds, FAMILIES, strict=True)]))
    templates = F.create_map(*[F.lit(value) if isinstance(value, str) else F.array(*[
        F.array(*map(F.lit, sorted(set(re.findall(WORD, notice.lower()))))) for notice in value])
        for pair in TEMPLATES.items() for value in pair])
    overlap = F.array_max(F.transform(F.element_at(templates, F.col("best.license")), lambda notice: F.size(
        F.array_intersect(notice, F.col("words"))) / F.size(notice)))
    confirmed = (scored.withColumn("best", best).withColumn("overlap", overlap)
                 .where((F.col("best.probability") >= model.threshold) & (F.col("overlap") >= LEAST_OVERLAP)))
    first = F.max(F.struct("best.probability", "overlap", "best.license")).alias("top")
    by_document = confirmed.groupBy("doc_id").agg(first, F.count("*").alias("notices"))
    return documents.select("doc_id").join(by_document, "doc_id", "left").select(
        "doc_id", "top.license", "top.probability", "top.overlap", F.coalesce("notices", F.lit(0)).alias("notices"))
