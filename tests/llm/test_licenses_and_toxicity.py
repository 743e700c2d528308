"""Trained classifiers on small made-up texts, and the corpus pipeline from end to end."""

import numpy as np
import pyarrow as pa

import corpus_pipeline
from tests.llm.corpus import corpus, documents, prose
from trendwatch.llm.licenses import find_licenses, sample_paragraphs, train_license_model


def test_notices_are_found_and_prose_is_left_alone(spark):
    rows = corpus() + [
        (900, "some text\nReleased under the MIT License."), (901, "All rights reserved.\nmore"), (902, "license of the work"),
        (903, "x\nLicensed under the Apache License, Version 2.0\ny\nLicensed under the Apache License, Version 2.0."),
        (904, "The version of the work under this general agreement"), (None, "All rights reserved.")]
    docs = documents(spark, rows)
    result = find_licenses(docs, train_license_model(sample_paragraphs(docs))).collect()
    assert len(result) == len(rows)
    assert {r.doc_id: (r.license, r.notices) for r in result if r.license} == {
        900: ("mit", 1), 901: ("all-rights-reserved", 1), 903: ("apache-2.0", 2)}
    assert find_licenses(documents(spark, []), train_license_model([])).count() == 0


def labelled(count, seed):
    """Prose in which a made-up slur marks class 1; the second word list stands for another language."""
    texts = prose(count, seed, 80, 3000)
    labels = np.arange(count) % 3 == 0
    return [f"{text} grobnik{i % 7} {text[:40]}" if bad else text
            for i, (text, bad) in enumerate(zip(texts, labels, strict=True))], labels.astype(int)


def test_pipeline(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    before, columns = docs.count(), docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, folder), "stage")
        assert docs.columns == columns, name
        assert docs.count() > before / 2, name
    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert tokens.columns == [*[name for name in columns if name != "text"], "token_ids"]
    assert tokens.count() == docs.count()
