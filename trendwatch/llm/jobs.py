"""Corpus jobs: each reads a folder of Parquet tables and returns one row per document."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendwatch.llm.bpe import decode_bpe, encode_bpe, read_tokenizer
from trendwatch.llm.fingerprints import fingerprints_in_order
from trendwatch.llm.licenses import find_licenses, sample_paragraphs, train_license_model
from trendwatch.llm.mixing import mix_sources
from trendwatch.llm.near_duplicates import near_duplicate_groups
from trendwatch.llm.personal_data import PATTERNS, count_of, personal_data_report, written
from trendwatch.llm.quality import quality_report
from trendwatch.llm.repeated_text import remove_repeated_text
from trendwatch.llm.sharding import contiguous_shards
from trendwatch.llm.text import word_count
from trendwatch.llm.tokens import decode_tokens, encode_documents, read_model
from trendwatch.llm.toxicity import fit_classifier, toxicity_score
from trendwatch.sources.tables import read_table


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: doc_id, n_shingles, component_id, kept."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents"))


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes: doc_id, size, source_size, target, taken."""
    documents, mix = mix_sources(read_table(spark, tables_dir, "documents"), word_count(F.col("text")))
    taken = mix.groupBy("doc_id").agg(F.sum("words").alias("taken"))
    return documents.join(taken, "doc_id", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))


def document_shards(spark: SparkSession, tables_dir: str, shards: int = 40) -> DataFrame:
    """A shard of nearly equal bytes and a slot in it for each document.

    The size is the text's UTF-8 bytes plus 16 for the record. ``law`` names what
    the shards keep (equal bytes), so ``grown_shard``, the shard after adding
    one more to a keyed layout, is null.
    """
    documents = read_table(spark, tables_dir, "documents").select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("text_bytes"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"))
    return contiguous_shards(documents, F.col("text_bytes") + 16, shards).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures and the cascade's verdict on every document."""
    report = quality_report(read_table(spark, tables_dir, "documents"))
    base_failed = F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words")
    return report.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         base_failed.alias("base_failed"),
                         (~base_failed & F.col("failed_rule").isNull()).alias("kept"), "failed_rule")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A fingerprint of every document, compared with an edited text and with the next document."""
    return fingerprints_in_order(read_table(spark, tables_dir, "documents"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document from a classifier that never saw a fifth of the labels.

    Documents whose ``crc32(doc_id)`` is divisible by 5 are held out of training.
    """
    documents = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit_classifier(documents, read_table(spark, tables_dir, "labels").where(~held_out))
    scored = documents.select("doc_id", held_out.alias("held_out"), toxicity_score(spark, model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_tokens(spark: SparkSession, tables_dir: str, model_file: str | None = None) -> DataFrame:
    """Token ids of every document, decoded again to see that its text comes back (``restored``)."""
    model = read_model(model_file)
    documents = read_table(spark, tables_dir, "documents").select(
        "doc_id", "text", F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash"))
    encoded = encode_documents(documents, model)
    decoded = decode_tokens(spark, model, F.col("token_ids"))
    return encoded.select("doc_id", F.size("token_ids").alias("n_tokens"), "token_ids",
                          (F.xxhash64(decoded) == F.col("text_hash")).alias("restored"))


def bpe_tokens(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Digests of every document's BPE token ids and of the text that they decode to."""
    tokenizer = read_tokenizer(tokenizer_file)
    encoded = read_table(spark, tables_dir, "documents").select("doc_id", encode_bpe(spark, tokenizer, F.col("text")).alias("ids"))
    written = F.array_join(F.col("ids").cast("array<string>"), " ")
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(written, 256).alias("ids_sha256"),
                          F.sha2(decode_bpe(spark, tokenizer, F.col("ids")), 256).alias("decoded_sha256"))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of personal data in every document; places count code points, ends are exclusive."""
    report = personal_data_report(read_table(spark, tables_dir, "documents"))
    counts = [count_of(F.col("base"), kind).alias(f"n_{kind}") for kind in PATTERNS]
    return report.select("doc_id", *counts, F.sha2(written(F.col("base")), 256).alias("base_sha256"),
                         written(F.col("spans")).alias("spans"))


def repeated_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats earlier text, and a digest of what is left."""
    return remove_repeated_text(read_table(spark, tables_dir, "documents"), with_text=False).drop("kept_text")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licence notice of every document, if it has one."""
    documents = read_table(spark, tables_dir, "documents")
    return find_licenses(documents, train_license_model(sample_paragraphs(documents)))
