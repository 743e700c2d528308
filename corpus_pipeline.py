"""From raw documents to a tokenised training mix, one Spark job per stage.

Each stage is ``f(spark, docs, tables_dir) -> DataFrame``; its result is written
and read again as the next stage's ``docs``. All but the last return the columns
they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendwatch.llm.mixing import mix_sources
from trendwatch.llm.near_duplicates import near_duplicate_groups
from trendwatch.llm.personal_data import redact
from trendwatch.llm.storage import stored
from trendwatch.llm.text import word_count
from trendwatch.llm.tokens import encode_documents, read_model
from trendwatch.llm.toxicity import fit_classifier, toxicity_score
from trendwatch.sources.tables import read_table

#: Similarity in percent from which a document counts as a copy in training data.
COPY_PERCENT = 80


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents below the toxicity threshold; the classifier is trained on the labelled ones among ``docs``."""
    model = fit_classifier(docs, read_table(spark, tables_dir, "labels"))
    return docs.where(toxicity_score(spark, model, F.col("text")) < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest id."""
    dropped = near_duplicate_groups(docs, percent=COPY_PERCENT).where("not kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return redact(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the source mix takes them: not at all, once or twice.

    A document of which the mix takes a part is rounded to whole copies. Within
    each file, copies stand in the order of their slots in the mix, which
    interleaves the sources. Rows are told apart by a hash of id, source and
    text, so ids may be null or repeated; rows equal in all three are taken
    equally often. Texts without words are never taken.
    """
    identity = F.xxhash64("doc_id", "source", F.isnull("source"), "text")
    # Packed into one column, the documents' own columns cannot clash with the ones added here.
    rows = docs.select(identity.alias("key"), F.struct(*docs.columns).alias("row"))
    sizes, parts = mix_sources(rows.select("key", "row.source", "row.text"), word_count(F.col("text")), key="key")
    taken = parts.groupBy(F.col("doc_id").alias("key")).agg(
        F.sum("words").alias("words"), F.min("slot").alias("first"), F.min(F.when(F.col("turn") == 1, F.col("slot"))).alias("second"))
    size = sizes.groupBy(F.col("doc_id").alias("key")).agg(F.sum("size").alias("size"))
    places = F.slice(F.array("first", F.coalesce("second", "first")), 1, F.round(F.col("words") / F.col("size")).cast("int"))
    copies = taken.join(size, "key").select("key", places.alias("places")).where("size(places) > 0")
    return (rows.join(copies, "key").select("row", F.explode("places").alias("place"))
            .sortWithinPartitions("place").select("row.*"))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The mix as token ids: the columns of ``docs`` with ``token_ids`` in place of the text."""
    return encode_documents(docs, read_model())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("personal data", redact_personal_data),
    ("source mix", mix),
    ("tokens", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``tables_dir``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
