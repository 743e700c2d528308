"""Mixing sources to target weights with a low-discrepancy schedule."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendwatch.llm.storage import running_totals, stored

GOLDEN = 0.6180339887498949
BLOCK_WORDS = 256
BUCKET_ROWS = 10_000
SLOT_CHUNK = 1 << 16
CELLS = 4096


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (3, 1, 2), budget: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """How many words each source gives to the mix.

    Sources in code point order (null last) weigh ``weights``, repeating, and
    share ``budget`` times all words. No target exceeds ``most`` times its
    source's size; what is cut off is shared again by weight among the others.
    In ascending order of limit per weight, a source is at its limit as long
    as that is no more than an equal level over all sources from there on.
    Returns source_no, source, source_size, target.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    limits = (sources.withColumn("source_no", rank)
              .withColumn("weight", F.element_at(cycle, (F.col("source_no") - 1) % len(weights) + 1))
              .withColumn("limit", F.col("source_size") * most))
    order = Window.orderBy(F.col("limit") / F.col("weight"), "source_no")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onward = order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = ((F.sum("source_size").over(everything) * budget - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
             / F.sum("weight").over(onward))
    levels = limits.withColumn("level", level).withColumn("full", F.col("limit") <= F.col("level") * F.col("weight"))
    # The level of the first source below its limit holds for all that follow.
    common = F.min(F.when(~F.col("full"), F.struct(F.col("limit") / F.col("weight"), "source_no", "level"))
                   ).over(everything)["level"]
    return levels.withColumn("common", common).select(
        "source_no", "source", "source_size",
        F.when(F.col("full"), F.col("limit")).otherwise(F.col("common") * F.col("weight")).alias("target"))


def schedule(targets: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Which block of which source fills each slot of the mix: slot, source_no, block.

    Multiples of the golden ratio (modulo 1) fall evenly into the sources'
    shares of the unit interval at every stage of the mix; the k-th slot that
    falls to a source takes its k-th block. A source that is still some blocks
    short of its target at the end gets them in closing slots.
    """
    spark = targets.sparkSession
    upto = Window.orderBy("source_no").rowsBetween(Window.unboundedPreceding, 0)
    total = F.sum("target").over(Window.partitionBy())
    shares = (targets.where("target > 0").withColumn("blocks", F.ceil(F.col("target") / block_words))
              .withColumn("high", F.sum("target").over(upto) / total)
              .withColumn("low", F.col("high") - F.col("target") / total))
    slots = int((targets.agg(F.sum("target")).first()[0] or 0) // block_words)
    cells = shares.select("source_no", "blocks", "low", "high", F.explode(F.sequence(
        F.floor(F.col("low") * CELLS), F.floor(F.col("high") * CELLS))).alias("cell"))
    points = (spark.range(slots).withColumnRenamed("id", "slot")
              .withColumn("point", F.pmod(F.col("slot") * GOLDEN, F.lit(1.0)))
              .withColumn("cell", F.floor(F.col("point") * CELLS)))
    hits = stored(points.join(cells, "cell").where("point >= low and point < high").select(
        "slot", "source_no", "blocks", F.floor(F.col("slot") / SLOT_CHUNK).alias("chunk"), F.lit(1).alias("one")), "slots")
    ranked = running_totals(hits, ["source_no"], "chunk", [F.col("slot")], {"block": "one"})
    reached = hits.groupBy("source_no").agg(F.count("*").alias("done"))
    closing = (shares.join(reached, "source_no", "left").withColumn("done", F.coalesce("done", F.lit(0)))
               .where("done < blocks")
               .select("source_no", F.explode(F.sequence(F.col("done"), F.col("blocks") - 1)).alias("block"))
               .select((F.lit(slots) + F.row_number().over(Window.orderBy("block", "source_no")) - 1).alias("slot"),
                       "source_no", "block"))
    return ranked.where("block < blocks").select("slot", "source_no", "block").union(closing)


def mix_sources(documents: DataFrame, size: Column, block_words: int = BLOCK_WORDS,
                key: str = "doc_id", source: str = "source") -> tuple[DataFrame, DataFrame]:
    """Mix all documents to their sources' targets.

    Each source's documents are put in a repeatable random order, joined end
    to end, and cut into blocks of ``block_words`` words; after its last
    document a source starts again, so a target of up to twice its size is
    met by repeats. Returns the documents (doc_id, source_no, size,
    source_size, target) and the mix: one row per slot and document in it,
    with ``words`` taken, in the order of ``slot``. Null sources are one
    source; documents without words are never taken. Documents of a large
    source are spread over buckets of about ``BUCKET_ROWS`` rows.
    """
    sizes = stored(documents.select(F.col(key).alias("doc_id"), F.col(source).cast("string").alias("source"),
                                    size.cast("long").alias("size")), "sizes")
    targets = stored(source_targets(sizes), "targets")
    buckets = sizes.count() // BUCKET_ROWS + 1
    shuffled = F.xxhash64(F.lit("mix"), "doc_id")
    rows = stored(sizes.alias("d").join(targets.alias("t"), F.expr("d.source <=> t.source"))
                  .select("doc_id", "source_no", "size", "source_size", "target")
                  .withColumn("bucket", F.pmod(shuffled, F.lit(buckets))), "sources")
    placed = running_totals(rows.where("size > 0"), ["source_no"], "bucket", [shuffled, F.col("doc_id"), F.col("size")],
                            {"start": "size"})
    passes = (placed.withColumn("turn", F.explode(F.array(F.lit(0), F.lit(1))))
              .withColumn("start", F.col("start") + F.col("turn") * F.col("source_size"))
              .withColumn("end", F.least(F.col("start") + F.col("size"), F.round("target").cast("long")))
              .where("start < end"))
    parts = passes.select("doc_id", "source_no", "start", "end", "turn", F.explode(F.sequence(
        F.floor(F.col("start") / block_words), F.floor((F.col("end") - 1) / block_words))).alias("block"))
    words = (F.least(F.col("end"), (F.col("block") + 1) * block_words)
             - F.greatest(F.col("start"), F.col("block") * block_words))
    mix = parts.join(schedule(targets, block_words), ["source_no", "block"]).select(
        "slot", "doc_id", "source_no", "turn", F.col("start"), words.alias("words"))
    return rows.drop("bucket"), mix
