"""Mix sources to target weights by a splitting tree over blocks.

Every source gets a target in words.  Its documents fall into blocks by a keyed
hash, which is already a random permutation of them; the target takes whole
blocks in that order, and the last one in part, so that a source meets its
target to the word.  Sources whose target exceeds their size are read again.

The drawn blocks are dealt to output shards by a multivariate hypergeometric
splitting tree: a node knows how many blocks of each source its shards receive,
and draws without replacement how many of them go to its left half.  A node's
random numbers depend on the seed and the node only, so each shard walks down
from the root by itself and learns both how many blocks of a source it gets and
which ones, with no exchange between shards.  The plan has one number per
source and at most ``blocks`` rows per source, whatever the number of documents.

Defined results: null texts have no words and are never drawn; a null source is
a source of its own, ordered last; documents of no words take nothing; an empty
table gives an empty mix; repeated rows are separate documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from otifkit.llm.tables import corpus_table

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
TOTAL_SHARE = 1.5
MOST_READS = 2.0
BLOCKS = 1024
SHARDS = 64
#: Characters of text in a shard of a corpus that fills more than ``SHARDS`` of them, and blocks for each shard.
SHARD_CHARS, SHARD_BLOCKS = 1 << 26, 16
SEED = 17


def source_targets(sources: DataFrame, weights=WEIGHTS, share: float = TOTAL_SHARE, most: float = MOST_READS) -> DataFrame:
    """Words wanted of each source: ``sources`` has one row (source, source_size) each.

    ``slot`` numbers the sources in code point order; the weights repeat in that order.  No source gives more
    than ``most`` times its size; what it can't give is shared among the rest by
    weight.  That level is found by sorting sources by the share at which they
    run out: all before the level give their limit, all others weight x level.
    """
    ordered = Window.orderBy(F.col("source").isNull(), F.col("source"))
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").isNull(), F.col("source"))
    everything = Window.partitionBy()
    sized = (
        sources.withColumn("slot", F.row_number().over(ordered).cast("long"))
        .withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), ((F.col("slot") - 1) % len(weights)).cast("int")))
        .withColumn("limit", F.col("source_size") * F.lit(most))
        .withColumn("wanted", F.sum("source_size").over(everything) * F.lit(share))
        .withColumn("spent", F.coalesce(F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
        .withColumn("sharing", F.sum("weight").over(by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)))
        .withColumn("level", (F.col("wanted") - F.col("spent")) / F.col("sharing"))
    )
    runs_out = F.col("limit") <= F.col("weight") * F.col("level")
    level = F.max(F.when(~runs_out, F.col("level"))).over(everything)
    target = F.when(runs_out | level.isNull(), F.col("limit")).otherwise(F.col("weight") * level)
    return sized.select("source", "slot", "source_size", target.cast("double").alias("target"))


def shard_quotas(counts: np.ndarray, shard: int, shards: int, seed: int = SEED) -> tuple[np.ndarray, np.ndarray]:
    """First drawn block and number of blocks of each source for one shard."""
    low, high = 0, shards
    have, skipped = counts.astype(np.int64), np.zeros(len(counts), dtype=np.int64)
    while high - low > 1:
        middle = (low + high) // 2
        total = int(have.sum())
        random = np.random.default_rng([seed, low, high])
        left = random.multivariate_hypergeometric(have, total * (middle - low) // (high - low), method="marginals")
        if shard < middle:
            have, high = left, middle
        else:
            have, skipped, low = have - left, skipped + left, middle
    return skipped, have


def _dealt(plan: DataFrame, shards: int, seed: int) -> DataFrame:
    """(slot, draw) -> shard for every drawn block; a slot is a source's place in the plan."""
    deck = plan.agg(F.array_sort(F.collect_list(F.struct("slot", "draws"))).alias("deck"))
    tree = deck.select(F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), "deck")

    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shard, deck in zip(batch["shard"], batch["deck"]):
                slots = np.array([x["slot"] for x in deck], dtype=np.int64)
                first, count = shard_quotas(np.array([x["draws"] for x in deck], dtype=np.int64), shard, shards, seed)
                yield pd.DataFrame({"slot": slots, "first": first, "count": count, "shard": shard})[count > 0]

    dealt = tree.repartition(min(shards, 64), "shard").mapInPandas(walk, "slot long, first long, count long, shard int")
    return dealt.select("slot", F.explode(F.sequence(F.col("first"), F.col("first") + F.col("count") - 1)).alias("draw"), "shard")


def mix_sources(docs: DataFrame, size: Column, key: str = "doc_id", blocks: int = BLOCKS, shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """``docs`` with the reads that the mix makes of each row.

    Adds struct column ``_mix``: size, source_size, target (words), and reads, an
    array of (shard, words) with one entry for each time the row is drawn; words
    is below size only where a source's target ends inside the document.
    """
    order = F.xxhash64(F.lit(seed), F.col(key))
    base = docs.select(
        F.struct(*docs.columns).alias("_row"), F.col("source").cast("string").alias("source"), order.alias("_order"), F.col(key).alias("_key"),
        F.coalesce(size.cast("long"), F.lit(0)).alias("_size"), F.pmod(order, F.lit(blocks)).cast("int").alias("_block"),
    )
    named = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))  # a join key that null has too
    per_block = base.groupBy("source", "_block").agg(F.sum("_size").alias("words"))
    targets = source_targets(per_block.groupBy("source").agg(F.sum("words").alias("source_size")))
    before = Window.partitionBy("source").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    rounds = F.sequence(F.lit(0), F.lit(int(np.ceil(MOST_READS)) - 1))
    drawn = (
        per_block.withColumn("start", F.coalesce(F.sum("words").over(before), F.lit(0)))
        .withColumn("_source", named)
        .join(targets.withColumn("_source", named).drop("source"), "_source")
        .withColumn("round", F.explode(rounds))
        .withColumn("left", F.round("target").cast("long") - F.col("round") * F.col("source_size") - F.col("start"))
    )
    used = drawn.where((F.col("left") > 0) & (F.col("words") > 0))
    numbered = used.withColumn("draw", F.row_number().over(Window.partitionBy("slot").orderBy("round", "_block")).cast("long") - 1)
    placed = numbered.join(_dealt(numbered.groupBy("slot").agg(F.count(F.lit(1)).alias("draws")), shards, seed), ["slot", "draw"])
    reads = placed.groupBy("_source", "_block").agg(F.array_sort(F.collect_list(F.struct("round", "shard", "left"))).alias("draws"))
    plan = (
        drawn.where(F.col("round") == 0).select("_source", "_block", "source_size", "target").join(reads, ["_source", "_block"], "left")
    )
    inside = Window.partitionBy("_source", "_block").orderBy("_order", "_key").rowsBetween(Window.unboundedPreceding, -1)
    laid = base.withColumn("_source", named).withColumn("_start", F.coalesce(F.sum("_size").over(inside), F.lit(0)))
    taken = F.transform(
        F.coalesce(F.col("draws"), F.array().cast("array<struct<round:int,shard:int,left:bigint>>")),
        lambda d: F.struct(d["shard"].alias("shard"), F.least(F.col("_size"), d["left"] - F.col("_start")).alias("words")),
    )
    mixed = F.struct(F.col("_size").alias("size"), "source_size", "target", F.filter(taken, lambda d: d["words"] > 0).alias("reads"))
    return laid.join(plan, ["_source", "_block"]).select("_row.*", mixed.alias("_mix"))


def mixed_corpus(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: a row for each read, with its shard and ``mix_words``, shuffled inside the shard.

    Texts are always whole: where a target ends inside one, it is taken if that comes nearer to the
    target.  The number of shards grows with the corpus unless ``shards`` is given.  Input columns
    named like the added ones give way.
    """
    read = F.col("_read")
    docs = docs.drop("shard", "mix_words")
    if "shards" not in options:
        characters = docs.agg(F.sum(F.length("text"))).first()[0] or 0
        options["shards"] = max(SHARDS, -(-characters // SHARD_CHARS))
    options.setdefault("blocks", max(BLOCKS, SHARD_BLOCKS * options["shards"]))
    rows = mix_sources(docs, F.regexp_count("text", F.lit(WORD)), **options)
    rows = rows.withColumn("_read", F.explode("_mix.reads")).where(2 * read["words"] >= F.col("_mix.size"))
    out = rows.select(*docs.columns, read["shard"].alias("shard"), F.col("_mix.size").alias("mix_words"))
    return out.repartition("shard").sortWithinPartitions("shard", F.xxhash64("doc_id", "shard", "mix_words"))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words the mix takes of every document."""
    docs = corpus_table(spark, sf_dir, "documents")
    sized = docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).alias("size"))
    taken = F.aggregate("_mix.reads", F.lit(0).cast("long"), lambda total, read: total + read["words"])
    return mix_sources(sized, F.col("size")).select(
        "doc_id", "_mix.size", "_mix.source_size", "_mix.target", taken.alias("taken"), F.transform("_mix.reads", lambda r: r["shard"]).alias("shards")
    )
