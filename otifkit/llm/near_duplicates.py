"""Group near-duplicate documents by consistent weighted sampling.

A document is the weighted set of its five-word shingles, with term frequency
times a damped inverse document frequency as weights: copies raise the document
frequency of what they share, so without damping a large group would be compared
by its edits alone.  Document frequencies are kept by hash in a table of fixed
size.  Improved consistent weighted sampling draws one
(shingle, level) pair per hash function so that two documents draw the same pair
with a probability equal to their weighted Jaccard similarity.  ``ROWS`` draws
make a band; documents that agree in one of ``BANDS`` bands are candidates.

Equal texts are one candidate.  A candidate pair is a link if the exact weighted
Jaccard similarity reaches ``SIMILARITY``; classes are the connected components.
The members of a bucket meet in one task, which compares every two that are not yet
linked through others and hands on one label for each member, not the pairs.  Larger
buckets are dealt to blocks that meet two by two; this step grows with the members
outside the bucket's largest class, times its size.

Words are runs of characters other than space and the controls from tab to
carriage return, with A-Z read as a-z.  Defined results: null texts are in no class but their own; other equal texts are
copies, with or without words; rows without an id are in no class; a text of fewer
than five words is one shingle; rows that share an id are one document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from otifkit.llm.tables import corpus_table
from otifkit.llm.textscan import Texts, as_long, list_column, mix, slices, windows
from otifkit.llm.toxicity import LOWER
from otifkit.operators.identity import connected_ids
from otifkit.operators.ordering import top_k_per_group
from otifkit.session import shared_dir

SHINGLE = 5
SIMILARITY = 0.8
BANDS, ROWS = 12, 4
FREQUENCY_BITS = 18
#: By how much the rarest shingle outweighs one without any rarity.
RARITY = 1 / 3
#: Members of a block and their distinct shingles in all, and the members of a larger bucket that visit all its blocks.
BLOCK, BLOCK_SHINGLES, LEADS = 2048, 1 << 22, 4
_ID_BITS = 32


def weighted_shingles(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each document in order: document, 32-bit shingle id, count."""
    starts, ends, first = texts.words()
    words = texts.word_hashes(starts, ends, fold=LOWER)
    doc = np.repeat(np.arange(len(texts)), np.diff(first))
    size = np.diff(first)
    hashes = windows(words, SHINGLE)
    full = np.arange(len(hashes)) + SHINGLE <= first[1:][doc[: len(hashes)]]
    keys = (doc[: len(hashes)][full].astype(np.uint64) << np.uint64(_ID_BITS)) | (hashes[full] >> np.uint64(64 - _ID_BITS))
    short = np.flatnonzero((size > 0) & (size < SHINGLE))
    tails = [int(windows(words[first[d] : first[d + 1]], size[d])[0]) >> (64 - _ID_BITS) for d in short]
    keys = np.concatenate([keys, (short.astype(np.uint64) << np.uint64(_ID_BITS)) | np.array(tails, dtype=np.uint64)])
    keys, count = np.unique(keys, return_counts=True)
    return (keys >> np.uint64(_ID_BITS)).astype(np.int64), keys & np.uint64((1 << _ID_BITS) - 1), count


def shingle_weights(docs: DataFrame) -> Broadcast:
    """Weights of shingles from 1 to 1 + ``RARITY`` by inverse document frequency, by the first bits of their id."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = np.zeros(1 << FREQUENCY_BITS, dtype=np.int64), 0
        for batch in batches:
            rows += batch.num_rows
            for texts in slices(batch.column("text")):
                _, shingle, _ = weighted_shingles(texts)
                held += np.bincount((shingle >> np.uint64(_ID_BITS - FREQUENCY_BITS)).astype(np.int64), minlength=len(held))
        used = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(used, -1)), pa.array(np.append(held[used], rows))], names=["place", "n"])

    table = docs.select("text").mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    place, n = table["place"].to_numpy(), table["n"].to_numpy()
    held = np.zeros(1 << FREQUENCY_BITS)
    held[place[place >= 0]] = n[place >= 0]
    total = n[place < 0].sum()
    rarity = np.log1p((total + 1) / (held + 1)) / np.log1p(total + 1)
    return docs.sparkSession.sparkContext.broadcast((1 + RARITY * rarity).astype(np.float32))


class WeightedSampler:
    """Improved consistent weighted sampling with random numbers from tables of 4096 values."""

    def __init__(self, size: int = BANDS * ROWS, seed: int = 11):
        random = np.random.default_rng(seed)
        self.gamma = random.gamma(2, 1, 4096).astype(np.float32)
        self.log_c = np.log(random.gamma(2, 1, 4096)).astype(np.float32)
        self.beta = random.random(4096).astype(np.float32)
        self.factors = random.integers(1, 1 << 63, size, dtype=np.uint64) | np.uint64(1)

    def sample(self, shingle: np.ndarray, weight: np.ndarray, begins: np.ndarray) -> np.ndarray:
        """For each document and hash function a value that names the drawn (shingle, level)."""
        base, log_weight = mix(shingle), np.log(weight).astype(np.float32)
        drawn = np.empty((len(begins), len(self.factors)), dtype=np.uint64)
        for k, factor in enumerate(self.factors):
            bits = base * factor
            gamma = self.gamma[bits >> np.uint64(52)]
            beta = self.beta[(bits >> np.uint64(40)) & np.uint64(4095)]
            level = np.floor(log_weight / gamma + beta)
            log_a = self.log_c[(bits >> np.uint64(28)) & np.uint64(4095)] - gamma * (level - beta + 1)
            # Shifted to be positive, a float's bits sort like the float; the low half names the draw.
            order = (log_a + np.float32(4096)).view(np.uint32).astype(np.uint64) << np.uint64(32)
            name = (bits >> np.uint64(32)) ^ (level.astype(np.int64).astype(np.uint64) * np.uint64(0x9E3779B1))
            drawn[:, k] = np.minimum.reduceat(order | (name & np.uint64(0xFFFFFFFF)), begins)
        return drawn & np.uint64(0xFFFFFFFF)


def band_keys(docs: DataFrame, weights: Broadcast) -> DataFrame:
    """(doc_id, size, bands): the number of distinct shingles and one key per band; no row for texts without words."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = WeightedSampler()
        for batch in batches:
            ids = batch.column("doc_id")
            for texts in slices(batch.column("text")):
                doc, shingle, count = weighted_shingles(texts)
                if not len(doc):
                    continue
                begins = np.flatnonzero(np.diff(doc, prepend=-1))
                weight = count * weights.value[(shingle >> np.uint64(_ID_BITS - FREQUENCY_BITS)).astype(np.int64)]
                drawn = sampler.sample(shingle, weight, begins)
                keys = np.zeros((len(begins), BANDS), dtype=np.uint64)
                for r in range(ROWS):
                    keys = mix(keys + drawn[:, r::ROWS] + np.uint64(r + 1))
                keys = mix(keys + np.arange(BANDS, dtype=np.uint64))
                size = np.diff(begins, append=len(doc))
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array(texts.first_row + doc[begins])), pa.array(size), list_column(keys.ravel().view(np.int64), np.full(len(begins), BANDS), pa.int64())],
                    names=["doc_id", "size", "bands"],
                )

    return docs.select("doc_id", "text").mapInArrow(scan, "doc_id long, size long, bands array<long>")


def shingle_sets(docs: DataFrame) -> DataFrame:
    """(doc_id, shingles): the distinct shingle ids in order, and their counts."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id")
            for texts in slices(batch.column("text")):
                doc, shingle, count = weighted_shingles(texts)
                sizes = np.bincount(doc, minlength=len(texts))
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(texts.first_row, len(texts)), list_column(shingle.astype(np.uint32).view(np.int32), sizes, pa.int32()), list_column(count.astype(np.int32), sizes, pa.int32())],
                    names=["doc_id", "shingles", "counts"],
                )

    return docs.select("doc_id", "text").mapInArrow(scan, "doc_id long, shingles array<int>, counts array<int>")


def candidate_groups(bands: DataFrame) -> DataFrame:
    """(key, doc_id, score, blocks): the members of buckets that hold more than one document.

    Copies that agree in several bands share as many buckets; of buckets with the same members, one is
    kept.  ``score`` is the number of members that a document meets in all its buckets, which is highest
    for the original of many copies.  A bucket of many or long texts is dealt to several ``blocks``.
    """
    rows = bands.select("doc_id", "size", F.explode("bands").alias("key"))
    members = [F.bit_xor(F.xxhash64(F.lit(seed), "doc_id")).alias(f"members_{seed}") for seed in (1, 2)]
    buckets = rows.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("size"), *members).where("n > 1")
    blocks = F.ceil(F.greatest(F.col("n") / BLOCK, F.col("size") / BLOCK_SHINGLES)).cast("int")
    kept = buckets.groupBy("n", "size", "members_1", "members_2").agg(F.min("key").alias("key")).select("key", "n", blocks.alias("blocks"))
    rows = rows.select("key", "doc_id").join(kept, "key").checkpoint()
    scores = rows.groupBy("doc_id").agg(F.sum("n").alias("score"))
    return rows.join(scores, "doc_id").select("key", "doc_id", "score", "blocks").checkpoint()


def joined_members(members: DataFrame, sets: DataFrame, weights: Broadcast, least: float = SIMILARITY) -> DataFrame:
    """(key, doc_id, label): members of a group that are linked, by any chain of similar pairs, get one label.

    ``members`` has key, a and b, which name the group, and doc_id, label and score.  Members that come
    with one label count as linked.  All others are compared, but for pairs that are linked by then.
    """

    def join(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        ids, label, score = (table[c].to_numpy().copy() for c in ("doc_id", "label", "score"))
        sizes = np.array([len(x) for x in table["shingles"]])
        shingles = np.concatenate([x.values.to_numpy() for x in table["shingles"]]).view(np.uint32)
        counts = np.concatenate([x.values.to_numpy() for x in table["counts"]])
        weight = weights.value[shingles >> (_ID_BITS - FREQUENCY_BITS)].astype(np.float64)
        begins = np.cumsum(sizes) - sizes
        names, place = np.unique(shingles, return_inverse=True)
        total, own = np.add.reduceat(counts * weight, begins), np.zeros(len(names), dtype=counts.dtype)

        def meet_all(i: int) -> None:
            mine = slice(begins[i], begins[i] + sizes[i])
            own[place[mine]] = counts[mine]
            shared = np.add.reduceat(np.minimum(own[place], counts) * weight, begins)
            own[place[mine]] = 0
            similar = shared >= (least - 1e-9) * (total + total[i] - shared)
            # The label of the member with the best score stands for the joined class.
            linked = np.isin(label, np.unique(label[similar | (label == label[i])]))
            label[linked] = label[linked][np.lexsort((ids[linked], -score[linked]))[0]]

        first = int(np.lexsort((ids, -score))[0])
        meet_all(first)
        for i in np.flatnonzero(label != label[first]):
            if label[i] != label[first]:
                meet_all(i)
        return pa.table({"key": table["key"], "doc_id": ids, "label": label})

    return members.join(sets, "doc_id").groupBy("key", "a", "b").applyInArrow(join, "key long, doc_id long, label long")


def bucket_labels(groups: DataFrame, sets: DataFrame, weights: Broadcast, least: float = SIMILARITY) -> DataFrame:
    """(doc_id, label): each member of a bucket with one that it is linked to, or itself.

    A bucket of one block is settled at once.  In a larger one, the members with the best scores visit all
    blocks first, so that most members soon have the label of one of them.  The rest then meet everyone
    outside their own label: every block of them meets every other block of the bucket in a group.
    """
    pick = lambda seed, blocks: F.pmod(F.xxhash64(F.lit(seed), "doc_id"), blocks).cast("int")
    leads = top_k_per_group(groups.where("blocks > 1"), ["key"], [F.col("score").desc(), F.col("doc_id")], LEADS)
    each_block = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("a")
    dealt = groups.select("key", pick(0, F.col("blocks")).alias("a"), "doc_id", "score").union(leads.select("key", each_block, "doc_id", "score")).distinct()
    found = joined_members(dealt.select("*", F.lit(0).alias("b"), F.col("doc_id").alias("label")), sets, weights, least).checkpoint()
    large = groups.where("blocks > 1").select("key", "doc_id", "score", "blocks")
    if large.isEmpty():
        return found.select("doc_id", "label")

    known = large.join(found.groupBy("key", "doc_id").agg(F.min("label").alias("label")), ["key", "doc_id"])
    most = known.groupBy("key", "label").agg(F.count(F.lit(1)).alias("n")).groupBy("key").agg(F.max_by("label", F.struct("n", "label")).alias("most"))
    known = known.join(most, "key").withColumn("rest", F.col("label") != F.col("most"))
    # Blocks of the rest come first; those of the largest class, below 0, never meet each other.
    known = known.withColumn("own", F.when(F.col("rest"), pick(1, F.col("blocks"))).otherwise(-1 - pick(1, F.col("blocks"))))
    others = F.when(F.col("rest"), F.sequence(-F.col("blocks"), F.col("blocks") - 1)).otherwise(F.sequence(F.lit(0), F.col("blocks") - 1))
    met = known.select("key", "doc_id", "label", "score", "own", F.explode(others).alias("other"))
    met = met.select("key", F.greatest("own", "other").alias("a"), F.least("own", "other").alias("b"), "doc_id", "label", "score")
    with_rest = known.where("rest").select("key", F.col("own").alias("a")).distinct()
    later = joined_members(met.join(with_rest, ["key", "a"], "left_semi"), sets, weights, least)
    return found.select("doc_id", "label").union(later.select("doc_id", "label"))


def near_duplicate_labels(docs: DataFrame, least: float = SIMILARITY) -> tuple[DataFrame, DataFrame]:
    """(doc_id, label) for texts with a link to a different one, and (doc_id, first_copy) for all documents."""
    shared_dir(docs.sparkSession)
    known = docs.where(F.col("doc_id").isNotNull()).select("doc_id", "text")
    weights = shingle_weights(known)
    copy = F.coalesce(F.sha2("text", 256), F.col("doc_id").cast("string")).alias("copy")
    copies = known.select("doc_id", copy).groupBy("copy").agg(F.min("doc_id").alias("first_copy"))
    members = known.select("doc_id", copy).join(copies, "copy").select("doc_id", "first_copy").distinct().checkpoint()
    single = members.where(F.col("doc_id") == F.col("first_copy")).select("doc_id")
    groups = candidate_groups(band_keys(known, weights).join(single, "doc_id", "left_semi").checkpoint())
    sets = shingle_sets(known.join(groups.select("doc_id").distinct(), "doc_id", "left_semi")).checkpoint()
    linked = bucket_labels(groups, sets, weights, least).where("doc_id <> label").distinct()
    # Both ends of a link are members of the label's group.
    edges = linked.union(linked.select("label", "label")).toDF("customer_id", "key").distinct()
    return connected_ids(edges).select(F.col("customer_id").alias("doc_id"), "label"), members


def near_duplicate_classes(docs: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """(doc_id, class_id, class_size): class_id is the smallest id of the class.

    A row for each row of ``docs``; without an id, class_id is null.
    """
    labels, members = near_duplicate_labels(docs, least)
    classed = members.join(labels.withColumnRenamed("doc_id", "first_copy"), "first_copy", "left").select("doc_id", F.coalesce("label", "first_copy").alias("class_id"))
    sizes = classed.groupBy("class_id").agg(F.count(F.lit(1)).alias("class_size"))
    found = classed.join(sizes, "class_id").select("doc_id", "class_id", "class_size")
    return docs.select("doc_id").join(found, "doc_id", "left").select("doc_id", "class_id", F.coalesce("class_size", F.lit(1)).alias("class_size"))


def document_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(corpus_table(spark, sf_dir, "documents"))
