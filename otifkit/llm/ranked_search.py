"""Rank all documents for text queries with a hybrid of term- and document-at-a-time search.

Documents are scanned once into shards, each an inverted index of the words that
some query uses.  Which words those are is told by a bitmap of fixed size, so
neither the queries nor their vocabulary pass through the driver.  Queries are
dealt to blocks, and every shard meets every block in a group of its own, which
holds only the posting lists that the block's queries use.

Within a shard, the short posting lists of a query are added up term by term into
one list of accumulators.  That list then takes part in document-at-a-time search
like a posting list with a known largest score.  Ranges of documents are read from
the lists that a document needs to be in to reach the k best so far; the other,
longer lists are only looked up for documents that can still reach them.

A document's score for a query sums ``weight * part`` over the query's words,
repeats included, in whole numbers: weight is 1000 times the logarithm of
(2 N + 2) / (2 df + 1), rounded down, and part grows with the word's share of the
document and levels off (``SATURATION``, ``LENGTH_SHARE``).

Words are runs of letters, digits and characters outside ASCII, with A-Z read as
a-z.  Defined results: null texts and texts without words match nothing and count
nowhere; every row of the queries is a query of its own, and so is every row of
the documents, so repeated rows give repeated results; equal scores are ranked by
document id, rows without an id first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from otifkit.llm.tables import corpus_table
from otifkit.llm.textscan import Texts, as_long, list_column, slices, spread
from otifkit.llm.toxicity import LOWER
from otifkit.operators.ordering import top_k_per_group
from otifkit.session import shared_dir

#: Bytes that end a word: all of ASCII but digits and letters.
BREAKS = np.array([b < 0x80 and not chr(b).isalnum() for b in range(256)])
#: How slowly repeats of a word level off, in thousandths per hundredth of a document's length factor.
SATURATION = 12
#: The percentage of a document's length factor that follows its length.
LENGTH_SHARE = 25
BITMAP_BITS = 22
#: A shard is complete once it holds this many postings or documents.
SHARD_POSTINGS, SHARD_DOCS = 1 << 21, 1 << 16
#: Queries in a block, postings of a query that are added up first, and documents in a range.
BLOCK_QUERIES, SHORT_POSTINGS, RANGE_DOCS = 256, 4096, 8192
INDEX = "shard long, word long, places array<int>, counts array<int>, ids array<long>"


def word_hashes(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word, and the number of words in each document."""
    starts, ends, first = texts.words(BREAKS)
    return texts.word_hashes(starts, ends, fold=LOWER), np.diff(first)


def query_words(queries: DataFrame) -> DataFrame:
    """(query, word, times): the words of each row's ``text``; ``query`` is any column of longs."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch.column("text")):
                words, sizes = word_hashes(texts)
                rows = batch.column("query").take(pa.array(texts.first_row + spread(sizes)))
                yield pa.RecordBatch.from_arrays([rows, as_long(words)], names=["query", "word"])

    return queries.mapInArrow(scan, "query long, word long").groupBy("query", "word").agg(F.count(F.lit(1)).alias("times"))


def word_bitmap(words: DataFrame) -> np.ndarray:
    """True at the first bits of the hash of every word in use; one array of fixed size."""
    place = F.shiftrightunsigned("word", 64 - BITMAP_BITS) + 1
    parts = words.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    used = np.zeros(1 << BITMAP_BITS, dtype=bool)
    for bucket, bits in parts.collect():
        bits = np.unpackbits(np.frombuffer(bits, dtype=np.uint8), bitorder="little")
        used[(bucket - 1) * len(bits) : bucket * len(bits)] = bits
    return used


def posting_lists(docs: DataFrame, words: DataFrame) -> DataFrame:
    """The shards' inverted indexes: ``places`` of documents in the shard and how often each holds the word.

    A further row of each shard, without a word, has its documents' ids in
    ascending order and their numbers of words.
    """
    used = docs.sparkSession.sparkContext.broadcast(word_bitmap(words))

    def shard_rows(number: int, ids: list, sizes: list, keys: list, counts: list, owners: list) -> pa.RecordBatch:
        ids, sizes = pa.concat_arrays(ids), np.concatenate(sizes)
        order = pa.compute.sort_indices(ids, null_placement="at_start").to_numpy()
        place = np.empty(len(order), dtype=np.int64)
        place[order] = np.arange(len(order))
        keys, counts, place = np.concatenate(keys), np.concatenate(counts), place[np.concatenate(owners)]
        sort = np.lexsort((place, keys))
        keys, counts, place = keys[sort], counts[sort], place[sort]
        begins = np.flatnonzero(np.diff(keys, prepend=~keys[:1])) if len(keys) else np.empty(0, dtype=np.int64)
        lengths = np.diff(begins, append=len(keys))
        none = np.zeros(len(begins), dtype=np.int64)
        return pa.RecordBatch.from_arrays([
            pa.array(np.full(len(begins) + 1, number)),
            pa.concat_arrays([as_long(keys[begins]), pa.nulls(1, pa.int64())]),
            list_column(place, np.append(lengths, 0), pa.int32()),
            list_column(np.append(counts, sizes[order]), np.append(lengths, len(order)), pa.int32()),
            pa.ListArray.from_arrays(pa.array(np.append(np.append(none, 0), len(order)).astype(np.int32)), ids.take(pa.array(order))),
        ], names=["shard", "word", "places", "counts", "ids"])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        number, held = TaskContext.get().partitionId() << 32, ([], [], [], [], [])
        n_docs = n_postings = 0
        for batch in batches:
            for texts in slices(batch.column("text")):
                words, sizes = word_hashes(texts)
                doc = spread(sizes)
                wanted = used.value[(words >> np.uint64(64 - BITMAP_BITS)).astype(np.int64)]
                words, doc = words[wanted], doc[wanted]
                order = np.lexsort((words, doc))
                words, doc = words[order], doc[order]
                new = np.flatnonzero((np.diff(words, prepend=~words[:1]) != 0) | (np.diff(doc, prepend=-1) != 0))
                some = np.flatnonzero(sizes)
                renumbered = np.cumsum(sizes > 0) - 1
                held[0].append(batch.column("doc_id").take(pa.array(texts.first_row + some)))
                held[1].append(sizes[some])
                held[2].append(words[new])
                held[3].append(np.diff(new, append=len(words)))
                held[4].append(n_docs + renumbered[doc[new]])
                n_docs, n_postings = n_docs + len(some), n_postings + len(new)
                if n_postings >= SHARD_POSTINGS or n_docs >= SHARD_DOCS:
                    yield shard_rows(number, *held)
                    number, held, n_docs, n_postings = number + 1, ([], [], [], [], []), 0, 0
        if n_docs:
            yield shard_rows(number, *held)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, INDEX)


def best_places(lists: list[tuple[np.ndarray, np.ndarray]], k: int, n_docs: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and scores of the k highest sums over ``lists`` of (places ascending, scores above 0), best first.

    Equal sums are ranked by place.
    """
    lists = sorted(lists, key=lambda item: len(item[0]))
    short = int(np.searchsorted(np.cumsum([len(places) for places, _ in lists]), SHORT_POSTINGS, side="right"))
    if short > 1:
        places, member = np.unique(np.concatenate([p for p, _ in lists[:short]]), return_inverse=True)
        sums = np.zeros(len(places), dtype=np.int64)
        np.add.at(sums, member, np.concatenate([s for _, s in lists[:short]]))
        lists = [(places, sums), *lists[short:]]
    lists.sort(key=lambda item: item[1].max())
    reach = np.cumsum([scores.max() for _, scores in lists])
    top_places, top = np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
    least = 0
    for begin in range(0, n_docs, RANGE_DOCS):
        # A document that is only in lists before ``needed`` can't get above ``least``.
        needed = int(np.searchsorted(reach, least, side="right"))
        if needed == len(lists):
            break
        sums = np.zeros(min(RANGE_DOCS, n_docs - begin), dtype=np.int64)
        for places, scores in lists[needed:]:
            low, high = np.searchsorted(places, (begin, begin + RANGE_DOCS))
            sums[places[low:high] - begin] += scores[low:high]
        found = np.flatnonzero(sums)
        sums, found = sums[found], found + begin
        for (places, scores), bound in zip(lists[:needed][::-1], reach[:needed][::-1]):
            able = sums + bound > least
            sums, found = sums[able], found[able]
            at = np.minimum(np.searchsorted(places, found), len(places) - 1)
            sums = sums + np.where(places[at] == found, scores[at], 0)
        able = sums > least
        top_places, top = np.append(top_places, found[able]), np.append(top, sums[able])
        order = np.lexsort((top_places, -top))[:k]
        top_places, top = top_places[order], top[order]
        least = int(top[-1]) if len(top) == k else 0
    return top_places, top


def ranked_documents(docs: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """``queries`` less its text, with rank, doc_id and score: the k highest scores above 0 of each query row.

    Columns of ``queries`` with one of these names give way; no other column of ``docs`` is read.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    named = queries.withColumn("_query", F.monotonically_increasing_id()).checkpoint()
    blocks = max(1, -(-named.count() // BLOCK_QUERIES))
    asked = query_words(named.select(F.col("_query").alias("query"), "text")).withColumn("block", F.pmod(F.xxhash64("query"), F.lit(blocks).cast("long"))).checkpoint()
    index = posting_lists(docs, asked.select("word")).checkpoint()
    totals = index.where("word IS NULL").agg(F.sum(F.size("ids")).alias("docs"), F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda a, n: a + n)).alias("words")).first()
    n_docs, n_words = totals["docs"] or 0, totals["words"] or 0

    held = index.where("word IS NOT NULL").groupBy("word").agg(F.sum(F.size("places")).alias("held"))
    weight = F.floor(1000 * F.log(F.lit(2.0 * n_docs + 2) / (2 * F.col("held") + 1))).cast("long")
    users = asked.join(held, "word").groupBy("block", "word").agg(F.collect_list(F.struct("query", (weight * F.col("times")).alias("weight"))).alias("all"))
    users = users.select("block", "word", F.col("all.query").alias("users"), F.col("all.weight").alias("weights"))

    def search(table: pa.Table) -> pa.Table:
        header = table.filter(pa.compute.is_null(table["word"]))
        ids, sizes = header["ids"][0].values, header["counts"][0].values.to_numpy().astype(np.int64)
        # Lengths up to about 10**7 words and 10**10 documents stay within 64 bits.
        factor = 100 - LENGTH_SHARE + LENGTH_SHARE * sizes * n_docs // n_words
        lists: dict[int, list] = {}
        for row in range(table.num_rows):
            if table["word"][row].is_valid:
                places = table["places"][row].values.to_numpy()
                times = table["counts"][row].values.to_numpy().astype(np.int64)
                part = 10**9 * times // (1000 * times + SATURATION * factor[places])
                for user, weight in zip(table["users"][row].as_py(), table["weights"][row].as_py()):
                    if weight:
                        lists.setdefault(user, []).append((places, weight * part))
        found = [(user, *best_places(own, k, len(sizes))) for user, own in lists.items()]
        sizes = np.array([len(places) for _, places, _ in found], dtype=np.int64)
        join = lambda parts: np.concatenate([np.empty(0, dtype=np.int64), *parts])
        return pa.table({
            "query": np.repeat(np.array([user for user, *_ in found], dtype=np.int64), sizes),
            "doc_id": ids.take(pa.array(join(places for _, places, _ in found))),
            "score": join(scores for *_, scores in found),
        })

    none = F.array().cast("array<long>")
    postings = index.where("word IS NOT NULL").join(users, "word").select("block", *index.columns, "users", "weights")
    headers = index.where("word IS NULL").select(F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"), *index.columns, none.alias("users"), none.alias("weights"))
    found = postings.union(headers).groupBy("shard", "block").applyInArrow(search, "query long, doc_id long, score long")
    best = top_k_per_group(found, ["query"], [F.col("score").desc(), F.col("doc_id")], k)
    best = best.select(F.col("query").alias("_query"), F.struct("rank", "doc_id", "score").alias("_found"))
    return named.join(best, "_query").select(*[c for c in queries.columns if c not in ("text", "rank", "doc_id", "score")], "_found.*")


def benchmark_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    items = corpus_table(spark, sf_dir, "benchmark").select("item_id", "text")
    return ranked_documents(corpus_table(spark, sf_dir, "documents"), items)
