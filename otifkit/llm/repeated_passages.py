"""Remove passages that an earlier document already holds.

Every word covered by a run of ``min_words`` words that also starts in a
document with a smaller id goes.  Comparing all runs would shuffle one row per
word, so documents are first compared at anchors: shorter runs that start only
where the word number modulo a period lies in a difference cover.  For any two
numbers some shift below the period moves both into the cover, so two equal long
runs always share an anchor at the same distance from their starts.

Anchors that only one document holds end there.  Around the others, each match
is extended to full length: the runs of ``min_words`` words that hold a shared
anchor are compared by a 128-bit hash, and the smallest document id of each
decides.  Of equal texts only the first is compared; the others are repeats as
a whole.

Hashes travel as arrays, dealt to buckets by value.  What several documents of a
task share is settled there, and only what another task may change is sent on,
so a passage held by very many documents costs a bucket one row per task.

Words are runs of characters other than space and the controls from tab to
carriage return.  Defined results: null texts have no words; rows without an id
lose nothing and are no source; rows that share an id count as one document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from otifkit.llm.tables import corpus_table
from otifkit.llm.textscan import Texts, carried, list_column, slices, spread, windows

MIN_WORDS = 50
#: Text for each bucket of hashes, and hashes that a task holds before it deals them.
BUCKET_BYTES = 16 << 20
DEAL_ROWS = 2_000_000
#: Perfect difference sets by period: every difference modulo the period occurs once.
COVERS = {1: (0,), 3: (0, 1), 7: (0, 1, 3), 13: (0, 1, 3, 9), 21: (0, 1, 4, 14, 16), 31: (0, 1, 3, 8, 12, 18)}


def cover_for(min_words: int) -> tuple[int, tuple[int, ...]]:
    """The longest period that leaves anchors of at least 3/8 of the run."""
    period = max(p for p in COVERS if min_words - p + 1 >= 3 * min_words / 8 or p == 1)
    return period, COVERS[period]


def run_hashes(texts: Texts, width: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, document and first word of every run of ``width`` words inside one document."""
    starts, ends, first = texts.words()
    hashes = windows(texts.word_hashes(starts, ends, seed), width)
    doc = spread(np.diff(first))[: len(hashes)]
    word = np.arange(len(hashes)) - first[doc]
    whole = word + width <= np.diff(first)[doc]
    return hashes[whole], doc[whole], word[whole]


def deal(hashes: list[np.ndarray], doc_id: np.ndarray, word: np.ndarray, buckets: int, with_first: bool) -> pa.RecordBatch:
    """One row per bucket with all places of its hashes, after settling what these documents share among themselves.

    A settled place has no more to learn: its hash is sent for one of them only,
    with word -1, and the places themselves go to bucket -1.  Without ``with_first``
    only places after the smallest document are wanted, so its own stay unsettled.
    """
    order = np.lexsort((doc_id, *hashes[::-1]))
    hashes, doc_id, word = [h[order] for h in hashes], doc_id[order], word[order]
    new = np.concatenate([[True], np.logical_or.reduce([h[1:] != h[:-1] for h in hashes])]) if len(order) else np.zeros(0, bool)
    begins = np.flatnonzero(new)
    group = np.cumsum(new) - 1
    later = doc_id > doc_id[begins][group]
    settled = later if not with_first else np.logical_or.reduceat(later, begins)[group] if len(begins) else later
    bucket = np.where(settled, -1, (hashes[0] % np.uint64(buckets)).astype(np.int64))
    if with_first:
        told = begins[settled[begins]]
        hashes = [np.concatenate([h, h[told]]) for h in hashes]
        doc_id, word = np.concatenate([doc_id, doc_id[told], doc_id[told]]), np.concatenate([word, np.full(2 * len(told), -1, word.dtype)])
        # The largest document shows that the hash is shared, wherever the smallest one is.
        last = np.append(begins[1:], len(order))[settled[begins]] - 1
        doc_id[len(doc_id) - len(told) :] = doc_id[last]
        hashes = [np.concatenate([h, h[last]]) for h in hashes]
        bucket = np.concatenate([bucket, *[(hashes[0][-len(told) :] % np.uint64(buckets)).astype(np.int64)] * 2]) if len(told) else bucket
    turn = np.lexsort((word, doc_id, bucket))
    bucket, sizes = np.unique(bucket[turn], return_counts=True)
    columns = [list_column(h[turn].view(np.int64), sizes, pa.int64()) for h in hashes]
    return pa.RecordBatch.from_arrays(
        [pa.array(bucket.astype(np.int32)), *columns, list_column(doc_id[turn], sizes, pa.int64()), list_column(word[turn].astype(np.int32), sizes, pa.int32())],
        names=["bucket", *[f"hash{k}" for k in range(len(hashes))], "doc_id", "word"],
    )


def shared_places(dealt: DataFrame, hashes: int, with_first: bool) -> DataFrame:
    """(doc_id, word) of all places whose hash stands in several documents; without ``with_first`` only those after its first document."""
    def meet(table: pa.Table) -> pa.Table:
        values = [table[f"hash{k}"].combine_chunks().flatten().to_numpy() for k in range(hashes)]
        doc_id, word = (table[c].combine_chunks().flatten().to_numpy() for c in ("doc_id", "word"))
        if table["bucket"][0].as_py() >= 0:
            order = np.lexsort((doc_id, *values[::-1]))
            values, doc_id, word = [v[order] for v in values], doc_id[order], word[order]
            begins = np.flatnonzero(np.concatenate([[True], np.logical_or.reduce([v[1:] != v[:-1] for v in values])]))
            sizes = np.diff(np.append(begins, len(order)))
            first, last = doc_id[begins], doc_id[begins + sizes - 1]
            found = np.repeat(first < last, sizes) if with_first else doc_id > np.repeat(first, sizes)
            found &= word >= 0
            doc_id, word = doc_id[found], word[found]
        return pa.table({"doc_id": doc_id, "word": word})

    return dealt.groupBy("bucket", F.when(F.col("bucket") < 0, F.spark_partition_id()).alias("task")).applyInArrow(meet, "doc_id long, word int")


def anchors(docs: DataFrame, min_words: int, buckets: int) -> DataFrame:
    """All runs that start at a cover position, dealt to buckets."""
    period, cover = cover_for(min_words)
    chosen = np.isin(np.arange(period), cover)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            for texts in slices(batch.column("text")):
                hashes, doc, word = run_hashes(texts, min_words - period + 1)
                kept = chosen[word % period]
                held.append((hashes[kept], ids[texts.first_row + doc[kept]], word[kept]))
                if sum(len(h[0]) for h in held) > DEAL_ROWS:
                    hashes, ids_of, word = (np.concatenate(x) for x in zip(*held))
                    held = []
                    yield deal([hashes], ids_of, word, buckets, with_first=True)
        if held:
            hashes, ids_of, word = (np.concatenate(x) for x in zip(*held))
            yield deal([hashes], ids_of, word, buckets, with_first=True)

    return docs.mapInArrow(scan, "bucket int, hash0 array<long>, doc_id array<long>, word array<int>")


def full_runs(marked: DataFrame, min_words: int, buckets: int) -> DataFrame:
    """Every full run that holds a marked anchor, dealt to buckets."""
    period, _ = cover_for(min_words)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pc.and_(batch.column("anchors").is_valid(), batch.column("first_copy").is_null()))
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            marks = batch.column("anchors")
            held: list[tuple[np.ndarray, ...]] = []
            for texts in slices(batch.column("text")):
                run, doc, word = run_hashes(texts, min_words)
                check, _, _ = run_hashes(texts, min_words, seed=1)
                own = marks.slice(texts.first_row, len(texts))
                at = own.flatten().to_numpy().astype(np.int64)
                begin = np.searchsorted(doc, np.arange(len(texts) + 1))
                owner = spread(own.value_lengths().to_numpy())
                size = np.diff(begin)[owner]
                low, high = np.clip(at - period + 1, 0, size), np.clip(at + 1, 0, size)
                change = np.zeros(len(run) + 1, dtype=np.int64)
                np.add.at(change, begin[owner] + low, 1)
                np.add.at(change, begin[owner] + high, -1)
                kept = np.cumsum(change[:-1]) > 0
                held.append((run[kept], check[kept], ids[texts.first_row + doc[kept]], word[kept]))
            if held:
                run, check, ids_of, word = (np.concatenate(x) for x in zip(*held))
                yield deal([run, check], ids_of, word, buckets, with_first=False)

    columns = marked.select("doc_id", "text", "anchors", "first_copy")
    return columns.mapInArrow(scan, "bucket int, hash0 array<long>, hash1 array<long>, doc_id array<long>, word array<int>")


def cut_runs(found: DataFrame, min_words: int) -> DataFrame:
    """``found`` without its ``runs`` and ``first_copy``: n_words, n_removed, and the text that is left, words joined by one space."""
    rest, schema = carried(found, ("text", "runs", "first_copy"), "n_words long, n_removed long, text string")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total, removed, left = [], [], []
            runs = batch.column("runs")
            copy = batch.column("first_copy").is_valid().to_pylist()
            for texts in slices(batch.column("text")):
                starts, ends, first = texts.words()
                for i, (a, b) in enumerate(zip(first[:-1], first[1:])):
                    at = runs[texts.first_row + i].values
                    words = texts.data[texts.bounds[i] : texts.bounds[i + 1]].tobytes().split() if b > a else []
                    gone = np.zeros(b - a + 1, dtype=np.int64)
                    if at is not None and len(at):
                        at = at.to_numpy()
                        np.add.at(gone, at, 1)
                        np.add.at(gone, at + min_words, -1)
                    gone = np.cumsum(gone[:-1]) > 0
                    if copy[texts.first_row + i] and b - a >= min_words:
                        gone[:] = True
                    if gone.any():
                        words = [w for w, g in zip(words, gone) if not g]
                    total.append(int(b - a))
                    removed.append(int(gone.sum()))
                    left.append(b" ".join(words))
            columns = [*[batch.column(name) for name in rest], pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(left, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=[*rest, "n_words", "n_removed", "text"])

    return found.mapInArrow(scan, schema)


def remove_repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with the text that is left, n_words and n_removed."""
    texts = docs.select("doc_id", "text")
    known = texts.where(F.col("doc_id").isNotNull())
    size = known.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = size // BUCKET_BYTES + 1
    marks = shared_places(anchors(known, min_words, buckets), 1, with_first=True).groupBy("doc_id").agg(F.collect_list("word").alias("anchors"))
    hashed = known.select("doc_id", F.sha2("text", 256).alias("copy"))
    first = hashed.groupBy("copy").agg(F.min("doc_id").alias("first_copy"), F.max("doc_id").alias("last")).where("first_copy < last")
    copies = hashed.join(first, "copy").where("doc_id > first_copy").select("doc_id", "first_copy").distinct()
    runs = full_runs(texts.join(marks, "doc_id", "left").join(copies, "doc_id", "left"), min_words, buckets)
    repeats = shared_places(runs, 2, with_first=False).groupBy("doc_id").agg(F.collect_list("word").alias("runs"))
    return cut_runs(docs.drop("runs", "first_copy").join(repeats, "doc_id", "left").join(copies, "doc_id", "left"), min_words)


def repeated_passage_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document, as a digest."""
    left = remove_repeated_passages(corpus_table(spark, sf_dir, "documents").select("doc_id", "text"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
