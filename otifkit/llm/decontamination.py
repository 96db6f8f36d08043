"""Find benchmark items inside documents.

An item is compared with windows of its own length in words, so a passage is
found however long the document around it is.  Windows and items are reduced to
64-bit SimHash fingerprints of their weighted five-word shingles.  A fingerprint
pair within ``RADIUS`` bits agrees up to RADIUS / 4 bits in at least one of four
16-bit blocks, so four tables from block value to items find every such pair.
The weighted Jaccard similarity of the shingles then decides, with shingle
counts as weights.

A window can only reach the threshold if it shares a shingle with the item, so
windows are laid where a shared shingle puts the item's start.  Items go to the
executors in groups of at most ``ITEM_GROUP``; documents are read once for each
group and are never shuffled.

Words are runs of letters and digits (any non-ASCII character counts as a
letter), with A-Z read as a-z.  Defined results: null and empty texts match
nothing; an item shorter than a shingle matches by all its words; repeated rows
are reported as often as they occur; a null item id is reported as null.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from otifkit.llm.tables import corpus_table
from otifkit.llm.textscan import carried, slices, windows
from otifkit.llm.toxicity import LOWER, TOKEN_BREAKS

SHINGLE = 5
SIMILARITY = 0.8
RADIUS = 19
BLOCK_BITS = 16
ITEM_GROUP = 500
FOUND = "item_id long, similarity double, first_word int, n_words int"


def simhash(shingles: np.ndarray) -> int:
    """Sign of the summed bits: each occurrence of a shingle votes once."""
    bits = np.unpackbits(shingles.view(np.uint8)).reshape(-1, 64)
    return int(np.packbits(2 * bits.sum(axis=0, dtype=np.int64) > len(shingles)).view(np.uint64)[0])


def weighted_jaccard(a: np.ndarray, b: np.ndarray) -> float:
    """Similarity of two bags of shingles: shared occurrences over all occurrences."""
    values, place = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = (np.bincount(part, minlength=len(values)) for part in (place[: len(a)], place[len(a) :]))
    return float(np.minimum(left, right).sum() / max(np.maximum(left, right).sum(), 1))


class BenchmarkIndex:
    """Items by shingle and by fingerprint block."""

    def __init__(self, texts: list[str | None]):
        hashed = []
        for part in slices(pa.array([t or "" for t in texts], type=pa.string())):
            starts, ends, first = part.words(TOKEN_BREAKS)
            words = part.word_hashes(starts, ends, fold=LOWER)
            hashed += [words[a:b] for a, b in zip(first[:-1], first[1:])]
        self.sizes = np.array([len(w) for w in hashed], dtype=np.int64)
        self.widths = sorted({min(SHINGLE, n) for n in self.sizes if n})
        self.shingles = [windows(w, min(SHINGLE, len(w))) if len(w) else np.empty(0, np.uint64) for w in hashed]
        self.prints = np.array([simhash(s) if len(s) else 0 for s in self.shingles], dtype=np.uint64)
        self.lookup = {}
        for width in self.widths:
            owners = [i for i, n in enumerate(self.sizes) if n and min(SHINGLE, n) == width]
            values = np.concatenate([self.shingles[i] for i in owners])
            item = np.concatenate([np.full(len(self.shingles[i]), i) for i in owners])
            place = np.concatenate([np.arange(len(self.shingles[i])) for i in owners])
            order = np.argsort(values, kind="stable")
            marked = np.zeros(1 << 20, dtype=bool)
            marked[values >> np.uint64(44)] = True
            self.lookup[width] = values[order], item[order], place[order], marked
        masks = [sum(1 << b for b in bits) for r in range(RADIUS * BLOCK_BITS // 64 + 1) for bits in combinations(range(BLOCK_BITS), r)]
        self.blocks = []
        for k in range(64 // BLOCK_BITS):
            values = (self.prints >> np.uint64(k * BLOCK_BITS)).astype(np.uint16)
            near = (values[:, None] ^ np.array(masks, dtype=np.uint16)).ravel()
            order = np.argsort(near, kind="stable")
            self.blocks.append((np.searchsorted(near[order], np.arange((1 << BLOCK_BITS) + 1)), (order // len(masks)).astype(np.int32)))

    def near(self, fingerprint: int) -> np.ndarray:
        """Items whose fingerprint differs in at most ``RADIUS`` bits."""
        found = []
        for k, (starts, items) in enumerate(self.blocks):
            value = (fingerprint >> (k * BLOCK_BITS)) & 0xFFFF
            found.append(items[starts[value] : starts[value + 1]])
        items = np.unique(np.concatenate(found))
        return items[np.bitwise_count(self.prints[items] ^ np.uint64(fingerprint)) <= RADIUS]

    def starts(self, words: np.ndarray, width: int) -> np.ndarray:
        """(item, first word, shared shingle) where a shingle shared with an item would put that item."""
        values, item, place, marked = self.lookup[width]
        hashes = windows(words, width)
        hits = np.flatnonzero(marked[hashes >> np.uint64(44)])
        low, high = np.searchsorted(values, hashes[hits]), np.searchsorted(values, hashes[hits], side="right")
        count = high - low
        at = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
        hits = np.repeat(hits, count)
        return np.column_stack([item[at], hits - place[at], hits])

    def search(self, words: np.ndarray, starts: np.ndarray) -> list[tuple[int, float, int, int]]:
        """Best window of every item found among the proposed starts of one document."""
        sizes = np.minimum(self.sizes[starts[:, 0]], len(words))
        first = np.clip(starts[:, 1], 0, len(words) - sizes)
        best: dict[int, tuple[float, int, int]] = {}
        for size, at in np.unique(np.column_stack([sizes, first]), axis=0).tolist():
            shingles = windows(words[at : at + size], min(SHINGLE, size))
            for i in self.near(simhash(shingles)):
                if min(SHINGLE, self.sizes[i]) == min(SHINGLE, size):
                    similarity = weighted_jaccard(shingles, self.shingles[i])
                    if similarity >= SIMILARITY and similarity > best.get(i, (0.0, 0, 0))[0]:
                        best[i] = similarity, at, size
        return [(int(i), *found) for i, found in sorted(best.items())]


def _matches(docs: DataFrame, items: list[tuple[int | None, str | None]]) -> DataFrame:
    held = docs.sparkSession.sparkContext.broadcast(([i for i, _ in items], BenchmarkIndex([t for _, t in items])))
    rest, schema = carried(docs, ("text",), FOUND)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, index = held.value
        for batch in batches:
            rows, found = [], []
            for texts in slices(batch.column("text")):
                begins, ends, first = texts.words(TOKEN_BREAKS)
                words = texts.word_hashes(begins, ends, fold=LOWER)
                proposed = np.concatenate([np.empty((0, 3), np.int64), *(index.starts(words, w) for w in index.widths)])
                owner = np.searchsorted(first, proposed[:, 2], side="right") - 1
                proposed = proposed[np.argsort(owner, kind="stable")]
                held_by, cuts = np.unique(owner, return_counts=True)
                for doc, starts in zip(held_by, np.split(proposed, np.cumsum(cuts)[:-1])):
                    own = words[first[doc] : first[doc + 1]]
                    for match in index.search(own, starts[:, :2] - [0, first[doc]]):
                        rows.append(texts.first_row + int(doc))
                        found.append(match)
            columns = [batch.column(name).take(pa.array(rows, type=pa.int64())) for name in rest]
            item, similarity, at, size = zip(*found) if found else ((), (), (), ())
            new = [pa.array([ids[i] for i in item], pa.int64()), pa.array(similarity, pa.float64()), pa.array(at, pa.int32()), pa.array(size, pa.int32())]
            yield pa.RecordBatch.from_arrays([*columns, *new], names=[*rest, "item_id", "similarity", "first_word", "n_words"])

    return docs.mapInArrow(scan, schema)


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id") -> DataFrame:
    """(key, item_id, similarity, first_word, n_words) for every benchmark item found in a document."""
    items = [tuple(r) for r in benchmark.select(F.col("item_id").cast("long"), "text").toLocalIterator()]
    groups = [items[i : i + ITEM_GROUP] for i in range(0, max(len(items), 1), ITEM_GROUP)]
    return reduce(DataFrame.unionByName, [_matches(docs.select(key, "text"), g) for g in groups])


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every benchmark item found in a document, with its best window."""
    return benchmark_matches(corpus_table(spark, sf_dir, "documents"), corpus_table(spark, sf_dir, "benchmark"))
