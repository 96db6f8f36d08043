"""Remove byte strings that occur more than once, found with suffix arrays.

Every byte covered by a string of ``length`` bytes that also starts anywhere else
goes, in all places.  Texts are dealt to shards by content: the smallest hash
of all short strings inside a window of ``length`` bytes is the window's anchor,
so equal windows have equal anchors and meet in one shard.  Neighbouring windows
mostly share their anchor and travel as one piece of text; pieces whose anchor
occurs once in the corpus are left out, as no window of theirs can repeat.

Each shard sorts the suffixes of its pieces by Larsson-Sadakane refinement: the
order by the first h bytes gives that by up to 2h, and only suffixes that
still tie are sorted again.  The last step ends at ``length`` bytes exactly, so
suffixes that tie then are equal windows, and longer prefixes are never compared.

An anchor with very many places is dealt to several shards.  Each of those
returns one row for every different window, and a sorted merge of their hashes
finds windows that occur in more than one.

Defined results: null texts are empty; rows without an id are left as they are
and match nothing; rows that share an id count as separate places of one text,
so equal rows lose their repeated strings and keep equal results.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from otifkit.llm.tables import corpus_table
from otifkit.llm.textscan import Texts, as_long, byte_values, carried, slices, windows
from otifkit.session import shared_dir

LENGTH = 400
ANCHOR_BYTES = 32
SHARD_BYTES = 4 << 20
SHARD_PLACES = 4_096
#: No UTF-8 text holds this byte.
PIECE_END = 0xFF


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of every ``width`` neighbouring values."""
    n = len(values) - width + 1
    if n <= 0:
        return values[:0]
    padded = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, dtype=values.dtype)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


def anchor_runs(texts: Texts, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(anchor, document, first window, last window) for windows in a row that share the place of their anchor."""
    size = min(ANCHOR_BYTES, length)
    hashes = windows(byte_values()[texts.data], size)
    bits = max(1, len(hashes).bit_length())
    ranked = (hashes & ~np.uint64((1 << bits) - 1)) | np.arange(len(hashes), dtype=np.uint64)
    place = (sliding_minimum(ranked, length - size + 1) & np.uint64((1 << bits) - 1)).astype(np.int64)
    sizes = np.diff(texts.bounds)
    doc = np.repeat(np.arange(len(texts)), sizes)[: len(place)]
    at = np.arange(len(place)) - texts.bounds[doc]
    inside = at + length <= sizes[doc]
    new = inside.copy()
    new[1:] &= (place[1:] != place[:-1]) | (doc[1:] != doc[:-1]) | ~inside[:-1]
    last = inside.copy()
    last[:-1] &= new[1:] | ~inside[1:]
    first, last = np.flatnonzero(new), np.flatnonzero(last)
    return hashes[place[first]], doc[first], at[first], at[last]


def suffix_array(text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of all suffixes in the order of their first ``length`` bytes, and whether each differs from the one before in these."""
    n = len(text)
    done = min(8, length)
    padded = np.zeros(n + 8, dtype=np.uint8)
    padded[:n] = text
    key = np.ndarray((n,), dtype=">u8", buffer=padded, strides=(1,)).astype(np.uint64) >> np.uint64(8 * (8 - done))
    order = np.argsort(key)
    rank = np.empty(n, dtype=np.int64)
    fresh = np.concatenate([[True], key[order[1:]] != key[order[:-1]]])
    rank[order] = np.maximum.accumulate(np.where(fresh, np.arange(n), 0))
    slots = np.arange(n)
    while True:
        begins = fresh
        tied = ~(begins & np.append(begins[1:], True))
        slots = slots[tied]
        if done == length or not len(slots):
            return order, rank[order] == np.arange(n)
        step = min(done, length - done)
        items = order[slots]
        group = rank[items]
        ahead = items + step
        later = np.where(ahead < n, rank[np.minimum(ahead, n - 1)] + 1, 0)
        turn = np.argsort((group << 32) | later)
        items, group, later = items[turn], group[turn], later[turn]
        order[slots] = items
        fresh = np.concatenate([[True], (group[1:] != group[:-1]) | (later[1:] != later[:-1])])
        rank[items] = np.maximum.accumulate(np.where(fresh, slots, 0))
        done += step


def repeated_windows(pieces: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For the pieces joined by a byte that no text has: whether a window that starts here repeats, whether it is the first of its equals, and the places where pieces begin.

    Only places from which a piece has ``length`` bytes left start a window; the others say nothing.
    """
    text = np.frombuffer(bytes([PIECE_END]).join([*pieces, b""]), dtype=np.uint8)
    begins = np.concatenate([[0], np.cumsum([len(p) + 1 for p in pieces])])
    order, fresh = suffix_array(text, length)
    repeated, first = np.empty(len(text), dtype=bool), np.empty(len(text), dtype=bool)
    repeated[order] = ~(fresh & np.append(fresh[1:], True))
    first[order] = fresh
    return repeated, first, begins


def _shard_search(length: int):
    """Covered byte ranges of one shard; for anchors in several shards also a hash of each different window."""
    names = ["doc_id", "start", "end", "run", "check", "sure"]

    def search(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        texts = table["piece"].to_pylist()
        number: dict[bytes, int] = {}
        which = np.array([number.setdefault(t, len(number)) for t in texts], dtype=np.int64)
        copies = np.bincount(which, minlength=len(number))
        repeated, first_of_equals, begins = repeated_windows(list(number), length)
        ids, at, parts = (table[c].to_numpy() for c in ("doc_id", "first", "parts"))
        rows: list[tuple[np.ndarray, ...]] = []
        for row, (text, piece) in enumerate(zip(texts, which)):
            n = len(text) - length + 1
            hit = np.ones(n, dtype=bool) if copies[piece] > 1 else repeated[begins[piece] : begins[piece] + n]
            edges = np.flatnonzero(np.diff(np.concatenate([[0], hit.view(np.int8), [0]])))
            none = np.zeros(len(edges) // 2, dtype=np.int64)
            rows.append((none + ids[row], at[row] + edges[::2], at[row] + edges[1::2] - 1 + length, none, none, none + 1))
        for piece, row in enumerate(np.unique(which, return_index=True)[1]):
            if parts[row] > 1:
                data = np.frombuffer(texts[row], dtype=np.uint8)
                own = np.flatnonzero(first_of_equals[begins[piece] : begins[piece] + len(data) - length + 1])
                run, check = (windows(byte_values(seed)[data], length)[own].view(np.int64) for seed in (0, 1))
                rows.append((np.full(len(own), ids[row]), at[row] + own, at[row] + own + length, run, check, np.zeros(len(own), dtype=np.int64)))
        return pa.table([np.concatenate(c) for c in zip(*rows)], names=names)

    return search


def _pieces(marked: DataFrame, length: int) -> DataFrame:
    """The text of every marked piece, with the shard it goes to."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(batch.column("places").is_valid())
            ids, places = batch.column("doc_id").to_numpy(zero_copy_only=False), batch.column("places")
            for texts in slices(batch.column("text")):
                own = places.slice(texts.first_row, len(texts))
                first, last, shard, part, parts = (own.flatten().field(c).to_numpy() for c in ("first", "last", "shard", "part", "parts"))
                doc = np.repeat(np.arange(len(texts)), own.value_lengths().to_numpy())
                start = texts.bounds[doc] + first
                text = [texts.data[a:b].tobytes() for a, b in zip(start, start + last - first + length)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in (shard, part, parts, ids[texts.first_row + doc], first)] + [pa.array(text, pa.binary())],
                    names=["shard", "part", "parts", "doc_id", "first", "piece"],
                )

    return marked.mapInArrow(scan, "shard int, part int, parts int, doc_id long, first int, piece binary")


def _anchor_places(docs: DataFrame, length: int) -> DataFrame:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            for texts in slices(batch.column("text")):
                anchor, doc, first, last = anchor_runs(texts, length)
                yield pa.RecordBatch.from_arrays(
                    [as_long(anchor), pa.array(ids[texts.first_row + doc]), pa.array(first.astype(np.int32)), pa.array(last.astype(np.int32))],
                    names=["anchor", "doc_id", "first", "last"],
                )

    return docs.mapInArrow(scan, "anchor long, doc_id long, first int, last int")


def repeated_ranges(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """(doc_id, start, end): byte ranges covered by strings of ``length`` bytes that occur elsewhere too."""
    shared_dir(docs.sparkSession)
    texts = docs.select("doc_id", "text")
    places = _anchor_places(texts.where(F.col("doc_id").isNotNull()), length)
    several = places.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = places.join(several, "anchor").checkpoint()
    size = shared.agg(F.sum(F.col("last") - F.col("first") + length)).first()[0] or 0
    shards = size // SHARD_BYTES + 1
    parts = F.ceil(F.col("n") / F.lit(SHARD_PLACES)).cast("int")
    dealt = F.struct(
        "first", "last", F.pmod(F.xxhash64("anchor"), F.lit(shards)).cast("int").alias("shard"),
        F.pmod(F.xxhash64("doc_id", "first"), parts).cast("int").alias("part"), parts.alias("parts"),
    )
    marks = shared.groupBy("doc_id").agg(F.collect_list(dealt).alias("places"))
    found = _pieces(texts.join(marks, "doc_id", "left"), length).groupBy("shard", "part").applyInArrow(
        _shard_search(length), "doc_id long, start long, end long, run long, check long, sure long"
    )
    found = found.checkpoint()
    split = found.where("sure = 0")
    across = split.groupBy("run", "check").agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    return found.where("sure = 1").select("doc_id", "start", "end").unionByName(split.join(across, ["run", "check"]).select("doc_id", "start", "end"))


def cut_ranges(found: DataFrame) -> DataFrame:
    """``found`` without its ``ranges``: n_bytes, n_removed, n_spans, and the bytes that are left."""
    rest, schema = carried(found, ("text", "ranges"), "n_bytes long, n_removed long, n_spans long, left binary")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: list[tuple[int, int, int]] = []
            left: list[bytes] = []
            ranges = batch.column("ranges")
            for texts in slices(batch.column("text")):
                for i in range(len(texts)):
                    data = texts.data[texts.bounds[i] : texts.bounds[i + 1]]
                    own = ranges[texts.first_row + i].values
                    change = np.zeros(len(data) + 1, dtype=np.int32)
                    if own is not None and len(own):
                        np.add.at(change, own.field("start").to_numpy(), 1)
                        np.add.at(change, own.field("end").to_numpy(), -1)
                        gone = np.cumsum(change[:-1]) > 0
                        spans = int(gone[0]) + int(np.count_nonzero(gone[1:] & ~gone[:-1]))
                        counts.append((len(data), int(gone.sum()), spans))
                        left.append(data[~gone].tobytes())
                    else:
                        counts.append((len(data), 0, 0))
                        left.append(data.tobytes())
            columns = [*[batch.column(name) for name in rest], *[pa.array([c[k] for c in counts], pa.int64()) for k in range(3)], pa.array(left, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=[*rest, "n_bytes", "n_removed", "n_spans", "left"])

    return found.mapInArrow(scan, schema)


def remove_repeated_strings(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``docs`` with column ``left``, the bytes of each text outside all repeated strings, instead of the text."""
    ranges = repeated_ranges(docs, length).groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("ranges"))
    return cut_ranges(docs.drop("ranges").join(ranges, "doc_id", "left"))


def repeated_string_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document, as a digest."""
    left = remove_repeated_strings(corpus_table(spark, sf_dir, "documents").select("doc_id", "text"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("left", 256).alias("kept_sha256"))
