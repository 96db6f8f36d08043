"""Share the common beginnings of conversations: a trie of turn prefixes with its sizes and savings.

A node of depth d is a distinct sequence of d turns that some conversation starts
with; the root has none.  Nodes are named by the smallest conversation that starts
with them, and their depth.

Turns are numbered within their conversation and laid out in columns, ``SLOTS``
turns to a row.  One SQL ROLLUP over these columns aggregates the prefixes of all
lengths together.  Longer conversations go on in further rows, keyed by the node
that their previous row ends in; that key is a running hash of all turns so far,
so all rows are rolled up in the same query, however long a conversation is.
Turns are dealt to tasks by range, so even one conversation may span many tasks:
each task numbers and hashes its part, and what it lacks is one row per task.

Savings need no walk over subtrees.  A conversation shares the words of its first
turns with a smaller one, up to where it branches off; a node saves, for each
member but the smallest, what that member shares beyond the node's beginning.

Turns are equal if role and text are; hashes of 128 bits stand for them.  Defined
results: null roles and texts are empty; turns are ordered by ``turn``, nulls
first, then by role and text, and repeated rows are turns of their own; rows
without a conversation id are left out; without any conversation there is no node.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from otifkit.llm.textscan import powers
from otifkit.session import shared_dir

SLOTS = 8
WORD = r"[^\x20\x09-\x0D]+"
#: Characters of joined conversation ids that are handed on together.
CHUNK = 1 << 20
_BASES = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)
_TURNS = [f"t{i}" for i in range(1, SLOTS + 1)]
_PLACED = "conv_id long, part int, place long, a long, b long, words long, key_a long, key_b long, words_so_far long"
_NO_IDS = hashlib.sha256(b"").hexdigest()


def _joined(before: tuple[int, int, int, int], place, key_a, key_b, words):
    """Places, hashes and word sums of turns that follow a part of their conversation."""
    n, *keys, spoken = before
    shifted = [np.uint64(k) + np.uint64(pow(base, n, 1 << 64)) * key for k, base, key in zip(keys, _BASES, (key_a, key_b))]
    return place + n, *shifted, words + spoken


def _run_sums(values: np.ndarray, base: int, start: np.ndarray) -> np.ndarray:
    """Polynomial hash of each row's run up to that row; ``start`` is where the run begins."""
    forward, backward = powers(base, len(values) + 1)
    sums = np.append(np.uint64(0), np.cumsum(values * forward[:-1]))
    return (sums[1:] - sums[start]) * backward[start]


def placed_turns(turns: DataFrame) -> DataFrame:
    """Each turn's place in its conversation from 1, its hash, and hash and words of the conversation up to it."""
    role, text = (F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text"))
    order = ["conv_id", "turn", "role", "text"]
    ranged = turns.where("conv_id IS NOT NULL").select("conv_id", "turn", role, text).repartitionByRange(*order).sortWithinPartitions(*order)
    hashed = ranged.select("conv_id", F.xxhash64("role", "text").alias("a"), F.xxhash64(F.lit(1), "role", "text").alias("b"), F.regexp_count("text", F.lit(WORD)).cast("long").alias("words"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, last, state = TaskContext.get().partitionId(), None, (0, 0, 0, 0)
        for batch in batches:
            if not batch.num_rows:
                continue
            conv, a, b, words = (batch.column(c).to_numpy() for c in ("conv_id", "a", "b", "words"))
            begins = np.flatnonzero(np.append(True, conv[1:] != conv[:-1]))
            start = np.repeat(begins, np.diff(begins, append=len(conv)))
            spoken = np.append(0, np.cumsum(words))
            run = [np.arange(len(conv)) - start + 1, _run_sums(a.view(np.uint64), _BASES[0], start), _run_sums(b.view(np.uint64), _BASES[1], start), spoken[1:] - spoken[start]]
            if conv[0] == last:
                first = slice(0, begins[1] if len(begins) > 1 else len(conv))
                for column, joined in zip(run, _joined(state, *(c[first] for c in run))):
                    column[first] = joined
            last, state = conv[-1], tuple(int(c[-1]) for c in run)
            longs = [conv, np.full(len(conv), part, dtype=np.int32), run[0], a, b, words, run[1].view(np.int64), run[2].view(np.int64), run[3]]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in longs], names=["conv_id", "part", "place", "a", "b", "words", "key_a", "key_b", "words_so_far"])

    local = hashed.mapInArrow(scan, _PLACED).checkpoint()
    ends = F.max_by(F.struct("place", "key_a", "key_b", "words_so_far"), F.struct("conv_id", "place"))
    parts = local.groupBy("part").agg(F.min("conv_id").alias("first"), F.max("conv_id").alias("last"), ends.alias("state")).orderBy("part").collect()
    lacking, conv, state = {}, None, None
    for part in parts:
        own = (part.state.place, part.state.key_a % (1 << 64), part.state.key_b % (1 << 64), part.state.words_so_far)
        if part.first == conv:
            lacking[part.part] = (conv, state)
            if part.last == conv:
                arrays = [np.array([own[0]]), np.array([own[1]], dtype=np.uint64), np.array([own[2]], dtype=np.uint64), np.array([own[3]])]
                own = tuple(int(c[0]) for c in _joined(state, *arrays))
        conv, state = part.last, own
    if not lacking:
        return local

    def complete(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            conv, part = batch.column("conv_id").to_numpy(), batch.column("part").to_numpy()
            run = [batch.column("place").to_numpy().copy(), *(batch.column(c).to_numpy().view(np.uint64).copy() for c in ("key_a", "key_b")), batch.column("words_so_far").to_numpy().copy()]
            for number in np.unique(part):
                if number in lacking:
                    rows = np.flatnonzero((part == number) & (conv == lacking[number][0]))
                    for column, joined in zip(run, _joined(lacking[number][1], *(c[rows] for c in run))):
                        column[rows] = joined
            new = dict(zip(("place", "key_a", "key_b", "words_so_far"), (run[0], run[1].view(np.int64), run[2].view(np.int64), run[3])))
            yield pa.RecordBatch.from_arrays([pa.array(new[c]) if c in new else batch.column(c) for c in batch.schema.names], names=batch.schema.names)

    return local.mapInArrow(complete, _PLACED)


def turn_rows(placed: DataFrame, conversations: DataFrame) -> DataFrame:
    """(conv_id, block, prior, t1 to t8, next_a, next_b): up to ``SLOTS`` turns of a conversation.

    ``prior`` names the node before the row's first turn, ``next_a`` and ``next_b`` the one after its
    last slot.  The last row of a conversation always has an empty slot.
    """
    long = lambda value: F.lit(value).cast("long")
    node = lambda a, b, words: F.struct(a.alias("a"), b.alias("b"), words.alias("words"))
    slot = F.pmod(F.col("place") - 1, long(SLOTS)) + 1
    block = F.floor((F.col("place") - 1) / SLOTS).cast("long")
    key = node(F.col("key_a"), F.col("key_b"), F.col("words_so_far"))
    turns = placed.select("conv_id", block.alias("block"), slot.alias("slot"), node(F.col("a"), F.col("b"), F.col("words")).alias("turn"), key.alias("key"))
    # Slot 0 holds the node that the row goes on from.
    roots = conversations.where("conv_id IS NOT NULL").select("conv_id").distinct().select("conv_id", long(0).alias("block"), long(0).alias("slot"), node(long(0), long(0), long(0)).alias("turn"), F.lit(None).cast("struct<a:long,b:long,words:long>").alias("key"))
    goes_on = turns.where(F.col("slot") == SLOTS).select("conv_id", F.col("block") + 1, long(0), "key", "key")
    at = lambda place, column: F.max(F.when(F.col("slot") == place, F.col(column)))
    rows = turns.union(roots).union(goes_on).groupBy("conv_id", "block").agg(
        at(0, "turn").alias("prior"), *[at(i, "turn").alias(name) for i, name in enumerate(_TURNS, 1)], at(SLOTS, "key").alias("next")
    )
    return rows.select("conv_id", "block", "prior", *_TURNS, F.col("next.a").alias("next_a"), F.col("next.b").alias("next_b"))


def node_key(level: Column, next_a: Column, next_b: Column) -> Column:
    """The name of the node after the first ``level`` turns of a row."""
    used = [F.when(level >= i, F.col(name)) for i, name in enumerate(_TURNS, 1)]
    parts = [F.xxhash64(F.lit(seed), level, "prior.a", "prior.b", *used) for seed in (2, 3)]
    inside = F.struct(parts[0].alias("a"), parts[1].alias("b"))
    return F.when(level == 0, F.struct("prior.a", "prior.b")).when(level == SLOTS, F.struct(next_a.alias("a"), next_b.alias("b"))).otherwise(inside)


def prefixes(rows: DataFrame, figures: str) -> DataFrame:
    """``figures`` of the members of every node: the roll-up of all rows over their turns."""
    turns = ", ".join(_TURNS)
    rolled = rows.sparkSession.sql(
        f"""SELECT block, prior, {turns}, {SLOTS} - bit_count(grouping_id()) AS level,
                   min(next_a) AS next_a, min(next_b) AS next_b, {figures}
            FROM {{rows}} GROUP BY block, prior, ROLLUP ({turns})""",
        rows=rows,
    )
    last = F.coalesce(*[F.when(F.col("level") == i, F.col(name).isNotNull()) for i, name in enumerate(_TURNS, 1)], F.col("block") == 0)
    return rolled.where(last)


def joined_ids(ends: DataFrame) -> DataFrame:
    """(depth, key, ends_sha256) of nodes where conversations end: the hash of their ids, ascending, joined by commas.

    Ids are joined to long texts in parallel; only those texts pass one after the other.
    """
    order = ["depth", "a", "b", "conv_id"]
    names = ["depth", "a", "b", "conv_id", "ids"]

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            depth, a, b, conv = (batch.column(c).to_numpy() for c in order)
            new = np.append(True, (depth[1:] != depth[:-1]) | (a[1:] != a[:-1]) | (b[1:] != b[:-1])) if len(conv) else np.empty(0, dtype=bool)
            begins = np.flatnonzero(new)
            text = [",".join(map(str, run.tolist())) for run in np.split(conv, begins[1:])] if len(conv) else []
            yield pa.RecordBatch.from_arrays([pa.array(c[begins]) for c in (depth, a, b, conv)] + [pa.array(text, type=pa.string())], names=names)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, running, done = None, None, []

        def flush() -> pa.RecordBatch:
            columns = list(zip(*done)) or [()] * 4
            done.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, type=t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.string()))], names=["depth", "a", "b", "ends_sha256"])

        for batch in batches:
            for *own, _, ids in zip(*(c.to_pylist() for c in batch.columns)):
                if own == node:
                    running.update(b",")
                else:
                    if node:
                        done.append((*node, running.hexdigest()))
                    node, running = own, hashlib.sha256()
                running.update(ids.encode())
            yield flush()
        if node:
            done.append((*node, running.hexdigest()))
            yield flush()

    schema = "depth long, a long, b long"
    texts = ends.select(*order).repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(join, f"{schema}, conv_id long, ids string")
    return texts.repartition("depth", "a", "b").sortWithinPartitions(*order).mapInArrow(digest, f"{schema}, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The trie's nodes, one row each.

    ``turns`` has conv_id, turn, role and text, where ``turn`` is of any type with an order;
    ``conversations`` may name further conversations (conv_id), which have no turns.

    Returns conv_id and depth, which name the node; parent_conv_id, its parent's conv_id; n_convs,
    conversations that start with it; n_children; n_leaves, nodes without children in its subtree, and
    saved_tokens, the words that its subtree needn't repeat, both with the node itself; and
    ends_sha256, the hash of the ids of conversations that end there.
    """
    shared_dir(turns.sparkSession)
    known = turns.select("conv_id") if conversations is None else turns.select("conv_id").union(conversations.select("conv_id"))
    rows = turn_rows(placed_turns(turns), known).checkpoint()
    level, key = F.col("level"), node_key(F.col("level"), F.col("next_a"), F.col("next_b"))
    depth = F.col("block") * SLOTS + level
    spoken = lambda count: F.col("prior.words") + sum((F.when(count >= i, F.col(f"{name}.words")).otherwise(0) for i, name in enumerate(_TURNS, 1)), F.lit(0))

    parent = F.when(level > 0, node_key(level - 1, F.lit(None).cast("long"), F.lit(None).cast("long")))
    nodes = prefixes(rows, "min(conv_id) AS conv_id, count(*) AS n_convs").select(
        depth.cast("long").alias("depth"), key.alias("key"), parent.alias("parent"), "conv_id", "n_convs", spoken(level - 1).alias("before")
    ).checkpoint()
    filled = sum((F.col(name).isNotNull().cast("int") for name in _TURNS), F.lit(0))
    ends = rows.withColumn("level", filled).where(level < SLOTS).select("conv_id", depth.cast("long").alias("depth"), key.alias("key"), spoken(level).alias("spoken"))

    children = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("parent").alias("key")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = nodes.join(children, ["depth", "key"], "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))).checkpoint()
    # What a conversation shares with smaller ones: the words before the first node named after it, or all.
    named = nodes.groupBy("conv_id").agg(F.min("before").alias("shared"), F.count_if(F.col("n_children") == 0).alias("leaves"))
    members = ends.join(named, "conv_id", "left").select("conv_id", F.coalesce("shared", "spoken").alias("shared"), F.coalesce("leaves", F.lit(0)).alias("leaves"))
    sums = prefixes(rows.join(members, "conv_id"), "sum(shared) AS all_shared, sum(leaves) AS n_leaves").select(depth.cast("long").alias("depth"), key.alias("key"), "all_shared", "n_leaves")

    digests = joined_ids(ends.select("depth", "key.*", "conv_id")).select("depth", F.struct("a", "b").alias("key"), "ends_sha256")
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    full = nodes.join(sums, ["depth", "key"]).join(digests, ["depth", "key"], "left").join(parents, ["depth", "parent"], "left").join(named.select("conv_id", "shared"), "conv_id")
    saved = F.col("all_shared") - F.col("shared") - (F.col("n_convs") - 1) * F.col("before")
    return full.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", saved.alias("saved_tokens"), F.coalesce("ends_sha256", F.lit(_NO_IDS)).alias("ends_sha256"))
