"""The prefix trie against one built turn by turn in a dictionary."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from otifkit.llm import conversation_trie

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def trie_by_loop(rows, more=()):
    conversations = {c: [] for c in more}
    for conv, turn, role, text in rows:
        if conv is not None:
            conversations.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    conversations = {c: [t[2:] for t in sorted(turns)] for c, turns in conversations.items()}
    members = {}
    for conv, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    children, leaves, saved = dict.fromkeys(members, 0), dict.fromkeys(members, 0), dict.fromkeys(members, 0)
    for node in sorted(members, key=len, reverse=True):
        leaves[node] += not children[node]
        saved[node] += (len(members[node]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        if node:
            children[node[:-1]] += 1
            leaves[node[:-1]] += leaves[node]
            saved[node[:-1]] += saved[node]
    ids = lambda node: ",".join(str(c) for c in members[node] if len(conversations[c]) == len(node))
    return sorted(
        (own[0], len(node), members[node[:-1]][0] if node else -1, len(own), children[node], leaves[node], saved[node], hashlib.sha256(ids(node).encode()).hexdigest())
        for node, own in members.items()
    )


def found(df):
    assert df.columns == COLUMNS
    return sorted(tuple(-1 if v is None else v for v in r) for r in df.collect())


@pytest.fixture(scope="module")
def rows():
    """Chat turns made up for the tests: shared beginnings, copies, one very long conversation and odd rows."""
    random.seed(6)
    made = []
    for conv in range(150):
        length = random.choice([0, 1, 2, 7, 8, 9, 16, 17, 25])
        made += [(conv, t, "user" if t % 2 else "assistant", random.choice(["a b", "a  b c", "é"]) if t % 8 > 5 or random.random() < 0.1 else f"turn {t}") for t in range(length)]
    made += [(200 + c, t, "user", f"again {t % 3}") for c in range(3) for t in range(400 + c % 2)]
    made += [(300, None, "user", "x"), (300, None, None, None), (300, 0, "user", None), (300, 0, "user", None), (None, 1, "user", "x"), (-5, 3, "user", " \n")]
    random.shuffle(made)
    return made


def test_trie_equals_a_dictionary(spark, rows):
    turns = spark.createDataFrame([(*r, 1) for r in rows], "conv_id long, turn int, role string, text string, depth int")
    more = spark.createDataFrame([(900,), (3,), (901,)], "conv_id long")
    assert found(conversation_trie.prefix_trie(turns, more)) == trie_by_loop(rows, [900, 3, 901])
    assert found(conversation_trie.prefix_trie(turns.repartition(7))) == trie_by_loop(rows)


def test_conversations_span_tasks(spark, rows):
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        assert conversation_trie.placed_turns(turns).where("conv_id = 200").select("part").distinct().count() > 1
        assert found(conversation_trie.prefix_trie(turns.where("conv_id BETWEEN 199 AND 203"))) == trie_by_loop([r for r in rows if r[0] in range(199, 204)])
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_empty_tables(spark):
    none = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert found(conversation_trie.prefix_trie(none)) == []
    assert found(conversation_trie.prefix_trie(none, spark.createDataFrame([(4,)], "conv_id long"))) == trie_by_loop([], [4])
