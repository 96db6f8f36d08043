"""Ranked search against a plain scoring loop over every document and query."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from otifkit.llm import ranked_search
from tests.conftest import data_dir

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def scored_by_loop(docs, queries, k=20):
    held = [(i, Counter(terms(t))) for i, t in docs]
    held = [(i, c, sum(c.values())) for i, c in held if c]
    count, total = len(held), sum(n for *_, n in held)
    df = Counter(word for _, c, _ in held for word in c)
    out = []
    for item, text in queries:
        found = []
        for i, c, n in held:
            m = 75 + 25 * n * count // total
            score = sum(
                math.floor(1000 * math.log((2 * count + 2) / (2 * df[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 12 * m))
                for w in terms(text) if c[w]
            )
            if score > 0:
                found.append((-score, -1 if i is None else i, i))
        out += [(item, rank, i, -s) for rank, (s, _, i) in enumerate(sorted(found, key=lambda f: f[:2])[:k], 1)]
    return sorted(out, key=repr)


@pytest.fixture(params=["as configured", "small shards, blocks and ranges"])
def limits(request, monkeypatch):
    if request.param != "as configured":
        for name, value in {"SHARD_DOCS": 40, "BLOCK_QUERIES": 3, "SHORT_POSTINGS": 30, "RANGE_DOCS": 7}.items():
            monkeypatch.setattr(ranked_search, name, value)


def test_ranks_equal_a_loop(spark, limits):
    """Texts made up for the test: frequent and rare words, copies, odd rows and columns with clashing names."""
    random.seed(5)
    words = [f"w{i}" for i in range(60)]
    text = lambda n: " ".join(random.choices(words, [1 / (i + 1) for i in range(60)], k=n))
    docs = [(i, text(random.randint(1, 80))) for i in range(300)]
    docs += [(300 + i, docs[7][1]) for i in range(30)] + [(7, docs[7][1]), (None, text(9)), (400, None), (401, ""), (402, "\x00 -- "), (403, "W1 É-w2" * 3000)]
    queries = [(i, text(random.randint(1, 12))) for i in range(10)] + [(10, None), (11, "nowhere"), (3, "w1 w1 W59"), (None, "é w2"), (12, "w0")]
    held = spark.createDataFrame([(i, t, i) for i, t in docs], "doc_id long, text string, score long").repartition(3)
    asked = spark.createDataFrame([(i, t, 0) for i, t in queries], "item_id long, text string, rank int")
    found = ranked_search.ranked_documents(held, asked, 20)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted([tuple(r) for r in found.collect()], key=repr) == scored_by_loop(docs, queries)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    one = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert ranked_search.ranked_documents(none, one.withColumnRenamed("doc_id", "item_id")).count() == 0
    assert ranked_search.ranked_documents(one, none.withColumnRenamed("doc_id", "item_id")).count() == 0


def test_best_places_equal_full_sums():
    random.seed(2)
    for _ in range(50):
        n = 30000
        lists = [np.sort(np.random.default_rng(random.getrandbits(30)).choice(n, size, replace=False)) for size in random.choices([3, 50, 4000, 20000], k=5)]
        lists = [(p, np.random.default_rng(len(p)).integers(1, 9 * 10**5 // len(p) + 2, len(p))) for p in lists]
        sums = np.zeros(n, dtype=np.int64)
        for p, s in lists:
            sums[p] += s
        best = np.lexsort((np.arange(n), -sums))[:20]
        best = best[sums[best] > 0]
        places, scores = ranked_search.best_places(lists, 20, n)
        assert (places == best).all() and (scores == sums[best]).all()


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_benchmark_search_equals_a_loop(spark, sf):
    rows = lambda name, key: [tuple(r) for r in spark.read.parquet(f"{data_dir(sf)}/{name}.parquet").select(key, "text").collect()]
    found = [tuple(r) for r in ranked_search.benchmark_search(spark, data_dir(sf)).collect()]
    assert sorted(found, key=repr) == scored_by_loop(rows("documents", "doc_id"), rows("benchmark", "item_id"))
