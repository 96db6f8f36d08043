"""Benchmark items in documents, against a comparison of every item with every window.  All texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter

from otifkit.llm import decontamination

WORDS = [f"w{i}" for i in range(300)]


def shingles(words, width):
    return Counter(tuple(words[i : i + width]) for i in range(len(words) - width + 1))


def best_similarity(item, text):
    """The highest weighted Jaccard similarity of an item and a window of its length."""
    words = lambda t: re.findall("[a-z0-9\u0080-\U0010ffff]+", (t or "").lower())
    wanted, own = words(item), words(text)
    size, width = min(len(wanted), len(own)), min(len(wanted), 5)
    if not wanted or size < width:
        return 0.0
    bag = shingles(wanted, width)
    pairs = ((bag, shingles(own[i : i + size], width)) for i in range(len(own) - size + 1))
    return max(sum((a & b).values()) / sum((a | b).values()) for a, b in pairs)


def test_every_match_is_found(spark, tmp_path):
    random.seed(23)
    text = lambda n: random.choices(WORDS, k=n)
    items = [text(n) for n in (3, 5, 12, 40, 40, 90, 200)]
    made = [text(random.randint(0, 250)) for _ in range(30)]
    for item in items:
        for changes in (0, 1, 2, 5):
            own = list(item)
            for place in random.sample(range(len(own)), min(changes, len(own))):
                own[place] = "other"
            made.append(text(30) + own + text(20))
    texts = [" ".join(w) for w in made] + [None, "", " ".join(items[4]).upper(), " ".join(text(8000) + items[5])]
    asked = [(i, " ".join(item)) for i, item in enumerate(items)] + [(50, None), (51, "")]
    spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, item_id int").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame(asked, "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    found = {(r.doc_id, r.item_id): r.similarity for r in decontamination.contaminated_documents(spark, str(tmp_path)).collect()}
    similar = {(d, i): best_similarity(item, t) for d, t in enumerate(texts) for i, item in asked}
    want = {pair: s for pair, s in similar.items() if s >= decontamination.SIMILARITY}
    assert found.keys() == want.keys() and all(abs(found[p] - want[p]) < 1e-9 for p in want)


def test_empty_tables(spark):
    docs, items = (spark.createDataFrame([], f"{key} long, text string") for key in ("doc_id", "item_id"))
    one = spark.createDataFrame([(1, "a b c d e f")], "doc_id long, text string")
    assert decontamination.benchmark_matches(docs, items).count() == 0
    assert decontamination.benchmark_matches(one, items).count() == 0
    assert decontamination.benchmark_matches(docs, one.withColumnRenamed("doc_id", "item_id")).count() == 0
