"""Near-duplicate classes against a comparison of all pairs."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from otifkit.llm import near_duplicates as nd
from otifkit.llm.textscan import slices
from tests.conftest import data_dir


def classes_of_all_pairs(texts, weights):
    """The smallest id of every component of texts with a weighted Jaccard similarity of at least 0.8."""
    ids, sets = sorted(texts), []
    for chunk in slices(pa.array([texts[i] for i in ids], type=pa.string())):
        doc, shingle, count = nd.weighted_shingles(chunk)
        weight = count * weights[(shingle >> np.uint64(nd._ID_BITS - nd.FREQUENCY_BITS)).astype(np.int64)]
        sets += [dict(zip(shingle[doc == d].tolist(), weight[doc == d].tolist())) for d in range(len(chunk))]
    holders, total = {}, [sum(s.values()) for s in sets]
    first = {}
    label = {i: i if texts[i] is None else first.setdefault(texts[i], i) for i in ids}

    def root(i):
        while label[i] != i:
            i = label[i]
        return i

    for j, own in enumerate(sets):
        shared = Counter()
        for shingle, weight in own.items():
            for i, other in holders.get(shingle, ()):
                shared[i] += min(weight, other)
            holders.setdefault(shingle, []).append((j, weight))
        for i, both in shared.items():
            if both >= 0.8 * (total[i] + total[j] - both) - 1e-9:
                a, b = sorted((root(ids[i]), root(ids[j])))
                label[b] = a
    return {i: root(i) for i in ids}


@pytest.fixture(params=["as configured", "small blocks"])
def limits(request, monkeypatch):
    """With small blocks every larger group takes the path of buckets that don't fit one task."""
    if request.param == "small blocks":
        monkeypatch.setattr(nd, "BLOCK", 12)
        monkeypatch.setattr(nd, "LEADS", 1)


def compared(spark, docs, found):
    texts = {r.doc_id: r.text for r in docs.select("doc_id", "text").collect()}
    weights = nd.shingle_weights(docs.select("doc_id", "text")).value
    wanted = classes_of_all_pairs(texts, weights)
    found = {r.doc_id: (r.class_id, r.class_size) for r in found.collect()}
    sizes = Counter(c for c, _ in found.values())
    assert found.keys() == texts.keys() and all(size == sizes[c] for c, size in found.values())
    joined = lambda classes: {i for i, c in classes.items() if c != i}
    found = {i: c for i, (c, _) in found.items()}
    # No two texts are joined without a chain of links, and hardly any link is missed.
    assert all(wanted[i] == wanted[c] for i, c in found.items())
    assert len(joined(found)) >= 0.98 * len(joined(wanted)) > 0


def test_groups_of_edited_copies(spark, limits):
    """Texts made up for the test: groups whose copies lie about as far apart as the limit, and chains of edits."""
    random.seed(21)
    words, made = [f"w{i}" for i in range(500)], []
    for group in range(6):
        text = random.choices(words, k=random.choice([40, 150, 300]))
        for _ in range(random.choice([2, 5, 60, 90])):
            own = list(text)
            for place in random.sample(range(len(own)), max(1, len(own) // 50)):
                own[place] = random.choice(words)
            made.append(" ".join(own))
            if group % 2:
                text = own if random.random() < 0.2 else text
    random.shuffle(made)
    docs = spark.createDataFrame(list(enumerate(made)), "doc_id long, text string").repartition(4)
    compared(spark, docs, nd.near_duplicate_classes(docs))


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_registered_classes(spark, sf, limits):
    compared(spark, spark.read.parquet(f"{data_dir(sf)}/documents.parquet"), nd.document_classes(spark, data_dir(sf)))
