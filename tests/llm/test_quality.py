"""Text counts against plain loops, votes against known accuracies, and verdicts against labels."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from otifkit.llm import quality
from tests.conftest import data_dir


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def counted_by_loop(text):
    text = text or ""
    own = words(text)
    lines = [line for line in text.split("\n") if words(line)]
    runs = Counter(tuple(own[i : i + 5]) for i in range(len(own) - 4))
    repeated = {j for i in range(len(own) - 4) if runs[tuple(own[i : i + 5])] > 1 for j in range(i, i + 5)}
    failed = len(own) < 10 or 100 * len(repeated) > 20 * len(own)
    return len(own), sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed


def checked(found, texts):
    assert len(found) == len(texts)
    for row in found:
        assert tuple(row[c] for c in [*quality.COUNTS, "base_failed"]) == counted_by_loop(texts[row.doc_id]), row
        assert row.kept == (not row.base_failed and row.quality >= quality.LEAST_QUALITY)


def test_counts_equal_a_loop(spark):
    """Texts made up for the test, with repeated lines and runs, odd white space and clashing column names."""
    random.seed(1)
    text = lambda n: "".join(random.choice(["a", "b", "é", "#x", "日本"]) + random.choice([" ", " ", "\n", "\t", "\r\n", "  \n\n"]) for _ in range(n))
    texts = [text(random.choice([1, 4, 5, 9, 30, 200])) for _ in range(200)]
    texts += [None, "", " \n ", "a b c d e a b c d e", "x\n x\nx\n\nx", "same line\n" * 3000, "ab " * 12 + "\x1c \x00 \x85", "w" * 50000]
    docs = spark.createDataFrame([(i, t, True, 5) for i, t in enumerate(texts)], "doc_id long, text string, kept boolean, n_words int")
    found = quality.judge_quality(docs.repartition(3))
    assert found.columns == ["doc_id", *quality.COUNTS, "base_failed", "quality", "kept"]
    checked(found.collect(), texts)
    assert quality.judge_quality(docs.limit(0)).count() == 0
    assert quality.judge_quality(docs.limit(5).union(docs.limit(5))).count() == 10


def test_accuracies_are_learned_from_votes_alone():
    """Votes drawn with known accuracies: a careless rule must not outvote the careful ones."""
    random = np.random.default_rng(4)
    good = random.random(20000) < 0.8
    votes = np.zeros(len(good), dtype=np.int64)
    for rule in range(len(quality.RULES)):
        right = 0.5 if rule == 0 else 0.9
        vote = np.where((random.random(len(good)) < right) == good, 1, 2)
        votes = 3 * votes + np.where(random.random(len(good)) < 0.3, 0, vote)
    patterns, member, counts = np.unique(votes, return_inverse=True, return_counts=True)
    assert ((quality.fit_votes(patterns, counts)[member] >= 0.5) == good).mean() > 0.98


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_verdicts_agree_with_labels(spark, sf):
    docs = spark.read.parquet(f"{data_dir(sf)}/documents.parquet")
    found = quality.document_quality(spark, data_dir(sf)).collect()
    checked(found, {r.doc_id: r.text for r in docs.collect()})
    label = {r.doc_id: r.quality for r in spark.read.parquet(f"{data_dir(sf)}/labels.parquet").collect()}
    judged = [(label[r.doc_id], r.kept) for r in found if not r.base_failed and label.get(r.doc_id) is not None]
    assert np.mean([kept for good, kept in judged if good]) > 0.95
    assert np.mean([not kept for good, kept in judged if not good]) > 0.9
