"""Names keep their surnames in common, and a mix keeps its texts whole."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from otifkit.llm import mixing, personal_data


def test_later_mentions_of_a_name_match(spark):
    """People made up for the test; their names are also plain words, parts of words and other people's."""
    texts = [
        "Mr. John Smith met Frau Anna Keller. Smith spoke, Smithson did not; keller, Keller's.\nMr. Smith left with John.",
        "Herr Smith and Mrs. Smith.", "Smith and Keller without a title.", "Κυρία Παππά, call +1 (017) 555-7713: Παππά", None,
    ]
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, n_replaced int")
    rows = {r.doc_id: r for r in personal_data.replace_personal_data(docs).collect()}
    name = r"([A-Z][a-z]+)"
    found = re.fullmatch(rf"Mr\. {name} {name} met Frau {name} {name}\. {name} spoke, Smithson did not; keller, {name}'s\.\nMr\. {name} left with {name}\.", rows[0].text)
    john, smith, anna, keller, *later = found.groups()
    assert later == [smith, keller, smith, john] and len({john, smith, anna, keller, "John", "Smith", "Anna", "Keller"}) == 8
    assert john[-1] == smith[-1] == "o" and anna[-1] == keller[-1] == "a" and rows[0].n_replaced == 6
    he, she = re.fullmatch(rf"Herr {name} and Mrs\. {name}\.", rows[1].text).groups()
    assert he == smith != she and she[-1] == "a"
    assert rows[2].text == texts[2] and rows[4].text is None
    greek = re.fullmatch(r"Κυρία (\w+), call \+1 \(\d{3}\) \d{3}-\d{4}: (\w+)", rows[3].text).groups()
    assert greek[0] == greek[1] != "Παππά" and greek[0][-1] == "α"


def test_mixed_texts_are_whole_and_shards_grow(spark, monkeypatch):
    random.seed(8)
    text = lambda: "\n".join(" ".join(random.choices(["a", "bb", "é"], k=9)) for _ in range(random.randint(0, 30)))
    made = [(i, text() if i % 50 else None, f"s{i % 3}" if i % 7 else None, 1) for i in range(600)]
    docs = spark.createDataFrame(made, "doc_id long, text string, source string, shard int")
    size = {i: len((t or "").split()) for i, t, *_ in made}
    monkeypatch.setattr(mixing, "SHARD_CHARS", 1000)
    mixed = mixing.mixed_corpus(docs)
    assert mixed.columns == ["doc_id", "text", "source", "shard", "mix_words"]
    rows = mixed.collect()
    assert all(r.text == made[r.doc_id][1] and r.mix_words == size[r.doc_id] for r in rows)
    assert max(Counter(r.doc_id for r in rows).values()) <= 2 and len({r.shard for r in rows}) > 64
    target = {r.source: r.target for r in mixing.mix_sources(docs, F.regexp_count("text", F.lit(mixing.WORD))).select("source", "_mix.target").distinct().collect()}
    taken = Counter()
    for r in rows:
        taken[r.source] += r.mix_words
    assert all(abs(taken[s] - t) <= max(size.values()) for s, t in target.items())
    assert mixing.mixed_corpus(docs.limit(0)).count() == 0
