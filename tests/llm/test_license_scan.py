"""The license scan of a documents table, against a plain search for its phrases.  All texts are made up."""

from __future__ import annotations

import random
import re

from otifkit.llm import licenses

PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}


def plain_scan(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lowered)
    places = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in places]
    return len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in places}))


def test_phrases_of_whole_texts(spark, tmp_path):
    random.seed(29)
    parts = ["GNU", "general", "Public-", "license\n", "apache", "license", "CC", "(by)", "mit", "MIT License", "é", "İ", "7", "--", " ", "cc by", "Apache License, "]
    texts = [" ".join(random.choices(parts, k=random.randint(1, 60))) for _ in range(80)]
    texts += [None, "", " \n", "word " * 20_000 + "mit license", texts[0], "mit license mit license", "submit license", "mit licenses"]
    table = spark.createDataFrame([(i, t, "own", 1) for i, t in enumerate(texts)], "doc_id long, text string, labels string, n_words int")
    table.write.parquet(str(tmp_path / "documents.parquet"))
    rows = licenses.license_scan(spark, str(tmp_path)).collect()
    found = {r.doc_id: (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in rows}
    assert len(rows) == len(texts) and found == {i: plain_scan(t) for i, t in enumerate(texts)}
    assert all(set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1 for r in rows)


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    assert licenses.license_scan(spark, str(tmp_path)).count() == 0
