"""Corpus operators against brute-force versions on small tables with null, empty, repeated and long rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from otifkit.llm import decontamination, licenses, mixing, near_duplicates, personal_data, repeated_passages, suffix_dedup, topk, toxicity, warc

WORDS = [f"w{i}" for i in range(400)]
SCHEMA = "doc_id long, text string, source string, score int"


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def rows():
    """Texts made up for the tests: random words, shared passages, copies, and odd rows."""
    random.seed(3)
    text = lambda n: " ".join(random.choices(WORDS, k=n))
    passage = text(70)
    base = [text(random.randint(1, 300)) for _ in range(40)]
    made = base + [f"{text(20)} {passage}\n{text(30)}" for _ in range(12)] + base[:6]
    made += [None, "", "  \t ", "é" * 900, "ab " * 400, text(9000)]
    out = [(i, t, f"s{i % 4}" if i % 9 else None, i) for i, t in enumerate(made)]
    return out


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def test_mix_meets_targets_and_repeats(docs, rows):
    mix = lambda: sorted(mixing.mix_sources(docs, F.size(F.regexp_extract_all("text", F.lit(mixing.WORD), F.lit(0)))).select("doc_id", "_mix").collect())
    found = mix()
    assert found == mix() and len(found) == len(rows)
    taken, target, size = Counter(), {}, Counter()
    for (i, text, source, _), (_, m) in zip(rows, found):
        got = sum(r.words for r in m.reads)
        assert got <= 2 * m["size"] and m["size"] == len(words(text))
        taken[source] += got
        size[source] += m["size"]
        target[source] = m.target
    assert all(abs(taken[s] - target[s]) <= 1 and target[s] <= 2 * size[s] + 1e-6 for s in target)
    assert math.isclose(sum(target.values()), 1.5 * sum(size.values()))


def test_shards_share_out_every_block_once():
    counts = np.array([7, 0, 120, 33])
    quotas = [mixing.shard_quotas(counts, s, 6) for s in range(6)]
    assert (sum(q for _, q in quotas) == counts).all()
    assert all((a[0] + a[1] == b[0]).all() for a, b in zip(quotas, quotas[1:]))
    assert max(q.sum() for _, q in quotas) - min(q.sum() for _, q in quotas) <= 2


def test_segments_are_the_best_and_apart():
    random.seed(5)
    for _ in range(200):
        x = [random.choice([-3, -1, -0.5, 1, 2]) for _ in range(random.randint(1, 12))]
        found = toxicity.maximal_segments(x)
        best = max(sum(x[a:b]) for a in range(len(x)) for b in range(a + 1, len(x) + 1))
        assert (max((s for *_, s in found), default=best) == best) and all(math.isclose(s, sum(x[a : b + 1])) for a, b, s in found)
        assert all(p[1] < q[0] for p, q in zip(found, found[1:]))


def test_toxic_words_are_learned(spark):
    """Insults made up for the test mark the toxic documents."""
    random.seed(7)
    made = []
    for i in range(600):
        own = random.choices(WORDS, k=60)
        if i % 5 == 0:
            own[10:12] = ["zorgish", "blarghead"]
        made.append((i, " ".join(own), int(i % 5 == 0)))
    table = spark.createDataFrame([*made, (9000, None, None), (9001, "", None)], "doc_id long, text string, toxic int")
    scored = toxicity.score_toxicity(table.select("doc_id", "text", F.lit(1).alias("score")), table.where("doc_id < 400")).collect()
    held = [r for r in scored if 400 <= r.doc_id < 9000]
    assert len(scored) == 602 and sum((r.score >= 0.5) == (r.doc_id % 5 == 0) for r in held) >= 0.98 * len(held)


def test_archive_round_trip(spark, tmp_path):
    big, small = "<p>é</p>" * 30, "<p>"
    pages = [(3, "http://a.test", big), (1, None, big), (2, "u", small), (4, "u", small), (5, "u", None), (6, "x\r\ny", "z" * 300)]
    warc.register_warc(spark)
    warc.page_records(spark.createDataFrame(pages, "page_id long, url string, html string")).write.format("warc").mode("append").save(str(tmp_path))
    read = {r.record_id: r for r in spark.read.format("warc").load(str(tmp_path)).collect()}
    assert {k[9:] for k, r in read.items() if r.record_type == "revisit"} == {"3"} and read["urn:page:3"].refers_to == "urn:page:1"
    assert all(bytes(read[f"urn:page:{i}"].payload) == (html or "").encode() for i, _, html in pages if i != 3)
    assert all(r.payload_digest == hashlib.sha256((html or "").encode()).hexdigest() for i, _, html in pages for r in [read[f"urn:page:{i}"]])
    light = spark.read.format("warc").option("payload", "false").load(str(tmp_path)).where("record_type = 'revisit'")
    assert [r.payload for r in light.collect()] == [None]


def test_repeated_passages(docs, rows):
    first, want = {}, {}
    for i, text, *_ in rows:
        w = words(text)
        runs = [tuple(w[k : k + 50]) for k in range(len(w) - 49)]
        gone = {m for k, r in enumerate(runs) if first.get(r, i) < i for m in range(k, k + 50)}
        for r in runs:
            first.setdefault(r, i)
        want[i] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    found = repeated_passages.remove_repeated_passages(docs).select("doc_id", "n_words", "n_removed", "text", "score").collect()
    assert {r[0]: tuple(r)[1:4] for r in found} == want and all(r.score == r.doc_id for r in found)


@pytest.mark.parametrize("places", [4096, 2])
def test_repeated_strings(docs, rows, places, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "SHARD_PLACES", places)
    data = {i: (t or "").encode() for i, t, *_ in rows}
    seen = Counter(b[k : k + 400] for b in data.values() for k in range(len(b) - 399))
    want = {}
    for i, b in data.items():
        gone = np.zeros(len(b), dtype=bool)
        for k in range(len(b) - 399):
            if seen[b[k : k + 400]] > 1:
                gone[k : k + 400] = True
        want[i] = (int(gone.sum()), bytes(x for x, g in zip(b, gone) if not g))
    found = suffix_dedup.remove_repeated_strings(docs.select("doc_id", "text")).collect()
    assert {r.doc_id: (r.n_removed, bytes(r.left)) for r in found} == want


def test_exact_top_k(spark):
    random.seed(1)
    made = [(i, [random.choice([-0.5, 0.25, 0.7]) for _ in range(6)]) for i in range(300)]
    odd = [(1000, None), (1001, [None] * 6), (1002, [float("nan")] * 6), (1003, [])]
    table = spark.createDataFrame([*made, *odd], "vec_id long, embedding array<float>")
    x = {i: [math.floor(256 * float(np.float32(c))) for c in v] for i, v in made}
    want = []
    for q in range(0, 300, 50):
        best = sorted((-sum(a * b for a, b in zip(x[q], x[i])), i) for i in x if i != q)[:5]
        want += [(q, k + 1, i, -s) for k, (s, i) in enumerate(best)]
    assert sorted(map(tuple, topk.exact_top_k(table, F.col("vec_id") % 50 == 0).collect())) == want


def test_near_duplicates(spark):
    random.seed(9)
    made, families = [], []
    for f in range(25):
        text = random.choices(WORDS, k=200)
        ids = []
        for c in range(4):
            own = list(text)
            own[50 * c] = "changed"
            ids.append(len(made))
            made.append((len(made), " ".join(own)))
        families.append(ids)
    odd = [(1000, None), (1001, ""), (1002, "one two"), (1003, "one two"), (None, "one two")]
    found = near_duplicates.near_duplicate_classes(spark.createDataFrame([*made, *odd], "doc_id long, text string")).collect()
    classes = {r.doc_id: r.class_id for r in found}
    assert len(found) == 105 and all(classes[i] == ids[0] for ids in families for i in ids)
    assert classes[1003] == 1002 and classes[None] is None


def edited_copies(text, n, changes, first_id):
    """Copies of a text made up for the test, each with its own words changed."""
    out = []
    for i in range(first_id, first_id + n):
        own = list(text)
        for place in random.sample(range(5, len(text) - 5, 6), changes):
            own[place] = f"edit{i}"
        out.append((i, " ".join(own)))
    return out


def test_copies_meet_an_original_with_a_middle_id(spark):
    """Copies are similar to the original, not to each other."""
    random.seed(13)
    text = random.choices(WORDS, k=300)
    made = [*edited_copies(text, 60, 5, 0), (60, " ".join(text)), *edited_copies(text, 60, 5, 61)]
    others = [(1000 + i, " ".join(random.choices(WORDS, k=300))) for i in range(400)]
    found = near_duplicates.near_duplicate_classes(spark.createDataFrame(made + others, "doc_id long, text string")).collect()
    assert {r.class_id for r in found if r.doc_id < 1000} == {0} and all(r.class_id == r.doc_id for r in found if r.doc_id >= 1000)


def test_edited_copies_are_found_in_a_large_group(spark):
    """A third of all documents are copies with three changed words."""
    random.seed(17)
    text = random.choices(WORDS, k=300)
    made = [(0, " ".join(text)), *edited_copies(text, 199, 3, 1)]
    others = [(1000 + i, " ".join(random.choices(WORDS, k=300))) for i in range(400)]
    found = near_duplicates.near_duplicate_classes(spark.createDataFrame(made + others, "doc_id long, text string")).collect()
    assert {r.class_id for r in found if r.doc_id < 1000} == {0}


def test_benchmark_items_are_found(spark, docs):
    random.seed(2)
    item = random.choices(WORDS, k=40)
    near = item[:20] + ["other"] + item[21:]
    far = item[:12] + random.choices(WORDS, k=28)
    texts = [" ".join(random.choices(WORDS, k=50) + part) for part in (item, near, far)]
    table = spark.createDataFrame([(5000, texts[0].upper()), (5001, texts[1] + "!"), (5002, texts[2])], "doc_id long, text string").union(docs.select("doc_id", "text"))
    items = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, "")], "item_id long, text string")
    found = decontamination.benchmark_matches(table, items).collect()
    near_similarity = 31 / 41
    assert {r.doc_id for r in found} == {5000} | ({5001} if near_similarity >= decontamination.SIMILARITY else set())
    assert found[0].similarity == 1.0 and found[0].first_word == 50


def test_surrogates_are_stable_and_distinct(spark):
    """Addresses, numbers and names made up for the test."""
    texts = ["Mail ann.lee7@mail.example or +1 (017) 555-7713.", "ANN.LEE7@MAIL.EXAMPLE", "bob@mail.example, Mrs. Smith, 10.1.2.3", None, "", "plain words only"]
    found = {r.doc_id: r for r in personal_data.replace_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert [found[i].text for i in (3, 4, 5)] == texts[3:] and [found[i].n_replaced for i in range(6)] == [2, 1, 3, 0, 0, 0]
    mail = re.search(r"\S+@\S+", found[0].text)[0]
    assert found[1].text == mail.upper() and mail != "ann.lee7@mail.example" and re.search(r"\+1 \(\d{3}\) \d{3}-\d{4}\.$", found[0].text)
    assert "bob@" not in found[2].text and re.search(r"Mrs\. [A-Z][a-z]+a,", found[2].text)


def test_phone_numbers_of_several_countries(spark):
    """Numbers made up for the test."""
    numbers = ["+44 20 7946 0958", "+33 1 23 45 67 89", "+49 30 12345678", "+34 912 345 678", "06 12 34 56 78", "+14155550123", "(030) 1234567", "0044 20 7946 0958"]
    kept = ["on 01.02.2023 14 30 55", "0.1234567891", "2023-01-02 1234", "1 000 000 000"]
    texts = [f"Call {n}, please" for n in numbers] + kept
    found = {r.doc_id: r for r in personal_data.replace_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    shape = lambda text: re.sub(r"\d", "0", text)
    assert [found[i].n_replaced for i in range(len(texts))] == [1] * len(numbers) + [0] * len(kept)
    assert all(found[i].text != t and shape(found[i].text) == shape(t) for i, t in enumerate(texts[: len(numbers)]))


def test_short_names_do_not_run_out(spark):
    """Forty two-letter names made up for the test, more than the alphabet has letters."""
    names = [f"Mr. {a}{b}" for a in "ABCDEFGH" for b in "aeiou"]
    found = personal_data.replace_personal_data(spark.createDataFrame(list(enumerate(names)), "doc_id long, text string")).collect()
    new = {r.text for r in found}
    assert len(new) == 40 and not new & set(names) and all(re.fullmatch(r"Mr\. [A-Z][a-z]*o", t) for t in new)


def test_licenses(spark):
    texts = ["x MIT-License, then\nthis work is licensed under the GNU General Public License version 3", None, "", "Licensed under CC BY-NC 4.0."]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    places = {r.doc_id: tuple(r)[1:] for r in licenses.phrase_places(table).collect()}
    assert places == {0: (16, 2, 1, 10, ["mit", "gpl"]), 1: (0, 0, None, None, []), 2: (0, 0, None, None, []), 3: (7, 1, 2, 2, ["cc-by"])}
    assert {(r.doc_id, r.label) for r in licenses.license_blocks(table).collect()} == {(0, "gpl"), (3, "cc-by-nc")}


def test_wrapped_licenses(spark):
    texts = [
        "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files",
        "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions are met",
        "# This Source Code Form is subject to the terms\n# of the Mozilla Public\n# License, v. 2.0.",
    ]
    filler = " ".join(WORDS[:45])
    table = spark.createDataFrame([(i, f"{filler}\n{t}\n{filler}") for i, t in enumerate(texts)], "doc_id long, text string")
    assert {(r.doc_id, r.label) for r in licenses.license_blocks(table).collect()} == {(0, "mit"), (1, "bsd"), (2, "mpl")}


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert repeated_passages.remove_repeated_passages(none).count() == 0
    assert suffix_dedup.remove_repeated_strings(none).count() == 0
    assert near_duplicates.near_duplicate_classes(none).count() == 0
    assert personal_data.replace_personal_data(none).count() == 0
    assert mixing.mixed_corpus(none).count() == 0
    assert toxicity.score_toxicity(none, none.select("doc_id", F.lit(1).alias("toxic"))).count() == 0
    assert topk.exact_top_k(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.lit(True)).count() == 0


def test_suffixes_are_compared_in_one_window_only():
    text = np.frombuffer(b"abcdabcxabcd\xff", dtype=np.uint8)
    order, fresh = suffix_dedup.suffix_array(text, 3)
    starts = [text[i : i + 3].tobytes() for i in order]
    assert starts == sorted(starts) and fresh.tolist() == [i == 0 or s != starts[i - 1] for i, s in enumerate(starts)]
