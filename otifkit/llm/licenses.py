"""Find license statements by an exact set-similarity join with templates.

A text block carries a template's license when it holds at least ``CONTAINMENT``
of the template's distinct words.  Blocks are the lines of a text and, since
statements are often wrapped, overlapping runs of its words that any statement as
long as the longest template fits into.  Only texts that hold enough words of a
template in all are cut into blocks.  Words are ordered from rare
to frequent over the whole corpus.  A block that holds enough of an n-word
template must hold one of the template's n - needed + 1 rarest words, so only
those are joined (prefix filter).  Blocks with fewer words than needed are
dropped (length filter), and so are pairs that can't share enough words after
the first shared one (positional filter).  What is left is counted exactly.

Plain phrases are found beside this, as consecutive words of the text.  All
steps are built-in Spark expressions.

Defined results: a null text is empty and has no words; repeated rows each get
their result; a null doc_id is an id like any other.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from otifkit.llm.tables import corpus_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
CONTAINMENT = 0.9
#: Phrases that name a license, and its label.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
#: Statements that put a work under a license, and its label.
TEMPLATES = [
    ("gpl", "this work is licensed under the gnu general public license version 3"),
    ("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("apache", "licensed under the apache license version 2 0"),
    ("cc-by-nc", "licensed under cc by nc 4 0"),
    ("cc-by-sa", "licensed under cc by sa 4 0"),
    ("mit", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license"),
    ("cc0", "the author has dedicated this work to the public domain"),
]


def spaced_words(text: Column) -> Column:
    """The words of a text in lower case, each with one space before and after."""
    lowered = F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)
    return F.regexp_replace(F.concat(F.lit(" "), lowered, F.lit(" ")), BREAKS, " ")


def word_count(spaced: Column) -> Column:
    return (F.length(spaced) - F.length(F.replace(spaced, F.lit(" "), F.lit("")))).cast("long") - 1


def phrase_places(docs: DataFrame, phrases: dict[str, str] = PHRASES) -> DataFrame:
    """``docs`` less its text, with n_words and the places where phrases stand: n_base, first_word, last_word, base."""
    pattern = f"(?<= )(?:{'|'.join(phrases)})(?= )"
    rest = [c for c in docs.columns if c != "text"]
    words = docs.select(*rest, spaced_words(F.col("text")).alias("_words"))
    held = words.withColumn("_found", F.regexp_extract_all("_words", F.lit(pattern), F.lit(0)))
    some = F.size("_found") > 0
    tail = F.element_at(F.split("_words", pattern), -1)
    last_length = F.size(F.split(F.element_at("_found", -1), " "))
    labels = F.array_distinct(F.transform("_found", lambda p: F.element_at(F.create_map(*[F.lit(x) for kv in phrases.items() for x in kv]), p)))
    return held.select(
        *rest,
        word_count(F.col("_words")).alias("n_words"),
        F.size("_found").cast("long").alias("n_base"),
        F.when(some, word_count(F.element_at(F.split("_words", pattern, 2), 1))).alias("first_word"),
        F.when(some, word_count(F.col("_words")) - word_count(tail) - last_length).alias("last_word"),
        labels.alias("base"),
    )


def words_by_rarity(docs: DataFrame, templates=TEMPLATES) -> list[str]:
    """The words of the templates, from the one that the fewest documents hold to the most frequent."""
    words = sorted({word for _, statement in templates for word in statement.split()})
    held = F.array_intersect(F.array(*[F.lit(w) for w in words]), F.split(spaced_words(F.col("text")), " "))
    counts = dict(docs.select(F.explode(held).alias("word")).groupBy("word").count().collect())
    return sorted(words, key=lambda w: (counts.get(w, 0), w))


def template_prefixes(spark: SparkSession, ordered: list[str], templates=TEMPLATES, threshold: float = CONTAINMENT) -> DataFrame:
    """A row for each word by which a block can enter the join with a template, with its place in the template."""
    rows = []
    for number, (label, statement) in enumerate(templates):
        words = sorted(set(statement.split()), key=ordered.index)
        needed = math.ceil(threshold * len(words))
        rows += [(word, place, number, label, words, needed) for place, word in enumerate(words[: len(words) - needed + 1])]
    return spark.createDataFrame(rows, "word string, place int, template int, label string, words array<string>, needed int")


def license_blocks(docs: DataFrame, templates=TEMPLATES, threshold: float = CONTAINMENT) -> DataFrame:
    """(doc_id, block, label, containment) for every block that holds enough of a template's words.

    Blocks are numbered from the first line to the last, then from the first run of words to the last.
    The word list and the prefixes are as long as the templates, so they are safe to broadcast.
    """
    ordered = words_by_rarity(docs, templates)
    prefixes = template_prefixes(docs.sparkSession, ordered, templates, threshold)
    needs = [(sorted(set(statement.split())), math.ceil(threshold * len(set(statement.split())))) for _, statement in templates]
    fewest, longest = min(needed for _, needed in needs), max(len(statement.split()) for _, statement in templates)
    literals = lambda words: F.array(*[F.lit(w) for w in words])
    words = docs.select("doc_id", "text", F.split(F.trim(spaced_words(F.col("text"))), " ").alias("all"))
    enough = lambda held: reduce(or_, [F.size(F.array_intersect(held, literals(own))) >= needed for own, needed in needs])
    # An array of one makes Spark split a text once, not once for each template.
    some = words.where(F.exists(F.array(F.array_intersect(literals(ordered), F.col("all"))), enough))
    lines = F.transform(F.split("text", "\n"), lambda line: F.split(spaced_words(line), " "))
    runs = F.transform(F.sequence(F.lit(1), F.size("all"), F.lit(longest)), lambda start: F.slice("all", start, 2 * longest))
    blocks = some.select("doc_id", F.posexplode(F.concat(lines, runs)).alias("block", "own"))
    held = blocks.select("doc_id", "block", F.array_intersect(literals(ordered), F.col("own")).alias("held")).where(F.size("held") >= fewest)
    entries = held.select("*", F.posexplode("held").alias("at", "word")).join(F.broadcast(prefixes), "word")
    long_enough = F.size("held") >= F.col("needed")
    still_possible = F.least(F.size("held") - F.col("at"), F.size("words") - F.col("place")) >= F.col("needed") - F.least("at", "place")
    overlap = F.size(F.array_intersect("held", "words"))
    found = entries.where(long_enough & still_possible & (overlap >= F.col("needed")))
    return found.select("doc_id", "block", "label", (overlap / F.size("words")).alias("containment")).distinct()


def license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """License phrases and statements of every document."""
    docs = corpus_table(spark, sf_dir, "documents").select("doc_id", "text")
    found = license_blocks(docs).groupBy(F.col("doc_id").alias("_id")).agg(F.collect_set("label").alias("more"), F.max("containment").alias("containment"))
    joined = phrase_places(docs).join(found, F.col("doc_id").eqNullSafe(F.col("_id")), "left")
    listed = lambda labels: F.concat_ws(",", F.array_sort(labels))
    return joined.select(
        "doc_id", "n_words", "n_base", "first_word", "last_word",
        listed(F.col("base")).alias("base_labels"),
        listed(F.array_union("base", F.coalesce("more", F.array().cast("array<string>")))).alias("labels"),
        F.when(F.col("n_base") > 0, F.lit(1.0)).otherwise(F.coalesce("containment", F.lit(0.0))).alias("score"),
    )
