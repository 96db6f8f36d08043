"""Judge document quality by rules that vote, weighted by accuracies learned without labels.

Each rule looks at one figure of a text and votes good, votes bad or abstains.
Documents with the same votes are counted together over the whole corpus, and
expectation-maximisation fits, to those counts, the share of good documents and
how often each rule votes good, bad or not at all on good and on bad ones.  A
document is kept if its posterior probability of being good reaches
``LEAST_QUALITY``, so a rule that often errs removes nothing that the others find
good.  There are at most three votes to the power of the number of rules
different patterns, whatever the size of the corpus, so their counts and
posteriors may pass through the driver and be broadcast.

Two limits stand outside the vote: texts with fewer than ``LEAST_WORDS`` words, or
with more than ``MOST_REPEATED`` percent of their words in repeated runs of
``RUN`` words, fail whatever the rules say.

Words are runs of characters other than space and the controls from tab to
carriage return.  Defined results: null texts are empty and fail; repeated rows
each get their result; input columns with the name of an added one give way.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from otifkit.llm.tables import corpus_table
from otifkit.llm.textscan import SEPARATORS, Texts, carried, slices, spread, windows

RUN = 5
LEAST_WORDS, MOST_REPEATED = 10, 20
LEAST_QUALITY = 0.5
SYMBOLS = np.zeros(256, dtype=bool)
SYMBOLS[list(b"#*$%&|<>")] = True

#: A rule's figure, and the values up to which it votes good and from which it votes bad.
#: Where the first is larger, high values are good.
RULES = {
    "words": (50, 20),
    "word_length": (3.0, 2.2),
    "weighted_word_length": (9.0, 14.0),
    "symbols_per_word": (0.01, 0.1),
    "alphanumeric_share": (0.9, 0.75),
    "upper_share": (0.08, 0.3),
    "duplicate_line_share": (0.0, 0.2),
    "repeated_word_share": (0.0, 0.1),
    "distinct_word_share": (0.3, 0.15),
    "sentence_ends_per_word": (0.02, 0.002),
}
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
ADDED = ", ".join(f"{name} long" for name in COUNTS) + ", votes long"

_ALPHANUMERIC = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])
_UPPER = np.array([0x41 <= b < 0x5B for b in range(256)])
_FIRST_BYTES = np.array([b & 0xC0 != 0x80 for b in range(256)])
_ENDS = np.zeros(256, dtype=bool)
_ENDS[list(b".!?")] = True


def repeats(doc: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each value, whether it occurred before in its document, and whether it occurs again at all."""
    order = np.lexsort((np.arange(len(values)), values, doc))
    same = (doc[order][1:] == doc[order][:-1]) & (values[order][1:] == values[order][:-1])
    earlier, several = np.zeros(len(values), dtype=bool), np.zeros(len(values), dtype=bool)
    earlier[order[1:]] = same
    several[order[1:]] = same
    several[order[:-1]] |= same
    return earlier, several


def duplicate_lines(texts: Texts, word_starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per document: lines with a word, and those of them that equal an earlier line."""
    breaks = np.zeros(256, dtype=bool)
    breaks[0x0A] = True
    starts, ends, first = texts.words(breaks)
    doc = spread(np.diff(first))
    # An empty line has no word, so runs between line feeds are all lines that count.
    worded = np.searchsorted(word_starts, ends) > np.searchsorted(word_starts, starts)
    starts, ends, doc = starts[worded], ends[worded], doc[worded]
    earlier, _ = repeats(doc, texts.word_hashes(starts, ends))
    return np.bincount(doc, minlength=len(texts)), np.bincount(doc[earlier], minlength=len(texts))


def repeated_words(doc: np.ndarray, words: np.ndarray, size: int) -> np.ndarray:
    """Per document, the words inside a run of ``RUN`` words that it holds twice or more."""
    runs = windows(words, RUN)
    inside = doc[: len(runs)] == doc[len(words) - len(runs) :] if len(runs) else np.empty(0, dtype=bool)
    begin = np.flatnonzero(inside)
    _, several = repeats(doc[begin], runs[begin])
    change = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(change, begin[several], 1)
    np.add.at(change, begin[several] + RUN, -1)
    return np.bincount(doc[np.cumsum(change)[:-1] > 0], minlength=size)


def text_figures(texts: Texts) -> dict[str, np.ndarray]:
    """Per document the counts of ``COUNTS`` and the rules' figures; a figure that has no value is not a number."""
    starts, ends, first = texts.words()
    sizes = np.diff(first)
    doc, words = spread(sizes), texts.word_hashes(starts, ends)
    total = lambda marked: np.diff(np.append(0, np.cumsum(marked))[texts.bounds])
    characters = _FIRST_BYTES[texts.data]
    word_chars = total(characters & ~SEPARATORS[texts.data])
    symbols, ends_of_sentences = total(SYMBOLS[texts.data]), total(_ENDS[texts.data])
    alphanumeric = total(characters & _ALPHANUMERIC[texts.data])
    lines, duplicates = duplicate_lines(texts, starts)
    repeated = repeated_words(doc, words, len(texts))
    earlier, _ = repeats(doc, words)
    share = lambda part, whole: np.divide(part, whole, out=np.full(len(part), np.nan), where=whole > 0)
    length = np.append(0, np.cumsum(characters))
    long_words = np.bincount(doc, (length[ends] - length[starts]).astype(float) ** 2, len(texts))
    return {
        "n_words": sizes, "word_chars": word_chars, "n_symbols": symbols, "n_dup_lines": duplicates, "n_repeat_words": repeated,
        "words": sizes.astype(float),
        "word_length": share(word_chars, sizes),
        "weighted_word_length": share(long_words, word_chars),
        "symbols_per_word": share(symbols, sizes),
        "alphanumeric_share": share(alphanumeric, word_chars),
        "upper_share": share(total(_UPPER[texts.data]), alphanumeric),
        "duplicate_line_share": share(duplicates, lines),
        "repeated_word_share": share(repeated, sizes),
        # The number of distinct words grows with about the square root of a long text's length.
        "distinct_word_share": share(sizes - np.bincount(doc[earlier], minlength=len(texts)), np.minimum(sizes, 20 * np.sqrt(sizes))),
        "sentence_ends_per_word": share(ends_of_sentences, sizes),
    }


def rule_votes(figures: dict[str, np.ndarray]) -> np.ndarray:
    """One number per document whose digits to the base three are the votes: 0 abstains, 1 is good, 2 is bad."""
    votes = np.zeros(len(figures["words"]), dtype=np.int64)
    for name, (good, bad) in RULES.items():
        value, sign = figures[name], 1 if good < bad else -1
        votes = 3 * votes + np.where(sign * value <= sign * good, 1, 0) + np.where(sign * value >= sign * bad, 2, 0)
    return votes


def quality_votes(docs: DataFrame) -> DataFrame:
    """``docs`` less its text, with the counts of ``COUNTS`` and its votes."""
    names, schema = carried(docs, ("text",), ADDED)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch.column("text")):
                figures = text_figures(texts)
                kept = [batch.column(name).slice(texts.first_row, len(texts)) for name in names]
                added = [pa.array(figures[name], type=pa.int64()) for name in COUNTS] + [pa.array(rule_votes(figures))]
                yield pa.RecordBatch.from_arrays(kept + added, names=schema.names)

    return docs.select(*names, "text").mapInArrow(scan, schema)


def fit_votes(votes: np.ndarray, counts: np.ndarray, rounds: int = 200) -> np.ndarray:
    """The posterior probability that a document with given votes is good, fitted to how often the votes occur.

    The first guess suspects every document with a vote against it.  Each class keeps a
    small prior count for every vote, so a vote never seen is not impossible.
    """
    digits = votes[:, None] // 3 ** np.arange(len(RULES))[::-1] % 3
    cast = (digits[:, :, None] == np.arange(3)).astype(float)
    good = 0.9 * 0.3 ** cast[:, :, 2].sum(axis=1)
    for _ in range(rounds):
        held = np.stack([good * counts, (1 - good) * counts])
        rates = np.einsum("cp,prv->crv", held, cast) + np.array([[[1.0, 1.5, 0.5]], [[1.0, 0.5, 1.5]]])
        rates /= rates.sum(axis=2, keepdims=True)
        likelihood = np.einsum("crv,prv->cp", np.log(rates), cast) + np.log(held.sum(axis=1) + 1)[:, None]
        before, good = good, 1 / (1 + np.exp(np.clip(likelihood[1] - likelihood[0], -500, 500)))
        if np.abs(before - good).max(initial=0) < 1e-9:
            break
    return good


def judge_quality(docs: DataFrame) -> DataFrame:
    """``docs`` less its text, with the counts, ``base_failed``, ``quality`` (0 to 1) and ``kept``."""
    judged = quality_votes(docs)
    patterns = judged.groupBy("votes").agg(F.count(F.lit(1)).alias("n")).toArrow()
    votes = patterns["votes"].to_numpy()
    order = np.argsort(votes)
    quality = fit_votes(votes[order], patterns["n"].to_numpy()[order])
    table = docs.sparkSession.createDataFrame(list(zip(votes[order].tolist(), quality.tolist())), "votes long, quality double")
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    kept = [c for c in judged.columns if c not in ("votes", "base_failed", "quality", "kept")]
    return judged.drop("base_failed", "quality", "kept").join(F.broadcast(table), "votes").select(
        *kept, failed.alias("base_failed"), "quality", (~failed & (F.col("quality") >= LEAST_QUALITY)).alias("kept")
    )


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and verdict of every document."""
    return judge_quality(corpus_table(spark, sf_dir, "documents").select("doc_id", "text"))
