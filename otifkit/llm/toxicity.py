"""Find toxic passages as maximum-scoring segments of token log-odds.

Fitting counts every token of labelled documents by class and turns the counts
into log-odds with a Dirichlet prior: the prior of a token is its share of all
text, so rare tokens stay near zero until the evidence is strong.  Tokens are
held by hash in a table of fixed size, which bounds the model whatever the
vocabulary.

Scoring adds the log-odds, less a small cost per token, along a document.  A
single linear scan finds all maximal segments, those that neither a longer nor
a shorter passage beats.  The best score of harmless text grows with the log of
its length and follows an extreme-value (Gumbel) distribution; its parameters
come from harmless training documents.  A passage is significant when such text
would reach its score with a probability below ``significance``.  The document
score is a logistic function of that calibrated best score and of the summed
excess of all significant passages.

Defined results: null and empty texts have no passages and get the score of a
document without evidence; a missing label is not used in fitting; without
labels of both classes every score is 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from otifkit.llm.tables import corpus_table
from otifkit.llm.textscan import Texts, carried, slices, spread

TABLE_BITS = 20
TOKEN_COST = 0.6
PRIOR_TOKENS = 20_000.0
CAUTION = 2.0
SIGNIFICANCE = 0.01
#: At most so many labelled documents are used to fit a model.
MAX_TRAINING_ROWS = 50_000

#: Letters, digits and all bytes of non-ASCII characters make tokens; A-Z count as a-z.
TOKEN_BREAKS = np.ones(256, dtype=bool)
TOKEN_BREAKS[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20


@dataclass
class ToxicityModel:
    """Token scores by hash, the Gumbel fit of harmless text, and the logistic weights."""

    scores: np.ndarray
    location: float
    per_log_length: float
    scale: float
    weights: tuple[float, float, float]

    def surprise(self, best: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """-log of the chance that harmless text of this length holds so strong a passage."""
        x = (best - self.location - self.per_log_length * np.log1p(lengths)) / self.scale
        return -np.log(np.maximum(-np.expm1(-np.exp(-np.clip(x, -30, 500))), 1e-200))


def tokens(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    starts, ends, first = texts.words(TOKEN_BREAKS)
    hashes = texts.word_hashes(starts, ends, fold=LOWER)
    return (hashes >> np.uint64(64 - TABLE_BITS)).astype(np.int64), first, starts, ends


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (first, last, score) of a sequence, in linear time.

    Candidates are kept with the running total before and after them.  A new one
    joins back to the nearest candidate with a lower total before it, unless that
    one already ends higher.
    """
    found: list[tuple[int, int, float, float]] = []
    total = 0.0
    for i, score in enumerate(scores):
        before, total = total, total + score
        if score <= 0:
            continue
        first, last, low, high = i, i, before, total
        while found:
            j = len(found) - 1
            while j >= 0 and found[j][2] >= low:
                j -= 1
            if j < 0 or found[j][3] >= high:
                break
            first, low = found[j][0], found[j][2]
            del found[j:]
        found.append((first, last, low, high))
    return [(a, b, high - low) for a, b, low, high in found]


def document_segments(scores: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, list[tuple[int, int, float]]]]:
    """Maximal segments of each document that has a positive token.

    Neighbouring tokens without a positive score are added up first, so the scan
    visits only the positive tokens and the gaps between them.
    """
    hits = np.flatnonzero(scores > 0)
    if not len(hits):
        return
    sums = np.concatenate([[0.0], np.cumsum(scores, dtype=np.float64)])
    per_doc = np.searchsorted(hits, first)
    for doc in np.flatnonzero(np.diff(per_doc)):
        own = hits[per_doc[doc] : per_doc[doc + 1]]
        steps = np.empty(2 * len(own) - 1)
        steps[::2] = scores[own]
        steps[1::2] = sums[own[1:]] - sums[own[:-1] + 1]
        yield doc, [(int(own[a // 2]), int(own[b // 2]), s) for a, b, s in maximal_segments(steps.tolist())]


def count_tokens(labelled: DataFrame) -> DataFrame:
    """For each token, how many harmless and toxic texts hold it, added up in each task before they are shuffled."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, 1 << TABLE_BITS), dtype=np.int64)
        for batch in batches:
            toxic = np.asarray(batch.column("toxic").to_numpy(zero_copy_only=False), dtype=np.int64)
            for texts in slices(batch.column("text")):
                token, first, _, _ = tokens(texts)
                held = np.unique((spread(np.diff(first)) << TABLE_BITS) | token)
                label = toxic[texts.first_row + (held >> TABLE_BITS)]
                for k in (0, 1):
                    np.add.at(counts[k], held[label == k] & ((1 << TABLE_BITS) - 1), 1)
        used = np.flatnonzero(counts.any(axis=0))
        for part in np.array_split(used, len(used) // 100_000 + 1):
            yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(counts[0, part]), pa.array(counts[1, part])], names=["token", "harmless", "toxic"])

    counted = labelled.select("text", "toxic").mapInArrow(count, "token long, harmless long, toxic long")
    return counted.groupBy("token").agg(F.sum("harmless").alias("harmless"), F.sum("toxic").alias("toxic"))


def token_scores(counts: np.ndarray) -> np.ndarray:
    """Log-odds of toxic against harmless text, with a prior in proportion to all text, less the cost per token.

    The odds are drawn towards zero by ``CAUTION`` standard errors, so a token
    that only a few documents hold says nothing about others.
    """
    background = counts.sum(axis=0) + 0.01
    prior = PRIOR_TOKENS * background / background.sum()
    seen = counts + prior
    odds = np.diff(np.log(seen / (counts.sum(axis=1, keepdims=True) + PRIOR_TOKENS - seen)), axis=0)[0]
    sure = np.maximum(np.abs(odds) - CAUTION * np.sqrt((1 / seen).sum(axis=0)), 0)
    return (np.sign(odds) * sure - TOKEN_COST).astype(np.float32)


def _features(model: ToxicityModel, best: np.ndarray, excess: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(best)), np.log1p(model.surprise(best, lengths)), np.log1p(excess)])


def _logistic(x: np.ndarray, y: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Logistic regression by Newton steps, with a slight pull to zero that keeps separable classes finite."""
    w, pull = np.zeros(x.shape[1]), np.eye(x.shape[1]) * 0.05
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + pull, x.T @ (y - p) - pull @ w)
        w = w + step
        if np.abs(step).max() < 1e-6:
            break
    return w


def segment_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` less its text, with its length in tokens, its best segment, the summed excess of all significant
    segments, the document score, and the segments as (first byte, last byte, surprise)."""
    held = docs.sparkSession.sparkContext.broadcast(model)
    added = "tokens long, best double, excess double, score double, passages array<struct<first_byte:int,end_byte:int,surprise:double>>"
    rest, schema = carried(docs, ("text",), added)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = held.value
        least = -np.log(SIGNIFICANCE)
        for batch in batches:
            n = batch.num_rows
            lengths, best, excess = np.zeros(n, dtype=np.int64), np.zeros(n), np.zeros(n)
            passages: list[list[dict]] = [[] for _ in range(n)]
            for texts in slices(batch.column("text")):
                token, first, starts, ends = tokens(texts)
                lengths[texts.first_row : texts.first_row + len(texts)] = np.diff(first)
                for doc, segments in document_segments(model.scores[token], first):
                    row = texts.first_row + doc
                    values = np.array([s for _, _, s in segments])
                    surprise = model.surprise(values, np.full(len(values), lengths[row]))
                    best[row] = values.max()
                    for k in np.flatnonzero(surprise > least):
                        a, b, _ = segments[k]
                        excess[row] += surprise[k] - least
                        passages[row].append({"first_byte": int(starts[a] - texts.bounds[doc]), "end_byte": int(ends[b] - texts.bounds[doc]), "surprise": float(surprise[k])})
            score = 1 / (1 + np.exp(-np.clip(_features(model, best, excess, lengths) @ np.array(model.weights), -500, 500)))
            found = pa.array(passages, type=pa.list_(pa.struct([("first_byte", pa.int32()), ("end_byte", pa.int32()), ("surprise", pa.float64())])))
            kept = [batch.column(name) for name in rest]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(lengths), pa.array(best), pa.array(excess), pa.array(score), found], names=[*rest, "tokens", "best", "excess", "score", "passages"])

    return docs.mapInArrow(scan, schema)


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS, seed: int = 5) -> ToxicityModel:
    """Fit a model on up to ``max_rows`` labelled documents, chosen by a keyed hash.

    ``labels`` has (doc_id, toxic).  The chosen rows are few enough to broadcast,
    so texts are counted where they are read and never shuffled.  Copies of one
    text count once, or the words of a much copied toxic text would all look toxic.
    """
    known = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    chosen = known.orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id").limit(max_rows)
    copies = docs.select("doc_id", F.xxhash64("text").alias("copy")).join(F.broadcast(chosen), "doc_id")
    once = copies.groupBy("copy").agg(F.min_by("toxic", "doc_id").alias("toxic"), F.min("doc_id").alias("doc_id")).drop("copy")
    labelled = docs.select("doc_id", "text").join(F.broadcast(once), "doc_id").select("toxic", "text")
    table = count_tokens(labelled).toArrow()
    counts = np.zeros((2, 1 << TABLE_BITS), dtype=np.int64)
    token = table["token"].to_numpy()
    counts[0, token], counts[1, token] = table["harmless"].to_numpy(), table["toxic"].to_numpy()
    if not counts.sum(axis=1).all():
        return ToxicityModel(np.zeros(1 << TABLE_BITS, dtype=np.float32), 0.0, 0.0, 1.0, (-500.0, 0.0, 0.0))
    model = ToxicityModel(token_scores(counts), 0.0, 0.0, 1.0, (0.0, 0.0, 0.0))
    found = segment_scores(labelled, model).select("toxic", "tokens", "best").toArrow()
    toxic, length, best = (found[c].to_numpy() for c in ("toxic", "tokens", "best"))
    calm = toxic == 0
    model.per_log_length, model.location, model.scale = gumbel_fit(best[calm], length[calm])
    again = segment_scores(labelled, model).select("toxic", "tokens", "best", "excess").toArrow()
    toxic, length, best, excess = (again[c].to_numpy() for c in ("toxic", "tokens", "best", "excess"))
    model.weights = tuple(_logistic(_features(model, best, excess, length), toxic.astype(float)))
    return model


def gumbel_fit(best: np.ndarray, lengths: np.ndarray) -> tuple[float, float, float]:
    """Slope over log length, location and scale of best segment scores, by moments of the residuals."""
    x = np.log1p(lengths)
    slope = float(np.clip(np.cov(x, best)[0, 1] / max(np.var(x), 1e-9), 0, None)) if len(best) > 2 else 0.0
    rest = best - slope * x
    scale = max(float(np.std(rest)) * np.sqrt(6) / np.pi, 0.05)
    return slope, float(np.mean(rest)) - np.euler_gamma * scale, scale


def score_toxicity(docs: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """Fit on ``labels`` and score every document of ``docs``."""
    return segment_scores(docs, fit_toxicity(docs, labels, **options))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity score of every document; a fifth of the ids is held out from fitting."""
    docs, labels = corpus_table(spark, sf_dir, "documents"), corpus_table(spark, sf_dir, "labels")
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) == 0, F.lit(False))
    model = fit_toxicity(docs, labels.where(~held_out))
    scored = segment_scores(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "passages")
