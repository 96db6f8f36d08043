"""Exact top-k inner-product search with block-at-a-time pruning.

Vectors are turned into whole numbers.  Candidates are cut into blocks, each a
range of neighbouring rows; for every dimension (the term of a text index) a
block keeps its largest and smallest value.  For one query these give an upper
bound on the score of any row of the block.  Blocks are visited from the highest
bound down and scored through their forward index, the matrix of their rows;
once the bound of a block falls below the k-th best score so far, it and all
later blocks are skipped.

Queries and candidates meet in tiles of bounded size, so neither side is
broadcast and no task holds more than a tile; each tile returns at most k rows
per query, and a last step takes the k best of those.

Defined results: a vector that is null, empty or holds a null or non-finite
component takes no part; vectors of different lengths never match; ties go to
the smaller id; a repeated id counts once, with its smallest vector; fewer than
k candidates give fewer rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from otifkit.llm.tables import corpus_table
from otifkit.operators.ordering import top_k_per_group

K = 5
SCALE = 256
BLOCK_ROWS = 128
TILE_ROWS = 16_384
TILE_QUERIES = 2_048


def whole_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """(vec_id, x): components as floor(scale * x), without vectors that can't be compared."""
    number = lambda x: x.cast("double")
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(number(x)) < F.lit(float("inf"))))
    kept = vectors.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & usable)
    x = F.transform("embedding", lambda v: F.floor(number(v) * F.lit(float(scale))).cast("long"))
    return kept.select("vec_id", x.alias("x")).groupBy("vec_id").agg(F.min("x").alias("x"))


def best_rows(query: np.ndarray, blocks: list[np.ndarray], tops: np.ndarray, lows: np.ndarray, ids: list[np.ndarray], own: int, k: int) -> list[tuple[int, int]]:
    """The k best (score, id) of all blocks for one query."""
    bounds = np.maximum(query * tops, query * lows).sum(axis=1)
    best: list[tuple[int, int]] = []
    for b in np.argsort(-bounds, kind="stable"):
        if len(best) == k and bounds[b] < best[-1][0]:
            break
        scores = blocks[b] @ query
        floor = best[-1][0] if len(best) == k else -np.inf
        rows = np.flatnonzero((scores >= floor) & (ids[b] != own))
        if len(rows):
            order = rows[np.lexsort((ids[b][rows], -scores[rows]))[:k]]
            best = sorted([*best, *((int(scores[i]), int(ids[b][i])) for i in order)], key=lambda s: (-s[0], s[1]))[:k]
    return best


def _tile_search(k: int):
    def search(queries: pa.Table, rows: pa.Table) -> pa.Table:
        found: dict[str, list[int]] = {"query_id": [], "vec_id": [], "score": []}
        if queries.num_rows and rows.num_rows:
            matrix = lambda t: t["x"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(t.num_rows, -1).astype(np.float64)
            rows = rows.sort_by("vec_id")
            data, ids = matrix(rows), rows["vec_id"].to_numpy()
            cuts = range(BLOCK_ROWS, len(ids), BLOCK_ROWS)
            blocks, block_ids = np.split(data, cuts), np.split(ids, cuts)
            tops, lows = np.array([b.max(axis=0) for b in blocks]), np.array([b.min(axis=0) for b in blocks])
            for own, query in zip(queries["vec_id"].to_pylist(), matrix(queries)):
                for score, vec_id in best_rows(query, blocks, tops, lows, block_ids, own, k):
                    found["query_id"].append(own)
                    found["vec_id"].append(vec_id)
                    found["score"].append(score)
        return pa.table({name: pa.array(values, type=pa.int64()) for name, values in found.items()})

    return search


def exact_top_k(vectors: DataFrame, is_query: Column, k: int = K) -> DataFrame:
    """(query_id, rank, vec_id, score): the k rows with the highest inner product for each query row."""
    whole = whole_vectors(vectors).withColumn("width", F.size("x"))
    n_rows, n_queries = whole.agg(F.count(F.lit(1)), F.count_if(is_query)).first()
    tiles, groups = n_rows // TILE_ROWS + 1, n_queries // TILE_QUERIES + 1
    spread = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    rows = whole.withColumn("tile", spread(tiles)).withColumn("asked", every(groups))
    queries = whole.where(is_query).withColumn("asked", spread(groups)).withColumn("tile", every(tiles))
    keys = ["width", "tile", "asked"]
    found = queries.groupBy(*keys).cogroup(rows.groupBy(*keys)).applyInArrow(_tile_search(k), "query_id long, vec_id long, score long")
    best = top_k_per_group(found, ["query_id"], [F.desc("score"), F.asc("vec_id")], k)
    return best.select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    return exact_top_k(corpus_table(spark, sf_dir, "embeddings"), F.col("vec_id") % 50 == 0)
