"""Approximate nearest neighbours by cosine with a forest of hash prefixes.

Each tree gives a vector a string of 32 bits, the sides of 32 random planes on which it lies,
and keeps all strings in a sorted array. Vectors that share a prefix with a query are one range
of that array. A query first descends to its longest matches in every tree; then all trees
ascend together, one bit at a time, until the ranges hold enough candidates. These are compared
exactly, in double precision. A range is always taken whole, so equal vectors are never cut.

Vectors are dealt to blocks of bounded size, each with its own forest, and queries to groups of
bounded size. Every pair of a block and a group is one task, whose best rows are then merged.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from strata.llm.tables import read_table

TREES, BITS = 64, 32
BLOCK_ROWS, GROUP_ROWS = 8192, 2048
#: Candidates looked for in each block, counted with repeats over all trees, as a share of trees and rows.
SHARE = 1 / 80


class Forest:
    """Sorted hash strings of a block of unit vectors, one array for each tree."""

    def __init__(self, vectors: np.ndarray, trees: int = TREES, seed: int = 1):
        self.planes = np.random.default_rng(seed).standard_normal((vectors.shape[1], trees * BITS)).astype(np.float32)
        codes = self._codes(vectors)
        self.order = np.argsort(codes, axis=1, kind="stable")
        self.codes = np.take_along_axis(codes, self.order, 1)

    def _codes(self, vectors: np.ndarray) -> np.ndarray:
        """A row for each tree: every vector's string as a number, first bit highest."""
        out = np.empty((self.planes.shape[1] // BITS, len(vectors)), np.uint64)
        weights = np.uint64(1) << np.arange(BITS - 1, -1, -1, dtype=np.uint64)
        for t in range(len(out)):
            out[t] = (vectors.astype(np.float32) @ self.planes[:, t * BITS : (t + 1) * BITS] > 0) @ weights
        return out

    def candidates(self, queries: np.ndarray, wanted: int) -> list[np.ndarray]:
        """For each query, the rows in the ranges of the longest common prefix length that gives ``wanted`` entries."""
        codes = self._codes(queries)
        low, high = (np.zeros((len(codes), len(queries)), np.int64) for _ in range(2))
        open_ = np.ones(len(queries), bool)
        for depth in range(BITS, -1, -1):
            drop = np.uint64(BITS - depth)
            for t in range(len(codes)):
                first = codes[t, open_] >> drop << drop
                low[t, open_] = np.searchsorted(self.codes[t], first)
                high[t, open_] = np.searchsorted(self.codes[t], first + (np.uint64(1) << drop))
            open_ &= (high - low).sum(0) < wanted
            if not open_.any():
                break
        return [np.unique(np.concatenate([self.order[t, low[t, q] : high[t, q]] for t in range(len(codes))])) for q in range(len(queries))]


def search_block(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> pd.DataFrame:
    """The ``k`` nearest candidates of each query in one block, without the query's own row."""
    norms = np.sqrt((vectors * vectors).sum(1))
    found = Forest(vectors / norms[:, None]).candidates(queries, max(4 * k, math.ceil(len(ids) * TREES * SHARE)))
    out = []
    for query, vector, rows in zip(query_ids, queries, found):
        rows = rows[ids[rows] != query]
        score = (vectors[rows] * vector).sum(1) / (norms[rows] * math.sqrt((vector * vector).sum()))
        best = np.lexsort((ids[rows], -score))[:k]
        out.append(pd.DataFrame({"query_id": query, "vec_id": ids[rows][best], "score": score[best]}))
    return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def _usable(vector: str) -> Column:
    """Whether a vector has only finite components, not all of them zero."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.col(vector).isNotNull() & F.forall(vector, finite) & F.exists(vector, lambda x: x != 0)


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` nearest other rows of each query row by cosine: query_id, rank, vec_id, score.

    Ties go to the smaller id. Null, zero and non-finite vectors take no part, nor do rows
    without an id; vectors of different lengths are never compared. Repeated rows count once.
    """
    rows = vectors.where(_usable(vector) & F.col(key).isNotNull()).select(
        F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v"), F.coalesce(is_query, F.lit(False)).alias("q")
    ).dropDuplicates(["id"]).withColumn("size", F.size("v"))
    n, queries = rows.agg(F.count(F.lit(1)), F.count(F.when(F.col("q"), 1))).first()
    blocks, groups = max(1, -(-n // BLOCK_ROWS)), max(1, -(-queries // GROUP_ROWS))
    every = lambda m, name: F.explode(F.sequence(F.lit(0), F.lit(m - 1))).alias(name)
    index = rows.select("id", "v", "size", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"), every(groups, "part"))
    asked = rows.where("q").select("id", "v", "size", every(blocks, "block"), F.pmod(F.xxhash64("id"), F.lit(groups)).cast("int").alias("part"))

    def search(index: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if index.empty or asked.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return search_block(index["id"].to_numpy(), np.stack(index["v"]), asked["id"].to_numpy(), np.stack(asked["v"]), k)

    keys = ["size", "block", "part"]
    found = index.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(search, "query_id long, vec_id long, score double")
    best = F.row_number().over(W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", best).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest rows of every fiftieth embedding, searched over all embeddings."""
    return nearest(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)
