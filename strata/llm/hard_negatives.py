"""Mining hard negatives: rows of another label that score nearly as high as an anchor's best partners.

Components are quantised to integers, so every score is an exact integer and ties are real ties.
The scores of a tile of anchors with a batch of candidates are one matrix product, taken by
Strassen's recursion: seven products of half the size in place of eight, with a row or column of
zeros where a side is odd.

Two passes over the candidates follow. The first finds each anchor's positives, its best rows of the
same label. The second finds, for each positive, the best rows of other labels in the window below
its score. A task keeps only the best few for each anchor and hands them on when it ends; such lists
merge in any order. There are as many tasks as cores, so what they hand on grows with the anchors
and not with the candidates. Anchors are worked on in groups of bounded size, which are broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from strata.llm import words
from strata.llm.tables import stored

#: Matrices with a side up to this length are multiplied directly.
LEAF = 32
#: About this many bytes of quantised anchors are worked on together.
GROUP_BYTES = 32 << 20
#: Anchors in one tile.
TILE = 512
_NONE = np.iinfo(np.int64).min


def _direct(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """An exact product: in floating point where every sum stays below 2**53, else in integers."""
    largest = [max(int(x.max()), -int(x.min())) for x in (a, b)]
    if largest[0] * largest[1] * a.shape[1] < 1 << 53:
        return (a.astype(float) @ b.astype(float)).astype(np.int64)
    return a @ b


def product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The matrix product of 64-bit integers by Strassen's recursion. Sides must not be empty."""
    (n, k), m = a.shape, b.shape[1]
    if min(n, k, m) <= LEAF:
        return _direct(a, b)
    a = np.pad(a, ((0, n % 2), (0, k % 2)))
    b = np.pad(b, ((0, k % 2), (0, m % 2)))
    h, i, j = a.shape[0] // 2, a.shape[1] // 2, b.shape[1] // 2
    a11, a12, a21, a22 = a[:h, :i], a[:h, i:], a[h:, :i], a[h:, i:]
    b11, b12, b21, b22 = b[:i, :j], b[:i, j:], b[i:, :j], b[i:, j:]
    p1 = product(a11 + a22, b11 + b22)
    p2 = product(a21 + a22, b11)
    p3 = product(a11, b12 - b22)
    p4 = product(a22, b21 - b11)
    p5 = product(a11 + a12, b22)
    p6 = product(a21 - a11, b11 + b12)
    p7 = product(a12 - a22, b21 + b22)
    out = np.empty((2 * h, 2 * j), np.int64)
    out[:h, :j] = p1 + p4 - p5 + p7
    out[:h, j:] = p3 + p5
    out[h:, :j] = p2 + p4
    out[h:, j:] = p1 - p2 + p3 + p6
    return out[:n, :m]


def quantised(vectors: pa.Array, width: int, scale: float) -> np.ndarray:
    """``floor(scale * x)`` of each component; shorter vectors end in zeros, longer ones are cut at ``width``."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    lengths = np.diff(vectors.offsets.to_numpy())
    values = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(float) * scale).astype(np.int64)
    column = words.take_ranges(np.zeros(len(lengths), np.int64), lengths)
    inside = column < width
    out = np.zeros((len(lengths), width), np.int64)
    out[np.repeat(np.arange(len(lengths)), lengths)[inside], column[inside]] = values[inside]
    return out


class Best(NamedTuple):
    """The best few candidates of many lists: highest score first, ties by smaller id. Free places score ``_NONE``."""

    scores: np.ndarray
    ids: np.ndarray

    @staticmethod
    def none(*shape: int) -> Best:
        return Best(np.full(shape, _NONE), np.zeros(shape, np.int64))

    @staticmethod
    def of(scores: np.ndarray, ids: np.ndarray, allowed: np.ndarray, n: int) -> Best:
        """The best ``n`` in each row of ``scores``, whose columns are in order of id."""
        left, rows, found = np.where(allowed, scores, _NONE), np.arange(len(scores)), Best.none(len(scores), n)
        for k in range(n):
            at = left.argmax(1)
            found.scores[:, k], found.ids[:, k] = left[rows, at], ids[at]
            left[rows, at] = _NONE
        return found

    def merge(self, other: Best) -> Best:
        n = self.scores.shape[-1]
        scores, ids = (np.concatenate(x, axis=-1) for x in zip(self, other))
        order = np.lexsort((ids, ~scores), axis=-1)[..., :n]
        return Best(np.take_along_axis(scores, order, -1), np.take_along_axis(ids, order, -1))


class Anchors(NamedTuple):
    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    scale: float

    def scored(self, batch: pa.RecordBatch) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
        """Tiles of anchors: their rows, all scores with the batch's candidates in order of id, those ids, and whether labels are equal."""
        ids = batch.column("vec_id").to_numpy()
        order = np.argsort(ids, kind="stable")
        ids, labels = ids[order], batch.column("label").to_numpy()[order]
        candidates = np.ascontiguousarray(quantised(batch.column("embedding"), self.vectors.shape[1], self.scale)[order].T)
        for start in range(0, len(self.ids) if len(ids) else 0, TILE):
            tile = slice(start, start + TILE)
            yield tile, product(self.vectors[tile], candidates), ids, self.labels[tile, None] == labels


def _usable(rows: DataFrame) -> DataFrame:
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("embedding").cast("array<double>"))
    return rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & sound)


def _first(lists: DataFrame, keys: list[str], score: str, row: str, n: int) -> DataFrame:
    """Merge the lists of all tasks; ``rank`` counts from 1. A key has at most ``n`` rows of each task."""
    order = W.partitionBy(*keys).orderBy(F.col(score).desc(), row)
    return lists.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def _positives(candidates: DataFrame, group: Anchors, n: int) -> Best:
    """The best ``n`` other rows of the same label for each anchor of the group."""
    shared = candidates.sparkSession.sparkContext.broadcast(group)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors = shared.value
        best = Best.none(len(anchors.ids), n)
        for batch in batches:
            for tile, scores, ids, same in anchors.scored(batch):
                found = Best.of(scores, ids, same & (anchors.ids[tile, None] != ids), n)
                for old, new in zip(best, Best(*(x[tile] for x in best)).merge(found)):
                    old[tile] = new
        row, k = np.nonzero(best.scores != _NONE)
        yield pa.RecordBatch.from_arrays([pa.array(row), pa.array(best.ids[row, k]), pa.array(best.scores[row, k])], names=["anchor", "vec_id", "score"])

    lists = candidates.mapInArrow(run, "anchor long, vec_id long, score long")
    found = _first(lists, ["anchor"], "score", "vec_id", n).toArrow()  # at most n rows for each anchor of the group
    best = Best.none(len(group.ids), n)
    at = found["anchor"].to_numpy(), found["rank"].to_numpy() - 1
    best.ids[at], best.scores[at] = found["vec_id"].to_numpy(), found["score"].to_numpy()
    return best


def _negatives(candidates: DataFrame, group: Anchors, positives: Best, n: int, percent: int) -> DataFrame:
    """For each anchor and positive, the best ``n`` rows of other labels in the window below the positive's score."""
    shared = candidates.sparkSession.sparkContext.broadcast((group, positives))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors, positives = shared.value
        best = Best.none(*positives.scores.shape, n)
        for batch in batches:
            for tile, scores, ids, same in anchors.scored(batch):
                for k in range(positives.scores.shape[1]):
                    top = positives.scores[tile, k, None]
                    found = Best.of(scores, ids, ~same & (scores <= top), n)
                    for old, new in zip(best, Best(*(x[tile, k] for x in best)).merge(found)):
                        old[tile, k] = new
        top = positives.scores[..., None]
        there = (best.scores != _NONE) & (top != _NONE)
        row, k, place = np.nonzero(there & (100 * np.where(there, best.scores, 0) >= percent * np.where(there, top, 0)))
        columns = [anchors.ids[row], positives.ids[row, k], best.ids[row, k, place], positives.scores[row, k], best.scores[row, k, place], k]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names=["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score", "place"])

    schema = "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long, place long"
    lists = candidates.mapInArrow(run, schema)
    found = _first(lists, ["anchor_id", "place"], "negative_score", "negative_id", n)
    return found.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def hard_negatives(
    anchors: DataFrame, rows: DataFrame, positives: int = 5, negatives: int = 5, percent: int = 80, scale: float = 256.0
) -> DataFrame:
    """Hard negatives of each anchor and positive, best first.

    Both tables have ``vec_id``, ``label`` and ``embedding``; other columns are ignored. An anchor's
    positives are its ``positives`` best other rows of the same label. For each one, the best
    ``negatives`` rows of other labels count whose score is at most the positive's and at least
    ``percent`` per cent of it; a positive that scores below 0 has none. A score is the inner
    product of quantised vectors and must stay below 2**56.

    Rows with a null id, label, vector or component, or a component that is not finite, take no
    part. Shorter vectors count as ending in zeros. Candidates with the same id stay apart; of
    several anchors with one id, the first by label and vector counts. Empty tables give no rows.
    """
    anchors = _usable(anchors).groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row")).select("vec_id", "row.*")
    anchors = stored(anchors, "anchors")
    size = anchors.agg(F.count(F.lit(1)).alias("n"), F.max(F.size("embedding")).alias("width")).first()
    width = max(size.width or 0, 1)
    groups = -(-size.n * width * 8 // GROUP_BYTES)
    candidates = _usable(rows).coalesce(rows.sparkSession.sparkContext.defaultParallelism)
    found = rows.sparkSession.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    for g in range(groups):
        block = anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(groups)) == g).toArrow()
        if len(block):
            group = Anchors(block["vec_id"].to_numpy(), block["label"].to_numpy(), quantised(block["embedding"], width, scale), scale)
            found = found.unionByName(_negatives(candidates, group, _positives(candidates, group, positives), negatives, percent))
    return found
