"""Sampled segmentations of texts into the pieces of a public piece vocabulary.

All ways to cut a stretch of text into pieces form a lattice. Forward filtering sums up the
chances of all cuts up to each position; backward sampling then walks from the end to the start
and draws each piece by its share of that sum. So every segmentation comes with exactly its
probability. The random numbers follow from the row's key and the position, which makes the
result the same on every run and however rows are dealt to tasks.

Pieces never reach over a blank that follows another character, so the lattice is built once
for each different stretch between such places, and all its occurrences draw from it. Characters
without a piece are cut into their bytes, so decoding gives back the exact text.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import words
from strata.llm.tables import read_table

_BLANK = "▁"


def piece_model(path: str | None = None) -> bytes:
    """The model file; by default ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


@dataclass
class Pieces:
    """Pieces as bytes with real blanks, and their log chances.

    The vocabulary ranks pieces by how early they were merged. A piece's chance falls with its
    rank as word frequencies do (Zipf's law), raised to the power ``sharpness``.
    """

    texts: list[bytes]
    chances: np.ndarray
    bytes_: np.ndarray

    @classmethod
    def load(cls, model: bytes, sharpness: float = 1.0) -> Pieces:
        from sentencepiece import SentencePieceProcessor

        m = SentencePieceProcessor(model_proto=model)
        texts, chances, single = [], np.full(m.get_piece_size(), -np.inf), np.zeros(256, np.int64)
        for i in range(m.get_piece_size()):
            piece = m.id_to_piece(i)
            if m.is_byte(i):
                single[int(piece[3:5], 16)] = i
                texts.append(bytes([int(piece[3:5], 16)]))
            elif m.is_control(i) or m.is_unknown(i) or m.is_unused(i):
                texts.append(b"")
            else:
                texts.append(piece.replace(_BLANK, " ").encode())
                chances[i] = -np.log(2 - m.get_score(i)) * sharpness
        return cls(texts, chances, single)


class Sampler:
    """Draws segmentations for batches of texts."""

    def __init__(self, pieces: Pieces, seed: int):
        self.pieces, self.seed = pieces, np.uint64(seed)
        ids = np.flatnonzero(np.isfinite(pieces.chances))
        self.longest = max(len(pieces.texts[i]) for i in ids)
        lengths = np.array([len(pieces.texts[i]) for i in ids])
        data = np.frombuffer(b"".join(pieces.texts[i] for i in ids), np.uint8)
        ends = np.cumsum(lengths)
        keys = words.hashes(data, ends - lengths, ends, fold=False)
        order = np.argsort(keys)
        self.keys, self.ids = keys[order], ids[order]
        self.weights = np.where(np.isfinite(pieces.chances), pieces.chances, -np.log(len(pieces.texts)))
        self.maybe = np.zeros(1 << 20, bool)  # quickly rules out most strings that are no piece
        self.maybe[keys >> np.uint64(44)] = True

    def _edges(self, data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """From, to and id of all pieces in the stretches, whose ends are given for each byte."""
        first = (data & 0xC0) != 0x80  # first bytes of characters
        edge = np.append(first, True)
        found, sums = [], words.running_hash(data, fold=False)
        for size in range(1, min(self.longest, len(data)) + 1):
            at = np.flatnonzero(first[: len(data) - size + 1] & edge[size : len(data) + 1])
            at = at[at + size <= ends[at]]
            if not len(at):
                continue
            key = words.span_hashes(sums, at, at + size)
            likely = self.maybe[key >> np.uint64(44)]
            at, key = at[likely], key[likely]
            place = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            same = self.keys[place] == key
            found.append((at[same], at[same] + size, self.ids[place[same]]))
        start, end, piece = (np.concatenate(x) for x in zip(*found)) if found else [np.zeros(0, np.int64)] * 3
        # characters that are no piece by themselves are cut into bytes
        character = np.cumsum(first) - 1
        single = np.zeros(len(data), bool)
        single[start[character[end - 1] == character[start]]] = True
        alone = np.flatnonzero(~single[np.flatnonzero(first)][character])
        return np.concatenate([start, alone]), np.concatenate([end, alone + 1]), np.concatenate([piece, self.pieces.bytes_[data[alone]]])

    def sample(self, texts: pa.Array, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All piece ids in a row, and where each text's ids start (one more entry for the end)."""
        data, offsets = words.utf8(texts)
        n = len(texts)
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(n + 1, np.int64)
        cut = np.ones(len(data), bool)  # a stretch starts at a blank after another character, and at a new text
        cut[1:] = (data[1:] == 32) & (data[:-1] != 32)
        cut[offsets[:-1][offsets[:-1] < len(data)]] = True
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(data))
        rows = np.searchsorted(offsets, starts, side="right") - 1
        _, kept, kind = np.unique(words.hashes(data, starts, ends, fold=False), return_index=True, return_inverse=True)

        # the different stretches in a row, one node between any two bytes; each has its own last node
        size = ends[kept] - starts[kept]
        begin = np.cumsum(size) - size
        own = data[words.take_ranges(starts[kept], size)]
        start, end, piece = self._edges(own, np.repeat(begin + size, size))
        stretch = np.searchsorted(begin, start, side="right") - 1
        start, end = start + stretch, end + stretch
        begin += np.arange(len(begin))
        weight = self.weights[piece]
        order = np.argsort((end - begin[stretch]) * (len(own) + len(begin) + 1) + end, kind="stable")  # by distance from the start of the stretch
        start, end, piece, weight, distance = start[order], end[order], piece[order], weight[order], (end - begin[stretch])[order]
        total = np.full(len(own) + len(begin), -np.inf)
        total[begin] = 0
        for a, b in zip(*(lambda e: (e, [*e[1:], len(distance)]))(np.flatnonzero(np.diff(distance, prepend=-1)))):
            group = np.flatnonzero(np.diff(end[a:b], prepend=-1))
            total[end[a:b][group]] = np.logaddexp.reduceat(total[start[a:b]] + weight[a:b], group)

        share = np.exp(total[start] + weight - total[end])
        order = np.argsort(2.0 * end - share, kind="stable")  # by node, and its likeliest piece first
        start, end, piece, share = start[order], end[order], piece[order], share[order]
        upto = np.cumsum(share)
        node_first = np.searchsorted(end, np.arange(len(total) + 1))
        place, origin = (begin + size)[kind], begin[kind]
        drawn, open_ = [], np.arange(len(starts))
        seeds = words.mix(keys[rows] ^ self.seed) + (starts - offsets[rows]).astype(np.uint64)
        while len(open_):
            here = place[open_]
            chance = (words.mix(seeds[open_] * np.uint64(0x9E3779B97F4A7C15) + here.astype(np.uint64) - origin[open_].astype(np.uint64)) >> np.uint64(11)) * 2.0**-53
            low, high = node_first[here], node_first[here + 1]
            before = upto[low] - share[low]
            aim = before + chance * (upto[high - 1] - before)
            edge, beyond = low, np.flatnonzero((upto[low] <= aim) & (low < high - 1))
            while len(beyond):
                edge[beyond] += 1
                beyond = beyond[(upto[edge[beyond]] <= aim[beyond]) & (edge[beyond] < high[beyond] - 1)]
            drawn.append((open_, piece[edge]))
            place[open_] = start[edge]
            open_ = open_[place[open_] > origin[open_]]
        count = np.bincount(np.concatenate([o for o, _ in drawn]), minlength=len(starts))
        last = np.cumsum(count)
        out = np.empty(last[-1], np.int32)
        for step, (o, p) in enumerate(drawn):  # drawn from the end
            out[last[o] - 1 - step] = p
        return out, np.concatenate([[0], np.cumsum(np.bincount(rows, count, minlength=n).astype(np.int64))])


def encoded(docs: DataFrame, model_file: str | None = None, seed: int = 1, sharpness: float = 1.0) -> DataFrame:
    """Per row: doc_id and ``pieces``, a sampled segmentation of the whole text.

    Rows with the same id and text get the same pieces. A null or empty text has none; a null id counts as -1.
    """
    model = docs.sparkSession.sparkContext.broadcast(piece_model(model_file))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = Sampler(Pieces.load(model.value, sharpness), seed)
        for batch in batches:
            keys = batch.column(0).fill_null(-1).to_numpy().astype(np.uint64)
            for a, b in words.slices(batch.column(1)):
                ids, at = sampler.sample(batch.column(1).slice(a, b - a), keys[a:b])
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(a, b - a), pa.ListArray.from_arrays(at.astype(np.int32), pa.array(ids))], names=["doc_id", "pieces"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, pieces array<int>")


def decoded(df: DataFrame, column: str = "pieces", model_file: str | None = None) -> DataFrame:
    """Add ``text``, which the piece ids spell."""
    model = df.sparkSession.sparkContext.broadcast(piece_model(model_file))

    @F.pandas_udf("string")
    def spell(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        texts = Pieces.load(model.value).texts
        for ids in batches:
            yield pd.Series([None if x is None else b"".join([texts[i] for i in x]).decode("utf-8") for x in ids])

    return df.withColumn("text", spell(F.col(column)))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Sampled pieces of all documents."""
    return encoded(read_table(spark, folder, "documents"))
