"""Packing documents into training sequences of a fixed length with little padding.

Only the histogram of piece lengths reaches the driver, at most one count per length. There,
patterns of one to three lengths that fill a sequence exactly are enumerated, and non-negative
least squares finds how often to repeat each one to use up the histogram. Repeat counts are
rounded down, and the pieces left over are packed by best fit, again as repeated patterns.

The pieces are then numbered in order of length over the whole cluster. A pattern takes ranges
of these numbers, so each piece finds its sequence and its place there by itself.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import words
from strata.llm.tables import read_table, stored
from strata.llm.tokenizing import WordEncoder, word_tokenizer_json
from strata.operators.keys import dense_keys

SEQUENCE_LENGTH = 2048
_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(docs: DataFrame, tokenizer_file: str | None = None, size: int = SEQUENCE_LENGTH) -> DataFrame:
    """Token counts and checksums of each document's pieces of at most ``size`` tokens.

    A document's ids end with 0; a null text has this id alone. Repeated rows stay apart.
    """
    tokenizer = docs.sparkSession.sparkContext.broadcast(word_tokenizer_json(tokenizer_file))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(tokenizer.value)
        for batch in batches:
            for a, b in words.slices(batch.column(1)):
                ids, starts = encoder.encode(batch.column(1).slice(a, b - a))
                lengths = np.diff(starts)
                pieces = -(-lengths // size)
                row = np.repeat(np.arange(b - a), pieces)
                piece = words.take_ranges(np.zeros(b - a, np.int64), pieces)
                length = np.minimum(lengths[row] - piece * size, size)
                begin = starts[row] + piece * size
                sums = [zlib.crc32(ids[i : i + n]) for i, n in zip(begin.tolist(), length.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, b - a).take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(piece * size, pa.int64()),
                     pa.array(length, pa.int64()), pa.array(sums, pa.int64())],
                    names=["doc_id", "piece", "start", "length", "ids_crc32"],
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, _PIECES)


# ---------------------------------------------------------------------------
# the packing plan
# ---------------------------------------------------------------------------


def full_patterns(lengths: np.ndarray, size: int, spread: int = 16) -> np.ndarray:
    """Pairs and triples of the given lengths that add up to ``size``; 0 stands for no document.

    Each longest length is paired with about ``spread`` evenly spaced second ones, which keeps
    the number of patterns in proportion to that of lengths.
    """
    there = np.zeros(size + 1, bool)
    there[lengths] = True
    found = [(a, size - a, 0) for a in lengths if a >= size - a > 0 and there[size - a]]
    for a in lengths:
        rest = size - a
        seconds = lengths[(lengths <= min(a, rest - 1)) & (2 * lengths >= rest)]
        seconds = seconds[there[rest - seconds]]
        found += [(a, b, rest - b) for b in seconds[:: max(1, len(seconds) // spread)]]
    return np.array(found, np.int64).reshape(-1, 3)


def fit_repeats(counts: np.ndarray, patterns: np.ndarray, steps: int = 400) -> np.ndarray:
    """Non-negative repeat counts of the patterns whose lengths come closest to ``counts`` in least squares."""
    target = counts.astype(float)
    target[0] = 0
    used = lambda r: sum(np.bincount(patterns[:, k], r, minlength=len(counts)) for k in range(3))
    in_patterns = np.maximum(used(np.ones(len(patterns))), 1)
    # step sizes by column keep each step from overshooting, as each length's patterns share its error
    share = 1 / np.where(patterns > 0, in_patterns[patterns], 1).max(1) / 3
    repeats = ahead = np.zeros(len(patterns))
    momentum = 1.0
    for _ in range(steps):
        error = target - used(ahead)
        error[0] = 0
        new = np.maximum(ahead + share * error[patterns].sum(1), 0)
        following = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        ahead = np.maximum(new + (momentum - 1) / following * (new - repeats), 0)
        repeats, momentum = new, following
    return repeats


def packing_plan(counts: np.ndarray) -> list[tuple[list[int], int]]:
    """Patterns (lengths in one sequence) and how often each is used; ``counts[n]`` pieces have length n."""
    size = len(counts) - 1
    left = counts.copy()
    plan = []
    patterns = full_patterns(np.flatnonzero(left[:size]), size)
    if len(patterns):
        repeats = np.floor(fit_repeats(left, patterns)).astype(np.int64)
        for i in np.argsort(-repeats, kind="stable"):
            lengths = [int(x) for x in patterns[i] if x]
            times = min([int(repeats[i])] + [int(left[x]) // lengths.count(x) for x in lengths])
            if times > 0:
                plan.append((lengths, times))
                for x in lengths:
                    left[x] -= times
    # what is left: the longest piece with the longest ones that still fit, as often as they last
    while left.any():
        chosen: list[int] = []
        room, free = size, left.copy()
        while room > 0 and (fits := np.flatnonzero(free[: room + 1])).size:
            chosen.append(int(fits[-1]))
            free[fits[-1]] -= 1
            room -= int(fits[-1])
        times = min(int(left[x]) // chosen.count(x) for x in set(chosen))
        plan.append((chosen, times))
        for x in chosen:
            left[x] -= times
    return plan


def pack(pieces: DataFrame, size: int = SEQUENCE_LENGTH) -> DataFrame:
    """Give each piece a sequence and its offset there; ``length`` is from 1 to ``size``.

    Adds ``sequence_id`` (from 0, no gaps) and ``offset``. An empty table stays empty.
    """
    pieces = stored(pieces, "pieces")
    counts = np.zeros(size + 1, np.int64)
    for r in pieces.groupBy("length").count().collect():  # at most one row per length
        counts[r["length"]] = r["count"]
    next_of = np.cumsum(counts) - counts
    ranges, sequence = [], 0
    for lengths, times in packing_plan(counts):
        offset = 0
        for x in lengths:
            ranges.append((next_of[x], sequence, offset))
            next_of[x] += times
            offset += x
        sequence += times
    begin, first, offsets = (np.array(x, np.int64) for x in zip(*sorted(ranges))) if ranges else [np.zeros(1, np.int64)] * 3
    shared = pieces.sparkSession.sparkContext.broadcast((begin, first, offsets))
    numbered = dense_keys(pieces, ["length", "doc_id", "piece", "ids_crc32"], "_number")
    fields = [f for f in numbered.columns if f != "_number"]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        begin, first, offsets = shared.value
        for batch in batches:
            number = batch.column("_number").to_numpy() - 1
            at = np.searchsorted(begin, number, side="right") - 1
            columns = [batch.column(f) for f in fields]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(first[at] + number - begin[at]), pa.array(offsets[at])], names=[*fields, "sequence_id", "offset"])

    schema = pieces.schema.add("sequence_id", "long").add("offset", "long")
    return numbered.mapInArrow(place, schema)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in sequences of 2048 tokens; only longer documents are cut."""
    return pack(token_pieces(read_table(spark, folder, "documents")))


def pack_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The given documents in sequences of 2048 tokens."""
    return pack(token_pieces(docs))
