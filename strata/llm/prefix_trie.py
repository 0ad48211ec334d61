"""The trie of conversation prefixes, from sorted conversations and range minima.

Each turn becomes a 128-bit hash, so a conversation is a sequence of numbers. The conversations are
sorted over the whole cluster, and next to each one stands the number of turns that it shares with
the one before (its LCP). Those that share a prefix then lie side by side: a prefix of depth d
reaches as far to the left and to the right as no LCP on the way is below d. Every prefix searches
both ends by itself, in steps that halve, over a sparse table of range minima. Members, leaves,
children and saved tokens follow from sums over that interval.

The sorted order is worked on in blocks of bounded size, each with its neighbours' nearest rows.
Only prefixes that reach over a block's edge come from several blocks; their parts add up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm import words
from strata.llm.tables import stored
from strata.operators.joins import lookup
from strata.operators.keys import dense_keys

#: Conversations in one block.
BLOCK = 2048
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_PARTS = (
    "block long, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
    "ends string, spans boolean, key_a long, key_b long, parent_a long, parent_b long"
)


def turn_sequences(conversations: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id`` and ``turns``, each turn as two hashes and its text's UTF-8 bytes.

    Turns are in order of ``turn``, null first, then of role and text. Null roles and texts count as empty.
    """
    filled = lambda c: F.coalesce(F.col(c), F.lit("")).alias(c)
    said = F.struct("turn", filled("role"), filled("text"))
    turn = lambda x: F.struct(
        F.xxhash64(x["role"], x["text"]).alias("a"), F.xxhash64(F.lit(1), x["text"], x["role"]).alias("b"), F.octet_length(x["text"]).cast("long").alias("bytes")
    )
    rows = conversations.where(F.col("conv_id").isNotNull()).groupBy(F.col("conv_id").cast("long")).agg(F.collect_list(said).alias("turns"))
    return rows.select("conv_id", F.transform(F.array_sort("turns"), turn).alias("turns"))


class RangeMinima:
    """A sparse table: the minimum of every stretch whose length is a power of two."""

    def __init__(self, values: np.ndarray):
        self.levels = [values]
        while 2 ** len(self.levels) <= len(values):
            last, half = self.levels[-1], 2 ** (len(self.levels) - 1)
            self.levels.append(np.minimum(last[:-half], last[half:]))

    def of(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """The minimum from ``first`` to ``last``, both included."""
        out = np.empty(len(first), np.int64)
        level = np.frexp(last - first + 1)[1] - 1
        for k in np.unique(level):
            at = level == k
            out[at] = np.minimum(self.levels[k][first[at]], self.levels[k][last[at] - 2**k + 1])
        return out

    def reach(self, start: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How far each row reaches to the left and right while no value between rows is below ``least``.

        Value i stands between rows i and i + 1.
        """
        left, right = start.copy(), start.copy()
        for k in range(len(self.levels) - 1, -1, -1):
            level, step = self.levels[k], 2**k
            if len(level):
                far = left - step
                left = np.where((far >= 0) & (level[np.maximum(far, 0)] >= least), far, left)
                right = np.where((right < len(level)) & (level[np.minimum(right, len(level) - 1)] >= least), right + step, right)
        return left, right


def _shared_turns(a: np.ndarray, b: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The number of leading turns that each sequence shares with the one before; the first is left out."""
    lengths = np.diff(starts)
    most = np.minimum(lengths[:-1], lengths[1:])
    p, q = words.take_ranges(starts[:-2], most), words.take_ranges(starts[1:-1], most)
    differ = np.append(np.flatnonzero((a[p] != a[q]) | (b[p] != b[q])), len(p))
    begin = np.cumsum(most) - most
    return np.minimum(differ[np.searchsorted(differ, begin)] - begin, most)


def _names(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A running sum that names every prefix of every sequence: take it at the prefix's end less its start."""
    place = words.take_ranges(np.zeros(len(starts) - 1, np.int64), np.diff(starts))
    factors = np.cumprod(np.full(int(place.max(initial=0)) + 1, _FACTOR))
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes.view(np.uint64) * factors[place])])


def block_nodes(rows: pa.Table, block: int, size: int) -> pa.Table:
    """The prefixes in one block of sorted conversations, with what the block adds to each.

    ``rows`` also holds the last row before the block and the first one after it, if there are any.
    """
    rows = rows.sort_by("place").combine_chunks()
    place = rows["place"].to_numpy()
    before, after = int(place[0] < block * size), int(place[-1] >= (block + 1) * size)
    turns = rows["turns"].combine_chunks()
    turn = turns.flatten()
    a, b, size_of = (turn.field(f).to_numpy(zero_copy_only=False) for f in ("a", "b", "bytes"))
    starts = turns.offsets.to_numpy().astype(np.int64)
    starts -= starts[0]
    # turns shared with the row before: -1 where there is none, so that there the root begins
    lcp = np.concatenate([np.full(1 - before, -1), _shared_turns(a, b, starts), np.full(1 - after, -1)]) if len(place) > 1 else np.array([-1, -1])
    names = [_names(h, starts) for h in (a, b)]
    total = np.concatenate([[0], np.cumsum(size_of)])
    own = slice(before, len(place) - after)
    conv = rows["conv_id"].to_numpy()[own]
    begin, length = starts[:-1][own], np.diff(starts)[own]
    n = len(conv)
    upto = lambda row, depth: total[begin[row] + np.maximum(depth, 0)] - total[begin[row]]  # bytes of the first turns

    # prefixes that begin at a row; at the first row also those that go on from the block before
    low = lcp[:-1] + 1
    low[0] = 0
    row = np.repeat(np.arange(n), length - low + 1)
    depth = words.take_ranges(low, length - low + 1)
    minima, ids = RangeMinima(lcp[1:-1]), RangeMinima(conv)
    left, right = minima.reach(row, depth)
    above = np.maximum(depth - 1, 0)
    above_left, above_right = minima.reach(row, above)
    goes_on = lambda l, r, d: ((l == 0) & (lcp[0] >= d)) | ((r == n - 1) & (lcp[n] >= d))
    begins = lcp[left] < depth

    between = lambda values: (sums := np.concatenate([[0], np.cumsum(values)]))[right + 1] - sums[left]
    everyone = np.arange(n)
    fresh = upto(everyone, length) - upto(everyone, lcp[:-1])  # bytes of the nodes that begin at each row
    fresh_above = np.where(begins, upto(left, lcp[left]) - upto(left, depth - 1), 0)  # those above the prefix don't count
    members = right - left + 1
    saved = between(upto(everyone, length)) - members * upto(row, depth - 1) - between(fresh) - fresh_above
    branch = np.flatnonzero(length > lcp[:-1])
    branches = np.sort(lcp[branch] * (n + 1) + branch)
    upto_row = lambda r: np.searchsorted(branches, depth * (n + 1) + r, side="right")
    children = upto_row(right) - upto_row(left) + ((length[left] > depth) & (lcp[left] <= depth))

    # conversations that end at a prefix are equal and lie at the start of its interval
    equal = np.zeros(n + 1, bool)
    equal[1:n] = (length[1:] == lcp[1:n]) & (length[:-1] == lcp[1:n])
    others = np.flatnonzero(~equal)
    text = list(map(str, conv.tolist()))
    ends = [""] * len(row)
    for i in np.flatnonzero(depth == length[row]).tolist():
        ends[i] = ",".join(text[row[i] : others[np.searchsorted(others, row[i], side="right")]])

    key = lambda d: [words.mix(x[begin[row] + d] - x[begin[row]] + d.astype(np.uint64)).view(np.int64) for x in names]
    root = depth == 0
    columns = {
        "block": np.full(len(row), block), "conv_id": ids.of(left, right), "depth": depth,
        "parent_conv_id": pa.array(ids.of(above_left, above_right), mask=root), "n_convs": members, "n_children": children,
        "n_leaves": between(lcp[1:] < length), "saved_tokens": saved, "ends": ends, "spans": goes_on(left, right, depth),
    }
    keys = dict(zip(("key_a", "key_b"), key(depth)))
    inside = root | ~goes_on(above_left, above_right, above)
    parents = {name: pa.array(x, mask=inside) for name, x in zip(("parent_a", "parent_b"), key(above))}
    return pa.table(columns | keys | parents)


def _digests(parts: DataFrame) -> DataFrame:
    """SHA-256 over the ids of each prefix that reaches over several blocks, taken block by block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, digest = None, None
        row = lambda: pa.RecordBatch.from_arrays([pa.array([x]) for x in (*name, digest.hexdigest())], names=["end_a", "end_b", "digest"])
        for batch in batches:
            for a, b, ends in zip(*(batch.column(c).to_pylist() for c in ("key_a", "key_b", "ends"))):
                if (a, b) != name:
                    if name:
                        yield row()
                    name, digest = (a, b), hashlib.sha256()
                else:
                    digest.update(b",")
                digest.update(ends.encode())
        if name:
            yield row()

    ends = parts.where("ends != ''").select("key_a", "key_b", "block", "ends").repartition("key_a", "key_b")
    return ends.sortWithinPartitions("key_a", "key_b", "block").mapInArrow(run, "end_a long, end_b long, digest string")


def prefix_nodes(sequences: DataFrame, block: int = BLOCK) -> DataFrame:
    """One row per distinct prefix of the given conversations (``conv_id`` and ``turns``, see ``turn_sequences``).

    ``conv_id`` is the smallest member and ``depth`` the number of turns, 0 for the root, which holds
    all conversations, also those without a turn. ``n_children`` and ``n_leaves`` count nodes below;
    a node without children is its own leaf. ``saved_tokens`` are the bytes that sharing saves in the
    subtree: those of each node's last text for every member but one. ``ends_sha256`` covers the ids of
    the members that end at the node. A repeated id counts as several members. An empty table has no nodes.
    """
    placed = dense_keys(sequences.where(F.col("conv_id").isNotNull()).select("conv_id", "turns"), ["turns", "conv_id"], "place")
    placed = placed.withColumn("place", F.col("place") - 1)
    home, within = F.floor(F.col("place") / block), F.col("place") % block
    near: list[Column] = [home, F.when(within == 0, home - 1), F.when(within == block - 1, home + 1)]
    dealt = placed.select("*", F.explode(F.array_compact(F.array(*near))).alias("block"))
    last = placed.agg(F.max(home)).first()[0]
    dealt = dealt.where(F.col("block").between(0, -1 if last is None else last))

    def work(key: tuple, rows: pa.Table) -> pa.Table:
        return block_nodes(rows, key[0].as_py(), block)

    parts = stored(dealt.groupBy("block").applyInArrow(work, _PARTS), "nodes")
    numbers = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
    inner = parts.where(~F.col("spans")).withColumn("ends_sha256", F.sha2("ends", 256))
    across = parts.where("spans")
    merged = across.groupBy("key_a", "key_b", "depth").agg(
        F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in numbers], F.max("parent_a").alias("parent_a"), F.max("parent_b").alias("parent_b"),
    )
    digests = _digests(across)
    merged = merged.join(digests, (merged.key_a == digests.end_a) & (merged.key_b == digests.end_b), "left")
    merged = merged.withColumn("ends_sha256", F.coalesce("digest", F.sha2(F.lit(""), 256))).withColumn("parent_conv_id", F.lit(None).cast("long"))
    merged = stored(merged.select("key_a", "key_b", "conv_id", "depth", "parent_conv_id", *numbers, "ends_sha256", "parent_a", "parent_b"), "nodes")
    columns = ["conv_id", "depth", "parent_conv_id", *numbers, "ends_sha256", "parent_a", "parent_b"]
    nodes = inner.select(columns).unionByName(merged.select(columns))
    # the smallest member of a parent that reaches over several blocks
    parents = merged.select(F.col("key_a").alias("of_a"), F.col("key_b").alias("of_b"), F.col("conv_id").alias("parent"))
    nodes = lookup(nodes, parents, ["parent_a", "parent_b"], ["of_a", "of_b"])
    return nodes.select("conv_id", "depth", F.coalesce("parent", "parent_conv_id").alias("parent_conv_id"), *numbers, "ends_sha256")
