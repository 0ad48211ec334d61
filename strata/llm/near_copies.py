"""Near-duplicate documents through SetSketch registers, with every link confirmed on whole sets.

A document's set holds its five-word shingles. Its sketch has one register for each of 240 hash
functions: the smallest exponential variate of any shingle, stored as its truncated exponent to a
base slightly over 1. Sketches of parts merge by taking the larger register. Registers of two
documents agree at least as often as the sets overlap (Jaccard similarity J).

1. Documents with the same words form a class, represented by its smallest id.
2. Registers are grouped in 48 bands of five. Representatives that agree in a band are
   candidates; a pair at J = 0.75 has a chance of 2 in a million to share none.
3. Each candidate is first compared with the smallest id in any of its bands, and then with the
   smallest id of each band where the two are still apart. So a group of n copies costs about n
   pairs. Components follow from the confirmed links.
4. Members of one band that are still in different components are then compared with each
   other, unless their parities rule out a link: for each of 512 buckets of shingles, whether a
   set has an odd number in it. Two sets differ in at least as many shingles as in parities.

A comparison estimates J by joint likelihood from the registers and set sizes, and drops pairs
more than six standard errors below the limit; the others are decided by their whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from strata.llm import words
from strata.llm.components import components
from strata.llm.tables import free_name, read_table, stored

WORDS = 5
BANDS, ROWS = 48, 5
REGISTERS = BANDS * ROWS
BASE = 1.1
RATE = 20.0
MIN_SIMILARITY = 0.75
PARITY_LONGS = 8

_random = np.random.default_rng(11)
_FACTORS = _random.integers(0, 1 << 31, REGISTERS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_MASKS = _random.integers(0, 1 << 32, REGISTERS, dtype=np.uint32)
_MIX = _random.integers(0, 1 << 62, (WORDS, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of each text's different shingles in a row, where each text's start, and a hash of all its words.

    Fewer than five words make one shingle; a text without words has none and the hash 0.
    """
    data, offsets = words.utf8(texts)
    starts, ends, rows = words.spans(data, offsets)
    h = words.hashes(data, starts, ends)
    n, at = len(texts), words.group_ranges(rows, len(texts))
    count = np.diff(at)
    # words beyond the end of a text count as 0, so that a short text has one shingle of all its words
    sums = np.zeros(len(h), np.uint64)
    for k in range(WORDS):
        inside = np.arange(len(h)) + k < at[1:][rows]
        sums += np.where(inside, np.roll(h, -k), np.uint64(0)) * _MIX[k]
    place = np.arange(len(h)) - at[:-1][rows]
    whole = (place + WORDS <= count[rows]) | (place == 0)
    found, row = words.mix(sums[whole]), rows[whole]
    order = np.lexsort((found, row))
    found, row = found[order], row[order]
    fresh = np.ones(len(found), bool)
    fresh[1:] = (found[1:] != found[:-1]) | (row[1:] != row[:-1])
    found, row = found[fresh], row[fresh]
    weighted = words.mix(h + (np.arange(len(h)) - at[:-1][rows]).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    total = np.zeros(n, np.uint64)
    filled = np.flatnonzero(count)
    if len(filled):
        total[filled] = words.mix(np.add.reduceat(weighted, at[filled]) + count[filled].astype(np.uint64))
    return found, words.group_ranges(row, n), total


def sketch(hashes: np.ndarray) -> np.ndarray:
    """The registers of a set of hashes, one byte each."""
    least = np.full(REGISTERS, 0xFFFFFFFF, np.uint32)
    folded = (hashes >> np.uint64(32)).astype(np.uint32)
    for i in range(0, len(folded), 2048):
        np.minimum(least, ((folded[i : i + 2048, None] ^ _MASKS) * _FACTORS).min(0), out=least)
    smallest = -np.log1p(-(least + 0.5) / 2.0**32) / RATE
    return np.clip(np.floor(1 - np.log(smallest) / np.log(BASE)), 0, 255).astype(np.uint8)


def merge(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The sketch of the union of two sets."""
    return np.maximum(a, b)


def estimate(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """The most likely Jaccard similarity of each pair of sketches (rows), given the set sizes."""
    above, below = (a > b).sum(1)[:, None], (a < b).sum(1)[:, None]
    u = (size_a / (size_a + size_b))[:, None]
    j = np.linspace(0, 1, 101)[None, :] * np.minimum(u / (1 - u), (1 - u) / u)
    chance = lambda x: -np.log1p(-np.clip(x, 0, 1) * (BASE - 1) / BASE) / np.log(BASE)
    more, less = np.maximum(chance(u - (1 - u) * j), 1e-9), np.maximum(chance((1 - u) - u * j), 1e-9)
    likelihood = above * np.log(more) + below * np.log(less) + (REGISTERS - above - below) * np.log(np.maximum(1 - more - less, 1e-9))
    return np.take_along_axis(j, likelihood.argmax(1)[:, None], 1)[:, 0]


def parities(hashes: np.ndarray, at: np.ndarray) -> np.ndarray:
    """For each set of hashes, which of 512 buckets hold an odd number of them, as the bits of eight integers."""
    place = np.repeat(np.arange(len(at) - 1) * PARITY_LONGS, np.diff(at)) + (hashes % np.uint64(PARITY_LONGS)).astype(np.int64)
    bits = np.zeros((len(at) - 1) * PARITY_LONGS, np.uint64)
    np.bitwise_xor.at(bits, place, np.uint64(1) << (hashes // np.uint64(PARITY_LONGS) % np.uint64(64)))
    return bits.reshape(-1, PARITY_LONGS)


def sketches(docs: DataFrame) -> DataFrame:
    """Per row: its id, set size, a hash of all its words, the registers, a hash of each band, and the parities."""
    longs = lambda x: pa.ListArray.from_arrays(np.arange(0, x.size + 1, x.shape[1], dtype=np.int32), pa.array(x.reshape(-1).view(np.int64)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factors = np.random.default_rng(12).integers(0, 1 << 62, ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        for batch in batches:
            for a, b in words.slices(batch.column(1)):
                found, at, total = shingles(batch.column(1).slice(a, b - a))
                registers = np.stack([sketch(found[i:j]) for i, j in zip(at[:-1], at[1:])])
                bands = words.mix((registers.reshape(-1, BANDS, ROWS).astype(np.uint64) + np.uint64(1)) @ factors + np.arange(BANDS, dtype=np.uint64))
                sizes = np.diff(at)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, b - a), pa.array(sizes, pa.int64()), pa.array(total.view(np.int64)),
                     pa.array([r.tobytes() for r in registers], pa.binary()),
                     longs(bands), longs(parities(found, at))],
                    names=["doc_id", "n_shingles", "all_words", "registers", "bands", "parities"],
                )

    schema = "doc_id long, n_shingles long, all_words long, registers binary, bands array<long>, parities array<long>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


def _sets(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The shingle sets of the documents in ``ids``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in words.slices(batch.column(1)):
                found, at, _ = shingles(batch.column(1).slice(a, b - a))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, b - a), pa.ListArray.from_arrays(at.astype(np.int32), pa.array(found.view(np.int64)))], names=["id", "shingles"]
                )

    chosen = docs.select(F.col("doc_id").cast("long").alias("id"), "text").join(ids, "id", "left_semi").dropDuplicates(["id"])
    return chosen.mapInArrow(run, "id long, shingles array<long>")


def _likely(pairs: DataFrame, kept: DataFrame, least: float) -> DataFrame:
    """Pairs u, v whose estimated similarity isn't clearly below ``least``."""
    side = lambda x: kept.select(F.col("id").alias(x), F.col("registers").alias(f"r_{x}"), F.col("n_shingles").alias(f"n_{x}"))
    floor = least - 6 * np.sqrt(least * (1 - least) / REGISTERS)

    @F.pandas_udf("boolean")
    def likely(a: pd.Series, b: pd.Series, m: pd.Series, n: pd.Series) -> pd.Series:
        rows = lambda x: np.frombuffer(b"".join(x), np.uint8).reshape(-1, REGISTERS)
        return pd.Series(estimate(rows(a), rows(b), m.to_numpy(float), n.to_numpy(float)) >= floor)

    joined = pairs.join(side("u"), "u").join(side("v"), "v")
    return joined.where(likely("r_u", "r_v", "n_u", "n_v")).select("u", "v")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs u, v whose whole sets have at least ``percent`` of their union in common."""
    side = lambda x: sets.select(F.col("id").alias(x), F.col("shingles").alias(f"s_{x}"))
    common = F.size(F.array_intersect("s_u", "s_v"))
    union = F.size("s_u") + F.size("s_v") - F.col("common")
    return pairs.join(side("u"), "u").join(side("v"), "v").withColumn("common", common).where(100 * F.col("common") >= percent * union).select("u", "v")


def _apart(pairs: DataFrame, parts: DataFrame) -> DataFrame:
    """The pairs u, v that lie in different components."""
    part = lambda x: parts.select(F.col("node").alias(x), F.col("component").alias(f"part_{x}"))
    both = pairs.join(part("u"), "u", "left").join(part("v"), "v", "left")
    return both.where(F.coalesce("part_u", "u") != F.coalesce("part_v", "v")).select("u", "v")


def near_copies(docs: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """Per row of ``docs``: doc_id, n_shingles, and component_id, the smallest id linked to it.

    Texts with the same words are always linked; null, empty and blank texts with nothing. Rows
    with the same id belong together. A null id has no component of its own and stays alone.
    """
    percent = round(100 * min_similarity)
    docs = docs.select("doc_id", "text")
    rows = stored(sketches(docs), "sketches")
    filled = rows.where("n_shingles > 0 and doc_id is not null")
    classes = filled.groupBy("all_words").agg(F.min("doc_id").alias("id"))
    kept = stored(filled.join(classes.withColumnRenamed("id", "doc_id"), ["all_words", "doc_id"]).dropDuplicates(["all_words"])
                  .select(F.col("doc_id").alias("id"), "n_shingles", "registers", "bands", "parities"), "classes")

    members = kept.select("id", F.explode("bands").alias("band"))
    shared = members.groupBy("band").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first != last").drop("last")
    members = stored(members.join(shared, "band"), "bands")
    stars = members.where("id != first").select(F.col("id").alias("u"), F.col("first").alias("v")).distinct()
    sets = stored(_sets(docs, members.select("id").distinct()), "sets")
    nearest = stars.groupBy("u").agg(F.min("v").alias("v"))
    links = stored(_confirmed(_likely(nearest, kept, min_similarity), sets, percent), "links")
    apart = _apart(stars, components(links))
    links = stored(links.unionByName(_confirmed(_likely(apart, kept, min_similarity), sets, percent)), "links")

    # members of a band that the first links leave apart
    parts = components(links)
    placed = members.join(parts.withColumnRenamed("node", "id"), "id", "left").withColumn("part", F.coalesce("component", "id"))
    mixed = placed.groupBy("band").agg(F.min("part").alias("least"), F.max("part").alias("most")).where("least != most")
    placed = placed.join(mixed, "band").join(kept.select("id", "n_shingles", "parities"), "id")
    placed = stored(placed.select("band", "id", "part", "least", "n_shingles", "parities"), "apart")
    named = lambda x: [F.col(c).alias(f"{c}_{x}") for c in ("id", "part", "n_shingles", "parities")]
    others = placed.where("part != least").select("band", *named("u"))
    different = sum(F.bit_count(F.col("parities_u")[i].bitwiseXOR(F.col("parities_v")[i])) for i in range(PARITY_LONGS))
    possible = (F.col("part_u") != F.col("part_v")) & ((100 + percent) * different <= (100 - percent) * (F.col("n_shingles_u") + F.col("n_shingles_v")))
    once = (F.col("part_v") == F.col("least")) | (F.col("id_u") < F.col("id_v"))
    pairs = others.join(placed.select("band", "least", *named("v")), "band").where(possible & once)
    pairs = pairs.select(F.greatest("id_u", "id_v").alias("u"), F.least("id_u", "id_v").alias("v")).distinct()
    more = _confirmed(_likely(pairs, kept, min_similarity), sets, percent)

    # documents of one class, and rows of one id with different texts, hang together
    same = filled.join(classes, "all_words").select(F.col("doc_id").alias("u"), F.col("id").alias("v")).where("u != v")
    found = components(links.unionByName(more).unionByName(same))
    return rows.join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left").select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def is_kept(component: str | Column = "component_id") -> Column:
    """Whether a document is the one that stays of its group; one without an id always stays."""
    component = F.col(component) if isinstance(component, str) else component
    return F.coalesce(F.col("doc_id") == component, F.lit(True))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups over all documents."""
    return near_copies(read_table(spark, folder, "documents")).withColumn("kept", is_kept())


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents without near copies: of each group the smallest id stays, unchanged.

    Of several rows with one id, the first by text stays. Rows without an id all stay.
    """
    groups = near_copies(docs).where(F.col("doc_id").isNotNull())
    groups = stored(groups.groupBy("doc_id").agg(F.max(~is_kept()).alias("copy"), F.count(F.lit(1)).alias("n")).where("copy or n > 1"), "copies")
    single = docs.join(groups, "doc_id", "left_anti").select(*docs.columns)
    repeated = groups.where("not copy").select("doc_id")
    if repeated.isEmpty():
        return single
    number = free_name(docs, "number")
    rows = docs.join(repeated, "doc_id", "left_semi").withColumn(number, F.row_number().over(W.partitionBy("doc_id").orderBy("text")))
    return single.unionByName(rows.where(F.col(number) == 1).select(*docs.columns))
