"""Sharding along a Hilbert curve, so that each file covers a small box of several columns.

Text length, language and source of a document are quantised to a grid, and a Hilbert curve
visits the grid's cells so that neighbours on the curve are neighbours in every column. Rows
sorted by their cell's place on the curve are cut into runs of equal row counts. A reader that
filters on any of the columns can then skip most files by their minimum and maximum values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.tables import read_table
from strata.operators.keys import dense_keys

BITS = 5
SHARDS = 16


def cut_points(df: DataFrame, column: str, bits: int = BITS) -> list:
    """At most ``2**bits - 1`` values that part a column's rows into about equal groups.

    Text is ordered by value, and cut between its values at equal distances in rank; the
    quantiles are taken over all rows of the numbers, and over the different texts.
    """
    cells = 2**bits
    if dict(df.dtypes)[column] == "string":
        # the first bytes of a text as a number keep its order
        df = df.select(_leading(F.col(column)).alias(column)).distinct()
    shares = [i / cells for i in range(1, cells)]
    found = df.agg(F.percentile_approx(F.col(column), shares, 10_000)).first()[0]
    return sorted(set(found or []))


def _leading(text: Column) -> Column:
    """The first seven bytes of a text as a number, in the order of the texts."""
    return F.conv(F.rpad(F.hex(F.substring(F.encode(text, "utf-8"), 1, 7)), 14, "0"), 16, 10).cast("long")


def quantised(df: DataFrame, column: str, bits: int = BITS) -> Column:
    """The cell, from 0 to ``2**bits - 1``, of each row along one column. Nulls lie in the first cell."""
    value = _leading(F.col(column)) if dict(df.dtypes)[column] == "string" else F.col(column)
    points = cut_points(df, column, bits)
    if not points:
        return F.lit(0)
    cell = sum((F.when(value >= F.lit(p), 1).otherwise(0) for p in points[1:]), F.when(value >= F.lit(points[0]), 1).otherwise(0))
    return F.coalesce(cell, F.lit(0))


def with_hilbert_index(df: DataFrame, cells: Sequence[Column], name: str, bits: int = BITS) -> DataFrame:
    """Add the place on the Hilbert curve of each row's cell, given by one coordinate per dimension.

    Follows the axes-to-transpose steps of Skilling (2004), as one projection per step.
    """
    axes = [f"_axis{i}" for i in range(len(cells))]
    out = df.withColumns({a: c.cast("long") for a, c in zip(axes, cells)})
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for a in axes:
            flip = F.col(a).bitwiseAND(1 << level) != 0
            swap = F.col(axes[0]).bitwiseXOR(F.col(a)).bitwiseAND(low)
            out = out.withColumn("_swap", F.when(flip, F.lit(low).cast("long")).otherwise(swap))
            other = F.when(flip, F.col(a)).otherwise(F.col(a).bitwiseXOR(F.col("_swap")))
            changed = {axes[0]: F.col(axes[0]).bitwiseXOR(F.col("_swap"))}
            out = out.withColumns(changed if a == axes[0] else changed | {a: other})
    for before, a in zip(axes, axes[1:]):
        out = out.withColumn(a, F.col(a).bitwiseXOR(F.col(before)))
    turn = F.lit(0).cast("long")
    for level in range(bits - 1, 0, -1):
        turn = turn.bitwiseXOR(F.when(F.col(axes[-1]).bitwiseAND(1 << level) != 0, (1 << level) - 1).otherwise(0))
    out = out.withColumn("_turn", turn)
    index = F.lit(0).cast("long")
    for level in range(bits - 1, -1, -1):
        for a in axes:
            bit = F.shiftright(F.col(a).bitwiseXOR(F.col("_turn")), level).bitwiseAND(1)
            index = index * 2 + bit
    return out.withColumn(name, index).select(*df.columns, name)


def hilbert_shards(df: DataFrame, dimensions: Sequence[str], ties: Sequence[str], shards: int = SHARDS) -> DataFrame:
    """Deal all rows to ``shards`` runs along the curve, with row counts at most one apart.

    Adds ``hilbert_index``, ``shard`` (from 0) and ``slot``, the place in the shard (from 0, no
    gaps). ``ties`` are columns that order the rows of one cell; equal rows may change places.
    """
    placed = with_hilbert_index(df, [quantised(df, d) for d in dimensions], "hilbert_index")
    numbered = dense_keys(placed, ["hilbert_index", *ties], "_number")
    rows = numbered.agg(F.max("_number")).first()[0] or 0
    small, longer = divmod(rows, shards)
    place, edge = F.col("_number") - 1, longer * (small + 1)  # the first shards take one row more
    shard = F.when(place < edge, F.floor(place / (small + 1))).otherwise(longer + F.floor((place - edge) / max(small, 1)))
    start = F.col("shard") * small + F.least(F.col("shard"), F.lit(longer))
    out = numbered.withColumn("shard", shard.cast("int")).withColumn("slot", (place - start).cast("long"))
    return out.select(*placed.columns, "shard", "slot")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards of equal row counts, ordered by length, language and source."""
    docs = read_table(spark, folder, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), "lang", "source",
    )
    shards = hilbert_shards(docs, ["size", "lang", "source"], ["doc_id", "text_crc32"])
    return shards.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "hilbert_index", "lang", "source",
    )
