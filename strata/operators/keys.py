"""Dense surrogate keys 1..N in a sort order, without a single-partition window.

A global ``row_number()`` sends every row to one task. Instead the rows are range
partitioned on the full sort order and sorted within each partition; each row's
position inside its partition comes from ``monotonically_increasing_id`` (partition
index in the upper bits, position in the lower 33 bits). The positions are made
durable with a reliable checkpoint, so a lost executor cannot reshuffle them; then the
per-partition row counts - one small row per partition - give each partition its
offset, which is broadcast back and added to the position.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.sources.storage import ensure_checkpoint_dir

_ROW_ID = "_row_id"
_BUCKET = "_bucket"
_OFFSET = "_offset"
_POSITION_BITS = 33


def ascending(columns: Sequence[str | Column]) -> list[Column]:
    """Sort expressions: names sort ascending with NULLs first, as the warehouse sorts
    everywhere; columns given as sort expressions (``F.col(c).desc()``) keep theirs."""
    return [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in columns]


def dense_keys(
    df: DataFrame,
    order: Sequence[str | Column],
    key: str,
    buckets: int | None = None,
) -> DataFrame:
    """Add ``key``: the 1-based position of each row in ``order``.

    ``order`` holds column names (ascending, NULLs first) or sort expressions. Append
    enough columns to make it total if the numbering must be repeatable; rows equal in
    every ordering column take consecutive keys in some order. The key is a ``BIGINT``
    and forms exactly 1..N.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_cols = ascending(order)
    positioned = (
        df.repartitionByRange(max(n, 1), *sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumn(_ROW_ID, F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    bucket = F.shiftright(F.col(_ROW_ID), _POSITION_BITS)
    position = F.col(_ROW_ID) - F.shiftleft(bucket, _POSITION_BITS)

    # one row per non-empty partition: bounded by the partition count, not the data
    sizes = sorted(
        (r[0], r[1])
        for r in positioned.groupBy(bucket.alias(_BUCKET)).count().collect()
    )
    offsets, running = [], 0
    for b, count in sizes:
        offsets.append((b, running))
        running += count
    offset_df = spark.createDataFrame(offsets, f"{_BUCKET} BIGINT, {_OFFSET} BIGINT")

    numbered = positioned.withColumn(_BUCKET, bucket).join(F.broadcast(offset_df), _BUCKET)
    key_col = (F.col(_OFFSET) + position + F.lit(1)).cast("bigint").alias(key)
    return numbered.select(key_col, *[F.col(c) for c in df.columns])
