"""Lookup joins with a measured broadcast decision.

A lookup table (a dimension, a code table) is broadcast only when its measured size
is below a limit; otherwise the join is left to a shuffle join, where adaptive query
execution splits partitions skewed by hot keys. The size is measured with one
aggregate over the columns actually joined, which for a stored table reads little
more than the needed columns.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, BinaryType

DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024
# Partitions over which left rows with a NULL join key are spread in a shuffle join.
NULL_KEY_SALTS = 1024
_NULL_SALT = "_null_key_salt"
# bytes per non-text value, and per-row overhead of Spark's row format
_FIXED_WIDTH = 8
_ROW_OVERHEAD = 16


@dataclass(frozen=True)
class Size:
    rows: int
    bytes: int


def measure(df: DataFrame) -> Size:
    """Row count and approximate in-memory size of ``df`` (one aggregate job)."""
    text = [f.name for f in df.schema.fields if isinstance(f.dataType, (StringType, BinaryType))]
    fixed = len(df.columns) - len(text)
    aggs = [F.count(F.lit(1)).alias("rows")]
    aggs += [F.coalesce(F.sum(F.octet_length(F.col(c))), F.lit(0)).alias(f"b{i}") for i, c in enumerate(text)]
    row = df.agg(*aggs).collect()[0]
    rows = int(row["rows"])
    text_bytes = sum(int(row[f"b{i}"]) for i in range(len(text)))
    return Size(rows, rows * (fixed * _FIXED_WIDTH + _ROW_OVERHEAD) + text_bytes)


def fits_broadcast(df: DataFrame, limit: int = DEFAULT_BROADCAST_LIMIT) -> bool:
    """Whether ``df`` is small enough to broadcast, measured with bounded cost.

    The row count comes first (for a stored table Spark answers it from file metadata);
    only when that many rows could fit does a second aggregate sum the text bytes. So a
    large table is turned down after a count, never after a full scan of its text.
    """
    rows = df.count()
    min_width = _ROW_OVERHEAD + _FIXED_WIDTH * sum(
        1 for f in df.schema.fields if not isinstance(f.dataType, (StringType, BinaryType))
    )
    if rows * min_width > limit:
        return False
    return measure(df).bytes <= limit


def lookup(
    left: DataFrame,
    right: DataFrame,
    left_on: str | Sequence[str],
    right_on: str | Sequence[str],
    how: str = "left",
    broadcast_limit: int | None = DEFAULT_BROADCAST_LIMIT,
) -> DataFrame:
    """Join ``left`` to the lookup table ``right`` on equal keys (NULL never matches).

    Every right row with an equal key pairs with the left row, so repeated lookup keys
    multiply left rows. ``right`` is broadcast only if its measured size is within
    ``broadcast_limit``. Measuring runs ``right``, so it suits stored or cheaply built
    lookup tables; with ``None`` nothing is measured and the planner and adaptive
    execution choose the join from their own size statistics.

    In a shuffle join every left row with a NULL key would hash to the same partition;
    a second join key (0 for keyed rows, a salt taken from a hash of the row for rows
    with a NULL key) spreads those rows over ``NULL_KEY_SALTS`` partitions. They still
    never match, as NULL equals nothing.
    """
    lk = [left_on] if isinstance(left_on, str) else list(left_on)
    rk = [right_on] if isinstance(right_on, str) else list(right_on)
    if broadcast_limit is not None and fits_broadcast(right, broadcast_limit):
        right = F.broadcast(right)
        cond = [left[a] == right[b] for a, b in zip(lk, rk)]
        return left.join(right, cond, how)
    if how not in ("left", "left_outer", "left_anti", "inner", "left_semi"):
        return left.join(right, [left[a] == right[b] for a, b in zip(lk, rk)], how)
    any_null = F.lit(False)
    for a in lk:
        any_null = any_null | F.col(a).isNull()
    salt = F.when(any_null, F.pmod(F.xxhash64(*[F.col(c) for c in left.columns]), F.lit(NULL_KEY_SALTS))).otherwise(
        F.lit(0).cast("bigint")
    )
    salted = left.withColumn(_NULL_SALT, salt)
    # zero for every lookup row; written as an expression of the key so the optimizer
    # keeps it as a join key (a literal would be folded into a filter)
    keyed = right.withColumn(_NULL_SALT, F.pmod(F.xxhash64(*[F.col(b) for b in rk]), F.lit(1)))
    cond = [salted[a] == keyed[b] for a, b in zip(lk, rk)] + [salted[_NULL_SALT] == keyed[_NULL_SALT]]
    joined = salted.join(keyed, cond, how)
    return joined.drop(salted[_NULL_SALT]).drop(_NULL_SALT) if how not in ("left_anti", "left_semi") else joined.drop(_NULL_SALT)


def key_flags(df: DataFrame, key: str, flag: str) -> DataFrame:
    """The distinct non-NULL values of ``key`` with a constant TRUE ``flag`` column."""
    return df.select(F.col(key)).where(F.col(key).isNotNull()).distinct().withColumn(flag, F.lit(True))
