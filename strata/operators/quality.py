"""Generic data-quality operators.

A *violation* operator returns the offending rows (empty on clean data); a *profile*
returns the distinct values present. All are plain filters and aggregations, so the
row rules of one table can share a scan and aggregations combine map-side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.cleansing import untrimmed as _untrimmed
from strata.operators.joins import lookup


def duplicate_keys(
    df: DataFrame,
    key: str,
    count_name: str = "row_count",
    include_null: bool = True,
) -> DataFrame:
    """Keys occurring more than once (and, if ``include_null``, the NULL key group)."""
    counted = df.groupBy(key).agg(F.count(F.lit(1)).alias(count_name))
    bad = F.col(count_name) > 1
    if include_null:
        bad = bad | F.col(key).isNull()
    return counted.where(bad)


def untrimmed_any(columns: Sequence[str]) -> Column:
    """True where any of ``columns`` has a leading or trailing space (NULLs never count)."""
    cond: Column | None = None
    for c in columns:
        test = F.coalesce(_untrimmed(c), F.lit(False))
        cond = test if cond is None else cond | test
    return cond


def untrimmed_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows where any of ``columns`` has a leading or trailing space (NULLs never count)."""
    return df.where(untrimmed_any(columns))


def distinct_count(columns: Sequence[str], where: Column | None = None) -> Column:
    """Aggregate: number of distinct combinations of ``columns``, NULL counting as a value.

    With ``where``, only rows meeting it count. Equals the row count of :func:`profile`.
    """
    combo = F.struct(*[F.col(c) for c in columns])
    return F.count_distinct(combo if where is None else F.when(where, combo))


def profile(df: DataFrame, columns: Sequence[str], sort: bool = False) -> DataFrame:
    """Distinct combinations of ``columns``, NULL counting as a value."""
    out = df.select(*columns).distinct()
    if sort:
        out = out.orderBy(*[F.col(c).asc_nulls_first() for c in columns])
    return out


def outside(c: Column, low, high) -> Column:
    """True when ``c`` is not within [low, high]; NULL for NULL input."""
    return ~c.between(low, high)


def missing_match(df: DataFrame, key: str, keys: DataFrame, key_col: str, flag: str) -> DataFrame:
    """Add boolean ``flag``: whether ``df[key]`` matches no value of ``keys[key_col]``.

    A NULL key never matches. ``keys`` is reduced to its distinct non-NULL values
    before the join, so repeated keys cannot multiply rows; the join is a
    :func:`strata.operators.joins.lookup` (measured broadcast, NULL keys spread).
    """
    present = "_present_" + flag
    distinct_keys = (
        keys.select(F.col(key_col).alias(present + "_k"))
        .where(F.col(present + "_k").isNotNull())
        .distinct()
        .withColumn(present, F.lit(True))
    )
    joined = lookup(df, distinct_keys, key, present + "_k")
    return joined.withColumn(flag, F.col(present).isNull()).drop(present, present + "_k")
