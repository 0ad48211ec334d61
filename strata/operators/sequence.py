"""Order-dependent values within groups, without sending a large group to one task.

A window partitioned by a group key sorts each group inside a single task. That is
the fastest plan while every group is small, and the wrong one when one key holds a
large share of the rows (a NULL key, a catch-all code). The operators here first
measure the largest group with one aggregation (partial on the map side). Up to
``max_window_rows`` rows per group they use the window; beyond it they compute the
same values from dense global positions (:func:`strata.operators.keys.dense_keys`),
which range-partition the rows so that a large group is spread over many tasks:

* next value in the group: a self-join of the positions on ``position + 1``, an
  equi-join on a unique key, so it is balanced whatever the groups look like;
* rank in the group: the first position of the row's group and of its tie group,
  from two aggregations, joined back by key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.keys import ascending, dense_keys

# Largest group a window may sort in one task.
DEFAULT_MAX_WINDOW_ROWS = 5_000_000

_POS = "_seq_pos"


def largest_group(df: DataFrame, group: Sequence[str]) -> int:
    """Row count of the largest group (0 for an empty table); one aggregation job."""
    row = df.groupBy(*group).count().agg(F.max("count")).collect()[0][0]
    return int(row or 0)


def _same(left: DataFrame, right: DataFrame, pairs: Sequence[tuple[str, str]]) -> Column:
    cond = F.lit(True)
    for a, b in pairs:
        cond = cond & left[a].eqNullSafe(right[b])
    return cond


def _sort(order: Sequence[str], descending: bool) -> list[Column]:
    if descending:
        return [F.col(c).desc_nulls_last() for c in order]
    return ascending(order)


def with_next_value(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    value: str,
    out: str,
    max_window_rows: int = DEFAULT_MAX_WINDOW_ROWS,
    largest: int | None = None,
) -> DataFrame:
    """Add ``out``: ``value`` of the next row of the same group in ascending ``order``.

    NULLs sort first; the last row of each group gets NULL; NULL group keys form one
    group. ``order`` should be total within a group (rows equal in every ordering
    column are interchangeable). ``largest`` is the size of the largest group when the
    caller knows it (it is measured otherwise).
    """
    sort = ascending(order)
    if (largest_group(df, group) if largest is None else largest) <= max_window_rows:
        return df.withColumn(out, F.lead(F.col(value)).over(Window.partitionBy(*group).orderBy(*sort)))
    keyed = dense_keys(df, [*ascending(group), *sort], _POS)
    nxt = keyed.select(
        (F.col(_POS) - 1).alias("_nx_pos"),
        *[F.col(g).alias(f"_nx_{i}") for i, g in enumerate(group)],
        F.col(value).alias("_nx_value"),
    )
    joined = keyed.join(nxt, keyed[_POS] == nxt["_nx_pos"], "left")
    same = _same(joined, joined, [(g, f"_nx_{i}") for i, g in enumerate(group)]) & F.col("_nx_pos").isNotNull()
    return joined.select(*[F.col(c) for c in df.columns], F.when(same, F.col("_nx_value")).alias(out))


def with_rank(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    out: str,
    descending: bool = False,
    max_window_rows: int = DEFAULT_MAX_WINDOW_ROWS,
    largest: int | None = None,
) -> DataFrame:
    """Add ``out``: 1 + the number of rows of the same group strictly before in ``order``.

    Ascending order puts NULLs first, descending order puts them last. Rows equal in
    every ordering column share a rank (SQL ``rank()``); NULL group keys form one group.
    ``largest`` is the size of the largest group when the caller knows it.
    """
    sort = _sort(order, descending)
    if (largest_group(df, group) if largest is None else largest) <= max_window_rows:
        return df.withColumn(out, F.rank().over(Window.partitionBy(*group).orderBy(*sort)).cast("int"))
    tie_cols = [*group, *order]
    # the hash of the whole row parts rows with equal ranks, so that range partitioning can spread them
    keyed = dense_keys(df, [*ascending(group), *sort, F.xxhash64(*df.columns)], _POS)
    starts = keyed.groupBy(*[F.col(g).alias(f"_gs_{i}") for i, g in enumerate(group)]).agg(
        F.min(_POS).alias("_group_start")
    )
    ties = keyed.groupBy(*[F.col(c).alias(f"_ts_{i}") for i, c in enumerate(tie_cols)]).agg(
        F.min(_POS).alias("_tie_start")
    )
    joined = keyed.join(starts, _same(keyed, starts, [(g, f"_gs_{i}") for i, g in enumerate(group)]), "left")
    joined = joined.join(ties, _same(joined, ties, [(c, f"_ts_{i}") for i, c in enumerate(tie_cols)]), "left")
    rank = (F.col("_tie_start") - F.col("_group_start") + 1).cast("int")
    return joined.select(*[F.col(c) for c in df.columns], rank.alias(out))
