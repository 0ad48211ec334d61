"""Keep one row per key.

The row to keep is chosen by an aggregation, not a window: ``min`` (or ``max``) of a
struct whose leading fields are the ordering columns. Spark compares structs field by
field with NULLs first, and the aggregate is computed partially on each map task
before the shuffle, so a key holding a large share of the rows collapses to one row
per task before it is sent anywhere.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_KEPT = "_kept"


def keep_one(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    keep: str = "first",
) -> DataFrame:
    """One row per distinct ``keys``: the first (or last) in ascending ``order``.

    ``order`` lists the ranking columns; all remaining columns break ties, so the
    result does not depend on input order. NULLs rank before any value. Rows whose
    key is NULL form one group, like any other key value.
    """
    if keep not in ("first", "last"):
        raise ValueError("keep must be 'first' or 'last'")
    rest = [c for c in df.columns if c not in keys and c not in order]
    ranked = F.struct(*[F.col(c) for c in [*order, *rest]])
    pick = F.min if keep == "first" else F.max
    kept = df.groupBy(*keys).agg(pick(ranked).alias(_KEPT))
    return kept.select(*[F.col(c) if c in keys else F.col(f"{_KEPT}.{c}").alias(c) for c in df.columns])
