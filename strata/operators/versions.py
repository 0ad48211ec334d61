"""Validity ranges of versioned rows and matching events to the version in force."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.sequence import DEFAULT_MAX_WINDOW_ROWS, with_next_value


def with_end_dates(
    df: DataFrame,
    key: str,
    start: str,
    tie_break: Sequence[str],
    out: str,
    max_window_rows: int = DEFAULT_MAX_WINDOW_ROWS,
) -> DataFrame:
    """Add ``out``: the inclusive end date of each version, one day before the next starts.

    Versions sharing ``key`` (NULL keys form one group) are ordered by ``start`` then
    ``tie_break`` (ascending, NULLs first); the last version gets NULL. Two versions
    starting on the same day give the first an end before its start, which the
    date-order check reports. A key with very many versions is spread over many tasks
    (see :func:`strata.operators.sequence.with_next_value`).
    """
    nxt = with_next_value(df, [key], [start, *tie_break], start, "_next_start", max_window_rows)
    return nxt.withColumn(out, F.date_sub(F.col("_next_start").cast("date"), 1)).drop("_next_start")


def match_version(
    events: DataFrame,
    versions: DataFrame,
    event_key: str,
    event_date: str,
    version_key: str,
    valid_from: str,
    valid_to: str,
) -> DataFrame:
    """Left-join each event to every version whose range contains the event's date.

    A version matches when the keys are equal, ``valid_from <= date`` and ``valid_to``
    is NULL or ``>= date``. Events without a match keep NULL version columns. The join
    is an equi-join on the key with a range condition, so Spark partitions by the key
    and only compares an event with the few versions of its own key. Events without a key
    match nothing; a second join key spreads them over all partitions.
    """
    salt = F.when(events[event_key].isNull(), F.xxhash64(*events.columns)).otherwise(F.lit(0).cast("bigint"))
    events = events.withColumn("_event_salt", salt)
    # zero for every version; as an expression of the key, since a constant would be folded into a filter
    versions = versions.withColumn("_version_salt", F.pmod(F.xxhash64(version_key), F.lit(1)))
    cond = (
        (events[event_key] == versions[version_key])
        & (events["_event_salt"] == versions["_version_salt"])
        & (versions[valid_from] <= events[event_date])
        & (versions[valid_to].isNull() | (versions[valid_to] >= events[event_date]))
    )
    return events.join(versions, cond, "left").drop("_event_salt", "_version_salt")
