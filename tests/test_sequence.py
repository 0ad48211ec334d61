"""Next value and rank within groups: the window and the spread-out plan agree."""

import random

import pytest

from strata.operators.sequence import largest_group, with_next_value, with_rank


def _rows(n=600, seed=3):
    random.seed(seed)
    rows = []
    for i in range(n):
        # a third of the rows share one group key and some group keys are NULL
        g = "hot" if i % 3 == 0 else random.choice([None, "a", "b", "c", "d"])
        rows.append((g, random.choice([None, *range(30)]), i))
    return rows


def _brute_next(rows):
    out = {}
    by_group = {}
    for r in rows:
        by_group.setdefault(r[0], []).append(r)
    for members in by_group.values():
        members.sort(key=lambda r: ((r[1] is not None, r[1] or 0), r[2]))
        for a, b in zip(members, members[1:] + [None]):
            out[a[2]] = b[2] if b else None
    return out


def _brute_rank(rows):
    out = {}
    for r in rows:
        same = [o for o in rows if o[0] == r[0]]
        # descending with NULLs last: a NULL value ranks after every value
        if r[1] is None:
            out[r[2]] = 1 + sum(1 for o in same if o[1] is not None)
        else:
            out[r[2]] = 1 + sum(1 for o in same if o[1] is not None and o[1] > r[1])
    return out


@pytest.mark.parametrize("limit", [0, 10**9])
def test_next_value_matches_brute_force(spark, limit):
    rows = _rows()
    df = spark.createDataFrame(rows, "g STRING, v INT, i INT").repartition(4)
    got = with_next_value(df, ["g"], ["v", "i"], "i", "next_i", max_window_rows=limit)
    assert {r.i: r.next_i for r in got.collect()} == _brute_next(rows)


@pytest.mark.parametrize("limit", [0, 10**9])
def test_rank_matches_brute_force(spark, limit):
    rows = _rows()
    df = spark.createDataFrame(rows, "g STRING, v INT, i INT").repartition(4)
    got = with_rank(df, ["g"], ["v"], "rk", descending=True, max_window_rows=limit)
    assert {r.i: r.rk for r in got.collect()} == _brute_rank(rows)


def test_largest_group(spark):
    df = spark.createDataFrame(_rows(), "g STRING, v INT, i INT")
    assert largest_group(df, ["g"]) == 200
    assert largest_group(df.where("i < 0"), ["g"]) == 0
