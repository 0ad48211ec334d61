"""Hard negatives against a plain search over all rows. All vectors are made up."""

import math
import random

import numpy as np
import pytest

from strata.llm import hard_negatives as H

SCHEMA = "vec_id long, label int, embedding array<float>, rank string"


@pytest.mark.parametrize("shape", [(1, 1, 1), (33, 33, 33), (70, 64, 131), (129, 35, 40), (5, 300, 7)])
@pytest.mark.parametrize("most", [3, 1 << 40])
def test_product_is_exact(shape, most):
    rng = np.random.default_rng(1)
    n, k, m = shape
    a, b = rng.integers(-most, most, (n, k)), rng.integers(-9, 9, (k, m))
    assert (H.product(a, b) == a @ b).all()


def expected(anchors, rows, positives=5, negatives=5):
    ok = lambda r: None not in r[:3] and all(x is not None and math.isfinite(x) for x in r[2])
    whole = lambda v: [math.floor(256 * x) for x in v]
    out = []
    rows = [r for r in rows if ok(r)]
    for a in filter(ok, anchors):
        scored = sorted((-sum(x * y for x, y in zip(whole(a[2]), whole(r[2]))), r[0], r[1]) for r in rows)
        same = [(-s, i) for s, i, label in scored if label == a[1] and i != a[0]][:positives]
        for p, i in same:
            window = [(-s, j) for s, j, label in scored if label != a[1] and 80 * p <= -100 * s <= 100 * p][:negatives]
            out += [(a[0], i, k, j, p, s) for k, (s, j) in enumerate(window, 1)]
    return sorted(out)


@pytest.mark.parametrize("group_bytes", [1 << 20, 700])
def test_agrees_with_a_plain_search(spark, monkeypatch, group_bytes):
    monkeypatch.setattr(H, "GROUP_BYTES", group_bytes)
    monkeypatch.setattr(H, "TILE", 4)
    rng = random.Random(3)
    vector = lambda n=5: [rng.randint(-3, 4) / 4 for _ in range(n)]  # coarse values, so that many scores tie
    rows = [(i, rng.randint(0, 3), vector(), "x") for i in range(220)]
    rows += [(300, None, vector(), "x"), (301, 1, None, "x"), (310, 1, [1.0, None], "x"), (320, 2, [1.0, math.nan], "x"),
             (330, 2, [math.inf, 1.0], "x"), (340, 2, [], "x"), (350, 3, vector(2), "x"), (360, 1, vector(9), "x"), (None, 1, vector(), "x"),
             (-10, 9, vector(), "x"), (370, 1, [0.1, -0.1, 0.3], "x")]
    rows += [rows[7], rows[7]]  # a repeated candidate
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = H.hard_negatives(table.where("vec_id % 10 = 0"), table).collect()
    assert sorted(map(tuple, got)) == expected([r for r in rows if r[0] is not None and r[0] % 10 == 0], rows)


def test_empty_tables_and_few_rows(spark):
    none = spark.createDataFrame([], SCHEMA)
    one = spark.createDataFrame([(100, 1, [1.0], "x")], SCHEMA)
    assert H.hard_negatives(none, none).isEmpty()
    assert H.hard_negatives(one, none).isEmpty()
    assert H.hard_negatives(one, one).isEmpty()
