"""Neighbours against a search over all rows. All vectors are made up."""

import numpy as np
from pyspark.sql import functions as F

from strata.llm.prefix_forest import nearest

SCHEMA = "vec_id long, embedding array<float>, score int"


def best(vectors, query, k=5):
    v = {i: np.array(x, np.float32).astype(float) for i, x in vectors.items()}
    cosine = lambda x: float((x * v[query]).sum() / np.sqrt((x * x).sum()) / np.sqrt((v[query] ** 2).sum()))
    return sorted(((-cosine(x), i) for i, x in v.items() if i != query))[:k]


def test_recall_over_random_vectors(spark):
    rng = np.random.default_rng(1)
    vectors = {i: x.tolist() for i, x in enumerate(rng.standard_normal((12_000, 64)).astype(np.float32))}
    got = nearest(spark.createDataFrame([(i, x, 0) for i, x in vectors.items()], SCHEMA), F.col("vec_id") % 200 == 0).collect()
    hits = 0
    for query in range(0, 12_000, 200):
        rows = sorted((r.rank, r.vec_id, r.score) for r in got if r.query_id == query)
        assert [r[0] for r in rows] == [1, 2, 3, 4, 5]
        assert [r[2] for r in rows] == sorted((r[2] for r in rows), reverse=True)
        hits += len({r[1] for r in rows} & {i for _, i in best(vectors, query)})
    assert hits >= 0.9 * 5 * 60


def test_ties_and_odd_vectors(spark):
    same = [1.0, 2.0, 3.0]
    rows = [(i, same, 0) for i in range(300)] + [(300, None, 0), (301, [0.0] * 3, 0), (302, [1.0, None, 1.0], 0), (303, [float("nan"), 1.0, 1.0], 0)]
    rows += [(304, [float("inf"), 0.0, 1.0], 0), (305, [1.0, 0.0], 0), (306, [2.0, 0.5], 0), (None, same, 0), (7, same, 0)]
    got = {}
    for r in nearest(spark.createDataFrame(rows, SCHEMA), F.col("vec_id").isin(3, 300, 301, 302, 303, 304, 305)).orderBy("rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    assert got == {3: [0, 1, 2, 4, 5], 305: [306]}


def test_empty_table(spark):
    assert nearest(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
