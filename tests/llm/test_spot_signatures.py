"""Fingerprints, neighbours in order, and the search for alike sets. All texts are made up."""

import hashlib
import random

from pyspark.sql import functions as F

from strata.llm.spot_signatures import document_fingerprints, similar_pairs, with_next, with_signatures

TEXT = "The quick fox is in the old barn and a dog was near the red river of the north."


def sets(df):
    return {r.doc_id: set(r.s) for r in with_signatures(df, "text", "s").collect()}


def test_signatures_follow_anchors(documents):
    got = sets(documents([(1, TEXT), (2, TEXT.upper() + "!!"), (3, "menu home contact"), (4, "home menu contact"), (5, None), (6, ""), (7, "The quick fox")]))
    assert got[1] == got[2] and len(got[1]) == 8  # ten anchors, of which the last two lack a second word
    assert len(got[3]) == 1 and got[3] != got[4]
    assert got[5] == got[6] == set()
    assert len(got[7]) == 1 and got[7] < got[1]


def test_next_in_order_and_likeness(spark, documents, tmp_path):
    rng = random.Random(3)
    ids = rng.sample(range(10_000), 300)
    rows = [(i, rng.choice([None, "", TEXT, " ".join(rng.choice(TEXT.split()) for _ in range(rng.randint(1, 60)))])) for i in ids]
    documents(rows).write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: r for r in document_fingerprints(spark, str(tmp_path)).collect()}
    order = sorted((i, t or "") for i, t in rows)
    assert len(got) == len(rows)
    for k, (i, text) in enumerate(order):
        following = order[(k + 1) % len(order)][1]
        cut = len(text) // 2
        edited = text[: len(text) - cut] + following[:cut]
        assert got[i].n_chars == len(text)
        assert got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= got[i].near_edited <= 1 and 0 <= got[i].near_next <= 1
        assert text != following or got[i].near_next == 1
    assert len({r.fingerprint for r in got.values() if r.n_chars == len(TEXT)}) >= 1


def test_next_of_one_row_and_none(documents):
    docs = documents([(4, "x")])
    assert with_next(docs, "doc_id", "text", "n", 8).first().n == "x"
    assert with_next(docs.limit(0), "doc_id", "text", "n", 8).count() == 0


def test_search_equals_comparing_all(spark):
    rng = random.Random(4)
    found = {}
    for k in range(150):
        base = found[rng.choice(list(found))] if found and rng.random() < 0.6 else [rng.randrange(500) for _ in range(rng.randint(1, 40))]
        found[k] = sorted({x if rng.random() < 0.95 else rng.randrange(500) for x in base})
    got = {(r.first, r.second) for r in similar_pairs(spark.createDataFrame(list(found.items()), "k long, s array<long>"), "k", "s").collect()}
    first = {}
    for k, s in found.items():
        first.setdefault(tuple(s), k)
    distinct = [(k, set(s)) for s, k in first.items()]
    want = {(min(i, j), max(i, j)) for n, (i, a) in enumerate(distinct) for j, b in distinct[:n] if len(a & b) >= 0.75 * len(a | b)}
    assert got == want and want
