"""Toxicity scores on held-out texts. The texts and the insults in them are made up."""

import random

import pytest

from strata.llm.toxicity import fit, with_toxicity

INSULTS = ["grumblehead", "nitwitto", "blockbrain"]


def text(rng, toxic, spell=lambda w: w):
    words = ["".join(rng.choice(["ka", "lo", "mi", "ter", "san", "du", "pel"]) for _ in range(rng.randint(1, 4))) for _ in range(rng.randint(5, 80))]
    if toxic:
        words.insert(rng.randrange(len(words)), spell(rng.choice(INSULTS)))
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [(i, text(rng, i % 4 == 0), i % 4 == 0) for i in range(400)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(900, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(t)) for i, _, t in rows] + [(900, 1), (901, 0), (None, None)], "doc_id long, toxic int")
    return fit(docs, labels)


@pytest.mark.parametrize("spell", [str, str.upper, lambda w: w[:4] + "*" + w[4:], lambda w: "-".join(w), lambda w: w + "!!"])
def test_held_out_texts(spark, model, spell):
    rng = random.Random(2)
    rows = [(i, text(rng, i % 2 == 0, spell)) for i in range(100)]
    scored = with_toxicity(spark.createDataFrame(rows, "doc_id long, text string"), model).collect()
    right = sum((r.toxicity >= 0.5) == (r.doc_id % 2 == 0) for r in scored)
    assert right >= 95


def test_null_empty_and_long_texts(spark, model):
    rows = [(1, None), (2, ""), (3, " \n"), (4, "kalo " * 200_000), (5, "kalo " * 200_000 + INSULTS[0]), (6, "1234 ?!"), (7, "日本 語")]
    scored = {r.doc_id: r.toxicity for r in with_toxicity(spark.createDataFrame(rows, "doc_id long, text string"), model).collect()}
    assert {i for i, s in scored.items() if s >= 0.5} == {5}
    assert scored[1] == scored[2] == scored[3]


def test_without_labels_nothing_is_toxic(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    empty = fit(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert with_toxicity(docs, empty).first().toxicity < 0.5
    assert with_toxicity(docs.limit(0), empty).count() == 0
