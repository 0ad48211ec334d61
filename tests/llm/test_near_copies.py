"""Near-copy groups against comparing all pairs. All texts are made up."""

import random
import re

import numpy as np
import pytest

from strata.llm.components import components
from strata.llm.near_copies import REGISTERS, drop_near_copies, estimate, merge, near_copies, parities, sketch


def shingle_set(text):
    words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected(rows):
    sets = [(i, shingle_set(t)) for i, t in rows]
    parent = {i: i for i, _ in rows}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for k, (i, a) in enumerate(sets):
        for j, b in sets[:k]:
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                x, y = sorted((root(i), root(j)))
                parent[y] = x
    return {i: (len(s), root(i)) for i, s in sets}


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(rng.randint(1, 6)))
    out = [(0, None), (1, ""), (2, " \n\t"), (3, "one two"), (4, "One TWO"), (5, "one two three four five"), (6, "é É ß"), (7, "é é ß")]
    for group in range(12):
        base = [word() for _ in range(rng.choice([8, 60, 200, 700]))]
        for _ in range(rng.choice([1, 2, 30])):
            copy = list(base)
            for _ in range(rng.randint(0, max(1, len(base) // 25))):
                copy[rng.randrange(len(copy))] = word()
            out.append((len(out) * 3 % 1009 + 1000 * (group + 1), " ".join(copy)))
    return out + [(90_000, out[-1][1].upper())]


def test_groups_equal_those_of_all_pairs(documents, rows):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copies(documents(rows)).collect()}
    assert got == expected(rows)


def test_one_of_each_group_stays(spark, documents, rows):
    want = expected(rows)
    got = drop_near_copies(spark, documents(rows + [(None, "no id at all"), (3, "one two")]), "")
    ids = [r.doc_id for r in got.collect()]
    assert sorted(ids, key=str) == sorted([i for i, _ in rows if want[i][1] == i] + [None], key=str)
    assert got.columns == ["doc_id", "text", "lang", "source", "n_chars"]


def test_empty_table(documents):
    assert near_copies(documents([])).count() == 0


def test_sketches_estimate_and_merge():
    rng = np.random.default_rng(2)
    for common, own in ((900, 50), (500, 250), (0, 500)):
        pool = rng.integers(0, 1 << 63, common + 2 * own, dtype=np.uint64)
        a, b = pool[: common + own], np.concatenate([pool[:common], pool[common + own :]])
        got = estimate(sketch(a)[None], sketch(b)[None], np.array([len(a)]), np.array([len(b)]))[0]
        assert abs(got - common / len(pool)) < 5 * np.sqrt(0.25 / REGISTERS)
        assert (merge(sketch(a), sketch(b)) == sketch(pool)).all()


def test_sets_differ_in_at_least_as_many_shingles_as_parities():
    rng = np.random.default_rng(3)
    for common, own in ((0, 0), (0, 1), (150, 20), (150, 0), (3000, 700)):
        pool = rng.integers(0, 1 << 63, common + 2 * own, dtype=np.uint64)
        a, b = pool[: common + own], np.concatenate([pool[:common], pool[common + own :]])
        x, y = parities(np.concatenate([a, b]), np.array([0, len(a), len(a) + len(b)]))
        different = int(np.bitwise_count(x ^ y).sum())
        assert different <= 2 * own and (different > own or own > 100 or not own)


def test_members_of_one_group_that_stay_apart(documents):
    rng = random.Random(8)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(6))
    base, rows = [word() for _ in range(150)], []
    for i in range(150):
        copy = list(base)
        for k in rng.sample(range(150), rng.randint(1, 5)):
            copy[k] = word()
        rows.append((i, " ".join(copy)))
    want = expected(rows)
    assert len({c for _, c in want.values()}) > 1
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in near_copies(documents(rows)).collect()} == want


def test_components_of_chains_and_hubs(spark):
    edges = [(i, i + 1) for i in range(100, 200)] + [(1000, i) for i in range(1001, 1300)] + [(5, 5)]
    got = {r.node: r.component for r in components(spark.createDataFrame(edges, "u long, v long")).collect()}
    assert got == {**{i: 100 for i in range(101, 201)}, **{i: 1000 for i in range(1001, 1300)}}
