"""Prefix nodes against a trie built turn by turn. All conversations are made up."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from strata.llm.prefix_trie import prefix_nodes, turn_sequences

SCHEMA = "conv_id long, turn int, role string, text string"


def expected(conversations):
    """``conversations``: pairs of an id and its (role, text) turns."""
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for c, turns in conversations:
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
            if d:
                children[tuple(turns[: d - 1])].add(tuple(turns[:d]))
        ends[tuple(turns)].append(c)
    out = []

    def below(node):
        parts = [below(x) for x in children[node]]
        saved = (len(members[node]) - 1) * (len(node[-1][1].encode()) if node else 0) + sum(s for _, s in parts)
        leaves = sum(n for n, _ in parts) or 1
        digest = hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest()
        parent = min(members[node[:-1]]) if node else None
        out.append((min(members[node]), len(node), parent, len(members[node]), len(children[node]), leaves, saved, digest))
        return leaves, saved

    if conversations:
        below(())
    return sorted(out, key=str)


@pytest.mark.parametrize("block", [1, 2, 7, 4096])
def test_agrees_with_a_plain_trie(spark, block):
    rng = random.Random(block)
    said = [("user", "hi"), ("bot", "hello é"), ("user", ""), ("", "hi"), ("user", "more")]
    conversations = [(i * 3 % 101, [rng.choice(said) for _ in range(rng.choice([1, 1, 2, 3, 4, 9]))]) for i in range(90)]
    conversations += [(1000 + i, [said[0], said[1]]) for i in range(40)]  # one common conversation
    rows = [(c, k, r or None, t or None) for c, turns in conversations for k, (r, t) in enumerate(turns)]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows + [(None, 0, "user", "no id")], SCHEMA).withColumn("place", F.lit(0))
    got = prefix_nodes(turn_sequences(table), block).collect()
    assert sorted(map(tuple, got), key=str) == expected(conversations)


def test_order_of_turns_and_conversations_without_turns(spark):
    rows = [(1, None, "b", "first"), (1, 0, "b", "second"), (1, 0, "a", "x"), (2, 5, None, "first"), (2, 5, None, "first")]
    sequences = turn_sequences(spark.createDataFrame(rows, SCHEMA))
    empty = sequences.where("conv_id = 1").selectExpr("9L as conv_id", "slice(turns, 1, 0) as turns")
    want = expected([(1, [("b", "first"), ("a", "x"), ("b", "second")]), (2, [("", "first")] * 2), (9, [])])
    assert sorted(map(tuple, prefix_nodes(sequences.union(empty)).collect()), key=str) == want
    assert [tuple(r) for r in prefix_nodes(empty).collect()] == expected([(9, [])])


def test_empty_table(spark):
    assert prefix_nodes(turn_sequences(spark.createDataFrame([], SCHEMA))).isEmpty()
