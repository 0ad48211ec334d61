"""Repeated line runs against a direct search over all pairs of runs. All texts are made up."""

import random

import pytest

from strata.llm import line_runs
from strata.llm.line_runs import drop_repeated_runs, without_repeated_runs


def expected(rows, min_words):
    """Lines covered by a run of at least ``min_words`` words that occurs earlier, by trying every run of lines with words."""
    first, out = {}, {}
    order = sorted(rows)
    split = {i: [(k, x) for k, x in enumerate(text.split("\n")) if x.split()] for i, text in order}
    for i, lines in split.items():
        for a in range(len(lines)):
            for b in range(a + 1, len(lines) + 1):
                first.setdefault(tuple(x for _, x in lines[a:b]), (i, a))
    for i, text in order:
        lines, gone = split[i], set()
        for a in range(len(lines)):
            for b in range(a + 1, len(lines) + 1):
                if sum(len(x.split()) for _, x in lines[a:b]) >= min_words and first[tuple(x for _, x in lines[a:b])] < (i, a):
                    gone |= set(range(lines[a][0], lines[b - 1][0] + 1))
        left = "\n".join(x for k, x in enumerate(text.split("\n")) if k not in gone)
        out[i] = left if left.split() or not gone else ""
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_agrees_with_trying_every_run(documents, seed):
    rng = random.Random(seed)
    pool = [" ".join(rng.choice("abcdefgh") for _ in range(rng.randint(1, 4))) for _ in range(9)]
    rows = [(i, "\n".join(rng.choice(pool) if rng.random() < 0.85 else f"line {i} {k}" for k in range(rng.randint(1, 14)))) for i in range(25)]
    rows += [(i + 200, "\n".join(x for line in text.split("\n") for x in [line, *rng.choices(["", "  ", "\t"], k=rng.randint(0, 2))])) for i, text in rows[:12]]
    rows += [(100, rows[3][1]), (101, "")]
    got = {r.doc_id: r.text for r in without_repeated_runs(documents(rows), min_words=8).collect()}
    assert got == expected(rows, 8)


def test_nulls_repeated_rows_and_clashing_columns(spark, documents):
    passage = "\n".join(f"word {i} of a long passage that repeats" for i in range(10))
    docs = documents([(1, passage), (2, "intro\n" + passage + "\nend"), (3, None), (4, ""), (5, "short"), (5, "short"), (None, passage + "\nx")])
    docs = docs.withColumn("key", docs.doc_id).withColumn("place", docs.lang)
    got = sorted(((r.doc_id or -1, r.text) for r in drop_repeated_runs(spark, docs, "").collect()), key=str)
    # a null id sorts first, so that copy stays
    assert got == sorted([(-1, passage + "\nx"), (2, "intro\nend"), (3, None), (4, ""), (5, "short"), (5, "short")], key=str)


def test_blanks_are_not_words(documents):
    braces = "\n".join(["        }"] * 6)
    spaced = "\n\n".join(f"w{i}" for i in range(26))
    tabs = "\t".join(f"t{i}" for i in range(60))
    rows = [(k, f"{text}\nend {k}") for k, text in enumerate([braces, braces, spaced, spaced, tabs, tabs])]
    got = {r.doc_id: r.text for r in without_repeated_runs(documents(rows)).collect()}
    assert got == dict(rows[:5]) | {5: "end 5"}


def test_runs_of_all_lengths_are_named_by_the_same_joins(documents, monkeypatch):
    plans, keep = {}, line_runs.stored

    def watched(df, label):
        plans[label] = df._jdf.queryExecution().optimizedPlan().toString()
        return keep(df, label)

    monkeypatch.setattr(line_runs, "stored", watched)
    passage = "\n".join(f"line {i} of it" for i in range(20))
    runs = line_runs.repeated_line_runs(documents([(1, passage), (2, passage)]).select("doc_id", "text"), min_words=50)
    assert runs.count() > 0
    assert plans["runs"].count("Join ") == 2


def test_empty_table(documents):
    assert without_repeated_runs(documents([])).count() == 0
