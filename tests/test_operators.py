"""Generic operators on small hand-made tables, checked against brute force."""

import random

import pytest
from pyspark.sql import functions as F

from strata.operators.dedup import keep_one
from strata.operators.joins import fits_broadcast, lookup, measure
from strata.operators.keys import dense_keys
from strata.operators.quality import duplicate_keys, missing_match, profile, untrimmed_rows
from strata.operators.versions import match_version, with_end_dates


def test_keep_one_earliest_with_null_first(spark):
    rows = [
        (1, "2020-02-01", "b"), (1, "2020-01-01", "z"), (1, "2020-01-01", "a"),
        (2, None, "x"), (2, "2020-01-01", "a"),
        (None, "2019-01-01", "n"), (None, "2018-01-01", "m"),
    ]
    df = spark.createDataFrame(rows, "k INT, d STRING, s STRING")
    got = {tuple(r) for r in keep_one(df, ["k"], ["d"]).collect()}
    assert got == {(1, "2020-01-01", "a"), (2, None, "x"), (None, "2018-01-01", "m")}
    latest = {tuple(r) for r in keep_one(df, ["k"], ["d"], keep="last").collect()}
    assert latest == {(1, "2020-02-01", "b"), (2, "2020-01-01", "a"), (None, "2019-01-01", "n")}


def test_keep_one_hot_key_spread_over_partitions(spark):
    # one key holds most rows and is spread over many input partitions
    rows = [(7, i) for i in range(5000)] + [(k, k) for k in range(100)]
    df = spark.createDataFrame(rows, "k INT, v INT").repartition(16)
    got = dict(keep_one(df, ["k"], ["v"]).collect())
    assert got[7] == 0 and len(got) == 100 and all(got[k] == k for k in range(100) if k != 7)


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_dense_keys_are_one_to_n_in_order(spark, partitions):
    random.seed(partitions)
    rows = [(random.choice([None, *range(40)]), random.choice(["a", "b", None]), i) for i in range(700)]
    df = spark.createDataFrame(rows, "a INT, b STRING, i INT").repartition(partitions)
    keyed = dense_keys(df, ["a", "b", "i"], "key", buckets=5).collect()
    keys = sorted(r.key for r in keyed)
    assert keys == list(range(1, 701))
    expected = sorted(rows, key=lambda r: ((r[0] is not None, r[0] or 0), (r[1] is not None, r[1] or ""), r[2]))
    by_key = sorted(keyed, key=lambda r: r.key)
    assert [(r.a, r.b, r.i) for r in by_key] == expected


def test_dense_keys_repeatable_and_empty(spark):
    df = spark.createDataFrame([(i % 13, i) for i in range(300)], "a INT, i INT")
    first = {(r.a, r.i): r.key for r in dense_keys(df, ["a", "i"], "key").collect()}
    second = {(r.a, r.i): r.key for r in dense_keys(df.repartition(5), ["a", "i"], "key").collect()}
    assert first == second
    assert dense_keys(df.where("a < 0"), ["a", "i"], "key").count() == 0


def test_lookup_multiplies_and_keeps_unmatched(spark):
    left = spark.createDataFrame([(1, "x"), (2, "y"), (None, "z")], "k INT, v STRING")
    right = spark.createDataFrame([(1, "a"), (1, "b"), (None, "n")], "rk INT, w STRING")
    for limit in (None, 10**9):
        got = sorted((tuple(r) for r in lookup(left, right, "k", "rk", broadcast_limit=limit).select("k", "v", "w").collect()), key=str)
        assert got == sorted([(1, "x", "a"), (1, "x", "b"), (2, "y", None), (None, "z", None)], key=str)


def test_measure_and_broadcast_limit(spark):
    df = spark.createDataFrame([("abc", 1), (None, 2)], "s STRING, n INT")
    size = measure(df)
    assert size.rows == 2 and size.bytes >= 3
    assert fits_broadcast(df, 10**6) and not fits_broadcast(df, 1)


def test_duplicate_keys_and_null_group(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (None,), (None,)], "k INT")
    got = {tuple(r) for r in duplicate_keys(df, "k").collect()}
    assert got == {(1, 2), (None, 2)}
    single_null = spark.createDataFrame([(1,), (1,), (None,)], "k INT")
    assert {tuple(r) for r in duplicate_keys(single_null, "k").collect()} == {(1, 2), (None, 1)}
    assert {tuple(r) for r in duplicate_keys(single_null, "k", include_null=False).collect()} == {(1, 2)}


def test_untrimmed_rows_ignore_tabs_and_nulls(spark):
    df = spark.createDataFrame([(" a", "b"), ("a", "b "), ("a\t", None), (None, None), ("a", "b")], "x STRING, y STRING")
    assert untrimmed_rows(df, ["x", "y"]).count() == 2


def test_profile_counts_null_as_value(spark):
    df = spark.createDataFrame([("b",), (None,), ("a",), (None,), ("b",)], "x STRING")
    assert [r.x for r in profile(df, ["x"], sort=True).collect()] == [None, "a", "b"]


def test_missing_match_flags(spark):
    fact = spark.createDataFrame([(1,), (2,), (None,), (1,)], "k INT")
    dim = spark.createDataFrame([(1,), (1,), (3,)], "k INT")
    got = sorted(((r.k, r.miss) for r in missing_match(fact, "k", dim, "k", "miss").collect()), key=str)
    assert got == sorted([(1, False), (1, False), (2, True), (None, True)], key=str)


@pytest.mark.parametrize("max_window_rows", [0, 10**9])
def test_version_end_dates_and_as_of_match(spark, max_window_rows):
    versions = spark.createDataFrame(
        [("P", "2011-07-01", 1), ("P", "2012-07-01", 2), ("P", "2013-07-01", 3), ("Q", "2012-07-01", 4), ("Q", "2012-07-01", 5)],
        "key STRING, start STRING, id INT",
    ).select("key", F.to_date("start").alias("start"), "id")
    ended = with_end_dates(versions, "key", "start", ["id"], "end", max_window_rows).select("key", "id", "start", "end")
    ends = {r.id: (str(r.end) if r.end else None) for r in ended.collect()}
    assert ends == {1: "2012-06-30", 2: "2013-06-30", 3: None, 4: "2012-06-30", 5: None}
    events = spark.createDataFrame([("P", "2012-01-01"), ("P", "2020-01-01"), ("P", None), ("Z", "2012-01-01")], "k STRING, d STRING")
    events = events.select("k", F.to_date("d").alias("d"))
    matched = match_version(events, ended, "k", "d", "key", "start", "end").select("k", "d", "id").collect()
    assert sorted((r.k, str(r.d), r.id) for r in matched) == sorted(
        [("P", "2012-01-01", 1), ("P", "2020-01-01", 3), ("P", "None", None), ("Z", "2012-01-01", None)], key=str
    )


def test_events_without_a_key_are_spread_over_partitions(spark):
    events = spark.createDataFrame([(None, "2024-01-01")] * 50, "k string, d string")
    versions = spark.createDataFrame([("a", "2020-01-01", None)], "key string, start string, end string")
    matched = match_version(events.withColumn("n", F.monotonically_increasing_id()), versions.hint("merge"), "k", "d", "key", "start", "end")
    keys = next(x for x in matched._jdf.queryExecution().optimizedPlan().toString().split("\n") if "Join" in x)
    assert "_event_salt" in keys and "_version_salt" in keys and matched.count() == 50
