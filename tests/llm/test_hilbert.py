"""The curve's defining property, and the shards' sizes. All rows are made up."""

from collections import Counter

from pyspark.sql import functions as F

from strata.llm.hilbert import hilbert_shards, with_hilbert_index


def test_neighbours_on_the_curve_are_neighbours_in_the_grid(spark):
    for dims, bits in ((2, 4), (3, 3)):
        side = 2**bits
        grid = spark.range(side**dims).select(*[F.floor(F.col("id") / side**k % side).alias(f"x{k}") for k in range(dims)])
        rows = with_hilbert_index(grid, [F.col(f"x{k}") for k in range(dims)], "h", bits).orderBy("h").collect()
        assert [r.h for r in rows] == list(range(side**dims))
        assert all(sum(abs(a[k] - b[k]) for k in range(dims)) == 1 for a, b in zip(rows, rows[1:]))


def test_shards_are_even_and_slots_have_no_gaps(spark):
    for n in (0, 3, 16, 1000):
        df = spark.range(n).select(
            F.when(F.col("id") % 7 > 0, F.col("id")).alias("doc_id"), F.when(F.col("id") % 3 > 0, F.lit("en")).alias("lang"),
            (F.col("id") % 50).alias("size"), F.lit(1).alias("shard_count"), F.lit("x").alias("_number_of"),
        )
        rows = hilbert_shards(df, ["size", "lang"], ["doc_id"]).collect()
        sizes = Counter(r.shard for r in rows)
        assert len(rows) == n and set(sizes) <= set(range(16))
        assert max(sizes.values(), default=0) - min([sizes.get(i, 0) for i in range(16)]) <= 1
        for shard, size in sizes.items():
            assert sorted(r.slot for r in rows if r.shard == shard) == list(range(size))


def test_a_shard_covers_part_of_each_column(spark):
    df = spark.range(4096).select((F.col("id") % 64).alias("a"), F.floor(F.col("id") / 64).alias("b"), "id")
    spans = hilbert_shards(df, ["a", "b"], ["id"]).groupBy("shard").agg(F.max("a") - F.min("a"), F.max("b") - F.min("b")).collect()
    assert all(r[1] <= 40 and r[2] <= 40 for r in spans)
