"""Removing passages that repeat: runs of whole lines that stand elsewhere too.

Every line that holds a word gets a number, equal for equal lines, so a document is a sequence of
numbers. Blank lines don't count; those inside a repeated run go with it.
Prefix doubling, as for a suffix array, then names all sequences of 2, 4, 8, ... lines: a
sequence of twice the length is a pair of shorter names, and its own name is the place
where it first occurs. Sequences with one name form an interval of suffixes that share that
many lines. Two overlapping named sequences settle any length between two powers of two.

A run counts as repeated once it has ``min_words`` words. For each line, the shortest run of
that many words that starts there and the one that ends there are looked up; together they
cover exactly the maximal repeated runs. Of each run, the copy first in order of document id
stays and later ones go. The number of rounds follows from ``min_words`` and not from the data, and only
lines that occur at least twice take part after the first step.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from strata.llm.tables import free_name, read_table, stored
from strata.operators.keys import dense_keys

MIN_WORDS = 50


def _row_key() -> Column:
    """Rows that agree in id and text have one key and are treated as one document."""
    return F.xxhash64("doc_id", "text")


def _has_word(line: Column) -> Column:
    return line.rlike(r"\S")


def _repeated_lines(docs: DataFrame) -> DataFrame:
    """Lines that occur at least twice: their place in the order of all such lines, the place
    of the first equal line (r0), the stretch of neighbouring repeated lines, and their words."""
    lines = docs.select("doc_id", _row_key().alias("key"), F.posexplode(F.filter(F.split("text", "\n"), _has_word)).alias("pos", "line")).select(
        "doc_id", "key", "pos", F.xxhash64("line").alias("h1"), F.hash("line", F.lit(7)).alias("h2"),
        F.regexp_count("line", F.lit(r"\S+")).alias("words"),
    )
    repeated = lines.groupBy("h1", "h2").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("h1", "h2")
    shared = lines.join(repeated, ["h1", "h2"]).dropDuplicates(["key", "pos"])
    placed = dense_keys(shared, ["doc_id", "key", "pos"], "place")
    first = placed.groupBy("h1", "h2").agg(F.min("place").alias("r0"))
    return placed.join(first, ["h1", "h2"]).select(
        "key", "pos", "words", "place", "r0", F.xxhash64("key", F.col("pos") - F.col("place")).alias("stretch")
    )


def _at(lines: DataFrame, name: str, place: str) -> DataFrame:
    """Names of one length, to be joined by the place where the sequence starts."""
    return lines.select(F.col("place").alias(place), F.col("stretch"), F.col(name).alias(f"{name}_{place}"))


def repeated_line_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Runs of lines (row key, first line from 0, number of lines) that are later copies of others. Only lines with a word count."""
    lines = stored(_repeated_lines(docs), "lines")
    levels = [0]
    while 2 ** (levels[-1] + 1) <= min_words:
        k = levels[-1]
        pairs = lines.withColumn("next", F.col("place") + 2**k).join(_at(lines, f"r{k}", "next"), ["next", "stretch"])
        names = pairs.groupBy(f"r{k}", f"r{k}_next").agg(F.min("place").alias(f"r{k + 1}"), F.count(F.lit(1)).alias("n"))
        named = pairs.join(names.where("n > 1").drop("n"), [f"r{k}", f"r{k}_next"]).select("place", f"r{k + 1}")
        lines = stored(lines.join(named, "place", "left"), "lines")
        levels.append(k + 1)

    # words before each line and up to its end, within a stretch; then the shortest runs from and to each line
    order = W.partitionBy("stretch").orderBy("place")
    sums = lines.withColumn("upto", F.sum("words").over(order)).withColumn("before", F.col("upto") - F.col("words"))
    sums = sums.withColumn("last", F.max("place").over(W.partitionBy("stretch"))).withColumn("total", F.max("upto").over(W.partitionBy("stretch")))
    after = F.min("place").over(W.partitionBy("stretch").orderBy(F.col("before").desc()).rangeBetween(W.unboundedPreceding, -min_words))
    ahead = F.max("place").over(W.partitionBy("stretch").orderBy("upto").rangeBetween(W.unboundedPreceding, -min_words))
    ends = sums.withColumn("after", F.coalesce(after, F.when(F.col("total") - F.col("before") >= min_words, F.col("last") + 1)))
    ends = ends.withColumn("ahead", F.coalesce(ahead, F.when(F.col("upto") >= min_words, F.col("place") - F.row_number().over(order))))
    runs = ends.select(
        "stretch", F.explode(F.array(
            F.struct(F.col("place").alias("start"), (F.col("after") - F.col("place")).alias("size")),
            F.struct((F.col("ahead") + 1).alias("start"), (F.col("place") - F.col("ahead")).alias("size")),
        )).alias("run"),
    ).select("stretch", "run.*").where("size > 0").distinct()
    # the longest named sequences that fit into a run, one from its start and one up to its end, name it
    runs = runs.withColumn("level", F.length(F.bin("size"))).withColumn("tail", F.col("start") + F.col("size") - F.pow(F.lit(2), F.col("level") - 1).cast("long"))
    named = lines.withColumn("names", F.array(*[f"r{k}" for k in levels]))
    found = (
        runs.join(named.select(F.col("place").alias("start"), "stretch", "key", "pos", F.col("names").alias("heads")), ["start", "stretch"])
        .join(named.select(F.col("place").alias("tail"), "stretch", F.col("names").alias("tails")), ["tail", "stretch"])
        .select("key", "pos", "start", "size", F.element_at("heads", F.col("level")).alias("head_name"), F.element_at("tails", F.col("level")).alias("tail_name"))
        .where("head_name IS NOT NULL AND tail_name IS NOT NULL")
    )
    found = stored(found, "runs")
    name = ["size", "head_name", "tail_name"]
    first = found.groupBy(*name).agg(F.min("start").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    return found.join(first, name).where("start > first").select("key", "pos", "size")


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def _without_lines(text: Column, runs: Column) -> Column:
    """Lines that stay, and the number of those that go, where ``runs`` names lines with words by their place among such lines.

    Where a run goes on after a line, the blank lines up to its next line go too.
    """
    number = lambda worded, place: F.element_at(worded, place + 1)
    upto = lambda worded, x: F.when(x["goes_on"], number(worded, x["pos"] + 1) - 1).otherwise(number(worded, x["pos"]))
    between = lambda lines, edges: F.transform(
        F.sequence(F.lit(1), F.size(edges) - 1),
        lambda i: F.slice(lines, F.element_at(edges, i) + 2, F.element_at(edges, i + 1) - F.element_at(edges, i) - 1),
    )
    left = lambda lines, gone: F.struct(
        _let(F.concat(F.array(F.lit(-1)), gone, F.array(F.size(lines))), lambda edges: F.flatten(between(lines, edges))).alias("lines"),
        F.size(gone).alias("removed"),
    )
    return _let(F.split(text, "\n"), lambda lines: _let(
        F.filter(F.sequence(F.lit(0), F.size(lines) - 1), lambda i: _has_word(F.element_at(lines, i + 1))),
        lambda worded: _let(
            F.flatten(F.transform(runs, lambda x: F.sequence(number(worded, x["pos"]), upto(worded, x)))),
            lambda gone: left(lines, gone),
        ),
    ))


def without_repeated_runs(docs: DataFrame, min_words: int = MIN_WORDS, removed: str = "removed_lines") -> DataFrame:
    """All documents with later copies of repeated runs cut out of ``text``.

    Adds ``removed`` (0 for most), which replaces a column of that name. A text of which no
    word is left becomes empty; null and empty texts stay as they are. Other columns pass
    through untouched, whatever their names.
    """
    runs = repeated_line_runs(docs.select("doc_id", "text"), min_words)
    gone = (
        runs.select("key", (F.col("pos") + F.col("size") - 1).cast("int").alias("last"), F.explode(F.sequence(F.col("pos"), (F.col("pos") + F.col("size") - 1).cast("int"))).alias("pos"))
        .groupBy("key", "pos").agg(F.max(F.col("pos") < F.col("last")).alias("goes_on"))
        .groupBy("key").agg(F.array_sort(F.collect_list(F.struct("pos", "goes_on"))).alias("runs"))
    )
    row = F.struct(*docs.columns)  # keeps the documents' own column names apart from those used here
    cut = docs.select(row.alias("row"), _row_key().alias("key")).join(gone, "key", "left").select(
        "row", F.when(F.col("runs").isNotNull(), _without_lines(F.col("row.text"), F.col("runs"))).alias("left")
    )
    text = F.array_join("left.lines", "\n")
    text = F.when(F.col("left").isNull(), F.col("row.text")).when(_has_word(text), text).otherwise("").alias("text")
    others = [c for c in docs.columns if c != removed]
    return cut.select(*[text if c == "text" else F.col("row")[c].alias(c) for c in others], F.coalesce("left.removed", F.lit(0)).alias(removed))


def documents_without_repeated_runs(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with repeated passages of 50 words or more kept once."""
    return without_repeated_runs(read_table(spark, folder, "documents").select("doc_id", "text"))


def drop_repeated_runs(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with repeated passages cut; those with nothing left go, and ``n_chars`` follows the text."""
    removed = free_name(docs, "removed_lines")
    # stored, so that the filter reads the cut texts instead of computing them a second time
    cut = stored(without_repeated_runs(docs, removed=removed), "cut")
    changed = F.col(removed) > 0
    kept = cut.where(~changed | (F.col("text") != ""))
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.when(changed, F.char_length("text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars")))
    return kept.select(*docs.columns)
