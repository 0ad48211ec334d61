"""Document fingerprints from SpotSigs: what follows common words.

Articles, forms of "to be" and other very common words are anchors. The signature of an anchor
is the anchor with the next two words that are not anchors. Running text has such anchors
everywhere, while headings, menus and lists have few, so the signatures stand for the text
itself. The set of a document's signatures, sorted, is its fingerprint, and two documents are
as alike as their sets overlap (Jaccard similarity).

Two sets can't be more alike than their sizes are, which spares most comparisons in a search:
documents are parted by set size, and only sets in the same or the next part are compared.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from strata.llm.tables import read_table, stored

#: Very common words of English, German, French and Spanish.
ANCHORS = (
    "the a an is are was were be of to and in that it der die das den dem ist und ein eine von mit nicht "
    "le la les un une des est et du que el los las es y de en por con del"
).split()
#: Words that are not anchors in one signature.
CHAIN = 2


def signatures(text: str = "text") -> list[tuple[str, Column]]:
    """Columns to add in turn; the last one, ``signatures``, is the sorted array of different signature hashes.

    Words are runs of letters and digits, in lower case. A text without a complete signature
    has one for all its words; a text without words, or a null one, has none.
    """
    words = F.filter(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    places = F.filter(F.transform("_words", lambda w, i: F.when(w.isin(ANCHORS), i)), lambda i: i.isNotNull())
    content = F.filter("_words", lambda w: ~w.isin(ANCHORS))
    # before an anchor at place p, the k-th one, stand p - k other words
    following = lambda p, k: [F.get("_content", p - k + i) for i in range(CHAIN)]
    chains = F.transform("_places", lambda p, k: F.when(p - k + CHAIN <= F.size("_content"), F.xxhash64(F.get("_words", p), *following(p, k))))
    return [
        ("_words", words), ("_places", places), ("_content", content),
        ("_chains", F.array_sort(F.array_distinct(F.filter(chains, lambda h: h.isNotNull())))),
        ("signatures", F.when((F.size("_chains") == 0) & (F.size("_words") > 0), F.array(F.xxhash64("_words"))).otherwise(F.col("_chains"))),
    ]


def with_signatures(df: DataFrame, text: str, name: str) -> DataFrame:
    """Add the signature set of a text column."""
    out = df
    for column, value in signatures(text):
        out = out.withColumn(column, value)
    return out.withColumnRenamed("signatures", name).select(*df.columns, name)


def likeness(a: str, b: str, least: float = 0.0) -> Column:
    """Jaccard similarity of two signature sets; 0 without comparing them if their sizes rule out ``least``. Two empty sets are alike."""
    small, large = F.least(F.size(a), F.size(b)), F.greatest(F.size(a), F.size(b))
    common = F.size(F.array_intersect(a, b))
    return F.when(large == 0, 1.0).when((small == 0) | (small < least * large), 0.0).otherwise(common / (F.size(a) + F.size(b) - common))


def fingerprint(signatures_column: str) -> Column:
    """The signature set as text: eight hexadecimal digits for each, in order."""
    return F.array_join(F.transform(signatures_column, lambda h: F.lpad(F.lower(F.hex(h.bitwiseAND(0xFFFFFFFF))), 8, "0")), "")


def similar_pairs(df: DataFrame, key: str, signatures_column: str, least: float = 0.75) -> DataFrame:
    """Pairs of different sets that are at least ``least`` alike, by the smallest key that has each set.

    Sets are parted by size so that alike ones lie in the same or in neighbouring parts. Within
    a part, sets are compared if they share one of their rarest signatures: of n signatures,
    alike sets must share one of the first ``n - ceil(least * n) + 1`` in any common order.
    """
    sets = df.groupBy(F.col(signatures_column).alias("s")).agg(F.min(key).alias("k")).where(F.size("s") > 0)
    sets = stored(sets.withColumn("part", F.floor(F.log(F.size("s").cast("double")) / -math.log(least)).cast("int")), "sets")
    often = sets.select(F.explode("s").alias("h")).groupBy("h").agg(F.count(F.lit(1)).alias("n"))
    ranked = sets.select("k", "part", F.size("s").alias("size"), F.explode("s").alias("h")).join(often, "h")
    ranked = ranked.withColumn("place", F.row_number().over(W.partitionBy("k").orderBy("n", "h")))
    lead = ranked.where((F.col("place") <= F.col("size") - F.ceil(least * F.col("size")) + 1) & (F.col("n") > 1)).select("k", "part", "size", "h")
    other = lead.select(F.col("k").alias("k2"), F.explode(F.array("part", F.col("part") + 1)).alias("part"), F.col("part").alias("part2"), F.col("size").alias("size2"), "h")
    once = (F.col("part2") < F.col("part")) | (F.col("k") < F.col("k2"))
    close = F.least("size", "size2") >= least * F.greatest("size", "size2")
    pairs = lead.join(other, ["h", "part"]).where((F.col("k") != F.col("k2")) & once & close).select("k", "k2").distinct()
    joined = pairs.join(sets.select("k", F.col("s").alias("s1")), "k").join(sets.select(F.col("k").alias("k2"), F.col("s").alias("s2")), "k2")
    return joined.withColumn("likeness", likeness("s1", "s2", least)).where(F.col("likeness") >= least).select(
        F.least("k", "k2").alias("first"), F.greatest("k", "k2").alias("second"), "likeness"
    )


def _range_of(key: str, points: list, kind: str) -> Column:
    """The number of sorted cut points up to the key (0 for null): first in steps, then within one step."""
    if not points:
        return F.lit(0)
    step = math.isqrt(len(points)) + 1
    up_to = lambda found: F.coalesce(F.size(F.filter(found, lambda p: p <= F.col(key))), F.lit(0))
    every = F.array(*[F.lit(p).cast(kind) for p in points])
    coarse = up_to(F.array(*[F.lit(p).cast(kind) for p in points[step - 1 :: step]])) * step
    return F.when(F.col(key).isNull(), 0).otherwise(coarse + up_to(F.slice(every, coarse + 1, F.lit(step))))


def with_next(df: DataFrame, key: str, column: str, name: str, groups: int) -> DataFrame:
    """Add ``column`` of the next row in the order of ``key``; the last row gets that of the first.

    Rows are dealt to ``groups`` ranges of the key, so the values move once; only the first row
    of each range is then passed on to the range before it. A null key comes first.
    """
    kind = dict(df.dtypes)[key]
    shares = [i / groups for i in range(1, groups)] or [0.5]
    points = sorted(set(df.agg(F.percentile_approx(key, shares, 10 * groups)).first()[0] or []))
    ranged = df.withColumn("_range", _range_of(key, points, kind))
    inside = W.partitionBy("_range").orderBy(F.col(key).asc_nulls_first())
    ranged = ranged.withColumn("_inside", F.lead(F.lit(True)).over(inside)).withColumn(name, F.lead(column).over(inside))

    # the first key of each range that has rows: one row per range
    firsts = df.select(key, _range_of(key, points, kind).alias("r")).groupBy("r").agg(F.min(key).alias("head"), F.max(F.col(key).isNull()).alias("null_key")).collect()
    firsts = sorted((x["r"], None if x["null_key"] else x["head"]) for x in firsts)
    heads = df.sparkSession.createDataFrame([(firsts[i - 1][0], x[1]) for i, x in enumerate(firsts)], f"_range int, _head {kind}")
    found = df.join(F.broadcast(heads), df[key].eqNullSafe(F.col("_head"))).select("_range", F.col(column).alias("_first")).dropDuplicates(["_range"])
    following = F.when(F.col("_inside").isNull(), F.col("_first")).otherwise(F.col(name))
    return ranged.join(found, "_range", "left").withColumn(name, following).select(*df.columns, name)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents, of each one with its second half replaced, and how alike they are.

    The replacement is the beginning of the next document.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    docs = with_next(docs, "doc_id", "text", "next_text", 4 * partitions)
    half = F.floor(F.char_length("text") / 2).cast("int")
    docs = docs.withColumn("edited", F.concat(F.expr("left(text, char_length(text) - cast(floor(char_length(text) / 2) as int))"), F.left("next_text", half)))
    for text, name in (("text", "s"), ("edited", "s_edited"), ("next_text", "s_next")):
        docs = with_signatures(docs, text, name)
    return docs.select(
        "doc_id", F.char_length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        fingerprint("s").alias("fingerprint"), fingerprint("s_edited").alias("edited_fingerprint"),
        likeness("s", "s_edited").alias("near_edited"), likeness("s", "s_next").alias("near_next"),
    )
