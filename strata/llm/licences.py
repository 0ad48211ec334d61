"""Finding known licences by a digest of their normalised text.

Case, punctuation, white space, copyright lines and spelling variants don't change a licence.
They are normalised away, and the digest of what is left is looked up among those of known
licences: once for the whole text, which a hash join decides, and once for each line, which
finds a notice inside another text.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.known_licences import KNOWN_LICENCES
from strata.llm.tables import read_table

#: Spellings that count as equal in licence texts: the first becomes the second.
SPELLINGS = [
    ("licence", "license"), ("sub license", "sublicense"), ("non commercial", "noncommercial"), ("acknowledgement", "acknowledgment"),
    ("copyright owner", "copyright holder"), ("organisation", "organization"), ("favour", "favor"), ("judgement", "judgment"), ("https", "http"),
]
_YEAR = r"[\[<{(]?(\d{4}|yyyy|year)\b"
#: A line that is a notice: with a sign or a year, since licences also have lines that merely begin with the word.
_COPYRIGHT_LINE = (
    rf"(?m)^[^\p{{L}}\p{{N}}\n©(]*(copyright:?\s*(\(c\)|©|{_YEAR})|©|\(c\)\s*(copyright\b|{_YEAR})|all rights reserved[^\p{{L}}\p{{N}}\n]*$)[^\n]*$"
)
#: BSD licences name the holder in three places; any name counts as the same.
_HOLDERS = [
    (r"neither the names? of .{1,200}? nor the names of (its|any|their) contributors", "neither the name of the copyright holder nor the names of its contributors"),
    (r"this software is provided by .{1,200}? as is and any express", "this software is provided by the copyright holders and contributors as is and any express"),
    (r"in no event shall .{1,200}? be liable for any direct indirect", "in no event shall the copyright holder or contributors be liable for any direct indirect"),
]


#: Paragraphs before the terms: a short title that names a licence, or a notice of any length.
_PARAGRAPH_END = r"\n[^\S\n]*\n"
_HEADING = (
    rf"(?is)\A(?:\s*(?:(?=(?:(?!{_PARAGRAPH_END}).){{0,200}}\blicen[sc]e)(?:[^\s]+(?!{_PARAGRAPH_END})\s+){{0,11}}[^\s]+"
    rf"|(?:copyright\b|©|\(c\))(?:(?!{_PARAGRAPH_END}).){{0,2000}}){_PARAGRAPH_END})+"
)


def without_heading(text: Column) -> Column:
    """The text from its first paragraph that is neither a licence's title nor a copyright notice."""
    return F.regexp_replace(text, _HEADING, "")


def normalised(text: Column) -> Column:
    """The text in lower case without copyright lines; words parted by one blank, lines kept."""
    out = F.regexp_replace(F.lower(text), _COPYRIGHT_LINE, "")
    out = F.regexp_replace(out, r"[^\p{L}\p{N}\n]+", " ")
    for variant, usual in SPELLINGS:
        out = F.replace(out, F.lit(variant), F.lit(usual))
    return out


def whole_digest(normal: Column) -> Column:
    """Digest of a normalised text, whatever its line breaks; null if nothing is left of it."""
    flat = F.trim(F.regexp_replace(normal, r"\s+", " "))
    for named, usual in SPELLINGS:  # also those that a line break had parted
        flat = F.replace(flat, F.lit(named), F.lit(usual))
    bsd = flat
    for named, usual in _HOLDERS:
        bsd = F.regexp_replace(bsd, named, usual)
    flat = F.when(F.contains(flat, F.lit("redistribution and use in source and binary forms")), bsd).otherwise(flat)
    return F.when(flat != "", F.sha2(flat, 256))


def known_digests(spark: SparkSession, licences: Iterable[tuple[str, str]] = KNOWN_LICENCES) -> DataFrame:
    """One row per different digest of the given (identifier, text) pairs."""
    known = spark.createDataFrame(list(licences), "licence string, text string")
    return known.select("licence", whole_digest(normalised(without_heading(F.col("text")))).alias("digest")).dropna().groupBy("digest").agg(F.min("licence").alias("licence"))


def with_licences(df: DataFrame, licences: Iterable[tuple[str, str]] = KNOWN_LICENCES) -> DataFrame:
    """Add ``licence``, that of the whole text or null, and ``notices``, the licences that single lines name.

    ``notices`` is sorted and without repeats; it is empty for null and empty texts.
    """
    known = known_digests(df.sparkSession, licences)
    names = F.create_map(*[F.lit(x) for r in known.collect() for x in (r["digest"], r["licence"])])
    lines = F.transform(F.split(F.coalesce("_normal", F.lit("")), "\n"), lambda x: F.trim(x))
    found = F.transform(F.filter(lines, lambda x: x != ""), lambda x: F.element_at(F.col("_names"), F.sha2(x, 256)))
    out = df.withColumn("_normal", normalised(F.col("text"))).withColumn("_names", names)
    out = out.withColumn("_notices", F.array_sort(F.array_distinct(F.filter(found, lambda x: x.isNotNull()))))
    out = out.withColumn("_body", without_heading(F.col("text")))
    body = F.when(F.col("_body") == F.col("text"), F.col("_normal")).otherwise(normalised(F.col("_body")))
    out = out.withColumn("_digest", whole_digest(body))
    matches = F.broadcast(known.select(F.col("digest").alias("_digest"), F.col("licence").alias("_licence")))
    return out.join(matches, "_digest", "left").select(*[F.col(c) for c in df.columns if c not in ("licence", "notices")], F.col("_licence").alias("licence"), F.col("_notices").alias("notices"))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """The licence that each document is, and those that it names."""
    return with_licences(read_table(spark, folder, "documents").select("doc_id", "text")).drop("text")
