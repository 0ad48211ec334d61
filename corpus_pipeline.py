"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, folder)``, where ``folder`` holds the other tables, and returns
the rows that the next one works on. Between stages the rows are written as Parquet, so a stage
reads plain files and its predecessors never run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.llm import line_runs, near_copies, packing, toxicity
from strata.llm.tables import read_table, stored

STAGES = [
    ("drop toxic documents", toxicity.drop_toxic),
    ("drop repeated passages", line_runs.drop_repeated_runs),
    ("drop near copies", near_copies.drop_near_copies),
    ("pack into sequences", packing.pack_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; returns the packed pieces."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder), "stage")
    return docs
