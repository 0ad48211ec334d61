"""The whole pipeline, stage by stage. The texts added to the sample documents are made up."""

import os

from pyspark.sql import functions as F

import corpus_pipeline
from strata.llm.tables import stored


def test_stages_over_the_sample(spark, sample_dir):
    docs = spark.read.parquet(os.path.join(sample_dir, "documents.parquet"))
    passage = "\n".join(f"line {i} of a passage that two of the added documents share" for i in range(9))
    own = " ".join(f"only{i}" for i in range(40))
    added = [(900_001, f"{own}\n{passage}"), (900_002, f"{passage}\nand an end of its own with some more words"), (900_003, own + " again"), (900_003, own + " again"), (900_004, None), (900_005, "")]
    added = spark.createDataFrame(added, "doc_id long, text string")
    docs = docs.unionByName(added, allowMissingColumns=True)
    # names that the stages also use
    docs = docs.withColumns({c: F.lit(c) for c in ("key", "row", "_runs", "toxicity", "removed_lines", "copy", "number")})
    kept = [docs]
    for _, stage in corpus_pipeline.STAGES:
        kept.append(stored(stage(spark, kept[-1], sample_dir), "stage"))
    for before, after in zip(kept[:3], kept[1:4]):
        assert after.columns == before.columns
        assert after.exceptAll(before.select(*after.columns)).where("removed_lines != 'removed_lines'").isEmpty()
    harmless, cut, single, packed = kept[1:]
    assert 0 < docs.count() - harmless.count() < 0.1 * docs.count()
    texts = {r.doc_id: r.text for r in cut.where("doc_id > 900000").collect()}
    assert texts == {900_001: f"{own}\n{passage}", 900_002: "and an end of its own with some more words", 900_003: own + " again", 900_004: None, 900_005: ""}
    ids = [r.doc_id for r in single.select("doc_id").collect()]
    assert len(ids) == len(set(ids)) and 900_003 in ids and {900_004, 900_005} <= set(ids)
    assert {r.doc_id for r in packed.where("piece = 0").collect()} == set(ids)
    assert packed.where("piece = 0").count() == len(ids)
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 2048").isEmpty()


def test_run_gives_the_packed_pieces(spark, sample_dir):
    packed = corpus_pipeline.run(spark, sample_dir)
    assert packed.count() > 100 and {"doc_id", "piece", "sequence_id", "offset"} <= set(packed.columns)
