"""The stages from raw documents to packed sequences, on the smallest tables with made-up odd rows added."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cartlake.llm import quality
from cartlake.llm.workspace import Workspace

WORDS = " ".join(f"word{i} of this long enough sentence." for i in range(40))


@pytest.fixture(scope="module")
def folder(spark, data_root):
    """The smallest tables; some documents come twice, some have no id, text or source."""
    work = Workspace(spark)
    source = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{source}/documents.parquet")
    odd = spark.createDataFrame([(None, WORDS, "en", "s"), (None, None, None, None), (900_001, "", "en", None), (900_002, None, "en", "s"),
                                 (900_003, WORDS + " once", "en", "s"), (900_003, WORDS + " once", "en", "s")],
                                "doc_id long, text string, lang string, source string")
    odd = odd.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    docs.unionByName(docs.limit(5)).unionByName(odd).write.parquet(f"{work.root}/documents.parquet")
    spark.read.parquet(f"{source}/labels.parquet").write.parquet(f"{work.root}/labels.parquet")
    return work.root


def test_stages(spark, folder):
    work = Workspace(spark)
    docs = first = spark.read.parquet(f"{folder}/documents.parquet")
    seen = {}
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, work.keep(stage(spark, docs, folder))
        seen[name] = docs
        if name != "packing":
            assert docs.columns == before.columns
    good = seen["quality classifier"]
    assert 0 < good.count() < first.count()
    rejected = first.select("doc_id").exceptAll(good.select("doc_id"))
    assert rejected.count() == first.count() - good.count()
    cut = seen["line dedup"]
    assert cut.count() == good.count()
    assert cut.agg(F.sum(F.length("text"))).first()[0] < good.agg(F.sum(F.length("text"))).first()[0]
    single = seen["near-duplicate documents"]
    ids = Counter(r["doc_id"] for r in single.select("doc_id").collect())
    assert ids.pop(None, 0) == cut.where("doc_id is null").count()
    assert set(ids.values()) == {1}
    pieces = seen["packing"]
    assert pieces.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 4096").count() == 0
    assert {r["doc_id"] for r in pieces.collect()} == {r["doc_id"] for r in seen["source mixing"].collect()}


def test_quality_keeps_every_column(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumn("score", F.lit("mine"))
    kept = quality.good_documents(docs, spark.read.parquet(f"{folder}/labels.parquet"), Workspace(spark))
    assert kept.columns == docs.columns


def test_whole_run(spark, folder):
    assert corpus_pipeline.run(spark, folder).count() > 0
