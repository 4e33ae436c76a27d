"""From raw documents to packed training sequences, in five stages.

Each stage takes all that the one before it kept. A stage is a function of the
session, its documents and the folder of source tables; all but the last return
the documents' own columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.llm import line_dedup, mixing, packing, quality, simhash
from cartlake.llm.id_filter import with_filter
from cartlake.llm.jobs import END_ID, TOKENIZER, read_table
from cartlake.llm.word_pieces import tokenizer_path
from cartlake.llm.workspace import Workspace


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return quality.good_documents(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"), Workspace(spark))


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of lines that stand in an earlier document."""
    return line_dedup.remove_repeated_passages(docs, Workspace(spark))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies.

    Of rows that repeat an id and its text one stays. Documents without an id are in no
    group and stay.
    """
    groups = simhash.near_duplicates(docs, Workspace(spark))
    kept = docs.join(groups.where("doc_id = component_id").select("doc_id"), "doc_id", "left_semi").select(*docs.columns)
    repeated = docs.groupBy("doc_id").count().where("count > 1").select("doc_id")
    marked = with_filter(kept, repeated, "doc_id", "may_repeat")
    once = marked.where("not may_repeat").unionByName(marked.where("may_repeat").dropDuplicates(["doc_id", "text"]))
    return once.select(*docs.columns).unionByName(docs.where("doc_id is null"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source's documents as often as its target weight asks for."""
    return mixing.mixed_documents(docs, mixing.plan_mix(docs, Workspace(spark)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into training sequences."""
    return packing.pack_documents(docs, tokenizer_path(TOKENIZER), END_ID)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", remove_repeated_passages),
    ("near-duplicate documents", keep_one_of_similar),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the folder's documents; each result is written and read again."""
    work = Workspace(spark)
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = work.keep(stage(spark, docs, sf_dir))
    return docs
