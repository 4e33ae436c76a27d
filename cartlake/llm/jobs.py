"""The operators applied to the tables of a folder, one function per job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.llm import (brown_lm, exact_dedup, fill_in_middle, license_scan, line_dedup, main_text, mixing, packing, quality,
                          simhash, token_counts, vector_dedup)
from cartlake.llm.word_pieces import tokenizer_path
from cartlake.llm.workspace import Workspace, ship_package

TOKENIZER = "word_bpe_49k.json"
END_ID = 2


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """A source table, for operators whose Python code then runs on the session's workers."""
    ship_package(spark)
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def _documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "documents")


def count_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 2,048."""
    return token_counts.token_counts(_documents(spark, source_dir), tokenizer_path(TOKENIZER)).withColumn(
        "over_limit", F.col("n_tokens") > 2048)


def find_similar_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's fingerprint and the smallest id among its near copies."""
    return simhash.near_duplicates(_documents(spark, source_dir), Workspace(spark))


def find_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    found = license_scan.scan_licenses(_documents(spark, source_dir))
    places = F.filter("matches", lambda m: m["phrase"])
    starts = F.transform(places, lambda m: m["first_word"])

    def labels(matches) -> F.Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")

    return found.select(
        "doc_id", "n_words", F.size(places).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels(places).alias("base_labels"), labels(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max(F.transform("matches", lambda m: m["containment"])), F.lit(0.0)).alias("score"))


def find_equal_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with the one that stays of its equal texts."""
    return exact_dedup.exact_duplicates(_documents(spark, source_dir), Workspace(spark))


def pack_corpus(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences, with a checksum of its ids."""
    pieces = packing.pack_documents(_documents(spark, source_dir), tokenizer_path(TOKENIZER), END_ID)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def mix_corpus(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document a mix of the sources by weight takes, and the output shards that draw it."""
    mix = mixing.plan_mix(_documents(spark, source_dir), Workspace(spark))
    return mixing.draws(mix.sized, mix).select(
        F.col("id").alias("doc_id"), "size", "source_size", "target",
        (F.col("size") * F.size("drawn_by")).cast("long").alias("taken"), F.col("drawn_by").alias("shards"))


def _fold(column: str, folds: int) -> F.Column:
    """A stable fold of a row, by the CRC-32 of its id as text."""
    return F.pmod(F.crc32(F.col(column).cast("string").cast("binary")), F.lit(folds))


def score_language(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log10 probability of every document; nine tenths of them teach the model."""
    held_out = _fold("doc_id", 10) == 0
    model = brown_lm.fit_brown(_documents(spark, source_dir), Workspace(spark), learn=~held_out)
    return brown_lm.fitted_scores(model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score", "score")


def score_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of every document; four fifths of the labels teach the classifier."""
    held_out = _fold("doc_id", 5) == 0
    labels = read_table(spark, source_dir, "labels").where(~held_out)
    return quality.quality_scores(_documents(spark, source_dir), labels, Workspace(spark)).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= quality.GOOD).cast("int").alias("predicted"))


def clean_repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without the passages that stand in an earlier one."""
    return line_dedup.remove_repeated_passages(_documents(spark, source_dir), Workspace(spark))


def find_similar_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every embedding with its number of near copies and the smallest id among those it reaches."""
    return vector_dedup.near_duplicate_vectors(read_table(spark, source_dir, "embeddings"), Workspace(spark))


def extract_main_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every page, with its length."""
    return main_text.main_texts(read_table(spark, source_dir, "pages"), Workspace(spark)).withColumn(
        "n_chars", F.length("text").cast("long"))


def rearrange_for_infilling(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document rearranged to learn filling in its middle, with digests of the new text and of the one restored from it."""
    framed = fill_in_middle.framed_texts(_documents(spark, source_dir))
    return fill_in_middle.text_digests(fill_in_middle.rearranged_texts(framed))
