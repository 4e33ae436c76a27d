"""Exact deduplication of texts, with very frequent texts handled map-side."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlake.llm.workspace import Workspace

#: Digests that the frequency sketch follows, which bounds the broadcast table.
TRACKED = 4096


def text_digest(text) -> F.Column:
    """SHA-256 (hex) of a text with each run of white space as one space; null counts as empty."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " "), 256)


def exact_duplicates(docs: DataFrame, work: Workspace, id_col: str = "doc_id", text_col: str = "text",
                     tracked: int = TRACKED) -> DataFrame:
    """Group equal texts; of each group, the row with the smallest id stays.

    Returns one row per input row: the id, ``keep_id``, ``group_size`` (long),
    ``kept`` and ``text_sha256``; other columns are ignored. Null texts are equal
    to empty ones. Rows that repeat an id with the same text are all kept and all
    counted; a null id never stays unless its whole group has none.

    A Misra-Gries sketch names the digests that may hold over 1/``tracked`` of the
    rows. Their exact counts are taken, and the winners are broadcast, so that
    their rows need no shuffle. All other digests are grouped by a shuffle, in
    which no digest is frequent any more.
    """
    digests = work.keep(docs.select(F.col(id_col).alias("id"), text_digest(F.col(text_col)).alias("digest")))
    group = [F.min("id").alias("keep_id"), F.count("*").alias("group_size")]
    named = digests.agg(F.expr(f"approx_top_k(digest, {tracked // 4}, {tracked})").alias("top"),
                        F.count("*").alias("rows"))
    candidates = named.select(F.explode("top.item").alias("digest"), "rows")
    winners = work.keep(digests.join(F.broadcast(candidates), "digest").groupBy("digest", "rows").agg(*group)
                        .where(F.col("group_size") * tracked > F.col("rows")).where("group_size > 1").drop("rows"))
    frequent = digests.join(F.broadcast(winners), "digest")
    by_digest = Window.partitionBy("digest")
    rest = (digests.join(F.broadcast(winners), "digest", "left_anti")
            .select("digest", "id", F.min("id").over(by_digest).alias("keep_id"),
                    F.count("*").over(by_digest).alias("group_size")))
    return frequent.unionByName(rest).select(
        F.col("id").alias(id_col), "keep_id", "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), F.col("digest").alias("text_sha256"))
