"""Mixing the sources of a corpus to target weights."""

from __future__ import annotations

import math
from collections import defaultdict
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlake.llm.workspace import Workspace

WORD = r"[^\x20\x09-\x0D]+"
#: Blocks that a source is cut into at most, and documents in a block of a small source.
MOST_BLOCKS = 1 << 16
BLOCK_DOCUMENTS = 64
#: Words in an output shard; shards get larger where there are too few blocks to mix them from.
SHARD_WORDS = 1_000_000
SHARD_BLOCKS = 16
SEED = 17


@dataclass
class Mix:
    """What a mix takes: sized documents, and for each block of a source the shards that draw it."""

    sized: DataFrame
    blocks: DataFrame
    sources: DataFrame
    shards: int


def target_sizes(sizes: dict[str | None, int], weights: tuple[float, ...], most: float) -> dict[str | None, float]:
    """Share all sizes out by weight, no source above ``most`` times its own size.

    Sources are ordered by code point, null last; the weights repeat in that order.
    What a source can't use goes to the others by weight.
    """
    ordered = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(ordered)}
    target: dict[str | None, float] = {}
    left, open_sources = float(sum(sizes.values())), ordered
    while open_sources:
        unit = left / sum(weight[s] for s in open_sources)
        full = [s for s in open_sources if unit * weight[s] > most * sizes[s]]
        if not full:
            return target | {s: unit * weight[s] for s in open_sources}
        target |= {s: float(most * sizes[s]) for s in full}
        left -= sum(target[s] for s in full)
        open_sources = [s for s in open_sources if s not in target]
    return target


def split_quotas(draws: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """Draws of each source (columns) for each shard (rows), all adding up to ``draws``.

    A tree halves the shards. At each node the left half's composition is a
    multivariate hypergeometric draw from the node's, so every shard is a random
    sample of the whole mix and no draw is lost or given twice.
    """
    if shards == 1:
        return draws[None, :]
    left = shards // 2
    taken = rng.multivariate_hypergeometric(draws, int(draws.sum()) * left // shards, method="marginals")
    return np.vstack([split_quotas(taken, left, rng), split_quotas(draws - taken, shards - left, rng)])


def _size(text_col: str) -> F.Column:
    return F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long")


def _with_block(rows: DataFrame, sources: DataFrame, id_col: str) -> DataFrame:
    """Add ``draw_order``, a hash of the id, and the ``block`` it falls in; null sources are matched too."""
    keyed = rows.withColumn("draw_order", F.xxhash64(F.lit(SEED), F.col(id_col)))
    return keyed.join(F.broadcast(sources), keyed["mix_source"].eqNullSafe(sources["of_source"])).withColumn(
        "block", F.pmod(F.xxhash64("draw_order"), F.col("n_blocks")).cast("int"))


def plan_mix(docs: DataFrame, work: Workspace, weights: tuple[float, ...] = (1, 2, 3), most: float = 3, shard_words: int = SHARD_WORDS,
             id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> Mix:
    """Choose how often each document is taken so that every source comes near its target.

    Size is the number of words. Each source takes its documents in full as often as
    its target allows, then whole blocks in a random order, leaving out those too large for
    what is left, then documents of one more block, the last of them the one that fits the
    gap best. Null texts have size 0 and a null source is a source; ids may be null. A source
    of size 0 and an empty table give no draws.
    The driver holds one row per source and per block, at most ``MOST_BLOCKS`` for a
    source; documents stay in Spark. The choice depends on ids and sizes alone, so
    reruns agree. Rows that repeat an id are taken alike.
    """
    spark, rng = docs.sparkSession, np.random.default_rng(SEED)
    plain = work.keep(docs.select(
        F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("mix_source"),
        _size(text_col).alias("size")))
    found = plain.groupBy("mix_source").agg(F.sum("size").alias("size"), F.count("*").alias("rows")).collect()
    sizes = {r["mix_source"]: r["size"] for r in found}
    target = target_sizes(sizes, weights, most)
    sources = spark.createDataFrame(
        [(r["mix_source"], r["size"], target[r["mix_source"]],
          max(1, min(MOST_BLOCKS, r["rows"] // BLOCK_DOCUMENTS))) for r in found],
        "of_source string, source_size long, target double, n_blocks int")
    sized = _with_block(plain, sources, "id").drop("of_source", "n_blocks")

    block_sizes = defaultdict(dict)
    longest = {}
    for r in sized.groupBy("mix_source", "block").agg(F.sum("size").alias("size"), F.max("size").alias("longest")).collect():
        block_sizes[r["mix_source"]][r["block"]] = r["size"]
        longest[r["mix_source"], r["block"]] = r["longest"]
    ordered = sorted(sizes, key=lambda s: (s is None, s or ""))
    drawn: dict[str | None, list[int]] = {}
    gaps = []
    for source in ordered:
        blocks = sorted(block_sizes[source])
        rounds = min(math.floor(most), int(target[source] // sizes[source])) if sizes[source] else 0
        gap = target[source] - rounds * sizes[source]
        drawn[source] = [int(b) for _ in range(rounds) for b in rng.permutation(blocks)]
        while gap > 0 and rounds < most:
            rounds, too_large = rounds + 1, []
            for block in map(int, rng.permutation(blocks)):
                if block_sizes[source][block] > gap:
                    too_large.append(block)
                    continue
                gap -= block_sizes[source][block]
                drawn[source].append(block)
            # A block that reaches the gap without its longest document; without one, blocks are drawn once more.
            part = [b for b in too_large if block_sizes[source][b] - longest[source, b] >= gap] or too_large * (rounds >= most)
            if part:
                gaps.append((source, min(part, key=lambda b: longest[source, b]), float(gap)))
                break
    counts = np.array([len(drawn[s]) for s in ordered], np.int64)
    shards = max(1, min(sum(sizes.values()) // shard_words, int(counts.sum()) // SHARD_BLOCKS))
    quotas = split_quotas(counts, shards, rng)
    shards_of = defaultdict(list)
    for column, source in enumerate(ordered):
        for block, shard in zip(drawn[source], np.repeat(np.arange(shards), quotas[:, column])):
            shards_of[source, block].append(int(shard))

    # Of one block per source, documents up to the gap, none longer than it, then the best single fit for what is left of it.
    part = spark.createDataFrame(gaps, "part_source string, part_block int, gap double")
    in_part = sized.join(F.broadcast(part), sized["mix_source"].eqNullSafe(part["part_source"])
                         & (sized["block"] == part["part_block"]))
    so_far = Window.partitionBy("part_source").orderBy("draw_order")
    short = F.col("size") <= F.col("gap")
    summed = in_part.withColumn("so_far", F.coalesce(F.sum(F.when(short, F.col("size"))).over(so_far), F.lit(0)))
    fits = short & (F.col("so_far") <= F.col("gap"))
    cuts = summed.groupBy("part_source", "part_block", "gap").agg(
        F.max(F.when(fits, F.col("draw_order"))).alias("cut"),
        F.coalesce(F.max(F.when(fits, F.col("so_far"))), F.lit(0)).alias("filled"))
    cuts = work.keep(cuts)
    left = F.abs(F.col("size") - (F.col("gap") - F.col("filled")))
    last = summed.drop("gap", "part_block").join(F.broadcast(cuts.withColumnRenamed("part_source", "cut_source")),
                                                 F.col("part_source").eqNullSafe(F.col("cut_source")))
    last = (last.where((F.col("draw_order") > F.coalesce("cut", F.lit(-(1 << 63)))) & (left < F.col("gap") - F.col("filled")))
            .groupBy("cut_source").agg(F.min_by("draw_order", F.struct(left, "draw_order")).alias("last")))
    ends = {r["part_source"]: r for r in cuts.collect()}
    lasts = {r["cut_source"]: r["last"] for r in last.collect()}
    of_part = {(s, b): (ends[s]["cut"] if s in ends else None, lasts.get(s), gap) for s, b, gap in gaps}
    blocks = spark.createDataFrame(
        [(s, b, shards_of.get((s, b), []), *of_part.get((s, b), (None, None, None)), int(rng.integers(shards)))
         for s in ordered for b in sorted(block_sizes[s])],
        "block_source string, in_block int, whole array<int>, cut long, last long, most double, part_shard int")
    return Mix(sized, blocks, sources, shards)


def draws(rows: DataFrame, mix: Mix) -> DataFrame:
    """Add ``drawn_by`` to rows with ``mix_source``, ``size``, ``block`` and ``draw_order``: a shard for each time a row is taken."""
    blocks = mix.blocks
    partly = F.coalesce((F.col("draw_order") <= F.col("cut")) & (F.col("size") <= F.col("most")), F.lit(False)) | F.coalesce(
        F.col("draw_order") == F.col("last"), F.lit(False))
    return (rows.join(F.broadcast(blocks), rows["mix_source"].eqNullSafe(blocks["block_source"])
                      & (rows["block"] == blocks["in_block"]))
            .withColumn("drawn_by", F.when(partly, F.concat("whole", F.array("part_shard"))).otherwise(F.col("whole")))
            .drop(*blocks.columns))


def mixed_documents(docs: DataFrame, mix: Mix, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The mixed corpus: ``docs``'s own columns, a row for each time a document is taken, shuffled within its shard.

    Each shard is one partition of the result. ``mix`` must have been planned for the same rows.
    """
    whole = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"),
                        F.col(source_col).cast("string").alias("mix_source"), _size(text_col).alias("size"))
    taken = draws(_with_block(whole, mix.sources, "id"), mix)
    return (taken.select("row", "draw_order", F.posexplode("drawn_by").alias("copy", "shard"))
            .repartitionById(mix.shards, "shard").sortWithinPartitions("shard", F.xxhash64("draw_order", "copy"))
            .select("row.*"))
