"""Near-duplicate embeddings, found by small-world graphs over shards."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.llm.components import connected_components
from cartlake.llm.small_world import BATCH, SmallWorld
from cartlake.llm.workspace import Workspace

#: Vectors in a shard; a graph of as many takes a few MB.
SHARD = 8192
BEAM = 32
#: Recall that an audit of twice ``AUDITED`` queries by brute force must reach, else the beam is doubled.
RECALL, AUDITED = 0.99, 64
#: Room for the graph's single precision; links are checked in double precision.
ROUNDING = 1e-4


class Shard:
    """The distinct vectors of one shard, in the order of its graph."""

    def __init__(self, row: dict):
        self.graph = SmallWorld.from_bytes(row["graph"])
        self.ids = np.frombuffer(row["ids"], np.int64)
        self.copies = np.frombuffer(row["copies"], np.int64)
        self.units = np.frombuffer(row["units"], np.float64).reshape(len(self.ids), -1)


def _scanned(shard: Shard, queries: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    return np.nonzero(queries @ shard.units.T >= least)


def _searched(shard: Shard, queries: np.ndarray, least: float, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """(query, node) of all links found. Beams full of links are widened, at last to the whole shard."""
    links, left = [], np.arange(len(queries))
    while len(left):
        if 8 * beam >= len(shard.ids):
            query, node = _scanned(shard, queries[left], least)
            links.append((left[query], node))
            break
        ids, scores = shard.graph.search(queries[left], beam)
        near = (scores >= least - ROUNDING) & (ids >= 0)
        full = near.all(1)
        query, at = np.nonzero(near & ~full[:, None])
        node = ids[query, at]
        linked = np.einsum("ld,ld->l", queries[left[query]], shard.units[node]) >= least
        links.append((left[query[linked]], node[linked]))
        left, beam = left[full], 4 * beam
    query, node = (np.concatenate(x) for x in zip(*links))
    return query, node


def _spread(vectors: np.ndarray) -> np.ndarray:
    """``AUDITED`` of the vectors, evenly spaced and repeated if they are fewer."""
    return vectors[np.arange(AUDITED) * len(vectors) // AUDITED]


def audited_beam(shard: Shard, queries: np.ndarray, least: float) -> int:
    """The narrowest beam with which sample queries find what brute force finds.

    Most queries link with nothing in another shard and can't show a miss. So beside
    them, vectors of the shard are turned towards the queries until they barely link.
    """
    size, real, nodes = len(shard.ids), _spread(queries), _spread(shard.units)
    aside = real - np.einsum("qd,qd->q", real, nodes)[:, None] * nodes
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), ROUNDING)
    cosine = min(1.0, least + ROUNDING)
    turned = cosine * nodes + (1 - cosine ** 2) ** 0.5 * aside
    sample = np.concatenate([real, turned / np.linalg.norm(turned, axis=1, keepdims=True)])
    true = np.unique(np.ravel_multi_index(_scanned(shard, sample, least), (len(sample), size)))
    beam = BEAM
    while 8 * beam < size:
        found = np.ravel_multi_index(_searched(shard, sample, least, beam), (len(sample), size))
        if len(np.intersect1d(true, found)) >= RECALL * len(true):
            break
        beam *= 2
    return beam


def shard_links(shard: Shard, other: Shard, least: float, same: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For both shards' ids: the linked vectors, copies counted, and the smallest id of the local component.

    Every vector of ``other`` queries ``shard``. Within one shard, a link counts as
    found from its later end. Links are summed up block by block and never listed.
    """
    ids = shard.ids if same else np.concatenate([shard.ids, other.ids])
    shift = 0 if same else len(shard.ids)
    counts, group = np.zeros(len(ids), np.int64), np.arange(len(ids))
    beam = audited_beam(shard, other.units, least)
    for first in range(0, len(other.ids), BATCH):
        query, node = _searched(shard, other.units[first:first + BATCH], least, beam)
        query += first
        if same:
            query, node = query[node < query], node[node < query]
        counts += np.bincount(query + shift, shard.copies[node], len(ids)).astype(np.int64)
        counts += np.bincount(node, other.copies[query], len(ids)).astype(np.int64)
        joined = np.unique(np.stack([group[query + shift], group[node]]), axis=1)
        parent = {}

        def root(g: int) -> int:
            while g in parent:
                g = parent[g]
            return g

        for a, b in joined.T.tolist():
            a, b = root(a), root(b)
            if a != b:
                parent[max(a, b)] = min(a, b)
        if parent:
            to = np.arange(len(ids))
            to[list(parent)] = [root(g) for g in parent]
            group = to[group]
    smallest = np.full(len(ids), np.iinfo(np.int64).max)
    np.minimum.at(smallest, group, ids)
    return ids, counts, smallest[group]


def near_duplicate_vectors(vectors: DataFrame, work: Workspace, least: float = 0.93, id_col: str = "vec_id",
                           vector_col: str = "embedding", label_col: str = "label", shard_size: int = SHARD) -> DataFrame:
    """Link vectors of one label whose cosine is ``least`` or more, and label the components.

    Returns for every row the id, ``n_links`` (other vectors linked directly),
    ``component_id`` (smallest id reachable) and ``kept`` (whether that is its own).
    A row without a label, or whose vector is null, empty, zero or holds a null or
    non-finite number, links with nothing; nor do vectors of different lengths.
    Other columns are ignored; rows that repeat an id count as copies of each other.

    Equal vectors are one node with a number of copies. The nodes of a label are dealt
    out to shards by a hash, each with a small-world graph. The vectors of each shard
    query every shard of their label; beams widen until an audit by brute force passes.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"),
                          F.col(vector_col).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("label").isNotNull() & finite & F.exists("vector", lambda x: x != 0)
    rows = work.keep(rows.withColumn("usable", F.coalesce(usable, F.lit(False))))
    nodes = work.keep(rows.where("usable").groupBy("label", "vector").agg(F.min("id").alias("node"), F.count("*").alias("copies")))
    kinds = ["label", "length"]
    sized = nodes.withColumn("length", F.size("vector"))
    shards = sized.groupBy(kinds).agg(F.ceil(F.count("*") / shard_size).alias("shards"))
    dealt = sized.join(shards, kinds).withColumn("shard", F.pmod(F.xxhash64("node"), F.col("shards")))
    label = rows.schema["label"].dataType.simpleString()

    def build(group: pa.Table) -> pa.Table:
        units = group.column("vector").combine_chunks().flatten().to_numpy().reshape(len(group), -1)
        units = units / np.abs(units).max(1, keepdims=True)
        units = units / np.linalg.norm(units, axis=1, keepdims=True)
        ids = group.column("node").to_numpy()
        order = np.random.default_rng(3).permutation(np.argsort(ids))
        held = {"graph": SmallWorld(units[order]).to_bytes(), "ids": ids[order].tobytes(),
                "copies": group.column("copies").to_numpy()[order].tobytes(), "units": units[order].tobytes()}
        return pa.table({k: group.column(k)[:1] for k in (*kinds, "shard")} | {k: [v] for k, v in held.items()})

    built = work.keep(dealt.groupBy(*kinds, "shard").applyInArrow(
        build, f"label {label}, length int, shard long, graph binary, ids binary, copies binary, units binary"))
    # Pair the numbers of a label's shards first, so that their contents never meet under the label alone.
    numbers = built.select(*kinds, F.col("shard").alias("first"))
    pairs = numbers.join(numbers.withColumnRenamed("first", "second"), kinds).where("first <= second")
    for number, side in (("first", "one"), ("second", "other")):
        held = F.struct("shard", "graph", "ids", "copies", "units").alias(side)
        pairs = pairs.join(built.select(*kinds, F.col("shard").alias(number), held), [*kinds, number])
    pairs = pairs.select("one", "other").repartition(max(1, spark.sparkContext.defaultParallelism), F.col("one.ids"), F.col("other.ids"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                one, two = batch.column("one")[i].as_py(), batch.column("other")[i].as_py()
                ids, counts, smallest = shard_links(Shard(one), Shard(two), least, one["shard"] == two["shard"])
                linked = counts > 0
                yield pa.record_batch([pa.array(x[linked]) for x in (ids, counts, smallest)], ["node", "links", "smallest"])

    found = work.keep(pairs.mapInArrow(link, "node long, links long, smallest long"))
    components = connected_components(found.select(F.col("node").alias("a"), F.col("smallest").alias("b")), work)
    linked = nodes.join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left").join(components, "node", "left")
    linked = linked.select("label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                           F.coalesce("component", "node").alias("component_id"))
    alone = rows.where("not usable").select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return (rows.where("usable").join(linked, ["label", "vector"]).select("id", "n_links", "component_id").unionByName(alone)
            .select(F.col("id").alias(id_col), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept")))
