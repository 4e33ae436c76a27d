"""Connected components of a large graph, given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.llm.workspace import Workspace


def _state(pairs: DataFrame) -> tuple:
    return tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("node", "parent").cast("decimal(38,0)"))).first())


def _relink(rows: DataFrame, work: Workspace) -> tuple[DataFrame, DataFrame]:
    """Rows (node, other) beside the least of each node's others and itself.

    The minima are written first. The join then has two plain inputs, so that
    Spark can split the rows of a node with very many links over several tasks.
    """
    least = work.keep(rows.groupBy("node").agg(F.least("node", F.min("other")).alias("least")))
    return rows.join(least, "node"), least


def connected_components(links: DataFrame, work: Workspace) -> DataFrame:
    """Label each linked node with the smallest node that its links reach.

    ``links`` has the columns ``a`` and ``b`` (long); self-links, repeated links
    and links with a null end add nothing. Returns ``node`` and ``component``
    for every node with a link to another, except for those that are their
    component's smallest. Alternates two steps until nothing changes: hang each
    node's larger neighbours on its smallest one, then its smaller neighbours.
    The number of rounds grows with the logarithm of the graph's size.
    """
    pairs = work.keep(links.where("a <> b").select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("parent")).distinct())
    before = _state(pairs)
    while before[0]:
        both = (pairs.withColumnRenamed("parent", "other")
                .unionByName(pairs.select(F.col("parent").alias("node"), F.col("node").alias("other"))))
        joined, least = _relink(both, work)
        larger = work.keep(joined.where("other > node")
                           .select(F.col("other").alias("node"), F.col("least").alias("other")).distinct())
        joined, least_small = _relink(larger, work)
        smaller = joined.select(F.explode(F.array(
            F.struct(F.col("node"), F.col("least").alias("parent")),
            F.struct(F.col("other").alias("node"), F.col("least").alias("parent")))).alias("p")).select("p.*")
        after = work.keep(smaller.where("node <> parent").distinct())
        for table in (pairs, least, larger, least_small):
            work.drop(table)
        pairs, state = after, _state(after)
        if state == before:
            break
        before = state
    return pairs.withColumnRenamed("parent", "component")
