"""Near-duplicate documents by SimHash fingerprints and multi-index hashing."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlake.llm.components import connected_components
from cartlake.llm.worker_memory import release
from cartlake.llm.workspace import Workspace

BITS = 64
SEED = 42
#: Fingerprints in one bucket from which on its members are linked through shared neighbour points.
DENSE = 500


def fingerprint(text: bytes, shingle: int = 4) -> int:
    """SimHash of a UTF-8 text: a bit is set if it is set in over half of the shingles' hashes.

    A-Z count as a-z. A text with fewer words than ``shingle`` is one shingle; one without words gives 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = memoryview(b" ".join(words))
    ends = [e - 1 for e in accumulate(len(w) + 1 for w in words)]
    starts = [0, *(e + 1 for e in ends[:-1])]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[s:e], SEED) for s, e in zip(starts, ends[min(shingle, len(words)) - 1:])], "<u8")
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4) -> DataFrame:
    """``id`` (long) and ``fingerprint`` (long, the 64 bits) of every document; a null text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release()
        for batch in batches:
            found = np.fromiter((fingerprint(t.as_py() or b"", shingle) for t in batch.column(1)), np.uint64, len(batch))
            yield pa.record_batch([batch.column(0), pa.array(found.view(np.int64))], ["id", "fingerprint"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(run, "id long, fingerprint long")


def _segments(bits: int, count: int) -> list[tuple[int, int]]:
    """(first bit, width) of ``count`` segments that cover all bits."""
    widths = [bits // count + (i < bits % count) for i in range(count)]
    return [(sum(widths[:i]), w) for i, w in enumerate(widths)]


def _ball(width: int, radius: int, shift: int = 0) -> list[int]:
    """Masks with up to ``radius`` of ``width`` bits set, moved up by ``shift``, as signed 64-bit values."""
    masks = [sum(1 << (b + shift) for b in bits) for r in range(radius + 1) for bits in combinations(range(width), r)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _exploded(masks: list[int], base) -> F.Column:
    return F.explode(F.transform(F.lit(np.array(masks, np.int64)), lambda m: base.bitwiseXOR(m)))


def fingerprint_links(prints: DataFrame, work: Workspace, distance: int = 4, segments: int = 3,
                      dense: int = DENSE) -> DataFrame:
    """Links (a, b) that join all fingerprints differing in up to ``distance`` bits into the same components.

    ``prints`` has distinct ``fingerprint`` values with their ``id``. With the bits
    cut into segments, two such fingerprints are close in one segment at least: at
    distance d = q * segments + r, within q bits in one of the first r + 1 segments
    or within q - 1 bits in a later one. Each fingerprint enumerates that ball
    around its own segment, looks the values up in the segment's table and checks
    the whole distance.

    A large group of near copies would meet in one bucket, pair by pair. Where both
    ends lie in buckets with over ``dense`` members, they are linked through points
    instead: two fingerprints are within ``distance`` bits just if the balls of
    half that radius around them share a point (for an odd distance, the balls of
    the next whole radius, followed by a check). All those that share a point are
    chained, so the rows grow with the group's size and not with its square.
    """
    cut = _segments(BITS, segments)
    near, first = divmod(distance, segments)
    mask = [((1 << w) - 1) << s for s, w in cut]
    mask = [m - (1 << 64) if m >> 63 else m for m in mask]
    own = prints.select("id", "fingerprint", F.posexplode(F.array(
        *[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in mask])).alias("segment", "value"))
    crowded = work.keep(own.groupBy("segment", "value").count().where(F.col("count") > dense).drop("count"))
    marked = work.keep(prints.join(
        own.join(crowded, ["segment", "value"], "left_semi").select("id").distinct().withColumn("crowded", F.lit(True)),
        "id", "left").select("id", "fingerprint", F.coalesce("crowded", F.lit(False)).alias("crowded")))
    tables = marked.select("id", "fingerprint", "crowded", F.posexplode(F.array(
        *[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in mask])).alias("segment", "value"))
    balls = []
    for i, (shift, width) in enumerate(cut):
        radius = near if i <= first else near - 1
        if radius >= 0:
            balls.append(marked.select(
                F.col("id").alias("b"), F.col("fingerprint").alias("other"), F.col("crowded").alias("other_crowded"),
                F.lit(i).alias("segment"),
                _exploded(_ball(width, radius, shift), F.col("fingerprint").bitwiseAND(F.lit(mask[i]))).alias("value")))
    probes = balls[0]
    for more in balls[1:]:
        probes = probes.unionByName(more)
    differing = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other")))
    tables, probes = tables.alias("t"), probes.alias("p")
    found = tables.join(probes, (F.col("t.segment") == F.col("p.segment")) & (F.col("t.value") == F.col("p.value"))
                        & (F.col("fingerprint") < F.col("other")) & (differing <= distance)
                        & ~(F.col("crowded") & F.col("other_crowded"))).select(F.col("id").alias("a"), "b")
    reach = (distance + 1) // 2
    points = marked.where("crowded").select("id", "fingerprint", _exploded(
        _ball(BITS, reach), F.col("fingerprint")).alias("point"))
    chain = Window.partitionBy("point").orderBy("fingerprint")
    chained = points.select(F.col("id").alias("a"), F.lag("id").over(chain).alias("b")).where("b is not null")
    return found.unionByName(chained)


def near_duplicates(docs: DataFrame, work: Workspace, id_col: str = "doc_id", text_col: str = "text",
                    shingle: int = 4, distance: int = 4) -> DataFrame:
    """Group documents whose fingerprints are joined by steps of up to ``distance`` bits.

    Returns the id, ``fingerprint`` (16 hex digits) and ``component_id``, the
    smallest id of the document's group, for every row; other columns are
    ignored. Texts without words (null and empty ones too) have fingerprint 0 and
    form a group like any other. Rows with equal fingerprints are one node of the
    graph, so thousands of copies cost no pairs. ``distance`` must be even.
    """
    if distance % 2:
        raise ValueError("distance must be even")
    prints = work.keep(fingerprints(docs, id_col, text_col, shingle))
    nodes = work.keep(prints.groupBy("fingerprint").agg(F.min("id").alias("id")))
    labels = connected_components(fingerprint_links(nodes, work, distance), work)
    groups = nodes.join(labels, nodes["id"] == labels["node"], "left").select(
        "fingerprint", F.coalesce("component", "id").alias("component_id"))
    return prints.join(groups, "fingerprint").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
