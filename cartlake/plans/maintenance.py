"""Upkeep of a lake that is refreshed every hour."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from cartlake import schemas
from cartlake.plans import current, layers
from cartlake.plans.lake import Lake
from cartlake.plans.layers import CommitLog
from cartlake.sources import feeds, fs, versions

FILE_BYTES = 256 << 20
SMALL_FILE_BYTES = 16 << 20


@dataclass(frozen=True)
class Compaction:
    table: str
    files_before: int
    files_after: int


def _files(spark: SparkSession, lake: Lake, table: str) -> tuple[int, int, int]:
    """Files that hold a table's rows, their bytes, and the time of the newest one in microseconds."""
    found = (feeds.read_table(spark, lake.table(table), metadata=True)
             .select("_file.file_path", "_file.file_size", F.unix_micros("_file.file_modification_time").alias("at")).distinct()
             .agg(F.count("*"), F.coalesce(F.sum("file_size"), F.lit(0)), F.coalesce(F.max("at"), F.lit(0))).first())
    return tuple(found)


def files_wanted(size: int, before: int, cores: int, file_bytes: int = FILE_BYTES) -> int:
    """How many files to merge a table of ``size`` bytes into, never more than ``before``.

    Each file is written by one task. So a table gets a file for each core, unless they would be
    small, and more once they would be larger than ``file_bytes``.
    """
    busy = min(cores, size // min(SMALL_FILE_BYTES, file_bytes))
    return min(max(1, math.ceil(size / file_bytes), busy), max(1, before))


def compact_tables(spark: SparkSession, lake: Lake, tables: list[str] = schemas.BRONZE_TABLES + schemas.SILVER_TABLES,
                   file_bytes: int = FILE_BYTES) -> list[Compaction]:
    """Merge the small files that hourly streams leave in appended tables into few large ones.

    The rows of all files so far are written again as a new version, which readers then take
    together with the files of later streams. Streams never notice: the files they wrote and
    read stay where they are. Once no reader is left that began before, a retention rule of the
    storage may delete the merged ones. A rewrite that fails changes nothing.
    """
    if lake.fmt != "parquet":
        raise ValueError("table formats with a log of their own compact their tables themselves")
    commits, done = CommitLog(spark, lake), []
    try:
        for table in tables:
            path = lake.table(table)
            before, size, newest = _files(spark, lake, table)
            wanted = files_wanted(size, before, spark.sparkContext.defaultParallelism, file_bytes)
            versions.replace_tables(spark, {path: feeds.read_table(spark, path).coalesce(wanted)}, until={path: newest})
            after, _, _ = _files(spark, lake, table)
            commits.record(table, "OPTIMIZE", None, feeds.read_table(spark, path).count(), files=after)
            done.append(Compaction(table, before, after))
    finally:
        commits.flush()
    return done


def withdraw_load(spark: SparkSession, lake: Lake, load_id: str, snapshot_mode: str = "latest") -> layers.RunReport:
    """Take a faulty load (by its stamp) back out of the lake, as though it had never come.

    The rows of all other loads are written again as new versions of the bronze and silver
    tables, the kept carts and products are chosen anew from them, and gold is rebuilt. All
    versions are written before the first is published, so a failure leaves the tables
    readable; withdrawing once more finishes what it left undone.

    Streams go on from their checkpoints. They first pass on what bronze already holds, so that
    no later run finds withdrawn rows. Records that bronze hasn't read yet aren't withdrawn.
    """
    if lake.fmt != "parquet":
        raise ValueError("table formats with a log of their own delete rows themselves")
    commits = CommitLog(spark, lake)
    layers.silver_layer(spark, lake, commits=commits)
    for feed in current.NEWEST:
        current.update(spark, lake, feed)

    streamed = schemas.BRONZE_TABLES + schemas.SILVER_TABLES + [layers.QUARANTINE_TABLE]
    others = {t: feeds.read_table(spark, lake.table(t)).where(~F.col("load_id").eqNullSafe(load_id)) for t in streamed}
    replaced = others | {f"current/{feed}": newest(others[f"silver/{feed}"]) for feed, newest in current.NEWEST.items()}
    versions.replace_tables(spark, {lake.table(t): rows for t, rows in replaced.items()},
                            until={lake.table(t): _files(spark, lake, t)[2] for t in streamed})
    for table in streamed:
        stored = feeds.read_table(spark, lake.table(table))
        commits.record(table, "DELETE", None, stored.count(), files=len(stored.inputFiles()), note=f"withdrawn={load_id}")
    commits.flush()
    return layers.gold_layer(spark, lake, snapshot_mode, commits=commits)
