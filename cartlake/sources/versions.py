"""Tables with versions: two folders in turn, and a pointer to the one to read.

A new version is written beside the one that readers use. Then one small file is
replaced, which names the version. A write that fails leaves the old rows in place,
and a killed one leaves files that nobody reads and the next write replaces. A reader
that opened a version can finish until the table has been replaced twice.

A streamed table has a version once it was compacted. It holds the rows of all files
up to a time; readers add the files that streams wrote later.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cartlake.sources import fs

POINTER = "_current"
VERSIONS = ("_a", "_b")


@dataclass(frozen=True)
class Version:
    """Folder of the published rows, and for a compacted table the time (in microseconds) of the newest file in it."""

    path: str
    until: int | None = None


def published(spark: SparkSession, path: str) -> Version:
    """What to read of a table; its own folder if it has no versions."""
    name, _, until = (fs.read_text(spark, f"{path}/{POINTER}") or "").partition(" ")
    return Version(f"{path}/{name}" if name else path, int(until) if until else None)


def replace_tables(spark: SparkSession, tables: dict[str, DataFrame], until: dict[str, int] | None = None) -> None:
    """Write new versions of all tables (by path) first, then publish them one after the other.

    ``until`` gives for each streamed table the time of the newest file that the new version replaces.
    """
    until = until or {}
    ready: dict[str, str] = {}
    try:
        for path, df in tables.items():
            first, second = VERSIONS
            ready[path] = second if published(spark, path).path.endswith(f"/{first}") else first
            df.write.mode("overwrite").parquet(f"{path}/{ready[path]}")
    except Exception:
        for path, version in ready.items():
            fs.delete(spark, f"{path}/{version}")
        raise
    for path, version in ready.items():
        fs.replace_text(spark, f"{path}/{POINTER}", f"{version} {until[path]}" if path in until else version)
