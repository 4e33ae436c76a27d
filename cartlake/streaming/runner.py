"""Run a stream to completion into an append-only table.

Streams use ``trigger(availableNow=True)``: they process the backlog present
at start (in as many micro-batches as the source limits allow) and stop, so a
scheduled job can drive them. The checkpoint records which input files or table
versions were processed; rerunning with the same checkpoint processes only new
input, and a restart after a failure resumes at the last committed batch, so
every input lands exactly once.
"""

from __future__ import annotations

from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cartlake.sources import feeds, fs


class MissingCheckpointError(RuntimeError):
    """A table already holds streamed data but its checkpoint is gone."""


def guard_checkpoint(spark: SparkSession, table_path: str, checkpoint: str) -> None:
    """Refuse to stream into an existing table whose checkpoint is missing.

    Without its checkpoint a stream would start over: a Parquet file sink then
    silently skips batch ids it believes committed (losing rows), and other
    sinks would append everything again (doubling rows). Either way the table
    would be wrong, so fail before anything is written.
    """
    if fs.exists(spark, table_path) and not fs.exists(spark, checkpoint):
        raise MissingCheckpointError(
            f"table {table_path} exists but its stream checkpoint {checkpoint} is missing; "
            "restore the checkpoint or rebuild the table from its inputs")


@dataclass
class StreamRun:
    query_id: str
    last_batch: int | None
    rows: int
    files: int


def _stored_files(spark: SparkSession, path: str, schema: T.StructType, fmt: str) -> set[str]:
    if not fs.exists(spark, path):
        return set()
    return {unquote(f) for f in feeds.read_table(spark, path, schema, fmt).inputFiles()}


def append_stream(stream: DataFrame, table_path: str, checkpoint: str, fmt: str = "parquet") -> StreamRun:
    """Append a streaming frame to a table until its current backlog is drained.

    Returns the stream's query id and last micro-batch, and the rows and files that
    the table gained. They are counted from the new files' footers, as Spark keeps
    the progress of a limited number of batches only.
    """
    spark = stream.sparkSession
    guard_checkpoint(spark, table_path, checkpoint)
    before = _stored_files(spark, table_path, stream.schema, fmt)
    query = (stream.writeStream
             .format(fmt)
             .outputMode("append")
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start(table_path))
    query.awaitTermination()
    new = sorted(_stored_files(spark, table_path, stream.schema, fmt) - before)
    rows = spark.read.schema(stream.schema).parquet(*new).count() if new else 0
    last = query.lastProgress
    return StreamRun(str(query.id), last.batchId if last else None, rows, len(new))
