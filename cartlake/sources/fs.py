"""File-system checks through Hadoop's FileSystem API, and the shared folder.

Going through the session's Hadoop configuration makes the same calls work on
local disks, HDFS and object stores. ``shared_dir`` names the cluster's shared
folder for checkpoints and intermediate tables.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isFile())


def split_file(path: str) -> tuple[str, str]:
    """Parent folder and base name of a path."""
    head, _, tail = path.rstrip("/").rpartition("/")
    return (head or "/"), tail


def delete(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller made in the same run."""
    fs, p = _fs_path(spark, path)
    fs.delete(p, True)


def make_folder(spark: SparkSession, path: str) -> None:
    fs, p = _fs_path(spark, path)
    fs.mkdirs(p)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Put a finished folder in its place by one rename, so that readers find all of it or nothing."""
    fs, p = _fs_path(spark, source)
    if not fs.rename(p, _fs_path(spark, target)[1]):
        raise OSError(f"{source} could not be moved to {target}")


def read_text(spark: SparkSession, path: str) -> str | None:
    """Content of a small text file, None if there is none."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def replace_text(spark: SparkSession, path: str, text: str) -> None:
    """Put a small text file in place by one rename, so that readers find the old or the new content."""
    jvm = spark.sparkContext._jvm
    new = f"{path}.{uuid.uuid4().hex}"
    fs, source = _fs_path(spark, new)
    stream = fs.create(source, False)
    stream.write(text.encode())
    stream.close()
    rename = jvm.org.apache.hadoop.fs.Options.Rename
    how = spark.sparkContext._gateway.new_array(rename, 1)
    how[0] = rename.OVERWRITE
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    context.rename(fs.makeQualified(source), fs.makeQualified(jvm.org.apache.hadoop.fs.Path(path)), how)


def written(df: DataFrame, path: str) -> DataFrame:
    """Write a frame as a new Parquet table and return it as read back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir`` (or a checkpoint folder set on the
    context). Only a local-mode session without either gets a private
    temporary folder, which it also registers as its checkpoint folder.
    """
    conf = spark.sparkContext.getConf()
    configured = conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not conf.get("spark.master", "").startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    local = tempfile.mkdtemp(prefix="cartlake-")
    spark.sparkContext.setCheckpointDir(local)
    return local
