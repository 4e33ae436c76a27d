"""Intermediate tables of one run, written to the cluster's shared folder."""

from __future__ import annotations

import atexit
import os
import shutil
import tempfile
import uuid
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession

import cartlake
from cartlake.sources.fs import shared_dir


def ship_package(spark: SparkSession) -> None:
    """Send this package to the session's Python workers, so that they can import it wherever the session was started."""
    _ship(spark.sparkContext.applicationId, spark)


@lru_cache(maxsize=8)
def _ship(application: str, spark: SparkSession) -> None:
    folder = os.path.dirname(os.path.abspath(cartlake.__file__))
    target = os.path.join(tempfile.mkdtemp(prefix="cartlake-"), "cartlake")
    spark.sparkContext.addPyFile(shutil.make_archive(target, "zip", os.path.dirname(folder), "cartlake"))


class Workspace:
    """A new folder under the shared folder that holds a run's written tables.

    Writing a table cuts its lineage: later steps read files that survive the
    loss of an executor. Results are lazy and may read the tables, so the
    folder goes when the Python process that made it ends; ``drop`` frees a
    table earlier.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.root = f"{shared_dir(spark)}/work-{uuid.uuid4().hex}"
        self.tables = 0
        atexit.register(self._delete, self.root)

    def keep(self, df: DataFrame) -> DataFrame:
        """Write a table and return it as read back."""
        self.tables += 1
        path = f"{self.root}/{self.tables}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, kept: DataFrame) -> None:
        """Delete a table that ``keep`` wrote and nothing reads any more."""
        for path in {f.rsplit("/", 1)[0] for f in kept.inputFiles()}:
            if self.root.rsplit("/", 1)[1] in path:
                self._delete(path)

    def _delete(self, path: str) -> None:
        context = self.spark.sparkContext
        if context._jsc is None:
            return
        folder = context._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)
