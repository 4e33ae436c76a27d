"""Lake layout: where tables, stream checkpoints and commit records live.

A lake root holds the nine tables (``bronze/orders`` ... ``gold/category_revenue``),
one checkpoint per stream under ``_checkpoints`` and an append-only commit log
under ``_commits``. Keeping tables and checkpoints under one root lets the
streaming guard notice a table whose checkpoint was lost.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession

from cartlake.sources.fs import shared_dir


@dataclass(frozen=True)
class Lake:
    root: str
    fmt: str = "parquet"

    def table(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/_checkpoints/{name.replace('/', '_')}"

    @property
    def commits(self) -> str:
        return f"{self.root.rstrip('/')}/_commits"

    @property
    def landing(self) -> str:
        return f"{self.root.rstrip('/')}/_landing"


def scratch_lake(spark: SparkSession, purpose: str) -> Lake:
    """A new, empty lake root under the shared folder, unique to this run."""
    return Lake(f"{shared_dir(spark)}/cartlake/{purpose}-{uuid.uuid4().hex[:12]}")
