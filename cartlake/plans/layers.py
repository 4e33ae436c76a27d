"""Layer runs and the full refresh.

* ``bronze_layer``: drain the three raw feeds into the bronze tables.
* ``silver_layer``: stream rows newly appended to bronze into silver.
* ``gold_layer``: recompute the three revenue tables in batch, replace them.
* ``refresh``: all three in order, stopping at the first failure.

Bronze and silver are incremental (stream checkpoints). Gold is recomputed each
run, from the newest carts and products, which are kept up to date from new silver
rows alone (``snapshot_mode="latest"``), or from every stored copy (``"all"``, where
repeated loads multiply the totals). Each table write appends one record to the
lake's commit log.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake import schemas
from cartlake.operators import bronze, gold, history, quality, silver, snapshots
from cartlake.plans import current
from cartlake.plans.lake import Lake
from cartlake.sources import feeds, fs, versions
from cartlake.streaming import append_stream

log = logging.getLogger(__name__)

FEEDS = ["orders", "customers", "products"]

COMMIT_SCHEMA = schemas.COMMIT_SCHEMA

SILVER_TABLE_SCHEMAS = {
    "orders": schemas.SILVER_ORDERS_TABLE,
    "customers": schemas.SILVER_CUSTOMERS_TABLE,
    "products": schemas.SILVER_PRODUCTS_TABLE,
}
BRONZE_TABLE_SCHEMAS = {
    "orders": schemas.BRONZE_ORDERS_TABLE,
    "customers": schemas.BRONZE_CUSTOMERS_TABLE,
    "products": schemas.BRONZE_PRODUCTS_TABLE,
}


@dataclass(frozen=True)
class FeedSource:
    """Where one raw feed arrives: JSON lines (``json``), files of the landing job (``landed``) or a record table (``parquet``)."""

    path: str
    fmt: str = "json"
    max_files_per_trigger: int | None = None


@dataclass
class RunReport:
    tables: list[str] = field(default_factory=list)
    previews: dict[str, DataFrame] = field(default_factory=dict)


def _engine(spark: SparkSession) -> str:
    return f"Apache-Spark/{spark.version} cartlake"


class CommitLog:
    """The lake's append-only commit log: one record per table write.

    Versions continue per table. The highest version of each table is read
    once (one row per table) and then advanced locally.
    """

    def __init__(self, spark: SparkSession, lake: Lake):
        self.spark = spark
        self.lake = lake
        self._next: dict[str, int] | None = None
        self._pending: list[tuple] = []

    def _next_versions(self) -> dict[str, int]:
        if self._next is None:
            self._next = {}
            if fs.exists(self.spark, self.lake.commits):
                latest = (self.spark.read.schema(COMMIT_SCHEMA).parquet(self.lake.commits)
                          .groupBy("table_path").agg(F.max("version").alias("v")).collect())
                self._next = {r["table_path"]: int(r["v"]) + 1 for r in latest}
        return self._next

    def record(self, table: str, operation: str, output_mode: str, rows: int | None,
               query_id: str | None = None, epoch: int | None = None,
               files: int | None = None, note: str = "") -> None:
        path = self.lake.table(table)
        versions = self._next_versions()
        version = versions.get(path, 0)
        engine = f"{_engine(self.spark)} {note}".strip()
        self._pending.append((path, version, dt.datetime.now(dt.timezone.utc), operation, output_mode,
                              query_id, epoch, rows, files, engine))
        versions[path] = version + 1

    def flush(self) -> None:
        """Append the records of the writes made since the last flush, as one small file."""
        if self._pending:
            (self.spark.createDataFrame(self._pending, COMMIT_SCHEMA).coalesce(1)
             .write.mode("append").parquet(self.lake.commits))
            self._pending = []


def bronze_layer(spark: SparkSession, sources: dict[str, FeedSource], lake: Lake,
                 feeds_in_order: list[str] = FEEDS, commits: CommitLog | None = None) -> RunReport:
    """Stream each raw feed's unseen records into its bronze table, in order.

    Each stream runs to completion before the next starts; an exception stops
    the run before later tables are touched.
    """
    report = RunReport()
    commits = commits or CommitLog(spark, lake)
    try:
        for feed in feeds_in_order:
            src = sources[feed]
            raw = feeds.read_feed(spark, src.path, feed, fmt=src.fmt, streaming=True,
                                  max_files_per_trigger=src.max_files_per_trigger)
            table = f"bronze/{feed}"
            run = append_stream(bronze.BRONZE_TRANSFORMS[feed](raw), lake.table(table),
                                lake.checkpoint(table), fmt=lake.fmt)
            commits.record(table, "STREAMING UPDATE", "Append", run.rows, run.query_id, run.last_batch, run.files)
            report.tables.append(table)
    finally:
        commits.flush()
    return report


QUARANTINE_TABLE = "silver/orders_quarantine"


def silver_layer(spark: SparkSession, lake: Lake, feeds_in_order: list[str] = FEEDS,
                 commits: CommitLog | None = None, quarantine: bool = True) -> RunReport:
    """Stream the rows appended to each bronze table since the last run into silver.

    With ``quarantine``, the order lines silver drops for a missing key are
    streamed beside it into ``silver/orders_quarantine`` with the reason, so
    every bronze line is accounted for.
    """
    report = RunReport()
    commits = commits or CommitLog(spark, lake)

    def run_stream(table: str, frame: DataFrame) -> None:
        run = append_stream(frame, lake.table(table), lake.checkpoint(table), fmt=lake.fmt)
        commits.record(table, "STREAMING UPDATE", "Append", run.rows, run.query_id, run.last_batch, run.files)
        report.tables.append(table)

    try:
        for feed in feeds_in_order:
            source = lake.table(f"bronze/{feed}")

            def appended() -> DataFrame:
                return feeds.read_table(spark, source, BRONZE_TABLE_SCHEMAS[feed], fmt=lake.fmt,
                                        streaming=True)

            run_stream(f"silver/{feed}", silver.SILVER_TRANSFORMS[feed](appended()))
            if feed == "orders" and quarantine:
                run_stream(QUARANTINE_TABLE, quality.quarantine_order_lines(appended()))
    finally:
        commits.flush()
    return report


def silver_tables(spark: SparkSession, lake: Lake) -> dict[str, DataFrame]:
    """Current contents of the three silver tables, with lineage columns."""
    return {f: feeds.read_table(spark, lake.table(f"silver/{f}"), SILVER_TABLE_SCHEMAS[f], fmt=lake.fmt)
            for f in FEEDS}


def latest_gold(priced: DataFrame, catalogue: DataFrame) -> dict[str, DataFrame]:
    """The three gold tables from the latest lines with their prices and the current catalogue."""
    return {
        "gold/customer_revenue": gold.customer_revenue(priced),
        "gold/popular_products": gold.popular_products(priced, catalogue),
        "gold/category_revenue": gold.category_revenue(priced),
    }


def gold_frames(lines: DataFrame, products: DataFrame, snapshot_mode: str = "latest") -> dict[str, DataFrame]:
    """The three gold tables from silver order lines and silver products."""
    if snapshot_mode == "latest":
        catalogue = snapshots.latest_products(products)
        return latest_gold(gold.order_lines_priced(snapshots.latest_cart_lines(lines), catalogue), catalogue)
    if snapshot_mode == "all":
        return {
            "gold/customer_revenue": gold.customer_revenue_all_loads(lines, products),
            "gold/popular_products": gold.popular_products_all_loads(lines, products),
            "gold/category_revenue": gold.category_revenue_all_loads(lines, products),
        }
    raise ValueError(f"snapshot_mode must be 'latest' or 'all', not {snapshot_mode!r}")


def _lake_gold(spark: SparkSession, lake: Lake, snapshot_mode: str, work: str) -> dict[str, DataFrame]:
    """The three gold tables of a lake, the latest ones from the kept carts and products.

    The priced lines that these share are written to ``work`` once.
    """
    if snapshot_mode != "latest":
        stored = silver_tables(spark, lake)
        return gold_frames(stored["orders"], stored["products"], snapshot_mode)
    catalogue = current.update(spark, lake, "products")
    priced = gold.order_lines_priced(current.update(spark, lake, "orders"), catalogue)
    return latest_gold(fs.written(priced, f"{work}/priced_lines"), catalogue)


def preview(table: str, df: DataFrame, n: int = 5) -> DataFrame:
    """The rows a refresh shows for a gold table: top units, top revenue, or any five."""
    if table == "gold/popular_products":
        return df.orderBy(F.desc_nulls_last("total_quantity_sold"), "product_id").limit(n)
    if table == "gold/category_revenue":
        return df.orderBy(F.desc_nulls_last("total_revenue"), F.asc_nulls_last("category")).limit(n)
    return df.limit(n)


def gold_layer(spark: SparkSession, lake: Lake, snapshot_mode: str = "latest",
               commits: CommitLog | None = None) -> RunReport:
    """Recompute the gold tables and replace each one.

    New versions of all three are written beside the old ones and then published,
    so a failure leaves the old tables as they were.
    """
    report = RunReport()
    commits = commits or CommitLog(spark, lake)
    work = lake.table(f"_work-{uuid.uuid4().hex}")
    try:
        frames = _lake_gold(spark, lake, snapshot_mode, work)
        if lake.fmt == "parquet":
            versions.replace_tables(spark, {lake.table(table): df for table, df in frames.items()})
        else:  # formats with a log of their own replace a table in one step
            for table, df in frames.items():
                df.write.mode("overwrite").format(lake.fmt).save(lake.table(table))
        for table, df in frames.items():
            stored = feeds.read_table(spark, lake.table(table), df.schema, fmt=lake.fmt)
            commits.record(table, "WRITE", "Overwrite", stored.count(), files=len(stored.inputFiles()),
                           note=f"snapshots={snapshot_mode}")
            report.previews[table] = preview(table, stored)
            report.tables.append(table)
            log.info("%s preview: %s", table, report.previews[table].take(5))
    finally:
        fs.delete(spark, work)
        commits.flush()
    return report


def refresh(spark: SparkSession, sources: dict[str, FeedSource], lake: Lake,
            snapshot_mode: str = "latest") -> RunReport:
    """Bring all nine tables up to date: bronze, then silver, then gold.

    An exception in any step propagates before later steps start, so no later
    table is touched. Gold is rebuilt each time, so a run also repairs what an
    earlier one left undone.
    """
    report = RunReport()
    commits = CommitLog(spark, lake)
    for part in (bronze_layer(spark, sources, lake, commits=commits),
                 silver_layer(spark, lake, commits=commits),
                 gold_layer(spark, lake, snapshot_mode, commits=commits)):
        report.tables.extend(part.tables)
        report.previews.update(part.previews)
    return report


def table_row_counts(spark: SparkSession, lake: Lake, tables: list[str]) -> DataFrame:
    """``(table_name, row_count)`` of lake tables, counted by Spark."""
    parts = [feeds.read_table(spark, lake.table(t), fmt=lake.fmt)
             .agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(t).alias("table_name"), "row_count")
             for t in tables]
    return reduce(DataFrame.unionByName, parts)


def version_report(spark: SparkSession, lake: Lake) -> DataFrame:
    """Per lake table: latest version, time and operation, and the logged beside the stored rows.

    A table that was never written is ``missing``, with zero rows.
    """
    commits = (spark.read.schema(COMMIT_SCHEMA).parquet(lake.commits) if fs.exists(spark, lake.commits)
               else spark.createDataFrame([], COMMIT_SCHEMA))
    tables = spark.createDataFrame([(t, lake.table(t)) for t in schemas.LAKE_TABLES],
                                   "table_name string, table_path string")
    stored = [t for t in schemas.LAKE_TABLES if fs.exists(spark, lake.table(t))]
    counts = (table_row_counts(spark, lake, stored) if stored
              else spark.createDataFrame([], "table_name string, row_count bigint"))
    return (tables.join(history.logged_writes(commits), "table_path", "left").join(counts, "table_name", "left")
            .select("table_name", F.when(F.col("version").isNull(), "missing").otherwise("ok").alias("status"),
                    "version", "commit_ts", "operation", F.coalesce("rows_logged", F.lit(0)).alias("rows_logged"),
                    F.coalesce("row_count", F.lit(0)).alias("row_count")))
