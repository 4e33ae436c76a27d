"""Batch frames derived from a folder of source tables.

A source folder holds the parsed record tables of the three feeds
(``cart_records``, ``user_records``, ``product_records``), the fetched API
bodies (``api_responses``) and exported commit records (``table_commits``),
each as ``<name>.parquet``. ``Inputs`` derives bronze, silver and
latest-snapshot frames from them with the same transforms the streaming
layers use, for jobs that run in batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartlake.operators import bronze, gold, silver, snapshots
from cartlake.sources import feeds

RECORD_TABLES = {"orders": "cart_records", "customers": "user_records", "products": "product_records"}


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


class Inputs:
    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    def path(self, name: str) -> str:
        return table_path(self.source_dir, name)

    def table(self, name: str) -> DataFrame:
        return feeds.read_source_table(self.spark, self.path(name))

    def records(self, feed: str, with_version: bool = False) -> DataFrame:
        """Declared fields plus ``source_file`` of one feed's record table."""
        return feeds.read_record_table(self.spark, self.path(RECORD_TABLES[feed]), feed,
                                       with_version=with_version)

    def raw_records(self, feed: str) -> DataFrame:
        """Every column of a record table, for reports on the records as received."""
        return self.table(RECORD_TABLES[feed])

    # bronze
    def positioned_lines(self) -> DataFrame:
        return bronze.order_lines(self.records("orders"))

    def bronze(self, feed: str) -> DataFrame:
        return bronze.BRONZE_TRANSFORMS[feed](self.records(feed))

    # silver, with lineage columns
    def silver(self, feed: str) -> DataFrame:
        return silver.SILVER_TRANSFORMS[feed](self.bronze(feed))

    # latest snapshots
    def latest_lines(self) -> DataFrame:
        newest = bronze.bronze_orders(snapshots.latest_carts(self.records("orders")))
        return silver.silver_orders(newest).select(*snapshots.LATEST_LINE_COLUMNS)

    def catalogue(self) -> DataFrame:
        return snapshots.latest_products(self.silver("products"))

    def customers(self) -> DataFrame:
        return snapshots.latest_customers(self.silver("customers"))

    def priced_lines(self) -> DataFrame:
        return gold.order_lines_priced(self.latest_lines(), self.catalogue())
