"""The newest carts and products of a lake, kept up to date from new rows alone.

Silver holds every copy of every record, one more with each load. The tables
``current/orders`` and ``current/products`` hold only the newest ones. A stream per
table reads the rows that silver gained since the last run and merges them into
the kept ones, so a refresh never goes through the stored history again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartlake import schemas
from cartlake.operators import snapshots
from cartlake.plans.lake import Lake
from cartlake.sources import feeds, fs, versions

NEWEST = {"orders": snapshots.current_cart_lines, "products": snapshots.current_products}
SILVER = {"orders": schemas.SILVER_ORDERS_TABLE, "products": schemas.SILVER_PRODUCTS_TABLE}


def kept(spark: SparkSession, lake: Lake, feed: str) -> DataFrame:
    """The newest carts (as lines) or products as of the last update; no rows before the first."""
    schema = NEWEST[feed](spark.createDataFrame([], SILVER[feed])).schema
    path = lake.table(f"current/{feed}")
    return feeds.read_table(spark, path, schema) if fs.exists(spark, path) else spark.createDataFrame([], schema)


def update(spark: SparkSession, lake: Lake, feed: str) -> DataFrame:
    """Merge the rows that silver gained since the last update into the kept ones and return these.

    Merging the same rows twice changes nothing. So a batch that is repeated after a
    failure does no harm. Without its checkpoint the stream may start over, unless a load
    was withdrawn, as the stream would find that again.
    """
    path = f"current/{feed}"

    def merge(new: DataFrame, batch: int) -> None:
        before = kept(spark, lake, feed)
        rows = before.unionByName(new.select(*[c for c in before.columns if c in new.columns]), allowMissingColumns=True)
        versions.replace_tables(spark, {lake.table(path): NEWEST[feed](rows)})

    new_rows = feeds.read_table(spark, lake.table(f"silver/{feed}"), SILVER[feed], fmt=lake.fmt, streaming=True)
    (new_rows.writeStream.foreachBatch(merge).option("checkpointLocation", lake.checkpoint(path))
     .trigger(availableNow=True).start().awaitTermination())
    return kept(spark, lake, feed)
