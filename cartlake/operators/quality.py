"""Feed-quality reports: what silver drops, what does not parse, what arrives twice."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlake import schemas
from cartlake.functions import expressions as X
from cartlake.operators import silver

QUARANTINE_COLUMNS = [
    "load_id", "order_id", "customer_id", "order_date", "line_no", "product_id", "quantity", "reason",
]


def first_missing_key(keys: list[str]) -> Column:
    """Name of the first NULL key column, NULL when every key is present."""
    expr = None
    for k in keys:
        test = F.col(k).isNull()
        expr = F.when(test, F.lit(k)) if expr is None else expr.when(test, F.lit(k))
    return expr


def quarantine_order_lines(positioned: DataFrame) -> DataFrame:
    """Bronze order lines that silver drops, with the first missing key as reason.

    Together with silver orders these account for every bronze line.
    """
    return (positioned
            .withColumn("reason", first_missing_key(silver.ORDER_KEYS))
            .where(F.col("reason").isNotNull())
            .select(*QUARANTINE_COLUMNS))


def feed_key_rejects(bronze_frames: dict[str, DataFrame],
                     records: dict[str, DataFrame] | None = None) -> DataFrame:
    """Per feed and load: bronze rows and rows silver drops for a missing key.

    ``records`` (the feeds as read) supplies every load present in the input,
    so a load whose carts hold no lines still gets a row with zero counts.
    """
    keys = {"orders": silver.ORDER_KEYS, "customers": silver.CUSTOMER_KEYS,
            "products": silver.PRODUCT_KEYS}
    zero = F.lit(0).cast("bigint")
    parts = []
    for feed, df in bronze_frames.items():
        counts = (df.groupBy("load_id")
                  .agg(F.count(F.lit(1)).alias("bronze_rows"),
                       F.count(F.when(~silver.has_keys(keys[feed]), 1)).alias("rejected_rows")))
        if records is not None and feed in records:
            loads = records[feed].select(X.load_stamp(schemas.SOURCE_FILE).alias("load_id")).distinct()
            c = counts.alias("c")
            counts = (loads.alias("l").join(c, F.col("l.load_id").eqNullSafe(F.col("c.load_id")), "left")
                      .select(F.col("l.load_id").alias("load_id"),
                              F.coalesce("c.bronze_rows", zero).alias("bronze_rows"),
                              F.coalesce("c.rejected_rows", zero).alias("rejected_rows")))
        parts.append(counts.select(F.lit(feed).alias("feed"), "load_id", "bronze_rows", "rejected_rows"))
    return reduce(DataFrame.unionByName, parts)


def unparseable_order_dates(carts: DataFrame) -> DataFrame:
    """Raw order-date texts that do not parse (NULL included), with carts and records carrying each."""
    failing = (carts.where(F.col("id").isNotNull())
               .where(X.parse_order_time("date").isNull()))
    return (failing.groupBy(F.col("date").alias("raw_date"))
            .agg(F.count_distinct("id").alias("carts"), F.count(F.lit(1)).alias("records")))


def category_normalization(products: DataFrame) -> DataFrame:
    """Every raw category spelling, its title-cased form and the products that used it."""
    return (products.where(F.col("id").isNotNull())
            .groupBy(F.col("category").alias("raw_category"))
            .agg(F.count_distinct("id").alias("products"))
            .select("raw_category", X.title_case("raw_category").alias("category"), "products"))


def load_volume(records: DataFrame, feed: str) -> DataFrame:
    """Per load of one feed: records, distinct and NULL ids, exact duplicate records.

    Rows are grouped on every column first (NULL equal to NULL), which folds
    exact copies map-side; a group of n copies holds n - 1 duplicates.
    """
    copies = records.groupBy(*records.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (copies.withColumn("load_id", X.load_stamp(schemas.SOURCE_FILE))
            .groupBy("load_id")
            .agg(F.sum("_n").alias("records"),
                 F.count_distinct("id").alias("distinct_ids"),
                 F.coalesce(F.sum(F.when(F.col("id").isNull(), F.col("_n"))), F.lit(0)).alias("null_ids"),
                 F.sum(F.col("_n") - 1).alias("duplicate_records"))
            .select(F.lit(feed).alias("feed"), "load_id", "records", "distinct_ids", "null_ids",
                    "duplicate_records"))


def load_volume_report(records_by_feed: dict[str, DataFrame]) -> DataFrame:
    """``load_volume`` of every feed, stacked."""
    return reduce(DataFrame.unionByName, [load_volume(df, feed) for feed, df in records_by_feed.items()])
