"""Bronze: flatten raw feed records into typed rows.

Each function takes the frame of a feed reader (``source_file`` plus the
declared fields), batch or streaming, and returns the bronze table's columns
followed by the lineage columns ``load_id`` (the load stamp of the landed file)
and, for orders, ``line_no`` (position in the cart). Nothing is filtered here:
NULL keys and all-NULL rows from malformed lines are kept for silver to judge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlake import schemas
from cartlake.functions import expressions as X


def record_order(records: DataFrame) -> Column:
    """The records' place among those of their load, NULL if their source has none."""
    if schemas.RECORD_ORDER in records.columns:
        return F.col(schemas.RECORD_ORDER)
    return F.lit(None).cast("array<bigint>").alias(schemas.RECORD_ORDER)


def order_lines(carts: DataFrame, carry: list[str] = ()) -> DataFrame:
    """One row per cart line, with its load stamp and 0-based position.

    A NULL or empty ``products`` array gives no row; a NULL element gives a row
    with NULL product and quantity. ``carry`` names record columns passed through last.
    """
    # The stamp is taken per record, before the explode multiplies the rows.
    per_record = carts.select(X.load_stamp(schemas.SOURCE_FILE).alias("load_id"),
                              F.col("id").alias("order_id"),
                              F.col("userId").alias("customer_id"),
                              F.col("date").alias("order_date"),
                              "products", *carry)
    return (per_record
            .select("load_id", "order_id", "customer_id", "order_date", *carry,
                    F.posexplode("products").alias("line_no", "line"))
            .select("load_id", "order_id", "customer_id", "order_date", "line_no",
                    F.col("line.productId").alias("product_id"),
                    F.col("line.quantity").alias("quantity"), *carry))


def bronze_orders(carts: DataFrame) -> DataFrame:
    """Bronze order lines: the published columns, then ``load_id``, ``line_no``, ``record_hash`` and ``record_order``.

    The hash is the same for all lines of one cart record, so that the lines of
    two differing records of a cart can be told apart later.
    """
    hashed = carts.select("*", F.xxhash64("userId", "date", "products").alias("record_hash")).withColumn(
        schemas.RECORD_ORDER, record_order(carts))
    return order_lines(hashed, ["record_hash", schemas.RECORD_ORDER]).select(
        *schemas.BRONZE_ORDERS_COLUMNS, "load_id", "line_no", "record_hash", schemas.RECORD_ORDER)


def bronze_customers(users: DataFrame, carry: list[str] = ()) -> DataFrame:
    """Flatten name and address; geolocation and password never appear.

    ``carry`` names input columns passed through first (e.g. record keys).
    """
    return users.select(
        *carry,
        F.col("id").alias("customer_id"),
        "username", "email", "phone",
        F.col("name.firstname").alias("first_name"),
        F.col("name.lastname").alias("last_name"),
        F.col("address.city").alias("city"),
        F.col("address.street").alias("street"),
        F.col("address.number").alias("street_number"),
        F.col("address.zipcode").alias("zipcode"),
        X.load_stamp(schemas.SOURCE_FILE).alias("load_id"),
        record_order(users),
    )


def bronze_products(products: DataFrame, carry: list[str] = ()) -> DataFrame:
    """Rename the id and split the rating struct; values are kept exactly as sent.

    ``carry`` names input columns passed through first (e.g. record keys).
    """
    return products.select(
        *carry,
        F.col("id").alias("product_id"),
        "title", "price", "description", "category", "image",
        F.col("rating.rate").alias("rating_rate"),
        F.col("rating.count").alias("rating_count"),
        X.load_stamp(schemas.SOURCE_FILE).alias("load_id"),
        record_order(products),
    )


BRONZE_TRANSFORMS = {
    "orders": bronze_orders,
    "customers": bronze_customers,
    "products": bronze_products,
}
