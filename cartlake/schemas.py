"""Declared feed schemas and lake table layouts.

Raw feeds are read with fixed, fully nullable schemas: undeclared fields
(``password``, ``__v``, anything new the API adds) never enter a table, and a
field of the wrong JSON type becomes NULL while the rest of the record
survives.
"""

from __future__ import annotations

from pyspark.sql import types as T

L, D, S, I, B = T.LongType(), T.DoubleType(), T.StringType(), T.IntegerType(), T.BooleanType()
TS = T.TimestampType()


def struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    """A fully nullable struct from (name, type) pairs."""
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Declared record shapes of the three API feeds.
CART_LINE = struct(("productId", L), ("quantity", L))
CART_SCHEMA = struct(("id", L), ("userId", L), ("date", S), ("products", T.ArrayType(CART_LINE)))
USER_SCHEMA = struct(
    ("id", L), ("email", S), ("username", S), ("phone", S),
    ("name", struct(("firstname", S), ("lastname", S))),
    ("address", struct(("city", S), ("street", S), ("number", L), ("zipcode", S),
                       ("geolocation", struct(("lat", S), ("long", S))))),
)
PRODUCT_SCHEMA = struct(
    ("id", L), ("title", S), ("price", D), ("description", S), ("category", S), ("image", S),
    ("rating", struct(("rate", D), ("count", L))),
)

FEED_SCHEMAS = {"orders": CART_SCHEMA, "customers": USER_SCHEMA, "products": PRODUCT_SCHEMA}

# Column that names the landed file a record came from; its
# yyyyMMdd_HHmmss stamp identifies the load.
SOURCE_FILE = "source_file"
# Orders the records of one load that come from fetched responses: fetch time in
# microseconds, response id and place in the response. NULL for other sources.
RECORD_ORDER = "record_order"


def record_schema(feed: str, with_version: bool = False) -> T.StructType:
    """Schema of a parsed record table: ``source_file`` plus the declared fields.

    ``with_version`` adds the API's ``__v`` record version, which only the
    change reports compare; the lake tables never carry it.
    """
    fields = [T.StructField(SOURCE_FILE, T.StringType())] + list(FEED_SCHEMAS[feed].fields)
    if with_version:
        fields.append(T.StructField("__v", T.LongType()))
    return T.StructType(fields)


# Lake table layouts. Bronze and silver tables carry lineage columns at the end
# (``load_id``, ``record_order`` and, for orders, ``line_no`` and ``record_hash``) so that the latest
# snapshot of each record can be chosen; the published column lists below
# are the tables without them.
BRONZE_ORDERS_COLUMNS = ["order_id", "customer_id", "order_date", "product_id", "quantity"]
BRONZE_CUSTOMERS_COLUMNS = [
    "customer_id", "username", "email", "phone", "first_name", "last_name",
    "city", "street", "street_number", "zipcode",
]
BRONZE_PRODUCTS_COLUMNS = [
    "product_id", "title", "price", "description", "category", "image",
    "rating_rate", "rating_count",
]
SILVER_ORDERS_COLUMNS = [
    "order_id", "customer_id", "order_date", "product_id", "quantity",
    "order_year", "order_month", "order_day", "ingested_at",
]
SILVER_CUSTOMERS_COLUMNS = BRONZE_CUSTOMERS_COLUMNS + ["full_name", "is_valid_email", "ingested_at"]
SILVER_PRODUCTS_COLUMNS = [
    "product_id", "title", "price", "description", "category", "image",
    "rating_rate", "rating_count", "price_category", "rating_category", "ingested_at",
]

BRONZE_ORDERS_TABLE = struct(
    ("order_id", L), ("customer_id", L), ("order_date", S), ("product_id", L), ("quantity", L),
    ("load_id", S), ("line_no", I), ("record_hash", L), (RECORD_ORDER, T.ArrayType(L)))
BRONZE_CUSTOMERS_TABLE = struct(
    ("customer_id", L), ("username", S), ("email", S), ("phone", S), ("first_name", S),
    ("last_name", S), ("city", S), ("street", S), ("street_number", L), ("zipcode", S), ("load_id", S),
    (RECORD_ORDER, T.ArrayType(L)))
BRONZE_PRODUCTS_TABLE = struct(
    ("product_id", L), ("title", S), ("price", D), ("description", S), ("category", S), ("image", S),
    ("rating_rate", D), ("rating_count", L), ("load_id", S), (RECORD_ORDER, T.ArrayType(L)))
SILVER_ORDERS_TABLE = struct(
    ("order_id", L), ("customer_id", L), ("order_date", TS), ("product_id", L), ("quantity", L),
    ("order_year", I), ("order_month", I), ("order_day", I), ("ingested_at", TS),
    ("load_id", S), ("line_no", I), ("record_hash", L), (RECORD_ORDER, T.ArrayType(L)))
SILVER_CUSTOMERS_TABLE = struct(
    ("customer_id", L), ("username", S), ("email", S), ("phone", S), ("first_name", S),
    ("last_name", S), ("city", S), ("street", S), ("street_number", L), ("zipcode", S),
    ("full_name", S), ("is_valid_email", B), ("ingested_at", TS), ("load_id", S),
    (RECORD_ORDER, T.ArrayType(L)))
SILVER_PRODUCTS_TABLE = struct(
    ("product_id", L), ("title", S), ("price", T.DecimalType(10, 2)), ("description", S),
    ("category", S), ("image", S), ("rating_rate", D), ("rating_count", L), ("price_category", S),
    ("rating_category", S), ("ingested_at", TS), ("load_id", S), (RECORD_ORDER, T.ArrayType(L)),
    ("raw_category", S))

# Fetched API bodies, one row per HTTP response.
API_RESPONSES = struct(("response_id", L), ("entity", S), ("url", S), ("fetched_at", TS), ("http_status", I), ("body", S))

# Commit records of lake tables, one row per table version.
COMMIT_SCHEMA = struct(
    ("table_path", S), ("version", L), ("commit_ts", TS), ("operation", S), ("output_mode", S),
    ("query_id", S), ("epoch_id", L), ("num_output_rows", L), ("num_files", L), ("engine_info", S))

# The nine tables of one lake root, in refresh order.
BRONZE_TABLES = ["bronze/orders", "bronze/customers", "bronze/products"]
SILVER_TABLES = ["silver/orders", "silver/customers", "silver/products"]
GOLD_TABLES = ["gold/customer_revenue", "gold/popular_products", "gold/category_revenue"]
LAKE_TABLES = BRONZE_TABLES + SILVER_TABLES + GOLD_TABLES
