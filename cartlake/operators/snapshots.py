"""Latest-snapshot selection.

Every load of a feed is a full snapshot, so the lake holds each cart, product
and customer once per load. Revenue must count each record once: these
functions keep, per key, the rows of the newest load stamp (never the
ingestion time, since one micro-batch can span several loads). A record
missing from later loads keeps its last stored version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlake import schemas
from cartlake.functions import expressions as X

LATEST_LINE_COLUMNS = [
    "order_id", "line_no", "load_id", "customer_id", "order_date",
    "order_year", "order_month", "order_day", "product_id", "quantity",
]
LATEST_PRODUCT_COLUMNS = [
    "title", "price", "raw_category", "category", "rating_rate", "rating_count",
    "price_category", "rating_category",
]
LATEST_CUSTOMER_COLUMNS = [
    "username", "email", "phone", "first_name", "last_name", "city", "street",
    "street_number", "zipcode", "full_name", "is_valid_email",
]


def latest_carts(carts: DataFrame) -> DataFrame:
    """The newest usable record of every cart, with the feed readers' columns.

    A record is usable if silver keeps a line of it: id and user id are set and
    some element has a product id. Records without a load stamp count as the
    oldest. Of several records in one load, one wins whole. The aggregate runs
    map-side first, so a cart crosses the shuffle once per partition however
    often it is repeated.
    """
    usable = (F.col("id").isNotNull() & F.col("userId").isNotNull()
              & F.exists("products", lambda p: p["productId"].isNotNull()))
    newest = F.max(F.struct(X.load_stamp(schemas.SOURCE_FILE).alias("load_id"), schemas.SOURCE_FILE,
                            "userId", "date", "products")).alias("_record")
    return (carts.where(usable).groupBy("id").agg(newest)
            .select(f"_record.{schemas.SOURCE_FILE}", "id", "_record.userId", "_record.date", "_record.products"))


def latest_cart_lines(silver_lines: DataFrame) -> DataFrame:
    """Silver order lines of each cart's newest record, one row per (order_id, line_no)."""
    return current_cart_lines(silver_lines).select(*LATEST_LINE_COLUMNS)


def current_cart_lines(lines: DataFrame) -> DataFrame:
    """Lines of each cart's newest record, with the columns that choosing among later records needs.

    Takes silver lines, or lines it returned before together with new ones: choosing in
    steps, in any order, gives the same lines as choosing once. ``first_load_id`` is the
    earliest load that held the cart. ``latest_carts`` does the same for cart records.

    The newest record is the one with the greatest load stamp (none counts as the oldest),
    then the latest record order, then the greatest record hash. First the newest line of
    each position is chosen, then those of the cart's newest record stay, so lines of two
    records are never mixed. The lines are read once and dealt by cart once; both steps then
    run on the same sorted rows, of which a task holds only the chosen lines of one cart.
    """
    key = ["load_id", schemas.RECORD_ORDER, "record_hash"]  # NULL sorts before every value
    values = [c for c in LATEST_LINE_COLUMNS if c not in ("order_id", "line_no", "load_id")]
    first = F.coalesce(*[c for c in ("first_load_id", "load_id") if c in lines.columns])
    cart = Window.partitionBy("order_id")
    return (lines.repartition("order_id").groupBy("order_id", "line_no")
            .agg(F.max(F.struct(F.struct(*key).alias("record"), *values)).alias("_line"), F.min(first).alias("_first"))
            .select("*", F.max("_line.record").over(cart).alias("_newest"), F.min("_first").over(cart).alias("first_load_id"))
            .where("_line.record = _newest")
            .select("order_id", "line_no", *[f"_newest.{c}" for c in key], *[f"_line.{c}" for c in values], "first_load_id")
            .select(*LATEST_LINE_COLUMNS, "record_hash", schemas.RECORD_ORDER, "first_load_id"))


def current_carts(current_lines: DataFrame) -> DataFrame:
    """One row per cart from ``current_cart_lines``: its loads, customer and order time, lines and units."""
    same = [F.max(c).alias(c) for c in ("load_id", "first_load_id", "customer_id", "order_date")]
    return current_lines.groupBy("order_id").agg(
        *same, F.count(F.lit(1)).alias("line_count"), F.sum("quantity").alias("units"))


def _newest_per_key(df: DataFrame, key: str, columns: list[str]) -> DataFrame:
    # max over (load_id, record_order, ...) keeps the newest record and breaks ties inside one
    # load deterministically; it aggregates map-side, so each key crosses the
    # shuffle once per partition however many loads repeat it.
    newest = F.max(F.struct("load_id", schemas.RECORD_ORDER, *columns)).alias("_row")
    return (df.where(F.col(key).isNotNull())
            .groupBy(key).agg(newest)
            .select(key, "_row.load_id", *[F.col(f"_row.{c}").alias(c) for c in columns], f"_row.{schemas.RECORD_ORDER}"))


def latest_products(silver_products: DataFrame) -> DataFrame:
    """The current catalogue: one silver product row per id from its newest load."""
    return current_products(silver_products).drop(schemas.RECORD_ORDER)


def current_products(products: DataFrame) -> DataFrame:
    """The catalogue with the record order, so that it can be chosen from again together with new rows."""
    return _newest_per_key(products, "product_id", LATEST_PRODUCT_COLUMNS)


def latest_customers(silver_customers: DataFrame) -> DataFrame:
    """The current customer list: one silver customer row per id from its newest load."""
    return _newest_per_key(silver_customers, "customer_id", LATEST_CUSTOMER_COLUMNS).drop(schemas.RECORD_ORDER)
