"""Silver: clean bronze rows.

Row-level only (no shuffles), so the same functions run inside streaming
micro-batches. Only key columns are checked: rows missing a key are dropped,
while bad dates, odd quantities and invalid emails are kept and flagged.
Lineage columns from bronze pass through at the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlake.functions import expressions as X

ORDER_KEYS = ["order_id", "customer_id", "product_id"]
CUSTOMER_KEYS = ["customer_id"]
PRODUCT_KEYS = ["product_id"]


def has_keys(keys: list[str]) -> Column:
    """True when every key column is non-NULL."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def _lineage(df: DataFrame) -> list[str]:
    return [c for c in ("load_id", "line_no", "record_hash", "record_order") if c in df.columns]


def clean_order_lines(lines: DataFrame) -> DataFrame:
    """Parse the order time and add UTC date parts; keeps every row."""
    ts = X.parse_order_time("order_date")
    year, month, day = X.utc_date_parts("order_ts")
    return (lines
            .withColumn("order_ts", ts)
            .select("order_id", "customer_id", F.col("order_ts").alias("order_date"),
                    "product_id", "quantity",
                    year.alias("order_year"), month.alias("order_month"), day.alias("order_day"),
                    *_lineage(lines)))


def silver_orders(bronze: DataFrame, ingested_at: Column | None = None) -> DataFrame:
    """Silver order lines: lines with all three keys, parsed time, UTC parts, ingestion time."""
    stamp = ingested_at if ingested_at is not None else F.current_timestamp()
    cleaned = clean_order_lines(bronze.where(has_keys(ORDER_KEYS)))
    lineage = _lineage(cleaned)
    return cleaned.select(
        "order_id", "customer_id", "order_date", "product_id", "quantity",
        "order_year", "order_month", "order_day", stamp.alias("ingested_at"), *lineage)


def clean_customers(bronze: DataFrame) -> DataFrame:
    """Title-case city and street and add full name and email flag; keeps every row."""
    return bronze.select(
        "customer_id", "username", "email", "phone", "first_name", "last_name",
        X.title_case("city").alias("city"),
        X.title_case("street").alias("street"),
        "street_number", "zipcode",
        X.full_name("first_name", "last_name").alias("full_name"),
        X.email_flag("email").alias("is_valid_email"),
        *_lineage(bronze))


def silver_customers(bronze: DataFrame, ingested_at: Column | None = None) -> DataFrame:
    """Silver customers: rows with a customer id, cleaned, with ingestion time."""
    stamp = ingested_at if ingested_at is not None else F.current_timestamp()
    cleaned = clean_customers(bronze.where(has_keys(CUSTOMER_KEYS)))
    lineage = _lineage(cleaned)
    cols = [c for c in cleaned.columns if c not in lineage]
    return cleaned.select(*cols, stamp.alias("ingested_at"), *lineage)


def clean_products(bronze: DataFrame) -> DataFrame:
    """Exact cent price, title-cased category and both bands; keeps every row.

    The price is rounded first and banded after, so 19.995 becomes 20.00 and
    is ``Mid-Range``.
    """
    priced = bronze.withColumn("price", X.price_cents("price"))
    lineage = _lineage(bronze)
    # Lake rows keep the category as sent beside the lineage, for the catalogue.
    raw = [F.col("category").alias("raw_category")] if lineage else []
    return priced.select(
        "product_id", "title", "price", "description",
        X.title_case("category").alias("category"),
        "image", "rating_rate", "rating_count",
        X.price_band("price").alias("price_category"),
        X.rating_band("rating_rate").alias("rating_category"),
        *lineage, *raw)


def silver_products(bronze: DataFrame, ingested_at: Column | None = None) -> DataFrame:
    """Silver products: rows with a product id, cleaned, with ingestion time."""
    stamp = ingested_at if ingested_at is not None else F.current_timestamp()
    cleaned = clean_products(bronze.where(has_keys(PRODUCT_KEYS)))
    lineage = [c for c in ("load_id", "record_order", "raw_category") if c in cleaned.columns]
    cols = [c for c in cleaned.columns if c not in lineage]
    return cleaned.select(*cols, stamp.alias("ingested_at"), *lineage)


SILVER_TRANSFORMS = {
    "orders": silver_orders,
    "customers": silver_customers,
    "products": silver_products,
}
