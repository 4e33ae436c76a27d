"""Gold: revenue per customer, per product and per category.

Revenue is exact decimal arithmetic: ``quantity * price`` is
``decimal(31,2)`` and sums widen to ``decimal(38,2)``; nothing is ever
coalesced to zero, so a customer whose lines are all unpriced has NULL revenue
rather than 0. Counts of orders are exact distinct counts.

Two families:

* latest-snapshot functions take the newest cart lines and the current
  catalogue, so repeated full loads count once;
* ``*_all_loads`` functions reproduce the formulas over every stored copy of
  carts and products, where each line meets every stored product row. Instead
  of materialising those pairs, the product side is pre-aggregated per product
  (copies and summed price), which gives the same exact sums from a
  many-to-one join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.functions import expressions as X

PRICED_LINE_COLUMNS = [
    "order_id", "line_no", "customer_id", "order_date", "order_year", "order_month",
    "order_day", "product_id", "quantity", "price", "category", "price_category",
    "line_total",
]


def order_lines_priced(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Attach catalogue price and category to each line, keeping unmatched lines.

    ``line_total`` is ``quantity * price`` exactly, NULL when either is NULL.
    """
    catalogue = products.select("product_id", "price", "category", "price_category")
    return (lines.join(catalogue, "product_id", "left")
            .withColumn("line_total", X.line_total("quantity", "price"))
            .select(*PRICED_LINE_COLUMNS))


def customer_revenue(priced: DataFrame) -> DataFrame:
    """Per customer: distinct orders, units and revenue."""
    return (priced.groupBy("customer_id")
            .agg(F.count_distinct("order_id").alias("total_orders"),
                 F.sum("quantity").alias("total_items"),
                 X.round_money(F.sum("line_total")).alias("total_revenue")))


def product_totals(lines: DataFrame) -> DataFrame:
    """Per ordered product: units sold and distinct orders."""
    return (lines.groupBy("product_id")
            .agg(F.sum("quantity").alias("total_quantity_sold"),
                 F.count_distinct("order_id").alias("total_orders")))


def popular_products(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Per ordered product: units, orders, catalogue title, category, price and revenue.

    Lines are aggregated before the join, so the join sees one row per product.
    Revenue is units times the current price. The table has no order; readers
    sort by units.
    """
    catalogue = products.select("product_id", "title", "category", "price")
    return (product_totals(lines).join(catalogue, "product_id", "left")
            .select("product_id", "total_quantity_sold", "total_orders", "title", "category", "price",
                    X.round_money(X.line_total("total_quantity_sold", "price")).alias("total_revenue")))


def category_revenue(priced: DataFrame) -> DataFrame:
    """Per title-cased category (NULL for unknown products): revenue, units, distinct orders.

    An order counts in every category it touches, so ``total_orders`` is not
    additive.
    """
    return (priced.groupBy("category")
            .agg(X.round_money(F.sum("line_total")).alias("total_revenue"),
                 F.sum("quantity").alias("total_units_sold"),
                 F.count_distinct("order_id").alias("total_orders")))


def _stored_product_copies(products: DataFrame, *keys: str) -> DataFrame:
    """Per product (and ``keys``): stored row count and the sum of their prices."""
    return (products.groupBy("product_id", *keys)
            .agg(F.count(F.lit(1)).alias("_copies"), F.sum("price").alias("_price_sum")))


def _pair_measures(lines: DataFrame, copies: DataFrame) -> DataFrame:
    # A line meets every stored row of its product; one without any is kept
    # once, unpriced. Summing over those pairs equals multiplying by the copy
    # count and the summed price. The pairs are dealt by order before distinct orders
    # are counted, so that a task holds its share of the orders only, not one entry
    # for nearly every line that it read.
    joined = lines.join(copies, "product_id", "left")
    return joined.repartition("order_id").select(
        "*",
        (F.col("quantity") * F.coalesce(F.col("_copies"), F.lit(1))).alias("_units"),
        (F.col("quantity") * F.col("_price_sum")).alias("_revenue"),
    )


def customer_revenue_all_loads(all_lines: DataFrame, all_products: DataFrame) -> DataFrame:
    """Customer revenue over every stored copy of carts and products (the every-copy formulas).

    With N identical copies of both feeds, items and revenue grow N-squared
    while distinct orders stay right.
    """
    pairs = _pair_measures(all_lines, _stored_product_copies(all_products))
    return (pairs.groupBy("customer_id")
            .agg(F.count_distinct("order_id").alias("total_orders"),
                 F.sum("_units").alias("total_items"),
                 X.round_money(F.sum("_revenue")).cast("decimal(38,2)").alias("total_revenue")))


def category_revenue_all_loads(all_lines: DataFrame, all_products: DataFrame) -> DataFrame:
    """Category revenue over every stored copy of carts and products (the every-copy formulas)."""
    pairs = _pair_measures(all_lines, _stored_product_copies(all_products, "category"))
    return (pairs.groupBy("category")
            .agg(X.round_money(F.sum("_revenue")).cast("decimal(38,2)").alias("total_revenue"),
                 F.sum("_units").alias("total_units_sold"),
                 F.count_distinct("order_id").alias("total_orders")))


def popular_products_all_loads(all_lines: DataFrame, all_products: DataFrame) -> DataFrame:
    """Product totals over every stored line copy, matched to every stored product row.

    A product stored N times yields N rows, one per stored catalogue row.
    """
    stored = all_products.select("product_id", "title", "category", "price")
    return (product_totals(all_lines).join(stored, "product_id", "left")
            .select("product_id", "total_quantity_sold", "total_orders", "title", "category", "price",
                    X.round_money(X.line_total("total_quantity_sold", "price")).alias("total_revenue")))


def totals_reconciliation(customers: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Total units and revenue of each gold table; the three rows must agree."""
    def one(df: DataFrame, name: str, units: str) -> DataFrame:
        return df.agg(F.lit(name).alias("table_name"),
                      F.sum(units).alias("total_units"),
                      F.sum("total_revenue").cast("decimal(38,2)").alias("total_revenue"))

    return (one(customers, "gold/customer_revenue", "total_items")
            .unionByName(one(products, "gold/popular_products", "total_quantity_sold"))
            .unionByName(one(categories, "gold/category_revenue", "total_units_sold")))
