"""Sales reports over the latest cart snapshots.

Inputs are the latest cart lines, the priced lines (``order_lines_priced``),
the current catalogue and customer list, or a gold table. Every aggregate
groups by its report key with map-side partial aggregation; distinct counts
are exact unless the report is explicitly approximate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlake import schemas
from cartlake.functions import expressions as X

# Relative standard deviation asked of the HyperLogLog++ sketch behind
# approximate distinct counts: 1% keeps every estimate well within 5%.
APPROX_DISTINCT_RSD = 0.01
# Accuracy of approximate percentiles: rank error at most 1/accuracy of the rows.
PERCENTILE_ACCURACY = 10_000


def _revenue_measures(distinct_customers: bool = False) -> list:
    cols = [X.round_money(F.sum("line_total")).cast("decimal(38,2)").alias("revenue"),
            F.sum("quantity").alias("units"),
            F.count_distinct("order_id").alias("orders")]
    if distinct_customers:
        cols.append(F.count_distinct("customer_id").alias("customers"))
    return cols


def revenue_by_month(priced: DataFrame) -> DataFrame:
    """Revenue, units and distinct orders per UTC order year and month (NULL month for bad dates)."""
    return priced.groupBy("order_year", "order_month").agg(*_revenue_measures())


def category_revenue_by_month(priced: DataFrame) -> DataFrame:
    """Revenue, units and distinct orders per category and UTC order month."""
    return priced.groupBy("category", "order_year", "order_month").agg(*_revenue_measures())


def revenue_by_price_band(priced: DataFrame) -> DataFrame:
    """Revenue, units and distinct orders per price band; unknown products form the NULL band."""
    return priced.groupBy("price_category").agg(*_revenue_measures())


def daily_orders(priced: DataFrame) -> DataFrame:
    """Per UTC order day: distinct orders and customers, units and revenue."""
    return (priced.withColumn("order_day", X.utc_date("order_date"))
            .groupBy("order_day")
            .agg(F.count_distinct("order_id").alias("orders"),
                 F.count_distinct("customer_id").alias("customers"),
                 F.sum("quantity").alias("units"),
                 X.round_money(F.sum("line_total")).cast("decimal(38,2)").alias("revenue")))


def category_customer_counts(priced: DataFrame) -> DataFrame:
    """Per category: exact distinct customers and orders."""
    return (priced.groupBy("category")
            .agg(F.count_distinct("customer_id").alias("customers"),
                 F.count_distinct("order_id").alias("orders")))


def approx_category_customers(priced: DataFrame, rsd: float = APPROX_DISTINCT_RSD) -> DataFrame:
    """Per category: distinct customers estimated with a mergeable HyperLogLog++ sketch.

    The sketch is fixed-size per group, so the estimate costs one partial
    aggregate per partition instead of shuffling every customer id.
    """
    return (priced.groupBy("category")
            .agg(F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_customers")))


def cart_units_percentiles(lines: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile of units per cart.

    Carts whose quantities are all NULL are left out. The percentiles come from
    a mergeable quantile sketch and are always units of real carts.
    """
    units = (lines.groupBy("order_id").agg(F.sum("quantity").alias("units"))
             .where(F.col("units").isNotNull()))
    q = F.percentile_approx("units", [0.5, 0.9, 0.99], accuracy)
    return (units.agg(F.count(F.lit(1)).alias("carts"), q.alias("_q"))
            .select("carts", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def product_share_of_category(priced: DataFrame) -> DataFrame:
    """Each product's share of its category's revenue, for lines with a category.

    Product revenue is aggregated first; category totals (one row per
    category) are then joined back, so no task has to hold a whole category.
    """
    per_product = (priced.where(F.col("category").isNotNull())
                   .groupBy("category", "product_id")
                   .agg(F.sum("line_total").cast("decimal(38,2)").alias("product_revenue")))
    totals = (per_product.groupBy("category")
              .agg(F.sum("product_revenue").cast("decimal(38,2)").alias("category_revenue")))
    with_total = per_product.join(totals, "category")
    share = F.when(F.col("category_revenue") != 0,
                   F.col("product_revenue").cast("double") / F.col("category_revenue").cast("double"))
    return with_total.select("category", "product_id", "product_revenue", "category_revenue",
                             share.alias("share"))


def product_pair_counts(lines: DataFrame) -> DataFrame:
    """Market-basket counts: carts holding both products of each pair.

    Each cart's distinct products are paired inside the cart (``product_a <
    product_b``) and the pairs are counted with a partial aggregate. Work is
    proportional to the number of pairs, i.e. to the output. Copies of a line
    collapse map-side before any shuffle; the de-duplicated baskets are
    distributed by cart once, and both sides of the self join reuse that
    exchange instead of recomputing the cart lines.
    """
    basket = lines.select("order_id", "product_id").distinct().repartition("order_id")
    a = basket.select("order_id", F.col("product_id").alias("product_a"))
    b = basket.select("order_id", F.col("product_id").alias("product_b"))
    pairs = a.join(b, "order_id").where(F.col("product_a") < F.col("product_b"))
    return pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("carts"))


def orders_with_unknown_products(priced: DataFrame) -> DataFrame:
    """Carts with lines for products missing from the catalogue, and how much is unpriced.

    Every product of the catalogue has a price band, so a line without one is of an unknown product.
    """
    flagged = priced.withColumn("_unknown", F.col("price_category").isNull())
    return (flagged.groupBy("order_id")
            .agg(F.max("customer_id").alias("customer_id"),
                 F.count(F.lit(1)).alias("lines"),
                 F.count(F.when(F.col("_unknown"), 1)).alias("unknown_lines"),
                 F.sum(F.when(F.col("_unknown"), F.col("quantity"))).alias("unknown_units"))
            .where(F.col("unknown_lines") > 0))


def products_never_sold(catalogue: DataFrame, lines: DataFrame) -> DataFrame:
    """Current products that appear in no latest cart line."""
    sold = lines.select("product_id").distinct()
    return (catalogue.join(sold, "product_id", "left_anti")
            .select("product_id", "title", "category", "price", "price_category"))


def customers_without_orders(customers: DataFrame, lines: DataFrame) -> DataFrame:
    """Current customers with no latest cart line.

    Customer ids of the lines are made distinct first, so a very active account
    reaches the anti join as one row per partition, not as all its lines.
    """
    buyers = lines.select("customer_id").distinct()
    return (customers.join(buyers, "customer_id", "left_anti")
            .select("customer_id", "full_name", "email", "city"))


def customer_first_last_order(lines: DataFrame) -> DataFrame:
    """Per customer: first and last order time, distinct orders and dated orders."""
    return (lines.groupBy("customer_id")
            .agg(F.min("order_date").alias("first_order_at"),
                 F.max("order_date").alias("last_order_at"),
                 F.count_distinct("order_id").alias("orders"),
                 F.count_distinct(F.when(F.col("order_date").isNotNull(), F.col("order_id")))
                 .alias("dated_orders")))


def price_rating_matrix(catalogue: DataFrame) -> DataFrame:
    """Current products per (price band, rating band)."""
    return (catalogue.groupBy("price_category", "rating_category")
            .agg(F.count(F.lit(1)).alias("products")))


def email_validity_summary(customers: DataFrame) -> DataFrame:
    """Current customers per email flag value (true, false, NULL)."""
    return customers.groupBy("is_valid_email").agg(F.count(F.lit(1)).alias("customers"))


def customer_revenue_profile(revenue: DataFrame, customers: DataFrame) -> DataFrame:
    """Customer revenue beside the current customer record (name, city, email flag)."""
    profile = customers.select("customer_id", "full_name", "city", "is_valid_email")
    return (revenue.join(profile, "customer_id", "left")
            .select("customer_id", "full_name", "city", "is_valid_email",
                    "total_orders", "total_items", "total_revenue"))


def revenue_by_city(profile: DataFrame) -> DataFrame:
    """Paying customers, orders and revenue per customer city (NULL for unknown)."""
    return (profile.groupBy("city")
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.sum("total_orders").alias("orders"),
                 F.sum("total_revenue").cast("decimal(38,2)").alias("revenue")))


def revenue_inflation_check(latest: DataFrame, all_loads: DataFrame) -> DataFrame:
    """Latest-snapshot revenue against revenue over every stored copy, per customer."""
    a = all_loads.select("customer_id", F.col("total_revenue").alias("all_loads_revenue"))
    joined = latest.select("customer_id", F.col("total_revenue").alias("latest_revenue")).join(
        a, "customer_id", "left")
    factor = F.when(F.col("latest_revenue") != 0,
                    F.col("all_loads_revenue").cast("double") / F.col("latest_revenue").cast("double"))
    return joined.select("customer_id", "latest_revenue", "all_loads_revenue", factor.alias("factor"))


def ranked_top(df: DataFrame, n: int, order: list, rank_first: bool = False) -> DataFrame:
    """The first ``n`` rows in ``order`` with a 1-based ``rank``.

    The limit runs first (a top-k per partition, then a merge of k rows), so
    the ranking window sees only ``n`` rows.
    """
    top = df.orderBy(*order).limit(n)
    rank = F.row_number().over(Window.orderBy(*order)).alias("rank")
    if rank_first:
        return top.select(rank, *df.columns)
    return top.select(*df.columns, rank)


def top_products(popular: DataFrame, n: int = 5) -> DataFrame:
    """Best-selling products by units; NULL units last, ties by product id."""
    return ranked_top(popular, n, [F.desc_nulls_last("total_quantity_sold"), F.asc("product_id")])


def top_categories(categories: DataFrame, n: int = 5) -> DataFrame:
    """Highest-revenue categories; NULL revenue last, ties by category with NULL last."""
    return ranked_top(categories, n, [F.desc_nulls_last("total_revenue"), F.asc_nulls_last("category")])


def top_customers(revenue: DataFrame, n: int = 10) -> DataFrame:
    """Customers with the highest revenue (NULL revenue excluded), ties by customer id."""
    return ranked_top(revenue.where(F.col("total_revenue").isNotNull()), n,
                      [F.desc("total_revenue"), F.asc("customer_id")], rank_first=True)


def customer_recency_frequency(priced: DataFrame, as_of) -> DataFrame:
    """Per customer: recency, frequency and revenue as of a point in time.

    ``as_of`` is a timestamp value or column (the jobs use the time of the
    newest load). ``days_since_last_order`` is whole days from the latest
    order time; ``orders_30d`` / ``orders_90d`` count distinct orders placed in
    the 30 / 90 days up to ``as_of``; ``revenue_90d`` sums their line totals.
    Orders with unparseable times count only in ``orders`` and ``revenue``.
    """
    at = as_of if isinstance(as_of, Column) else F.lit(as_of)
    age_days = (F.unix_micros(at) - F.unix_micros("order_date")) / F.lit(86_400_000_000)

    def within(days: int) -> Column:
        return (age_days >= 0) & (age_days < days)

    return (priced.groupBy("customer_id")
            .agg(F.max("order_date").alias("last_order_at"),
                 F.count_distinct("order_id").alias("orders"),
                 F.count_distinct(F.when(within(30), F.col("order_id"))).alias("orders_30d"),
                 F.count_distinct(F.when(within(90), F.col("order_id"))).alias("orders_90d"),
                 F.sum("line_total").cast("decimal(38,2)").alias("revenue"),
                 F.sum(F.when(within(90), F.col("line_total"))).cast("decimal(38,2)").alias("revenue_90d"))
            .select("customer_id", "last_order_at",
                    F.floor((F.unix_micros(at) - F.unix_micros("last_order_at")) / F.lit(86_400_000_000))
                    .cast("bigint").alias("days_since_last_order"),
                    "orders", "orders_30d", "orders_90d", "revenue", "revenue_90d"))


def category_price_drift(silver_products: DataFrame) -> DataFrame:
    """Per category and load: distinct products, median and mean price.

    Each distinct pair of product and price counts once in a load. Missing
    prices are skipped, and both figures are NULL when none is left.
    """
    pairs = silver_products.select("category", "load_id", "product_id", "price").distinct()
    return (pairs.groupBy("category", "load_id")
            .agg(F.count_distinct("product_id").alias("products"),
                 F.median("price").cast("double").alias("median_price"),
                 (F.sum("price").cast("double") / F.count("price")).alias("mean_price")))


def removed_carts_revenue(priced: DataFrame, carts: DataFrame) -> DataFrame:
    """Carts that the newest load no longer delivers, with their units and revenue.

    ``carts`` are the cart records of all loads; a cart is still delivered if the
    newest load has any record with its id, with or without lines.
    """
    seen = (carts.select(X.load_stamp(schemas.SOURCE_FILE).alias("load_id"), F.col("id").alias("order_id"))
            .groupBy("order_id").agg(F.max("load_id").alias("last_load_id")))
    newest = seen.agg(F.max("last_load_id").alias("newest_load_id"))
    # Carts known only from records without a stamp count as the oldest.
    removed = (seen.join(F.broadcast(newest), F.coalesce("last_load_id", F.lit("")) < F.col("newest_load_id"))
               .select("order_id", "last_load_id"))
    totals = priced.groupBy("order_id").agg(
        F.max("customer_id").alias("customer_id"), F.sum("quantity").alias("units"),
        F.sum("line_total").cast("decimal(38,2)").alias("revenue"))
    return totals.join(removed, "order_id").select("order_id", "customer_id", "last_load_id", "units", "revenue")


def customer_cohort_retention(lines: DataFrame) -> DataFrame:
    """Of the customers who first ordered in a month, how many order in each month from then on.

    Months are UTC calendar months; lines without an order time are left out.
    Lines shrink to one row per customer and month before anything else.
    """
    month = F.col("order_year") * 12 + F.col("order_month") - 1
    active = lines.where("order_date is not null").select("customer_id", month.alias("month")).distinct()
    first = active.groupBy("customer_id").agg(F.min("month").alias("cohort"))
    counts = active.join(first, "customer_id").groupBy("cohort", "month").agg(F.count("*").alias("customers"))
    size = F.max(F.when(F.col("month") == F.col("cohort"), F.col("customers"))).over(Window.partitionBy("cohort"))
    return (counts.withColumn("cohort_size", size)
            .select(F.floor(F.col("cohort") / 12).cast("int").alias("cohort_year"),
                    (F.col("cohort") % 12 + 1).cast("int").alias("cohort_month"),
                    (F.col("month") - F.col("cohort")).cast("int").alias("months_since"),
                    "customers", "cohort_size", (F.col("customers") / F.col("cohort_size")).alias("retention")))
