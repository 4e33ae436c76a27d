"""Runnable jobs over a folder of source tables.

Every function takes ``(spark, source_dir)`` and returns a DataFrame. Jobs
that the lake runs as streams (bronze, silver, the layer runs) really stream:
they write into a fresh lake root under the cluster's shared checkpoint
folder and return the resulting table. Gold jobs overwrite their gold table
and return it. Reports compute straight from the source tables in batch with
the same transforms.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake import schemas
from cartlake.functions import expressions as X
from cartlake.operators import (activity, bronze, changes, charges, drift, gold, history, quality, recommendations, reports,
                                restatement, snapshots)
from cartlake.plans import layers, maintenance
from cartlake.plans.inputs import RECORD_TABLES, Inputs, table_path
from cartlake.plans.lake import Lake, scratch_lake
from cartlake.sources import feeds, fs, landing
from cartlake.streaming import MissingCheckpointError, append_stream


def record_sources(source_dir: str) -> dict[str, layers.FeedSource]:
    """The three record tables of a source folder as stream sources."""
    return {feed: layers.FeedSource(table_path(source_dir, name), fmt="parquet")
            for feed, name in RECORD_TABLES.items()}


def landed_sources(lake: Lake) -> dict[str, layers.FeedSource]:
    """The three feeds as the landing job leaves them in a lake."""
    return {feed: layers.FeedSource(lake.landing, fmt="landed") for feed in RECORD_TABLES}


def _write_gold(spark: SparkSession, df: DataFrame, table: str, purpose: str) -> DataFrame:
    lake = scratch_lake(spark, purpose)
    df.write.mode("overwrite").format(lake.fmt).save(lake.table(table))
    return feeds.read_table(spark, lake.table(table), fmt=lake.fmt)


def _streamed(spark: SparkSession, source_dir: str, feed: str, layer: str) -> tuple[Lake, DataFrame]:
    lake = scratch_lake(spark, f"{layer}-{feed}")
    layers.bronze_layer(spark, record_sources(source_dir), lake, [feed])
    if layer == "silver":
        layers.silver_layer(spark, lake, [feed])
    return lake, feeds.read_table(spark, lake.table(f"{layer}/{feed}"), fmt=lake.fmt)


# ---- bronze and silver tables, streamed -------------------------------------------------

def bronze_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cart lines appended by streaming the carts feed into bronze/orders."""
    _, table = _streamed(spark, source_dir, "orders", "bronze")
    return table.select(*schemas.BRONZE_ORDERS_COLUMNS)


def bronze_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flattened user records streamed into bronze/customers."""
    _, table = _streamed(spark, source_dir, "customers", "bronze")
    return table.select(*schemas.BRONZE_CUSTOMERS_COLUMNS)


def bronze_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flattened product records streamed into bronze/products."""
    _, table = _streamed(spark, source_dir, "products", "bronze")
    return table.select(*schemas.BRONZE_PRODUCTS_COLUMNS)


def silver_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean order lines streamed from bronze/orders into silver/orders."""
    _, table = _streamed(spark, source_dir, "orders", "silver")
    return table.select(*schemas.SILVER_ORDERS_COLUMNS)


def silver_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean customers streamed from bronze/customers into silver/customers."""
    _, table = _streamed(spark, source_dir, "customers", "silver")
    return table.select(*schemas.SILVER_CUSTOMERS_COLUMNS)


def silver_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean products streamed from bronze/products into silver/products."""
    _, table = _streamed(spark, source_dir, "products", "silver")
    return table.select(*schemas.SILVER_PRODUCTS_COLUMNS)


# ---- snapshots ---------------------------------------------------------------------------

def cart_lines_positioned(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bronze cart lines with load stamp and position in the cart."""
    return Inputs(spark, source_dir).positioned_lines()


def latest_cart_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver order lines of each cart's newest stored snapshot."""
    return Inputs(spark, source_dir).latest_lines()


def latest_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """The current catalogue, one row per product from its newest load."""
    return Inputs(spark, source_dir).catalogue().select(
        "product_id", "load_id", *snapshots.LATEST_PRODUCT_COLUMNS)


def latest_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The current customer list, one row per customer from its newest load."""
    return Inputs(spark, source_dir).customers().select(
        "customer_id", "load_id", *snapshots.LATEST_CUSTOMER_COLUMNS)


def order_lines_priced(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest cart lines with catalogue price, category and exact line total."""
    return Inputs(spark, source_dir).priced_lines()


# ---- gold tables ---------------------------------------------------------------------------

def _gold_latest(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    inputs = Inputs(spark, source_dir)
    return layers.latest_gold(inputs.priced_lines(), inputs.catalogue())


def _gold_all(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    inputs = Inputs(spark, source_dir)
    return layers.gold_frames(inputs.silver("orders"), inputs.silver("products"), "all")


def gold_customer_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer revenue over the latest cart snapshots, written to gold/customer_revenue."""
    table = "gold/customer_revenue"
    return _write_gold(spark, _gold_latest(spark, source_dir)[table], table, "gold-customer-revenue")


def gold_popular_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per product units, orders and revenue, written to gold/popular_products."""
    table = "gold/popular_products"
    return _write_gold(spark, _gold_latest(spark, source_dir)[table], table, "gold-popular-products")


def gold_category_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per category revenue, units and orders, written to gold/category_revenue."""
    table = "gold/category_revenue"
    return _write_gold(spark, _gold_latest(spark, source_dir)[table], table, "gold-category-revenue")


def gold_customer_revenue_all_loads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer revenue over every stored snapshot copy, where repeated loads multiply the totals."""
    return _gold_all(spark, source_dir)["gold/customer_revenue"]


def gold_popular_products_all_loads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Popular products over every stored copy, one row per stored product row."""
    return _gold_all(spark, source_dir)["gold/popular_products"]


def gold_category_revenue_all_loads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Category revenue over every stored copy of carts and products."""
    return _gold_all(spark, source_dir)["gold/category_revenue"]


def gold_totals_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total units and revenue of each gold table; the rows must agree."""
    inputs, lake = Inputs(spark, source_dir), scratch_lake(spark, "reconciliation")
    priced = fs.written(inputs.priced_lines(), lake.table("priced_lines"))  # all three tables read them
    g = layers.latest_gold(priced, inputs.catalogue())
    return gold.totals_reconciliation(g["gold/customer_revenue"], g["gold/popular_products"],
                                      g["gold/category_revenue"])


def revenue_inflation_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest-snapshot against every-copy revenue per customer."""
    return reports.revenue_inflation_check(_gold_latest(spark, source_dir)["gold/customer_revenue"],
                                           _gold_all(spark, source_dir)["gold/customer_revenue"])


# ---- previews and rankings ---------------------------------------------------------------

def top_products_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five best-selling products by units."""
    return reports.top_products(_gold_latest(spark, source_dir)["gold/popular_products"])


def top_categories_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five highest-revenue categories."""
    return reports.top_categories(_gold_latest(spark, source_dir)["gold/category_revenue"])


def customer_revenue_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    """Any five rows of customer revenue, as a refresh shows them."""
    return _gold_latest(spark, source_dir)["gold/customer_revenue"].limit(5)


def top_customers_by_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten customers with the highest revenue."""
    return reports.top_customers(_gold_latest(spark, source_dir)["gold/customer_revenue"])


# ---- sales reports -----------------------------------------------------------------------

def revenue_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, units and distinct orders per UTC order year and month."""
    return reports.revenue_by_month(Inputs(spark, source_dir).priced_lines())


def category_revenue_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, units and distinct orders per category and UTC order month."""
    return reports.category_revenue_by_month(Inputs(spark, source_dir).priced_lines())


def daily_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct orders and customers, units and revenue per UTC order day."""
    return reports.daily_orders(Inputs(spark, source_dir).priced_lines())


def revenue_by_price_band(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, units and distinct orders per product price band."""
    return reports.revenue_by_price_band(Inputs(spark, source_dir).priced_lines())


def category_customer_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact distinct customers and orders per category."""
    return reports.category_customer_counts(Inputs(spark, source_dir).priced_lines())


def approx_category_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sketch-based distinct customers per category, within 5% of exact."""
    return reports.approx_category_customers(Inputs(spark, source_dir).priced_lines())


def product_share_of_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each product's share of its category's revenue."""
    return reports.product_share_of_category(Inputs(spark, source_dir).priced_lines())


def cart_units_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of units per cart."""
    return reports.cart_units_percentiles(Inputs(spark, source_dir).latest_lines())


def product_pair_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Market-basket counts: carts holding both products of each pair."""
    return reports.product_pair_counts(Inputs(spark, source_dir).latest_lines())


def customer_first_last_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer: first and last order time and distinct orders."""
    return reports.customer_first_last_order(Inputs(spark, source_dir).latest_lines())


def customer_recency_frequency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer: days since last order, orders in 30 / 90 days, revenue, as of the newest load."""
    inputs = Inputs(spark, source_dir)
    # One value: the time of the newest load, so the report does not depend on the wall clock.
    newest = inputs.records("orders").agg(F.max(X.load_stamp(schemas.SOURCE_FILE))).first()[0]
    return reports.customer_recency_frequency(inputs.priced_lines(), X.stamp_time(F.lit(newest)))


def orders_with_unknown_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Carts with lines for products missing from the catalogue."""
    return reports.orders_with_unknown_products(Inputs(spark, source_dir).priced_lines())


def products_never_sold(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current catalogue products that no latest cart holds."""
    inputs = Inputs(spark, source_dir)
    return reports.products_never_sold(inputs.catalogue(), inputs.latest_lines())


def price_rating_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current products per price band and rating band."""
    return reports.price_rating_matrix(Inputs(spark, source_dir).catalogue())


def email_validity_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current customers per email flag (with @, without, none)."""
    return reports.email_validity_summary(Inputs(spark, source_dir).customers())


def customers_without_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current customers without any latest cart line."""
    inputs = Inputs(spark, source_dir)
    return reports.customers_without_orders(inputs.customers(), inputs.latest_lines())


def customer_revenue_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer revenue beside name, city and email flag."""
    inputs = Inputs(spark, source_dir)
    return reports.customer_revenue_profile(_gold_latest(spark, source_dir)["gold/customer_revenue"],
                                            inputs.customers())


def revenue_by_city(spark: SparkSession, source_dir: str) -> DataFrame:
    """Paying customers, orders and revenue per customer city."""
    return reports.revenue_by_city(customer_revenue_profile(spark, source_dir))


def customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many customers of each first-order month order again in later months."""
    return reports.customer_cohort_retention(Inputs(spark, source_dir).latest_lines())


def category_revenue_backfill(spark: SparkSession, source_dir: str) -> DataFrame:
    """What the category revenue table showed after each load, written beside the gold tables."""
    inputs = Inputs(spark, source_dir)
    history = restatement.category_revenue_history(inputs.records("orders"), inputs.silver("products"))
    return _write_gold(spark, history, "gold/category_revenue_history", "category-history")


def revenue_restatement_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per order month at current prices beside that at the prices valid when the carts arrived."""
    inputs = Inputs(spark, source_dir)
    return restatement.revenue_restatement(inputs.priced_lines(), inputs.records("orders"), inputs.silver("products"))


def removed_carts_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Carts that the newest load no longer holds but gold still counts."""
    inputs = Inputs(spark, source_dir)
    return reports.removed_carts_revenue(inputs.priced_lines(), inputs.records("orders"))


def category_price_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Median and mean price of each category in each load."""
    return reports.category_price_drift(Inputs(spark, source_dir).silver("products"))


def _purchases(spark: SparkSession, source_dir: str, purpose: str) -> tuple[DataFrame, DataFrame, str]:
    inputs, work = Inputs(spark, source_dir), scratch_lake(spark, purpose).root
    catalogue = fs.written(inputs.catalogue().select("product_id"), f"{work}/catalogue")
    return fs.written(recommendations.purchases(inputs.latest_lines(), catalogue), f"{work}/bought"), catalogue, work


def product_recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten catalogue products for each customer that the customer has not bought, learned from all purchases."""
    return recommendations.recommend(*_purchases(spark, source_dir, "recommendations"))


def recommendation_hit_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often recommendations hit purchases held back from learning, beside random products."""
    return recommendations.hit_rates(*_purchases(spark, source_dir, "hit-rates"))


def charged_revenue_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each order's revenue at the prices charged, and whether the charges fit the cart, written as a gold table."""
    inputs = Inputs(spark, source_dir)
    booked = charges.charged_revenue(inputs.table("charged_lines"), inputs.latest_lines())
    return _write_gold(spark, booked, "gold/charged_revenue", "charges")


def rolling_active_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """About how many customers ordered per category in the 90 days up to each month's end, from stored daily sketches."""
    daily = activity.daily_customers(Inputs(spark, source_dir).priced_lines())
    return activity.rolling_customers(_write_gold(spark, daily, "gold/daily_customers", "activity"))


# ---- feed quality and change tracking ----------------------------------------------------

def quarantine_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bronze order lines silver drops, with the first missing key, streamed beside silver/orders."""
    lake, _ = _streamed(spark, source_dir, "orders", "silver")
    return feeds.read_table(spark, lake.table(layers.QUARANTINE_TABLE), fmt=lake.fmt).select(
        *quality.QUARANTINE_COLUMNS)


def feed_key_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per feed and load: bronze rows and rows dropped for a missing key."""
    inputs = Inputs(spark, source_dir)
    return quality.feed_key_rejects({f: inputs.bronze(f) for f in RECORD_TABLES},
                                    {f: inputs.records(f) for f in RECORD_TABLES})


def unparseable_order_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw order-date texts that do not parse, with carts and records."""
    return quality.unparseable_order_dates(Inputs(spark, source_dir).records("orders"))


def category_normalization(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw category spellings, their title-cased form and product counts."""
    return quality.category_normalization(Inputs(spark, source_dir).records("products"))


def load_volume_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per feed and load: records, distinct and NULL ids, exact duplicates."""
    inputs = Inputs(spark, source_dir)
    return quality.load_volume_report({f: inputs.raw_records(f) for f in RECORD_TABLES})


def price_change_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every load at which a product's price changed, with old and new price."""
    return changes.price_change_log(Inputs(spark, source_dir).silver("products"))


def cart_changes_by_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per load: carts new, removed, changed and unchanged."""
    return changes.cart_changes_by_load(Inputs(spark, source_dir).records("orders", with_version=True))


def late_arriving_carts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Carts first delivered in a load later than their order time warrants."""
    return changes.late_arriving_carts(Inputs(spark, source_dir).records("orders"))


def customer_address_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Runs of loads with an unchanged customer address (SCD type 2)."""
    return changes.customer_address_history(Inputs(spark, source_dir).silver("customers"))


# ---- landing of fetched bodies -----------------------------------------------------------

def _responses(spark: SparkSession, source_dir: str) -> DataFrame:
    return Inputs(spark, source_dir).table("api_responses")


def _new_responses(spark: SparkSession, source_dir: str) -> DataFrame:
    return feeds.stream_responses(spark, table_path(source_dir, "api_responses"))


def land_api_payloads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land every JSON-array body as NDJSON files and return the landed records."""
    lake = scratch_lake(spark, "landing")
    landing.land(_new_responses(spark, source_dir), lake.landing)
    return feeds.read_landed_records(spark, lake.landing).select("response_id", "entity", "element_index", "record")


def rejected_payloads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fetched bodies that cannot be landed, with the reason."""
    return landing.rejected_payloads(_responses(spark, source_dir))


def schema_drift_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fields that fetched records hold undeclared or with another type, per feed and hour."""
    return drift.schema_drift(landing.land_payloads(_responses(spark, source_dir)))


def rejected_payload_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rejected fetched bodies per entity and reason, for monitoring the fetches."""
    return landing.rejected_counts(_responses(spark, source_dir))


def parse_cart_payloads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed cart records read with the declared cart schema."""
    landed = landing.land_payloads(_responses(spark, source_dir))
    return landing.parse_records(landed, "orders").select(
        "response_id", "element_index", "id", "userId", "date", "products")


def parse_user_payloads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed user records parsed and flattened as bronze does; password never leaves."""
    landed = landing.land_payloads(_responses(spark, source_dir))
    parsed = landing.parse_records(landed, "customers").withColumn(schemas.SOURCE_FILE, F.lit(None))
    return (bronze.bronze_customers(parsed, carry=["response_id", "element_index"])
            .select("response_id", "element_index", *schemas.BRONZE_CUSTOMERS_COLUMNS))


def parse_product_payloads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed product records parsed and flattened as bronze does."""
    landed = landing.land_payloads(_responses(spark, source_dir))
    parsed = landing.parse_records(landed, "products").withColumn(schemas.SOURCE_FILE, F.lit(None))
    return (bronze.bronze_products(parsed, carry=["response_id", "element_index"])
            .select("response_id", "element_index", *schemas.BRONZE_PRODUCTS_COLUMNS))


def api_to_bronze_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land fetched cart bodies, stream the landed files and append bronze order lines."""
    lake = scratch_lake(spark, "api-intake")
    landing.land(_new_responses(spark, source_dir).where(F.col("entity") == "orders"), lake.landing)
    layers.bronze_layer(spark, landed_sources(lake), lake, ["orders"])
    return feeds.read_table(spark, lake.table("bronze/orders"), fmt=lake.fmt).select(
        *schemas.BRONZE_ORDERS_COLUMNS)


def api_to_gold_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land all fetched bodies, bring the nine lake tables up to date and return customer revenue.

    Pages overlap: of a cart's or product's records the one fetched last counts.
    """
    lake = scratch_lake(spark, "api-to-gold")
    landing.land(_new_responses(spark, source_dir), lake.landing)
    layers.refresh(spark, landed_sources(lake), lake)
    return feeds.read_table(spark, lake.table("gold/customer_revenue"), fmt=lake.fmt)


# ---- commit history ----------------------------------------------------------------------

def _commits(spark: SparkSession, source_dir: str) -> DataFrame:
    return Inputs(spark, source_dir).table("table_commits")


def latest_commits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest version, time and operation of the nine tables of every lake root."""
    return history.latest_commits(_commits(spark, source_dir))


def table_version_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per table: commits, version range, gaps, first and last commit time."""
    return history.table_version_history(_commits(spark, source_dir))


def stream_restarts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per streamed table: streaming commits, query ids and restarts."""
    return history.stream_restarts(_commits(spark, source_dir))


def table_freshness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per table: last commit time and lag behind its root's newest table."""
    return history.table_freshness(_commits(spark, source_dir))


def rows_written_per_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per table and UTC day: commits, rows and files written."""
    return history.rows_written_per_day(_commits(spark, source_dir))


# ---- layer runs and refreshes ------------------------------------------------------------

def bronze_layer_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Drain the three feeds into bronze from an empty lake; rows per bronze table."""
    lake = scratch_lake(spark, "bronze-run")
    layers.bronze_layer(spark, record_sources(source_dir), lake)
    return layers.table_row_counts(spark, lake, schemas.BRONZE_TABLES)


def silver_layer_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bronze, then stream new bronze rows into silver; rows per silver table."""
    lake = scratch_lake(spark, "silver-run")
    layers.bronze_layer(spark, record_sources(source_dir), lake)
    layers.silver_layer(spark, lake)
    return layers.table_row_counts(spark, lake, schemas.SILVER_TABLES)


def gold_layer_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bronze and silver, then recompute and replace the gold tables; rows per gold table."""
    lake = scratch_lake(spark, "gold-run")
    layers.bronze_layer(spark, record_sources(source_dir), lake)
    layers.silver_layer(spark, lake)
    layers.gold_layer(spark, lake)
    return layers.table_row_counts(spark, lake, schemas.GOLD_TABLES)


def hourly_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full refresh of all nine tables from an empty lake; rows per table."""
    lake = scratch_lake(spark, "refresh")
    layers.refresh(spark, record_sources(source_dir), lake)
    return layers.table_row_counts(spark, lake, schemas.LAKE_TABLES)


def lake_version_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh an empty lake, then report its tables' versions and their logged and stored rows."""
    lake = scratch_lake(spark, "versions")
    layers.refresh(spark, record_sources(source_dir), lake)
    return layers.version_report(spark, lake)


def refresh_rerun_no_new_input(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh twice with the same checkpoints and no new input; rows before and after."""
    lake = scratch_lake(spark, "rerun")
    sources = record_sources(source_dir)
    layers.refresh(spark, sources, lake)
    # Nine counts, taken before the second run changes the tables.
    counts_before = [(r["table_name"], r["row_count"]) for r in
                     layers.table_row_counts(spark, lake, schemas.LAKE_TABLES).collect()]
    layers.refresh(spark, sources, lake)
    after = layers.table_row_counts(spark, lake, schemas.LAKE_TABLES)
    before = spark.createDataFrame(counts_before, "table_name string, rows_before bigint")
    return before.join(after.withColumnRenamed("row_count", "rows_after"), "table_name")


def withdraw_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh over all loads, withdraw the newest one and refresh again; rows before and after.

    The newest load is that of the latest stamp in any of the three feeds.
    """
    lake = scratch_lake(spark, "withdrawal")
    sources = record_sources(source_dir)
    layers.refresh(spark, sources, lake)
    counts_before = [(r["table_name"], r["row_count"]) for r in
                     layers.table_row_counts(spark, lake, schemas.LAKE_TABLES).collect()]
    stamps = [feeds.read_table(spark, lake.table(t)).agg(F.max("load_id")).first()[0] for t in schemas.BRONZE_TABLES]
    if newest := max((s for s in stamps if s), default=None):
        maintenance.withdraw_load(spark, lake, newest)
        layers.refresh(spark, sources, lake)
    before = spark.createDataFrame(counts_before, "table_name string, rows_before bigint")
    after = layers.table_row_counts(spark, lake, schemas.LAKE_TABLES)
    return before.join(after.withColumnRenamed("row_count", "rows_after"), "table_name")


def missing_checkpoint_guard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream bronze orders, then try again with the checkpoint missing: refused, nothing written."""
    lake = scratch_lake(spark, "guard")
    sources = record_sources(source_dir)
    layers.bronze_layer(spark, sources, lake, ["orders"])
    table = "bronze/orders"
    rows_before = feeds.read_table(spark, lake.table(table), fmt=lake.fmt).count()
    moved = Lake(lake.root + "-checkpoints-lost")
    error = None
    try:
        raw = feeds.read_feed(spark, sources["orders"].path, "orders", streaming=True)
        append_stream(bronze.bronze_orders(raw), lake.table(table), moved.checkpoint(table))
    except MissingCheckpointError as exc:
        error = str(exc)
    rows_after = feeds.read_table(spark, lake.table(table), fmt=lake.fmt).count()
    return spark.createDataFrame(
        [(table, error is not None, error, rows_before, rows_after)],
        "table_name string, refused boolean, error string, rows_before bigint, rows_after bigint")
