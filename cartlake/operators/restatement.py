"""How revenue looked at earlier loads, and how price changes restate it.

A cart or catalogue record counts from its load until a later load changes it. Both
become versions with a first load and the load that ends them, unchanged repeats
left out. Loads compare as text; records without a load stamp are the oldest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlake import schemas
from cartlake.functions import expressions as X
from cartlake.operators.snapshots import LATEST_PRODUCT_COLUMNS

#: Sort before and after every load stamp.
OLDEST, NEVER = "", "~"


def _versions(per_load: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """One row per key and run of loads with the same ``columns``, valid from ``since`` until before ``until``."""
    by_load = Window.partitionBy(key).orderBy("since")
    before = F.lag(F.struct(*columns)).over(by_load)
    changed = per_load.withColumn("same", before.eqNullSafe(F.struct(*columns))).where(~F.col("same")).drop("same")
    return changed.withColumn("until", F.lead("since", 1, NEVER).over(by_load))


def cart_versions(carts: DataFrame) -> DataFrame:
    """The products of every cart over time, from the records that latest snapshots are chosen from."""
    usable = (F.col("id").isNotNull() & F.col("userId").isNotNull()
              & F.exists("products", lambda p: p["productId"].isNotNull()))
    newest = F.max(F.struct(schemas.SOURCE_FILE, "userId", "date", "products"))
    per_load = (carts.where(usable).groupBy(F.col("id").alias("order_id"), F.coalesce(X.load_stamp(schemas.SOURCE_FILE), F.lit(OLDEST)).alias("since"))
                .agg(newest["products"].alias("products")))
    return _versions(per_load, "order_id", ["products"])


def catalogue_versions(silver_products: DataFrame) -> DataFrame:
    """Price and category of every product over time."""
    newest = F.max(F.struct(schemas.RECORD_ORDER, *LATEST_PRODUCT_COLUMNS))
    per_load = (silver_products.where("product_id is not null")
                .groupBy("product_id", F.coalesce("load_id", F.lit(OLDEST)).alias("since"))
                .agg(newest.alias("newest")).select("product_id", "since", "newest.price", "newest.category"))
    return _versions(per_load, "product_id", ["price", "category"])


def _signed(value: Column) -> Column:
    return F.when(F.col("step") > 0, value).otherwise(-value)


def category_revenue_history(carts: DataFrame, silver_products: DataFrame) -> DataFrame:
    """The category revenue table as it was after every load of either feed.

    Each cart line is added when its cart, or the price of its product, came to be as it is
    and taken off when either changed. Sums of these changes up to a load give the table of
    that load, so all records are read once however many loads there are. A load until which
    no cart line exists gives no row.
    """
    lines = (cart_versions(carts).select("order_id", "since", "until", F.inline("products"))
             .where("productId is not null").withColumnsRenamed({"productId": "product_id", "since": "line_since", "until": "line_until"}))
    catalogue = catalogue_versions(silver_products)
    # Until its first load a product is unknown: it has neither category nor price.
    unknown = (catalogue.groupBy("product_id").agg(F.min("since").alias("until")).where(F.col("until") > OLDEST)
               .select("product_id", F.lit(OLDEST).alias("since"), F.lit(None).cast("decimal(10,2)").alias("price"),
                       F.lit(None).cast("string").alias("category"), "until"))
    prices = catalogue.unionByName(unknown).withColumnRenamed("product_id", "priced_id")
    meets = (F.col("product_id") == F.col("priced_id")) & (F.col("line_since") < F.col("until")) & (F.col("since") < F.col("line_until"))
    valid = lines.join(prices, meets, "left").select(
        "order_id", "category", "quantity", X.line_total("quantity", "price").alias("revenue"),
        F.greatest("line_since", "since").alias("since"), F.least("line_until", "until").alias("until"))
    steps = valid.select("*", F.explode(F.array(F.struct(F.col("since").alias("load"), F.lit(1).alias("step")),
                                                F.struct(F.col("until").alias("load"), F.lit(-1).alias("step")))).alias("event"))
    changes = (steps.select("order_id", "category", "quantity", "revenue", "event.load", "event.step").where(F.col("load") < NEVER)
               .groupBy("order_id", "category", "load")
               .agg(F.sum("step").alias("lines"), F.sum(_signed(F.col("quantity"))).alias("units"), F.sum(_signed(F.col("revenue"))).alias("revenue"),
                    F.sum(F.when(F.col("quantity").isNotNull(), F.col("step"))).alias("counted"),
                    F.sum(F.when(F.col("revenue").isNotNull(), F.col("step"))).alias("priced")))
    # An order counts in a category while it has a line there.
    held = F.sum("lines").over(Window.partitionBy("order_id", "category").orderBy("load"))
    joined = (held > 0).cast("int") - (held - F.col("lines") > 0).cast("int")
    measures = ["lines", "units", "revenue", "counted", "priced", "orders"]
    totals = changes.withColumn("orders", joined).groupBy("category", "load").agg(*[F.sum(m).alias(m) for m in measures])

    # A row for every load and category, also where a load changed nothing. There are few of both.
    stamps = (carts.select(X.load_stamp(schemas.SOURCE_FILE).alias("load")).union(silver_products.select("load_id"))
              .agg(F.array_sort(F.collect_set("load")).alias("loads")))
    grid = totals.select("category").distinct().join(F.broadcast(stamps), F.lit(True)).select("category", F.explode("loads").alias("load"))
    nothing = [F.lit(0).cast(totals.schema[m].dataType).alias(m) for m in measures]
    complete = totals.unionByName(grid.select("category", "load", *nothing)).groupBy("category", "load").agg(*[F.sum(m).alias(m) for m in measures])
    so_far = Window.partitionBy("category").orderBy("load")
    sums = complete.select("category", "load", *[F.sum(m).over(so_far).alias(m) for m in measures])
    return sums.where((F.col("lines") > 0) & (F.col("load") > OLDEST)).select(
        F.col("load").alias("load_id"), "category",
        F.when(F.col("priced") > 0, X.round_money(F.col("revenue"))).cast("decimal(38,2)").alias("total_revenue"),
        F.when(F.col("counted") > 0, F.col("units")).cast("bigint").alias("total_units_sold"),
        F.col("orders").cast("bigint").alias("total_orders"))


def revenue_restatement(priced: DataFrame, carts: DataFrame, silver_products: DataFrame) -> DataFrame:
    """Revenue per order month now, at the prices valid when the carts arrived, and the difference.

    A cart arrived with the earliest load that has a record with its id. Its lines then had
    the price of the newest load up to that one, or a product's first price if it came later.
    """
    arrived = (carts.where("id is not null").groupBy(F.col("id").alias("order_id"))
               .agg(F.min(F.coalesce(X.load_stamp(schemas.SOURCE_FILE), F.lit(OLDEST))).alias("arrival")))
    first = Window.partitionBy("product_id")
    prices = catalogue_versions(silver_products).select(
        F.col("product_id").alias("priced_id"), F.col("price").alias("price_then"), "until",
        F.when(F.col("since") == F.min("since").over(first), OLDEST).otherwise(F.col("since")).alias("since"))
    valid = (F.col("product_id") == F.col("priced_id")) & (F.col("arrival") >= F.col("since")) & (F.col("arrival") < F.col("until"))
    lines = priced.join(arrived, "order_id").join(prices, valid, "left")
    now, then = (X.round_money(F.sum(total)).cast("decimal(38,2)") for total in
                 (F.col("line_total"), X.line_total("quantity", "price_then")))
    return (lines.groupBy("order_year", "order_month").agg(now.alias("revenue_now"), then.alias("revenue_then"))
            .withColumn("restated", (F.col("revenue_now") - F.col("revenue_then")).cast("decimal(38,2)")))
