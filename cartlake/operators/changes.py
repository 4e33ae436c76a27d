"""Change tracking across full-snapshot loads.

Loads are identified by their ``yyyyMMdd_HHmmss`` stamp and ordered as text.
Each report first reduces its input to one row per key and load (exact
repeats collapse), so later steps compare snapshots, not file copies.
Windows are partitioned by the record key; a key has at most one row per load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlake import schemas
from cartlake.functions import expressions as X


def price_change_log(silver_products: DataFrame) -> DataFrame:
    """Every load at which a product's price differs from its previous stored price.

    NULL against a value is a change, NULL against NULL is not; a product's
    first load gives no row.
    """
    per_load = (silver_products.where(F.col("product_id").isNotNull())
                .groupBy("product_id", "load_id").agg(F.max("price").alias("price")))
    w = Window.partitionBy("product_id").orderBy("load_id")
    walked = per_load.select(
        "product_id", "load_id",
        F.lag("load_id").over(w).alias("prev_load_id"),
        F.lag("price").over(w).alias("old_price"),
        F.col("price").alias("new_price"))
    return walked.where(F.col("prev_load_id").isNotNull()
                        & ~F.col("old_price").eqNullSafe(F.col("new_price")))


def _load_sequence(keyed: DataFrame) -> DataFrame:
    # The distinct loads (one row per delivered snapshot) with their neighbours.
    loads = keyed.select("load_id").distinct()
    w = Window.orderBy("load_id")
    return loads.select("load_id", F.lag("load_id").over(w).alias("prev_load_id"),
                        F.lead("load_id").over(w).alias("next_load_id"))


def cart_changes_by_load(carts: DataFrame) -> DataFrame:
    """Per load: carts new, removed, changed and unchanged against the previous load.

    Each cart's records of a load shrink to one, which is compared, NULL-safely
    and with element order, with the cart's record before it. Whether that one is
    of the previous load is decided on the counts, of which there are few.
    """
    keyed = (carts.where(F.col("id").isNotNull())
             .select(X.load_stamp(schemas.SOURCE_FILE).alias("load_id"), "id",
                     F.struct("userId", "date", "products", "__v").alias("rec")))
    per_load = keyed.groupBy("id", "load_id").agg(F.max("rec").alias("rec"))
    w = Window.partitionBy("id").orderBy("load_id")
    steps = (per_load.select("load_id", F.lag("load_id").over(w).alias("before"), F.lead("load_id").over(w).alias("after"),
                             F.col("rec").eqNullSafe(F.lag("rec").over(w)).alias("same"))
             .groupBy("load_id", "before", "after", "same").agg(F.count(F.lit(1)).alias("carts")))
    placed = steps.join(_load_sequence(keyed), "load_id")
    stayed = F.coalesce(F.col("before") == F.col("prev_load_id"), F.lit(False))

    def total(condition: Column, name: str) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("carts"))), F.lit(0)).alias(name)

    arrived = placed.groupBy("load_id", "prev_load_id").agg(
        total(~stayed, "new_carts"), total(stayed & ~F.col("same"), "changed_carts"),
        total(stayed & F.col("same"), "unchanged_carts"))
    gone = (placed.where(F.col("next_load_id").isNotNull() & ~F.col("after").eqNullSafe(F.col("next_load_id")))
            .groupBy(F.col("next_load_id").alias("load_id")).agg(F.sum("carts").alias("removed_carts")))
    return (arrived.join(gone, "load_id", "left")
            .select("load_id", "prev_load_id", "new_carts",
                    F.coalesce("removed_carts", F.lit(0)).alias("removed_carts"), "changed_carts", "unchanged_carts"))


def customer_address_history(silver_customers: DataFrame) -> DataFrame:
    """Slowly changing address history: one row per run of loads with the same address.

    A run is a maximal sequence of the customer's consecutive appearances with
    an unchanged (city, street, street_number, zipcode), NULL equal to NULL;
    the run holding the newest load is current.
    """
    address = F.struct("city", "street", "street_number", "zipcode")
    per_load = (silver_customers.where(F.col("customer_id").isNotNull())
                .groupBy("customer_id", "load_id").agg(F.max(address).alias("addr")))
    w = Window.partitionBy("customer_id").orderBy("load_id")
    starts = per_load.withColumn(
        "_start",
        F.when(F.lag("addr").over(w).isNull()
               | ~F.col("addr").eqNullSafe(F.lag("addr").over(w)), 1).otherwise(0))
    runs = starts.withColumn("_run", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    grouped = (runs.groupBy("customer_id", "_run")
               .agg(F.min("load_id").alias("valid_from_load"),
                    F.max("load_id").alias("valid_to_load"),
                    F.first("addr").alias("addr")))
    newest = F.max("valid_to_load").over(Window.partitionBy("customer_id"))
    return grouped.select(
        "customer_id", "valid_from_load", "valid_to_load",
        "addr.city", "addr.street", "addr.street_number", "addr.zipcode",
        (F.col("valid_to_load") == newest).alias("is_current"))


def late_arriving_carts(carts: DataFrame) -> DataFrame:
    """Carts that first appear in a load although their order time precedes the previous load.

    Such a cart should already have been in the previous full snapshot, so it
    arrived late; ``delay_days`` is the whole days from its order time to the
    load that first carried it. Carts in the very first load, with unparseable
    order times or with a NULL id are not judged. If the first load holds
    differing records for one cart, the latest order time among them is used.
    """
    keyed = (carts.where(F.col("id").isNotNull())
             .select(X.load_stamp(schemas.SOURCE_FILE).alias("load_id"), "id",
                     X.parse_order_time("date").alias("order_date"))
             .where(F.col("load_id").isNotNull()))
    per_load = keyed.groupBy("id", "load_id").agg(F.max("order_date").alias("order_date"))
    first = (per_load.groupBy("id")
             .agg(F.min(F.struct("load_id", "order_date")).alias("_first"))
             .select(F.col("id").alias("order_id"), F.col("_first.load_id").alias("first_load_id"),
                     F.col("_first.order_date").alias("order_date")))
    loads = _load_sequence(keyed).select(F.col("load_id").alias("first_load_id"), "prev_load_id")
    judged = first.join(loads, "first_load_id").withColumn("first_seen_at", X.stamp_time("first_load_id"))
    delay = F.floor((F.unix_micros("first_seen_at") - F.unix_micros("order_date")) / F.lit(86_400_000_000))
    return (judged.where(F.col("prev_load_id").isNotNull()
                         & (F.col("order_date") < X.stamp_time("prev_load_id")))
            .select("order_id", "first_load_id", "prev_load_id", "order_date", "first_seen_at",
                    delay.cast("bigint").alias("delay_days")))
