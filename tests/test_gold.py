"""Gold tables on the sample load, on repeated loads, and on edge rows."""

from decimal import Decimal

from pyspark.sql import functions as F

from cartlake import schemas
from cartlake.operators import bronze, gold, silver, snapshots
from cartlake.plans import layers

import records as R
from compare import spark_rows


def _silver(spark, cart_frames, product_frames):
    carts = cart_frames[0]
    for c in cart_frames[1:]:
        carts = carts.unionByName(c)
    prods = product_frames[0]
    for p in product_frames[1:]:
        prods = prods.unionByName(p)
    return silver.silver_orders(bronze.bronze_orders(carts)), silver.silver_products(bronze.bronze_products(prods))


def _copies(spark, n):
    stamps = [f"2026060{i // 10}_{i % 10:02d}0000" for i in range(n)]
    return ([R.carts(spark, R.SAMPLE_CARTS, s) for s in stamps],
            [R.products(spark, R.SAMPLE_PRODUCTS, s) for s in stamps])


def _rows(df, key):
    return {r[key]: tuple(r) for r in df.collect()}


EXPECTED_CUSTOMERS = {
    1: (1, 2, 27, Decimal("3376.74")),
    2: (2, 1, 3, Decimal("283.90")),
    3: (3, 2, 6, Decimal("460.78")),
    4: (4, 1, 5, Decimal("560.00")),
    8: (8, 1, 1, Decimal("9.85")),
}
EXPECTED_CATEGORIES = {
    "Men's Clothing": ("Men's Clothing", Decimal("2646.44"), 31, 4),
    "Jewelery": ("Jewelery", Decimal("1410.98"), 4, 2),
    "Electronics": ("Electronics", Decimal("624.00"), 6, 2),
    "Women's Clothing": ("Women's Clothing", Decimal("9.85"), 1, 1),
}
EXPECTED_PRODUCTS = {
    1: (20, 4, Decimal("2199.00")), 3: (6, 1, Decimal("335.94")), 2: (5, 2, Decimal("111.50")),
    12: (3, 1, Decimal("342.00")), 5: (2, 1, Decimal("1390.00")), 10: (2, 1, Decimal("218.00")),
    7: (1, 1, Decimal("9.99")), 8: (1, 1, Decimal("10.99")), 9: (1, 1, Decimal("64.00")),
    18: (1, 1, Decimal("9.85")),
}


def _check_single_load(frames):
    assert _rows(frames["gold/customer_revenue"], "customer_id") == EXPECTED_CUSTOMERS
    assert _rows(frames["gold/category_revenue"], "category") == EXPECTED_CATEGORIES
    popular = {r["product_id"]: (r["total_quantity_sold"], r["total_orders"], r["total_revenue"])
               for r in frames["gold/popular_products"].collect()}
    assert popular == EXPECTED_PRODUCTS


def test_sample_load_goldens(spark):
    lines, prods = _silver(spark, *_copies(spark, 1))
    frames = layers.gold_frames(lines, prods, "latest")
    _check_single_load(frames)
    assert frames["gold/customer_revenue"].schema.simpleString() == (
        "struct<customer_id:bigint,total_orders:bigint,total_items:bigint,total_revenue:decimal(38,2)>")
    assert frames["gold/popular_products"].schema.simpleString() == (
        "struct<product_id:bigint,total_quantity_sold:bigint,total_orders:bigint,title:string,"
        "category:string,price:decimal(10,2),total_revenue:decimal(32,2)>")
    assert frames["gold/category_revenue"].schema.simpleString() == (
        "struct<category:string,total_revenue:decimal(38,2),total_units_sold:bigint,total_orders:bigint>")
    # all-loads formulas agree with the latest ones on a single load
    _check_single_load(layers.gold_frames(lines, prods, "all"))


def test_repeated_loads_latest_is_stable_and_all_loads_multiplies(spark):
    for n, top_customer, top_category, product_rows in [
            (3, Decimal("30390.66"), Decimal("23817.96"), 30),
            (12, Decimal("486250.56"), Decimal("381087.36"), 120)]:
        lines, prods = _silver(spark, *_copies(spark, n))
        _check_single_load(layers.gold_frames(lines, prods, "latest"))
        every = layers.gold_frames(lines, prods, "all")
        assert every["gold/customer_revenue"].agg(F.max("total_revenue")).first()[0] == top_customer
        assert every["gold/category_revenue"].agg(F.max("total_revenue")).first()[0] == top_category
        assert every["gold/popular_products"].count() == product_rows
        orders = {r["customer_id"]: r["total_orders"] for r in every["gold/customer_revenue"].collect()}
        assert orders == {k: v[1] for k, v in EXPECTED_CUSTOMERS.items()}


def test_newer_price_wins_and_restates_history(spark):
    carts = R.carts(spark, [(1, 1, "2020-01-01", [(1, 2)])], "20260101_000000")
    old = R.products(spark, [(1, "Cup", 10.0, "d", "kitchen", "i", (4.0, 1))], "20260101_000000")
    new = R.products(spark, [(1, "Cup", 12.5, "d", "kitchen", "i", (4.0, 1))], "20260102_000000")
    lines, prods = _silver(spark, [carts], [old, new])
    revenue = layers.gold_frames(lines, prods, "latest")["gold/customer_revenue"].first()
    assert revenue["total_revenue"] == Decimal("25.00")


def test_edge_rows(spark):
    # cart 1: an unknown product only; cart 2: NULL and negative quantities and a repeated product;
    # cart 3: NULL element and NULL product id; cart 4: empty; cart 5: NULL products
    carts = R.carts(spark, [
        (1, 10, "2021-01-01", [(99, 3)]),
        (2, 11, "junk", [(1, None), (1, -2), (1, 5)]),
        (3, 12, "2021-01-01", [None, (None, 4), (1, 1)]),
        (4, 13, "2021-01-01", []),
        (5, 14, "2021-01-01", None),
        (None, 15, "2021-01-01", [(1, 1)]),
    ])
    prods = R.products(spark, [(1, "Cup", 10.0, "d", "kitchen", "i", (4.0, 1)),
                               (None, None, None, None, None, None, None)])
    bronze_lines = bronze.bronze_orders(carts)
    assert bronze_lines.count() == 8
    lines, catalogue = _silver(spark, [carts], [prods])
    assert lines.count() == 5
    frames = layers.gold_frames(lines, catalogue, "latest")
    customers = _rows(frames["gold/customer_revenue"], "customer_id")
    assert customers[10] == (10, 1, 3, None)           # unknown product: units, no revenue
    assert customers[11] == (11, 1, 3, Decimal("30.00"))  # NULL skipped, negative kept
    assert customers[12] == (12, 1, 1, Decimal("10.00"))
    categories = _rows(frames["gold/category_revenue"], "category")
    assert categories[None] == (None, None, 3, 1)
    popular = _rows(frames["gold/popular_products"], "product_id")
    assert popular[1][1:3] == (4, 2)  # product twice in one cart is one order
    assert popular[99][3:] == (None, None, None, None)


def test_latest_cart_lines_fall_back_and_keep_positions(spark):
    old = R.carts(spark, [(1, 1, "2021-01-01", [(1, 1), (2, 2)]), (2, 2, "2021-01-01", [(3, 1)])],
                  "20260101_000000")
    # cart 1 changes and shrinks; cart 2's newest record has no usable line; a copy repeats
    new = R.carts(spark, [(1, 1, "2021-01-01", [(5, 7)]), (2, 2, "2021-01-01", [(None, 1)]),
                          (1, 1, "2021-01-01", [(5, 7)])], "20260102_000000")
    lines, _ = _silver(spark, [old, new], [R.products(spark, R.SAMPLE_PRODUCTS)])
    latest = {(r["order_id"], r["line_no"]): (r["load_id"], r["product_id"], r["quantity"])
              for r in snapshots.latest_cart_lines(lines).collect()}
    assert latest == {(1, 0): ("20260102_000000", 5, 7), (2, 0): ("20260101_000000", 3, 1)}


def test_all_loads_pairs_match_brute_force(spark):
    # every stored line against every stored product row, computed pair by pair
    carts = [R.carts(spark, [(1, 1, "2021-01-01", [(1, 2), (2, None)]), (2, 2, "2021-01-01", [(3, 1)])], s)
             for s in ("20260101_000000", "20260102_000000")]
    prods = [R.products(spark, [(1, "A", 1.5, "d", "x", "i", None), (2, "B", None, "d", "y", "i", None)], s)
             for s in ("20260101_000000", "20260102_000000", "20260103_000000")]
    lines, products = _silver(spark, carts, prods)
    pairs = lines.join(products.select("product_id", "price", "category"), "product_id", "left")
    brute = (pairs.groupBy("customer_id")
             .agg(F.count_distinct("order_id").alias("o"), F.sum("quantity").alias("i"),
                  F.sum(F.col("quantity") * F.col("price")).alias("r")))
    expected = {r["customer_id"]: (r["o"], r["i"], r["r"]) for r in brute.collect()}
    got = {r["customer_id"]: (r["total_orders"], r["total_items"], r["total_revenue"])
           for r in gold.customer_revenue_all_loads(lines, products).collect()}
    assert got == expected
    brute_cat = {r["category"]: (r["u"], r["r"]) for r in pairs.groupBy("category").agg(
        F.sum("quantity").alias("u"), F.sum(F.col("quantity") * F.col("price")).alias("r")).collect()}
    got_cat = {r["category"]: (r["total_units_sold"], r["total_revenue"])
               for r in gold.category_revenue_all_loads(lines, products).collect()}
    assert got_cat == brute_cat


def test_hot_cart_and_hot_customer_give_exact_results(spark):
    # one cart stored 3,000 times in one load and one customer holding most carts
    hot = [(1, 7, "2021-01-01", [(1, 2), (2, 1)])] * 3000
    busy = [(100 + i, 7, "2021-01-02", [(i % 3 + 1, 1)]) for i in range(2000)]
    others = [(5000 + i, 8 + i % 5, "2021-01-03", [(3, 2)]) for i in range(50)]
    carts = R.carts(spark, hot + busy + others, "20260101_000000")
    prods = R.products(spark, [(1, "A", 1.25, "d", "x", "i", None), (2, "B", 2.5, "d", "x", "i", None),
                               (3, "C", 10.0, "d", "y", "i", None)], "20260101_000000")
    lines, products = _silver(spark, [carts], [prods])
    frames = layers.gold_frames(lines, products, "latest")
    customers = _rows(frames["gold/customer_revenue"], "customer_id")
    busy_items = 2 + 1 + 2000
    busy_revenue = Decimal("5.00") + sum(Decimal(["1.25", "2.50", "10.00"][i % 3]) for i in range(2000))
    assert customers[7] == (7, 2001, busy_items, busy_revenue)
    assert sum(r[2] for r in customers.values()) == busy_items + 100
    popular = _rows(frames["gold/popular_products"], "product_id")
    assert popular[1][1:3] == (2 + 667, 1 + 667)


def test_newest_records_give_the_same_lines_as_stored_lines(spark):
    old = R.carts(spark, [(1, 1, "2021-01-01", [(1, 1), (2, 2)]), (2, 2, "2021-01-01", [(3, 1)]),
                          (3, 3, "2021-01-01", [(4, 1)])], "20260101_000000")
    new = R.carts(spark, [(1, 1, "2021-01-01", [(5, 7)]),
                          (2, 2, "2021-01-01", [None, (None, 1)]),   # no usable line: falls back
                          (3, None, "2021-01-01", [(4, 2)]),          # NULL user: falls back
                          (4, 4, "2021-01-01", []), (5, 5, "2021-01-01", None)], "20260102_000000")
    carts = old.unionByName(new)
    lines = silver.silver_orders(bronze.bronze_orders(carts))
    from_lines = snapshots.latest_cart_lines(lines)
    from_records = silver.silver_orders(bronze.bronze_orders(snapshots.latest_carts(carts))).select(*from_lines.columns)
    assert spark_rows(from_records) == spark_rows(from_lines)
    assert {r["order_id"]: r["load_id"] for r in from_records.collect()} == {
        1: "20260102_000000", 2: "20260101_000000", 3: "20260101_000000"}


def test_one_record_wins_whole_and_unstamped_carts_stay(spark):
    two = R.carts(spark, [(1, 9, "2021-01-01", [(1, 1)]), (1, 1, "2021-01-02", [(2, 1), (3, 1), (4, 1)])],
                  "20260102_000000")
    unstamped = R.carts(spark, [(1, 5, "2021-01-01", [(8, 1)]), (2, 5, "2021-01-01", [(8, 1)])], "none")
    carts = two.unionByName(unstamped)
    stored = snapshots.latest_cart_lines(silver.silver_orders(bronze.bronze_orders(carts)))
    chosen = silver.silver_orders(bronze.bronze_orders(snapshots.latest_carts(carts)))
    for lines in (stored, chosen):
        rows = lines.collect()
        first = sorted((r["customer_id"], r["line_no"]) for r in rows if r["order_id"] == 1)
        assert first in ([(9, 0)], [(1, 0), (1, 1), (1, 2)])
        assert [(r["load_id"], r["product_id"]) for r in rows if r["order_id"] == 2] == [(None, 8)]


def test_current_cart_lines_reads_the_lines_once(spark, workdir):
    lines = silver.silver_orders(bronze.bronze_orders(R.carts(spark, R.SAMPLE_CARTS)))
    lines.write.parquet(f"{workdir}/lines")
    newest = snapshots.current_cart_lines(spark.read.parquet(f"{workdir}/lines"))
    assert newest._jdf.queryExecution().sparkPlan().toString().count("FileScan") == 1


def test_pairs_of_an_order_meet_in_one_task(spark):
    lines = spark.range(0, 400, 1, 4).selectExpr("id % 50 AS order_id", "id % 7 AS product_id", "1L AS quantity", "id AS customer_id")
    products = spark.range(7).selectExpr("id AS product_id", "'cups' AS category", "CAST(2 AS decimal(10,2)) AS price")
    pairs = gold._pair_measures(lines, gold._stored_product_copies(products))
    assert pairs.select("order_id", F.spark_partition_id()).distinct().count() == 50


def test_newest_cart_lines_are_chosen_in_one_shuffle(spark):
    given = {"order_id": F.col("id"), "line_no": (F.col("id") % 3).cast("int")}
    lines = spark.range(20).select(*[given.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name)
                                     for f in schemas.SILVER_ORDERS_TABLE])
    plan = snapshots.current_cart_lines(lines)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
