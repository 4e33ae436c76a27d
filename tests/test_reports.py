"""Reports checked against brute-force versions on small frames built here."""

import itertools
import math
from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F

from cartlake.operators import bronze, changes, gold, quality, reports, silver, snapshots

import records as R

LINES_DDL = "order_id bigint, customer_id bigint, product_id bigint, quantity bigint"


def test_product_pairs_match_brute_force(spark):
    baskets = {1: [1, 2, 3, 2], 2: [2, 3], 3: [5], 4: [3, 1, 2, 9], 5: [9, 9]}
    rows = [(o, 1, p, 1) for o, ps in baskets.items() for p in ps]
    lines = spark.createDataFrame(rows, LINES_DDL)
    got = {(r["product_a"], r["product_b"]): r["carts"] for r in reports.product_pair_counts(lines).collect()}
    expected = Counter()
    for ps in baskets.values():
        for a, b in itertools.combinations(sorted(set(ps)), 2):
            expected[(a, b)] += 1
    assert got == dict(expected)


def test_cart_units_percentiles_hit_exact_ranks(spark):
    units = list(range(1, 1001))
    rows = [(i, 1, 1, u) for i, u in enumerate(units)] + [(5000, 1, 1, None)]
    out = reports.cart_units_percentiles(spark.createDataFrame(rows, LINES_DDL)).first()
    assert out["carts"] == 1000
    ordered = sorted(units)
    for q, name in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
        exact_rank = math.ceil(q * len(ordered))
        rank = ordered.index(out[name]) + 1
        assert abs(rank - exact_rank) <= 0.01 * len(ordered)


def test_approx_customers_within_five_percent(spark):
    rows = [(i, i % 3000, 1, 1) for i in range(20000)] + [(i, i, 2, 1) for i in range(7)]
    priced = (spark.createDataFrame(rows, LINES_DDL)
              .withColumn("category", F.when(F.col("product_id") == 1, "A").otherwise(F.lit(None))))
    approx = {r["category"]: r["approx_customers"] for r in reports.approx_category_customers(priced).collect()}
    exact = {r["category"]: r["customers"] for r in reports.category_customer_counts(priced).collect()}
    for k, v in exact.items():
        assert abs(approx[k] - v) <= 0.05 * v


def test_cart_changes_by_load(spark):
    schema = "source_file string, id bigint, userId bigint, date string, " \
             "products array<struct<productId:bigint,quantity:bigint>>, __v bigint"
    s1, s2, s3 = (R.source("orders", s) for s in ("20260101_000000", "20260101_010000", "20260101_020000"))
    rows = [
        (s1, 1, 1, "d", [(1, 1)], 0), (s1, 2, 1, "d", [(1, 1), (2, 1)], 0), (s1, 2, 1, "d", [(1, 1), (2, 1)], 0),
        (s2, 1, 1, "d", [(1, 1)], 0), (s2, 2, 1, "d", [(2, 1), (1, 1)], 0), (s2, 3, None, None, None, None),
        (s3, 3, None, None, None, None), (s3, None, 5, "d", [], 0),
    ]
    got = {r["load_id"]: tuple(r)[1:] for r in changes.cart_changes_by_load(spark.createDataFrame(rows, schema)).collect()}
    assert got == {
        "20260101_000000": (None, 2, 0, 0, 0),
        "20260101_010000": ("20260101_000000", 1, 0, 1, 1),
        "20260101_020000": ("20260101_010000", 0, 2, 0, 1),
    }


def test_address_history_and_price_log(spark):
    def user(city, street="main st"):
        return (7, "a@b", "u", "p", ("ann", "lee"), (city, street, 1, "z", None))

    stamps = ["20260101_000000", "20260101_010000", "20260101_020000", "20260101_030000"]
    cities = ["york", "york", "bath", "york"]
    users = None
    for s, c in zip(stamps, cities):
        frame = R.users(spark, [user(c), user(c)], s)
        users = frame if users is None else users.unionByName(frame)
    hist = sorted(tuple(r) for r in changes.customer_address_history(
        silver.silver_customers(bronze.bronze_customers(users))).collect())
    assert [(r[1], r[2], r[3], r[7]) for r in hist] == [
        (stamps[0], stamps[1], "York", False), (stamps[2], stamps[2], "Bath", False),
        (stamps[3], stamps[3], "York", True)]

    prices = [19.995, 20.0, None, None, 5.0]
    prods = None
    for i, p in enumerate(prices):
        frame = R.products(spark, [(1, "Cup", p, "d", "c", "i", None)], f"2026010{i}_000000")
        prods = frame if prods is None else prods.unionByName(frame)
    log = [tuple(r) for r in changes.price_change_log(
        silver.silver_products(bronze.bronze_products(prods))).orderBy("load_id").collect()]
    assert log == [(1, "20260102_000000", "20260101_000000", Decimal("20.00"), None),
                   (1, "20260104_000000", "20260103_000000", None, Decimal("5.00"))]


def test_quarantine_and_silver_account_for_every_line(spark):
    carts = R.carts(spark, [(1, None, "d", [(1, 1)]), (None, 2, "d", [(1, 1), None]), (3, 3, "d", [(None, 2), (4, 1)])])
    positioned = bronze.order_lines(carts)
    quarantine = quality.quarantine_order_lines(positioned)
    reasons = Counter(r["reason"] for r in quarantine.collect())
    assert reasons == {"customer_id": 1, "order_id": 2, "product_id": 1}
    kept = silver.silver_orders(bronze.bronze_orders(carts)).count()
    assert kept + quarantine.count() == positioned.count()


def test_load_volume_counts_exact_duplicates(spark):
    s1 = R.source("orders", "20260101_000000")
    schema = "source_file string, id bigint, userId bigint, date string, " \
             "products array<struct<productId:bigint,quantity:bigint>>, __v bigint"
    rows = [(s1, 1, 1, None, [(1, None)], 0), (s1, 1, 1, None, [(1, None)], 0), (s1, 1, 1, None, [(1, None)], 0),
            (s1, None, None, None, None, None), (s1, None, None, None, None, None), (s1, 2, 1, "d", None, 0)]
    r = quality.load_volume(spark.createDataFrame(rows, schema), "orders").first()
    assert (r["records"], r["distinct_ids"], r["null_ids"], r["duplicate_records"]) == (6, 2, 2, 3)


def test_top_rankings_break_ties(spark):
    revenue = spark.createDataFrame(
        [(i, 1, 1, Decimal(v) if v is not None else None) for i, v in
         [(5, "10.00"), (3, "10.00"), (9, None), (1, "99.00"), (2, "1.00")]],
        "customer_id bigint, total_orders bigint, total_items bigint, total_revenue decimal(38,2)")
    top = [(r["rank"], r["customer_id"]) for r in reports.top_customers(revenue, 3).collect()]
    assert top == [(1, 1), (2, 3), (3, 5)]


def test_latest_products_collapse_repeats(spark):
    p1 = R.products(spark, [(1, "Cup", 1.0, "d", "x", "i", None), (1, "Cup", 1.0, "d", "x", "i", None)],
                    "20260101_000000")
    p2 = R.products(spark, [(2, "Pot", 2.0, "d", "  mixed CASE ", "i", (4.6, 1))], "20260102_000000")
    cat = {r["product_id"]: r for r in snapshots.latest_products(
        silver.silver_products(bronze.bronze_products(p1.unionByName(p2)))).collect()}
    assert set(cat) == {1, 2}
    assert cat[2]["category"] == "  Mixed Case " and cat[2]["raw_category"] == "  mixed CASE "
    assert cat[2]["rating_category"] == "Excellent" and cat[1]["rating_category"] == "Poor"


def test_feed_key_rejects_keeps_loads_without_lines(spark):
    empty = R.carts(spark, [(1, 1, "d", []), (2, 2, "d", None)], "20260101_000000")
    full = R.carts(spark, [(3, None, "d", [(1, 1), (2, 2)])], "20260102_000000")
    carts = empty.unionByName(full)
    got = {(r["feed"], r["load_id"]): (r["bronze_rows"], r["rejected_rows"])
           for r in quality.feed_key_rejects({"orders": bronze.bronze_orders(carts)}, {"orders": carts}).collect()}
    assert got == {("orders", "20260101_000000"): (0, 0), ("orders", "20260102_000000"): (2, 2)}


def test_late_arriving_carts(spark):
    rows = [
        (1, 1, "2026-01-01T00:30:00Z", [(1, 1)]),   # in the first load: never judged
    ]
    first = R.carts(spark, rows, "20260101_010000")
    second = R.carts(spark, [(1, 1, "2026-01-01T00:30:00Z", [(1, 1)]),
                             (2, 2, "2025-12-30T01:00:00Z", [(1, 1)]),   # late by ~2 days
                             (3, 3, "2026-01-01T01:30:00Z", [(1, 1)]),   # on time
                             (4, 4, "junk", [(1, 1)])], "20260101_020000")
    got = {r["order_id"]: (r["first_load_id"], r["prev_load_id"], r["delay_days"])
           for r in changes.late_arriving_carts(first.unionByName(second)).collect()}
    assert got == {2: ("20260101_020000", "20260101_010000", 2)}


def test_customer_recency_frequency(spark):
    import datetime as dt

    as_of = dt.datetime(2026, 1, 31, 12, 0)
    rows = [(1, 7, dt.datetime(2026, 1, 30, 12, 0), Decimal("10.00")),
            (2, 7, dt.datetime(2025, 12, 1, 12, 0), Decimal("5.00")),
            (3, 7, dt.datetime(2025, 6, 1), Decimal("1.00")),
            (4, 8, None, Decimal("2.00"))]
    priced = spark.createDataFrame(rows, "order_id bigint, customer_id bigint, order_date timestamp, "
                                         "line_total decimal(31,2)")
    got = {r["customer_id"]: tuple(r)[2:] for r in reports.customer_recency_frequency(priced, as_of).collect()}
    assert got[7] == (1, 3, 1, 2, Decimal("16.00"), Decimal("15.00"))
    assert got[8] == (None, 1, 0, 0, Decimal("2.00"), None)


def test_category_price_drift(spark):
    rows = [("Toys", "l1", 1, "1.00"), ("Toys", "l1", 1, "1.00"), ("Toys", "l1", 2, "2.50"), ("Toys", "l1", 3, None),
            ("Toys", "l1", 4, "0.00"), ("Toys", "l1", 5, "9.00"), ("Toys", "l2", 1, "4.00"), (None, "l1", 7, None)]
    products = spark.createDataFrame([(c, l, i, p and Decimal(p)) for c, l, i, p in rows],
                                     "category string, load_id string, product_id bigint, price decimal(10,2)")
    got = {(r[0], r[1]): tuple(r)[2:] for r in reports.category_price_drift(products).collect()}
    assert got == {("Toys", "l1"): (5, 1.75, 3.125), ("Toys", "l2"): (1, 4.0, 4.0), (None, "l1"): (1, None, None)}


def test_removed_carts_revenue(spark):
    priced = spark.createDataFrame(
        [(1, 7, 2, Decimal("4.00")), (1, 7, None, None), (2, 7, 1, Decimal("1.00")), (3, 8, None, None), (4, 9, 1, None)],
        "order_id bigint, customer_id bigint, quantity bigint, line_total decimal(31,2)")
    old = R.carts(spark, [(i, 7, None, [(1, 1)]) for i in (1, 2, 3, 4)], "20260101_000000")
    middle = R.carts(spark, [(3, 8, None, None)] * 2, "20260102_000000")
    new = R.carts(spark, [(2, 7, None, []), (4, 9, None, None), (None, 7, None, [(1, 1)])], "20260103_000000")
    got = {tuple(r) for r in reports.removed_carts_revenue(priced, old.union(middle).union(new)).collect()}
    assert got == {(1, 7, "20260101_000000", 2, Decimal("4.00")), (3, 8, "20260102_000000", None, None)}


def test_customer_cohort_retention(spark):
    orders = [(1, "2020-12-31T23:59:59Z"), (1, "2020-12-01T00:00:00Z"), (1, "2021-02-01T00:00:00Z"),
              (2, "2020-12-05T00:00:00Z"), (3, "2021-01-01T00:30:00+01:00"), (4, "junk"), (5, "2021-01-01T00:00:00Z")]
    carts = R.carts(spark, [(i, customer, at, [(1, None)]) for i, (customer, at) in enumerate(orders)])
    lines = snapshots.latest_cart_lines(silver.silver_orders(bronze.bronze_orders(carts)))
    got = {tuple(r) for r in reports.customer_cohort_retention(lines).collect()}
    assert got == {(2020, 12, 0, 3, 3, 1.0), (2020, 12, 2, 1, 3, 1 / 3), (2021, 1, 0, 1, 1, 1.0)}


def test_sales_reports_by_hand(spark):
    # one order just before and one just after midnight UTC, an unknown product and an undated order
    carts = R.carts(spark, [(1, 7, "2021-01-31T23:59:59Z", [(1, 2), (99, 5)]), (2, 7, "2021-01-31T23:30:00-01:00", [(1, 1), (2, 1)]),
                            (3, 8, "junk", [(2, None)])])
    products = R.products(spark, [(1, "A", 1.25, "d", "toys", "i", None), (2, "B", 30.0, "d", None, "i", None),
                                  (3, "C", 5.0, "d", "toys", "i", None)])
    lines = snapshots.latest_cart_lines(silver.silver_orders(bronze.bronze_orders(carts)))
    catalogue = snapshots.latest_products(silver.silver_products(bronze.bronze_products(products)))
    priced = gold.order_lines_priced(lines, catalogue)

    def rows(df, *columns):
        return {tuple(str(v) if isinstance(v, Decimal) else v for v in r) for r in df.select(*columns).collect()}

    measures = ("revenue", "units", "orders")
    assert rows(reports.revenue_by_month(priced), "order_year", "order_month", *measures) == {
        (2021, 1, "2.50", 7, 1), (2021, 2, "31.25", 2, 1), (None, None, None, None, 1)}
    assert rows(reports.revenue_by_price_band(priced), "price_category", *measures) == {
        ("Budget", "3.75", 3, 2), ("Mid-Range", "30.00", 1, 2), (None, None, 5, 1)}
    assert rows(reports.daily_orders(priced), F.col("order_day").cast("string"), "orders", "customers", "units", "revenue") == {
        ("2021-01-31", 1, 1, 7, "2.50"), ("2021-02-01", 1, 1, 2, "31.25"), (None, 1, 1, None, None)}
    assert rows(reports.orders_with_unknown_products(priced), "order_id", "customer_id", "lines", "unknown_lines", "unknown_units") == {
        (1, 7, 2, 1, 5)}
    assert rows(reports.products_never_sold(catalogue, lines), "product_id", "title") == {(3, "C")}
    assert rows(reports.product_share_of_category(priced), "category", "product_id", "product_revenue", "share") == {
        ("Toys", 1, "3.75", 1.0)}
