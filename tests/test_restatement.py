"""Revenue history over loads, against the gold table recomputed for each load; prices at arrival, by hand."""

import random
from functools import reduce

from pyspark.sql import DataFrame

from cartlake.functions import expressions as X
from cartlake.operators import bronze, gold, restatement, silver, snapshots

import records as R
from compare import spark_rows

LOADS = ["20260101_000000", "20260101_010000", "20260102_000000", "20260103_000000"]


def _feeds(spark, seed):
    """Carts and products that come, change and go at random over the loads, with missing values."""
    rng = random.Random(seed)
    carts, products = [], []
    for stamp in LOADS:
        rows = [(rng.randint(1, 6), rng.choice([1, 2, None]), "2021-01-02", [(rng.choice([1, 2, 3, 9, None]), rng.choice([1, 2, None]))
                                                                            for _ in range(rng.randint(0, 4))]) for _ in range(5)]
        carts.append(R.carts(spark, rows + rows[:1], stamp))
        products.append(R.products(spark, [(p, "t", rng.choice([2.5, 7.0, None]), "d", rng.choice(["a", "b", None]), "i", None)
                                           for p in (1, 2, 3) if rng.random() < 0.7] or [(None,) * 7], stamp))
    return reduce(DataFrame.unionByName, carts), reduce(DataFrame.unionByName, products)


def _silver_products(products):
    return silver.silver_products(bronze.bronze_products(products))


def _category_revenue(carts, products):
    lines = silver.silver_orders(bronze.bronze_orders(snapshots.latest_carts(carts))).select(*snapshots.LATEST_LINE_COLUMNS)
    return gold.order_lines_priced(lines, snapshots.latest_products(_silver_products(products)))


def test_history_equals_the_table_recomputed_for_each_load(spark):
    for seed in (1, 2, 3):
        carts, products = _feeds(spark, seed)
        history = restatement.category_revenue_history(carts, _silver_products(products)).collect()
        for stamp in LOADS:
            known = [df.where(X.load_stamp("source_file") <= stamp) for df in (carts, products)]
            expected = spark_rows(gold.category_revenue(_category_revenue(*known)))
            got = spark_rows(spark.createDataFrame([tuple(r)[1:] for r in history if r["load_id"] == stamp] or [],
                                                   "category string, revenue decimal(38,2), units bigint, orders bigint"))
            assert got == expected


def test_prices_at_arrival(spark):
    day = "2021-03-04"
    carts = R.carts(spark, [(1, 1, day, [(1, 2), (2, 1)]), (3, 1, day, None)], LOADS[0]).unionByName(
        R.carts(spark, [(1, 1, day, [(1, 3), (2, 1), (8, 1)]), (2, 1, "2021-04-01", [(1, 1)]), (3, 1, day, [(1, 10)])], LOADS[2]))

    def priced(stamp, *prices):
        return R.products(spark, [(p, "t", price, "d", "c", "i", None) for p, price in prices], stamp)

    products = priced(LOADS[0], (1, 1.0)).unionByName(priced(LOADS[1], (1, 2.0), (2, 50.0))).unionByName(priced(LOADS[3], (1, 4.0), (2, 60.0)))
    got = restatement.revenue_restatement(_category_revenue(carts, products), carts, _silver_products(products)).collect()
    # Carts 1 and 3 arrived at 1.00, cart 2 at 2.00; product 2 came later and has its first price.
    assert {tuple(map(int, r)) for r in got} == {(2021, 3, 112, 63, 49), (2021, 4, 4, 2, 2)}
