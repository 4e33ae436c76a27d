"""Small record frames built by the tests, in the shapes the feed readers return.

The sample carts and products are the public demo shop's; all else is made up for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartlake import schemas

STAMP = "20260529_112141"


def source(feed: str, stamp: str = STAMP, shard: int = 0) -> str:
    return f"raw/{feed}/{feed}_{stamp}-{shard:05d}.json"


def carts(spark: SparkSession, rows: list[tuple], stamp: str = STAMP) -> DataFrame:
    """Rows of (id, userId, date, [(productId, quantity), ...])."""
    data = [(source("orders", stamp), *r) for r in rows]
    return spark.createDataFrame(data, schemas.record_schema("orders"))


def products(spark: SparkSession, rows: list[tuple], stamp: str = STAMP) -> DataFrame:
    """Rows of (id, title, price, description, category, image, (rate, count))."""
    data = [(source("products", stamp), *r) for r in rows]
    return spark.createDataFrame(data, schemas.record_schema("products"))


def users(spark: SparkSession, rows: list[tuple], stamp: str = STAMP) -> DataFrame:
    """Rows of (id, email, username, phone, (first, last), (city, street, number, zip, (lat, long)))."""
    data = [(source("customers", stamp), *r) for r in rows]
    return spark.createDataFrame(data, schemas.record_schema("customers"))


# The sample load: seven carts over ten products.
SAMPLE_CARTS = [
    (1, 1, "2020-03-02T00:00:00.000Z", [(1, 4), (2, 1), (3, 6)]),
    (2, 1, "2020-01-02T00:00:00.000Z", [(2, 4), (1, 10), (5, 2)]),
    (3, 2, "2020-03-01T00:00:00.000Z", [(1, 2), (9, 1)]),
    (4, 3, "2020-01-01T00:00:00.000Z", [(1, 4)]),
    (5, 3, "2020-03-01T00:00:00.000Z", [(7, 1), (8, 1)]),
    (6, 4, "2020-03-01T00:00:00.000Z", [(10, 2), (12, 3)]),
    (7, 8, "2020-03-01T00:00:00.000Z", [(18, 1)]),
]


def _product(pid: int, category: str, price: float) -> tuple:
    return (pid, f"Item {pid}", price, f"About item {pid}", category, f"img{pid}.png", (3.9, 120))


SAMPLE_PRODUCTS = [
    _product(1, "men's clothing", 109.95),
    _product(2, "men's clothing", 22.3),
    _product(3, "men's clothing", 55.99),
    _product(4, "men's clothing", 15.99),
    _product(5, "jewelery", 695.0),
    _product(7, "jewelery", 9.99),
    _product(8, "jewelery", 10.99),
    _product(9, "electronics", 64.0),
    _product(10, "electronics", 109.0),
    _product(12, "electronics", 114.0),
    _product(18, "women's clothing", 9.85),
    _product(20, "women's clothing", 12.99),
]
