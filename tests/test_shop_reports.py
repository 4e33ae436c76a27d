"""Recommendations, charges, rolling customers, schema drift and compaction, on rows made up for the tests."""

import datetime as dt
import json
import os
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cartlake.operators import activity, drift
from cartlake.plans import layers, maintenance
from cartlake.plans.lake import Lake
from cartlake.sources import feeds

import records as R
from compare import spark_rows

LINES = "order_id bigint, customer_id bigint, product_id bigint, quantity bigint"


def test_rolling_customers_are_near_exact_counts(spark):
    rng = random.Random(3)
    rows = [(dt.datetime(2023, 11, 30, 12) + dt.timedelta(days=rng.randrange(200)), rng.choice(["a", None]), rng.randrange(4000)) for _ in range(20_000)]
    priced = spark.createDataFrame([*rows, (None, "a", 1)], "order_date timestamp, category string, customer_id bigint")
    daily = activity.daily_customers(priced)
    got = {(r["window_end"], r["category"]): r["approx_customers"] for r in activity.rolling_customers(daily).collect()}
    ends = [dt.date(2023, 11, 30), dt.date(2023, 12, 31), *(dt.date(2024, m, d) for m, d in ((1, 31), (2, 29), (3, 31), (4, 30), (5, 31), (6, 30)))]

    def exact(first, last, category):
        return len({c for at, k, c in rows if k == category and first <= at.date() <= last})

    want = {(e, k): exact(e - dt.timedelta(days=89), e, k) for e in ends for k in ("a", None)}
    assert got.keys() == {k for k, n in want.items() if n}
    assert all(abs(got[k] - want[k]) <= 0.05 * want[k] for k in got)
    first, last = dt.date(2024, 1, 5), dt.date(2024, 1, 20)
    for r in activity.customers_between(daily, first, last).collect():
        assert r["approx_customers"] == pytest.approx(exact(first, last, r["category"]), rel=0.05)


def test_streams_go_on_after_compaction(spark, workdir, monkeypatch):
    lake = Lake(os.path.join(workdir, "lake"))
    source = {"products": layers.FeedSource(f"{lake.root}/_raw/products", fmt="parquet")}
    tables = ["bronze/products", "silver/products"]

    def refresh(n):
        R.products(spark, R.SAMPLE_PRODUCTS, f"20260101_0{n}0000").write.parquet(f"{lake.root}/_raw/products/d{n}")
        layers.bronze_layer(spark, source, lake, ["products"])
        layers.silver_layer(spark, lake, ["products"])

    def rows():
        return {t: spark_rows(feeds.read_table(spark, lake.table(t))) for t in tables}

    for n in range(3):
        refresh(n)
    before = rows()
    with monkeypatch.context() as broken:
        broken.setattr(maintenance.feeds, "read_table", lambda *a, read=feeds.read_table, **k: read(*a, **k).withColumn(
            "load_id", F.raise_error(F.lit("broken")).cast("string")) if not k else read(*a, **k))
        with pytest.raises(Exception, match="broken"):
            maintenance.compact_tables(spark, lake, tables)
    assert rows() == before
    for n in (3, 4):
        done = maintenance.compact_tables(spark, lake, tables)
        assert rows() == before and all(c.files_after == 1 < c.files_before for c in done)
        refresh(n)
        before = rows()
        assert all(sum(r.values()) == (n + 1) * len(R.SAMPLE_PRODUCTS) for r in before.values())
    operations = [r["operation"] for r in spark.read.parquet(lake.commits).where(F.col("table_path") == lake.table(tables[0])).collect()]
    assert operations.count("OPTIMIZE") == 2


def test_compaction_gives_every_core_a_file_unless_files_get_small():
    mb = 1 << 20
    assert maintenance.files_wanted(240 * mb, before=96, cores=12) == 12
    assert maintenance.files_wanted(40 * mb, before=96, cores=12) == 2
    assert maintenance.files_wanted(5120 * mb, before=96, cores=12) == 20
    assert maintenance.files_wanted(240 * mb, before=3, cores=12) == 3
    assert maintenance.files_wanted(0, before=0, cores=12) == 1
