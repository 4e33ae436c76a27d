"""Withdrawing a faulty load: the lake ends as though the load had never come."""

import os

import pytest
from pyspark.sql import functions as F

from cartlake import schemas
from cartlake.plans import layers, maintenance
from cartlake.plans.lake import Lake
from cartlake.sources import feeds, versions

import records as R
from compare import spark_rows

FEEDS = ("orders", "customers", "products")
STAMPS = [f"20260101_0{n}0000" for n in range(4)]


def _sources(lake):
    return {f: layers.FeedSource(f"{lake.root}/_raw/{f}", fmt="parquet") for f in FEEDS}


def _deliver(spark, lake, stamp, name, price=1.0, extra=()):
    # made-up loads for the test: a price that changes, a cart line without a product
    products = [(p[0], p[1], price * p[0], *p[3:]) for p in R.SAMPLE_PRODUCTS]
    carts = [*R.SAMPLE_CARTS, *extra, (90, 9, "2020-03-01T00:00:00.000Z", [(None, 1), (1, 1)])]
    users = [(1, "ada@example.com", "ada1", "555-0101", ("ada", "stone"), ("port town", "mill rd", 12, "01234", None))]
    for feed, rows in (("orders", R.carts(spark, carts, stamp)), ("products", R.products(spark, products, stamp)),
                       ("customers", R.users(spark, users, stamp))):
        rows.write.parquet(f"{lake.root}/_raw/{feed}/{name}")


def _rows(spark, lake):
    tables = {t: feeds.read_table(spark, lake.table(t)) for t in [*schemas.LAKE_TABLES, layers.QUARANTINE_TABLE]}
    return {t: spark_rows(df.drop("ingested_at")) for t, df in tables.items()}


def test_a_withdrawn_load_leaves_no_trace(spark, workdir, monkeypatch):
    lake, clean = Lake(os.path.join(workdir, "lake")), Lake(os.path.join(workdir, "clean"))
    bad = [(1, 1, "2020-03-02T00:00:00.000Z", [(1, 999)]), (91, 9, "2020-03-02T00:00:00.000Z", [(2, 5)])]
    for place in (lake, clean):
        _deliver(spark, place, STAMPS[0], "d0")
        _deliver(spark, place, STAMPS[1], "d1", price=2.0)
    _deliver(spark, lake, STAMPS[2], "d2", price=0.0, extra=bad)
    layers.refresh(spark, _sources(clean), clean)
    layers.refresh(spark, _sources(lake), lake)
    faulty = _rows(spark, lake)
    kept_times = feeds.read_table(spark, lake.table("silver/orders")).where(F.col("load_id") != STAMPS[2])
    times = spark_rows(kept_times)

    with monkeypatch.context() as broken:
        broken.setattr(versions.fs, "replace_text", lambda *a: (_ for _ in ()).throw(OSError("broken")))
        with pytest.raises(OSError, match="broken"):
            maintenance.withdraw_load(spark, lake, STAMPS[2])
    assert _rows(spark, lake) == faulty

    maintenance.withdraw_load(spark, lake, STAMPS[2])
    assert _rows(spark, lake) == _rows(spark, clean)
    assert spark_rows(feeds.read_table(spark, lake.table("silver/orders"))) == times
    layers.refresh(spark, _sources(lake), lake)
    assert _rows(spark, lake) == _rows(spark, clean)

    # the same records under a new stamp are new input, and streams deliver them once
    for place in (lake, clean):
        _deliver(spark, place, STAMPS[3], "d3", price=3.0, extra=bad)
        layers.refresh(spark, _sources(place), place)
    assert _rows(spark, lake) == _rows(spark, clean)
    report = layers.version_report(spark, lake).collect()
    assert len(report) == 9 and all(r["rows_logged"] == r["row_count"] for r in report)


def test_a_load_is_withdrawn_that_silver_has_not_read(spark, workdir):
    lake = Lake(os.path.join(workdir, "lake"))
    _deliver(spark, lake, STAMPS[0], "d0")
    layers.refresh(spark, _sources(lake), lake)
    before = _rows(spark, lake)
    _deliver(spark, lake, STAMPS[1], "d1", price=2.0)
    layers.bronze_layer(spark, _sources(lake), lake)
    maintenance.withdraw_load(spark, lake, STAMPS[1])
    layers.refresh(spark, _sources(lake), lake)
    assert _rows(spark, lake) == before
