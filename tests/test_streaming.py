"""Streams: batch equals stream, reruns add nothing, lost checkpoints are refused."""

import os

import pytest
from pyspark.sql import functions as F

from cartlake.operators import bronze, snapshots
from cartlake.plans import current, layers
from cartlake.plans.lake import Lake
from cartlake.sources import feeds
from cartlake.streaming import MissingCheckpointError, append_stream

import records as R
from compare import spark_rows


def _deliver(df, lake, feed, name):
    df.write.parquet(f"{lake.root}/_raw/{feed}/{name}")


def _sources(lake):
    return {f: layers.FeedSource(f"{lake.root}/_raw/{f}", fmt="parquet")
            for f in ("orders", "customers", "products")}


def _users(spark, stamp):
    # made-up customers for the test
    return R.users(spark, [
        (1, "ada@example.com", "ada1", "555-0101", ("ada", "stone"),
         ("port town", "mill rd", 12, "01234", ("1.5", "-2.5"))),
        (None, None, None, None, None, None),
    ], stamp)


def _deliver_sample(spark, lake, stamp, name):
    _deliver(R.carts(spark, R.SAMPLE_CARTS, stamp), lake, "orders", name)
    _deliver(R.products(spark, R.SAMPLE_PRODUCTS, stamp), lake, "products", name)
    _deliver(_users(spark, stamp), lake, "customers", name)


def _count(spark, lake, table):
    return feeds.read_table(spark, lake.table(table)).count()


def test_refresh_stream_equals_batch_and_rerun_adds_nothing(spark, workdir):
    lake = Lake(os.path.join(workdir, "lake"))
    _deliver_sample(spark, lake, "20260101_000000", "d0")
    layers.refresh(spark, _sources(lake), lake)

    streamed = feeds.read_table(spark, lake.table("bronze/orders"))
    batch = bronze.bronze_orders(R.carts(spark, R.SAMPLE_CARTS, "20260101_000000"))
    assert spark_rows(streamed) == spark_rows(batch)
    users = feeds.read_table(spark, lake.table("bronze/customers"))
    assert "password" not in users.columns and users.count() == 2
    assert _count(spark, lake, "silver/customers") == 1

    gold_before = spark_rows(feeds.read_table(spark, lake.table("gold/customer_revenue")))
    counts = {t: _count(spark, lake, t) for t in ("bronze/orders", "silver/orders")}
    layers.refresh(spark, _sources(lake), lake)
    assert {t: _count(spark, lake, t) for t in counts} == counts
    assert spark_rows(feeds.read_table(spark, lake.table("gold/customer_revenue"))) == gold_before

    # a second identical load under a new stamp doubles bronze and silver, not gold
    _deliver_sample(spark, lake, "20260101_010000", "d1")
    layers.refresh(spark, _sources(lake), lake)
    assert {t: _count(spark, lake, t) for t in counts} == {t: 2 * n for t, n in counts.items()}
    assert spark_rows(feeds.read_table(spark, lake.table("gold/customer_revenue"))) == gold_before

    # every table write left a commit record, and no run left a work folder
    commits = spark.read.parquet(lake.commits)
    assert commits.select("table_path").distinct().count() == 10  # nine tables and the quarantine
    assert commits.where(F.col("operation") == "WRITE").count() == 9
    assert not [f for f in os.listdir(lake.root) if f.startswith("_work")]


def test_all_loads_mode_reproduces_squared_revenue(spark, workdir):
    lake = Lake(os.path.join(workdir, "lake"))
    _deliver_sample(spark, lake, "20260101_000000", "d0")
    _deliver_sample(spark, lake, "20260101_010000", "d1")
    layers.refresh(spark, _sources(lake), lake, snapshot_mode="all")
    top = feeds.read_table(spark, lake.table("gold/customer_revenue")).agg(F.max("total_revenue")).first()[0]
    assert str(top) == "13506.96"  # 4 x 3376.74
    # switching the mode recomputes gold even without new input
    layers.refresh(spark, _sources(lake), lake, snapshot_mode="latest")
    top = feeds.read_table(spark, lake.table("gold/customer_revenue")).agg(F.max("total_revenue")).first()[0]
    assert str(top) == "3376.74"


def test_missing_checkpoint_is_refused_before_writing(spark, workdir):
    lake = Lake(os.path.join(workdir, "lake"))
    _deliver(R.carts(spark, R.SAMPLE_CARTS), lake, "orders", "d0")
    layers.bronze_layer(spark, _sources(lake), lake, ["orders"])
    before = _count(spark, lake, "bronze/orders")
    raw = feeds.read_feed(spark, f"{lake.root}/_raw/orders", "orders", streaming=True)
    with pytest.raises(MissingCheckpointError):
        append_stream(bronze.bronze_orders(raw), lake.table("bronze/orders"),
                      os.path.join(workdir, "elsewhere", "checkpoint"))
    assert _count(spark, lake, "bronze/orders") == before


def test_stream_resumes_after_stop_without_loss_or_duplicates(spark, workdir):
    lake = Lake(os.path.join(workdir, "lake"))
    first = R.carts(spark, R.SAMPLE_CARTS[:4], "20260101_000000")
    rest = R.carts(spark, R.SAMPLE_CARTS[4:], "20260101_000000")
    sources = {"orders": layers.FeedSource(f"{lake.root}/_raw/orders", fmt="parquet", max_files_per_trigger=1)}
    _deliver(first, lake, "orders", "a")
    layers.bronze_layer(spark, sources, lake, ["orders"])
    _deliver(rest, lake, "orders", "b")
    layers.bronze_layer(spark, sources, lake, ["orders"])
    expected = bronze.bronze_orders(first.unionByName(rest))
    assert spark_rows(feeds.read_table(spark, lake.table("bronze/orders"))) == spark_rows(expected)


def test_landed_json_feed_streams_into_bronze(spark, workdir):
    folder = os.path.join(workdir, "landed", "orders_20260101_000000")
    os.makedirs(folder)
    with open(os.path.join(folder, "part-0.json"), "w") as fh:
        fh.write('{"id": 1, "userId": 7, "date": "2021-05-06", "products": [{"productId": 3, "quantity": 2}],'
                 ' "__v": 0}\n')
        fh.write('{"id": "6", "userId": 8, "date": "x", "products": [{"productId": 4, "quantity": 1}]}\n')
        fh.write('{"id": 2, "userId": 9, "products": []}\n')
        fh.write("not json at all\n")
    lake = Lake(os.path.join(workdir, "lake"))
    sources = {"orders": layers.FeedSource(os.path.join(workdir, "landed"), fmt="json")}
    layers.bronze_layer(spark, sources, lake, ["orders"])
    rows = {(r["order_id"], r["product_id"], r["load_id"])
            for r in feeds.read_table(spark, lake.table("bronze/orders")).collect()}
    assert rows == {(1, 3, "20260101_000000"), (None, 4, "20260101_000000")}


def test_failed_step_stops_the_refresh_before_later_tables(spark, workdir):
    lake = Lake(os.path.join(workdir, "lake"))
    _deliver(R.carts(spark, R.SAMPLE_CARTS), lake, "orders", "d0")
    _deliver(_users(spark, R.STAMP), lake, "customers", "d0")
    # a delivery that is not Parquet at all, made up to break the products stream
    broken = os.path.join(lake.root, "_raw", "products", "d0")
    os.makedirs(broken)
    with open(os.path.join(broken, "part-0.parquet"), "w") as fh:
        fh.write("not a parquet file")
    with pytest.raises(Exception):
        layers.refresh(spark, _sources(lake), lake)
    assert os.path.exists(lake.table("bronze/orders")) and os.path.exists(lake.table("bronze/customers"))
    for later in ("silver/orders", "silver/customers", "silver/products", "gold/customer_revenue"):
        assert not os.path.exists(lake.table(later))
    recorded = {r["table_path"] for r in spark.read.parquet(lake.commits).collect()}
    assert recorded == {lake.table("bronze/orders"), lake.table("bronze/customers")}


def test_gold_is_repaired_after_a_run_that_was_lost_before_gold(spark, workdir):
    lake = Lake(os.path.join(workdir, "lake"))
    _deliver(_users(spark, R.STAMP), lake, "customers", "d0")
    _deliver(R.products(spark, R.SAMPLE_PRODUCTS), lake, "products", "d0")
    _deliver(R.carts(spark, R.SAMPLE_CARTS[:2]), lake, "orders", "d0")
    layers.refresh(spark, _sources(lake), lake)
    _deliver(R.carts(spark, R.SAMPLE_CARTS[2:]), lake, "orders", "d1")

    class Lost(layers.CommitLog):
        def flush(self):
            self._pending = []

    layers.bronze_layer(spark, _sources(lake), lake, commits=Lost(spark, lake))
    layers.silver_layer(spark, lake, commits=Lost(spark, lake))
    layers.refresh(spark, _sources(lake), lake)
    gold = feeds.read_table(spark, lake.table("gold/customer_revenue"))
    assert {r["customer_id"] for r in gold.collect()} == {1, 2, 3, 4, 8}


def test_failed_gold_run_keeps_the_old_tables(spark, workdir, monkeypatch):
    lake = Lake(os.path.join(workdir, "lake"))
    _deliver_sample(spark, lake, "20260101_000000", "d0")
    layers.refresh(spark, _sources(lake), lake)
    before = spark_rows(feeds.read_table(spark, lake.table("gold/category_revenue")))
    for table in ("customer_revenue", "category_revenue"):  # the first and the last one written
        with monkeypatch.context() as broken:
            broken.setattr(layers.gold, table, lambda priced: priced.select(F.raise_error(F.lit("broken"))))
            with pytest.raises(Exception, match="broken"):
                layers.gold_layer(spark, lake)
        assert spark_rows(feeds.read_table(spark, lake.table("gold/category_revenue"))) == before
        assert not os.path.exists(lake.table(f"gold/{table}/_b"))
    assert not [f for f in os.listdir(lake.root) if f.startswith("_work")]


def test_logged_rows_are_exact_however_many_batches_a_stream_takes(spark, workdir):
    lake = Lake(os.path.join(workdir, "lake"))
    for i, cart in enumerate(R.SAMPLE_CARTS[:5]):
        _deliver(R.carts(spark, [cart]).coalesce(1), lake, "orders", f"d{i}")
    spark.conf.set("spark.sql.streaming.numRecentProgressUpdates", "2")
    try:
        source = layers.FeedSource(f"{lake.root}/_raw/orders", fmt="parquet", max_files_per_trigger=1)
        layers.bronze_layer(spark, {"orders": source}, lake, ["orders"])
    finally:
        spark.conf.unset("spark.sql.streaming.numRecentProgressUpdates")
    report = {r["table_name"]: r for r in layers.version_report(spark, lake).collect()}
    orders = report["bronze/orders"]
    assert orders["rows_logged"] == orders["row_count"] == sum(len(c[3]) for c in R.SAMPLE_CARTS[:5])
    assert report["gold/customer_revenue"]["status"] == "missing" and len(report) == 9
    commit = spark.read.parquet(lake.commits).first()
    assert commit["epoch_id"] >= 4 and commit["num_files"] >= 5


def test_a_malformed_line_leaves_the_rest_of_its_cart(spark, workdir):
    os.makedirs(os.path.join(workdir, "landed"))
    with open(os.path.join(workdir, "landed", "orders_20260101_000000.json"), "w") as fh:
        fh.write('{"id": 1, "userId": 7, "date": "2021-05-06", "products": [{"productId": 3, "quantity": 2}, 7]}\n')
    lake = Lake(os.path.join(workdir, "lake"))
    layers.bronze_layer(spark, {"orders": layers.FeedSource(os.path.join(workdir, "landed"))}, lake, ["orders"])
    rows = feeds.read_table(spark, lake.table("bronze/orders")).orderBy("line_no").collect()
    assert [(r["order_id"], r["product_id"], r["quantity"]) for r in rows] == [(1, 3, 2), (1, None, None)]


def test_newest_carts_are_kept_from_new_rows_alone(spark, workdir):
    lake = Lake(os.path.join(workdir, "lake"))
    older = [(1, 7, "2026-01-01", [(1, 2), (2, 3)]), (2, 7, "2026-01-01", [(1, 1)])]
    newer = [(1, 7, "2026-01-01", [(2, 5)]), (3, 8, "2026-01-02", [(1, None)])]
    for name, stamp, rows in [("d1", "20260102_000000", newer), ("d0", "20260101_000000", older), ("d2", "20260102_000000", newer)]:
        _deliver(R.carts(spark, rows, stamp), lake, "orders", name)
        _deliver(R.products(spark, R.SAMPLE_PRODUCTS, stamp), lake, "products", name)
        _deliver(_users(spark, stamp), lake, "customers", name)
        layers.refresh(spark, _sources(lake), lake)
    carts = snapshots.current_carts(current.kept(spark, lake, "orders")).orderBy("order_id").collect()
    assert [(r["order_id"], r["load_id"], r["first_load_id"], r["line_count"], r["units"]) for r in carts] == [
        (1, "20260102_000000", "20260101_000000", 1, 5), (2, "20260101_000000", "20260101_000000", 1, 1),
        (3, "20260102_000000", "20260102_000000", 1, None)]

    # a repeated update without its checkpoint changes nothing
    before = spark_rows(current.kept(spark, lake, "orders"))
    os.rename(lake.checkpoint("current/orders"), os.path.join(workdir, "lost"))
    assert spark_rows(current.update(spark, lake, "orders")) == before

    # with no new rows no stored silver file is needed
    os.rename(lake.table("silver/orders"), os.path.join(workdir, "silver-away"))
    os.makedirs(lake.table("silver/orders"))
    assert spark_rows(current.update(spark, lake, "orders")) == before
