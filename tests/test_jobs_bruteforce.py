"""Jobs without reference SQL, checked on the source tables against plain-Python or batch versions."""

import json
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cartlake import schemas
from cartlake.operators import bronze, silver
from cartlake.plans import jobs
from cartlake.sources import feeds
from cartlake.plans.inputs import Inputs

from compare import spark_rows


@pytest.fixture(scope="module")
def source_dir(data_root):
    return os.path.join(data_root, "sf0.01")


def _bodies(source_dir):
    return pq.read_table(os.path.join(source_dir, "api_responses.parquet")).to_pylist()


def _json_array(body):
    if body is None or not body.strip():
        return None
    try:
        value = json.loads(body)
    except ValueError:
        return None
    return value if isinstance(value, list) else None


def test_landed_records_round_trip(spark, source_dir):
    expected = {}
    for r in _bodies(source_dir):
        elements = _json_array(r["body"])
        for i, element in enumerate(elements or []):
            expected[(r["response_id"], i)] = (r["entity"], element)
    got = {}
    for row in jobs.land_api_payloads(spark, source_dir).collect():
        got[(row["response_id"], row["element_index"])] = (row["entity"], json.loads(row["record"]))
    assert got.keys() == expected.keys()
    for key, (entity, element) in expected.items():
        assert got[key] == (entity, element)
        if isinstance(element, dict):
            assert list(got[key][1]) == list(element)


def _as_long(v):
    return v if isinstance(v, int) and not isinstance(v, bool) else None


def _as_text(v):
    return v if isinstance(v, str) else None


def test_parsed_carts_match_python(spark, source_dir):
    expected = set()
    for r in _bodies(source_dir):
        if r["entity"] != "orders":
            continue
        for i, e in enumerate(_json_array(r["body"]) or []):
            e = e if isinstance(e, dict) else {}
            products = e.get("products")
            if isinstance(products, list):
                products = tuple(
                    (_as_long(p.get("productId")), _as_long(p.get("quantity"))) if isinstance(p, dict) else None
                    for p in products)
            else:
                products = None
            expected.add((r["response_id"], i, _as_long(e.get("id")), _as_long(e.get("userId")),
                          _as_text(e.get("date")), products))
    got = set()
    for row in jobs.parse_cart_payloads(spark, source_dir).collect():
        products = None if row["products"] is None else tuple(
            None if p is None else (p["productId"], p["quantity"]) for p in row["products"])
        got.add((row["response_id"], row["element_index"], row["id"], row["userId"], row["date"], products))
    assert got == expected


def test_api_intake_equals_parsed_lines(spark, source_dir):
    parsed = jobs.parse_cart_payloads(spark, source_dir).withColumn(schemas.SOURCE_FILE, F.lit(None))
    expected = bronze.bronze_orders(parsed).select(*schemas.BRONZE_ORDERS_COLUMNS)
    assert spark_rows(jobs.api_to_bronze_orders(spark, source_dir)) == spark_rows(expected)


def test_parsed_users_never_carry_password(spark, source_dir):
    df = jobs.parse_user_payloads(spark, source_dir)
    assert "password" not in df.columns
    assert df.columns == ["response_id", "element_index"] + schemas.BRONZE_CUSTOMERS_COLUMNS
    assert df.count() == sum(len(_json_array(r["body"]) or []) for r in _bodies(source_dir)
                             if r["entity"] == "customers")


@pytest.mark.parametrize("feed", ["orders", "customers", "products"])
def test_streamed_silver_equals_batch_transform(spark, data_root, feed):
    source_dir = os.path.join(data_root, "sf0.001")
    job = {"orders": jobs.silver_orders, "customers": jobs.silver_customers,
           "products": jobs.silver_products}[feed]
    streamed = job(spark, source_dir).drop("ingested_at")
    batch = silver.SILVER_TRANSFORMS[feed](Inputs(spark, source_dir).bronze(feed))
    keep = [c for c in streamed.columns]
    assert spark_rows(streamed) == spark_rows(batch.select(*keep))


def test_layer_runs_report_table_sizes(spark, data_root):
    source_dir = os.path.join(data_root, "sf0.001")
    inputs = Inputs(spark, source_dir)
    counts = {r["table_name"]: r["row_count"] for r in jobs.hourly_refresh(spark, source_dir).collect()}
    assert counts["bronze/orders"] == inputs.bronze("orders").count()
    assert counts["silver/customers"] == inputs.silver("customers").count()
    assert counts["gold/customer_revenue"] == jobs.gold_customer_revenue(spark, source_dir).count()
    assert counts["gold/popular_products"] == jobs.gold_popular_products(spark, source_dir).count()
    rerun = jobs.refresh_rerun_no_new_input(spark, source_dir).collect()
    assert all(r["rows_before"] == r["rows_after"] for r in rerun) and len(rerun) == 9
    guard = jobs.missing_checkpoint_guard(spark, source_dir).first()
    assert guard["refused"] and guard["rows_before"] == guard["rows_after"]


def test_percentiles_and_approx_counts_on_source_tables(spark, source_dir):
    lines = Inputs(spark, source_dir).latest_lines()
    units = sorted(r["u"] for r in lines.groupBy("order_id").agg(F.sum("quantity").alias("u"))
                   .where("u IS NOT NULL").collect())
    out = jobs.cart_units_percentiles(spark, source_dir).first()
    assert out["carts"] == len(units)
    for q, name in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
        exact_rank = -(-int(q * 1000) * len(units) // 1000)
        lo = units.index(out[name]) + 1
        hi = len(units) - units[::-1].index(out[name])
        assert lo - 0.01 * len(units) <= exact_rank <= hi + 0.01 * len(units)
    exact = {r["category"]: r["customers"] for r in jobs.category_customer_counts(spark, source_dir).collect()}
    approx = {r["category"]: r["approx_customers"] for r in jobs.approx_category_customers(spark, source_dir).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[k] - v) <= 0.05 * v for k, v in exact.items())


def test_gold_tables_agree_on_units_and_revenue(spark, source_dir):
    rows = jobs.gold_totals_reconciliation(spark, source_dir).collect()
    assert len(rows) == 3
    assert len({r["total_units"] for r in rows}) == 1
    assert len({r["total_revenue"] for r in rows}) == 1


def test_command_line_report_and_land(spark, data_root, workdir):
    from cartlake.__main__ import main

    source_dir = os.path.join(data_root, "sf0.001")
    out = os.path.join(workdir, "report")
    assert main(["report", "revenue_by_price_band", "--source", source_dir, "--out", out]) == 0
    assert spark_rows(spark.read.parquet(out)) == spark_rows(jobs.revenue_by_price_band(spark, source_dir))
    root = os.path.join(workdir, "landing")
    assert main(["land", "--responses", os.path.join(source_dir, "api_responses.parquet"),
                 "--landing", root]) == 0
    landed = feeds.read_landed_records(spark, root, "orders").count()
    assert landed == jobs.land_api_payloads(spark, source_dir).where("entity = 'orders'").count()
