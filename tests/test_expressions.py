import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cartlake.functions import expressions as X

UTC = dt.timezone.utc


def _one_column(spark, values, ddl, expr):
    df = spark.createDataFrame([(v,) for v in values], f"v {ddl}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


PARSE_CASES = [
    ("2020-01-19T16:27:12.682Z", dt.datetime(2020, 1, 19, 16, 27, 12, 682000)),
    ("2021-01-01T00:30:00.000+05:30", dt.datetime(2020, 12, 31, 19, 0)),
    ("2021-05-06T10:11:12-04:00", dt.datetime(2021, 5, 6, 14, 11, 12)),
    ("2021-05-06", dt.datetime(2021, 5, 6)),
    ("2021-05-06T10:11:12", dt.datetime(2021, 5, 6, 10, 11, 12)),
    ("2021-05-06T10:11Z", dt.datetime(2021, 5, 6, 10, 11)),
    ("2024-13-01T00:00:00Z", None),
    ("2021-02-30T00:00:00Z", None),
    ("03/02/2024", None),
    ("junk", None),
    ("", None),
    ("2021", None),
    ("2021-3", None),
    (None, None),
]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_parse_order_time_is_zone_independent(spark, zone):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(t,) for t, _ in PARSE_CASES], "t string")
        ts = X.parse_order_time("t")
        y, m, d = X.utc_date_parts(ts)
        rows = df.select(F.unix_micros(ts).alias("us"), y, m, d).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    for (text, expected), row in zip(PARSE_CASES, rows):
        if expected is None:
            assert row["us"] is None, text
            assert row[1] is None and row[2] is None and row[3] is None
        else:
            micros = int((expected.replace(tzinfo=UTC) - dt.datetime(1970, 1, 1, tzinfo=UTC))
                         / dt.timedelta(microseconds=1))
            assert row["us"] == micros, text
            assert (row[1], row[2], row[3]) == (expected.year, expected.month, expected.day)


def test_title_case_splits_on_single_spaces(spark):
    got = _one_column(spark, ["anne-marie", "o'neil", "MEN'S CLOTHING", " padded  twice ", "émile zola",
                              None, ""], "string", X.title_case)
    assert got == ["Anne-marie", "O'neil", "Men's Clothing", " Padded  Twice ", "Émile Zola", None, ""]


def test_full_name_is_null_when_a_part_is_null(spark):
    df = spark.createDataFrame([("anne-marie", "o'neil"), (None, "x"), ("y", None)], "f string, l string")
    got = [r[0] for r in df.select(X.full_name("f", "l")).collect()]
    assert got == ["Anne-marie O'neil", None, None]


def test_email_flag_flags_without_filtering(spark):
    assert _one_column(spark, ["@", "x", None, " A@B.COM "], "string", X.email_flag) == [True, False, None, True]


def test_price_is_rounded_before_banding(spark):
    prices = [-1.0, 19.99, 19.995, 20.0, 99.99, 99.995, 100.0, None, float("nan"), 1e9, 1.005]
    df = spark.createDataFrame([(p,) for p in prices], "p double")
    rows = df.select(X.price_cents("p").alias("c")).select("c", X.price_band("c")).collect()
    assert [r[0] for r in rows] == [
        Decimal("-1.00"), Decimal("19.99"), Decimal("20.00"), Decimal("20.00"), Decimal("99.99"),
        Decimal("100.00"), Decimal("100.00"), None, None, None, Decimal("1.01")]
    assert [r[1] for r in rows] == [
        "Budget", "Budget", "Mid-Range", "Mid-Range", "Mid-Range", "Premium", "Premium",
        "Premium", "Premium", "Premium", "Budget"]


def test_rating_band_edges(spark):
    got = _one_column(spark, [4.5, 3.5, 2.5, 2.49, None, float("nan")], "double", X.rating_band)
    assert got == ["Excellent", "Good", "Average", "Poor", "Poor", "Excellent"]


def test_load_stamp_and_utc_stamp(spark):
    got = _one_column(spark, ["raw/orders/orders_20261005_060025-00001.json", "x.json", None], "string",
                      X.load_stamp)
    assert got == ["20261005_060025", None, None]
    df = spark.createDataFrame([(dt.datetime(2026, 10, 5, 13, 1, 36, 275000),)], "t timestamp")
    assert df.select(X.utc_stamp("t")).first()[0] == "20261005_130136"


def test_line_total_is_exact(spark):
    df = spark.createDataFrame([(3, Decimal("0.10")), (-2, Decimal("19.99")), (None, Decimal("1.00"))],
                               "q bigint, p decimal(10,2)")
    out = df.select(X.line_total("q", "p").alias("t"))
    assert out.schema["t"].dataType.simpleString() == "decimal(31,2)"
    assert [r[0] for r in out.collect()] == [Decimal("0.30"), Decimal("-39.98"), None]
