"""Distinct customers over any range of days, from small daily summaries that can be united."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.functions import expressions as X

#: Size of a sketch as a power of two; this one is off by less than 1% in most cases.
SKETCH_BITS = 14


def daily_customers(priced: DataFrame) -> DataFrame:
    """One sketch of the customers per UTC order day and category. Lines without an order time are left out."""
    return (priced.where("order_date is not null").groupBy(X.utc_date("order_date").alias("day"), "category")
            .agg(F.hll_sketch_agg("customer_id", SKETCH_BITS).alias("customers")))


def customers_between(daily: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """About how many distinct customers ordered in each category from ``first`` to ``last``, both included."""
    return (daily.where(F.col("day").between(first, last)).groupBy("category")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("customers")).cast("double").alias("approx_customers")))


def rolling_customers(daily: DataFrame, days: int = 90) -> DataFrame:
    """``customers_between`` for the ``days`` up to the end of every calendar month, by category.

    Each day's sketch goes to the few month ends whose window holds it.
    """
    latest = daily.agg(F.last_day(F.max("day")).alias("latest"))
    months = F.sequence(F.lit(0), F.lit(days // 28 + 1))
    ends = F.transform(months, lambda m: F.last_day(F.add_months(F.trunc("day", "month"), m)))
    inside = F.filter(ends, lambda end: (end <= F.date_add("day", days - 1)) & (end <= F.col("latest")))
    return (daily.join(F.broadcast(latest), F.lit(True)).select("category", "customers", F.explode(inside).alias("window_end"))
            .groupBy("window_end", "category")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("customers")).cast("double").alias("approx_customers")))
