"""Column expressions shared by every layer."""

from cartlake.functions.expressions import (
    band,
    email_flag,
    full_name,
    line_total,
    load_stamp,
    parse_order_time,
    price_band,
    price_cents,
    rating_band,
    round_money,
    title_case,
    utc_date,
    utc_date_parts,
)

__all__ = [
    "band",
    "email_flag",
    "full_name",
    "line_total",
    "load_stamp",
    "parse_order_time",
    "price_band",
    "price_cents",
    "rating_band",
    "round_money",
    "title_case",
    "utc_date",
    "utc_date_parts",
]
