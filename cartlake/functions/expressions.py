"""Column expressions.

Every function returns a ``Column`` built from Spark's built-in functions, so
it stays inside whole-stage code generation and works unchanged in batch and
streaming plans. None of them depends on the session time zone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Load stamp in a landed file name, e.g. orders_20261005_060025-00001.json.
LOAD_STAMP_PATTERN = r"^.*(\d{8}_\d{6})"

# ISO-8601 shapes accepted as order times: a calendar date, optionally a time
# with optional seconds and fraction, optionally Z or a +hh:mm / -hh:mm offset.
# Groups: 1 date, 2 time part, 3 hh:mm, 4 :ss with fraction, 5 fraction, 6 zone.
_ISO_PATTERN = (
    r"^(\d{4}-\d{2}-\d{2})(T(\d{2}:\d{2})(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:\d{2})?)?$"
)

_MICROS_PER_DAY = 86_400_000_000

# Price bands: upper bounds (exclusive) in ascending order, then the default.
PRICE_BANDS = [(20, "Budget"), (100, "Mid-Range")]
PRICE_BAND_DEFAULT = "Premium"
# Rating bands: lower bounds (inclusive) in descending order, then the default.
RATING_BANDS = [(4.5, "Excellent"), (3.5, "Good"), (2.5, "Average")]
RATING_BAND_DEFAULT = "Poor"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def load_stamp(path: Column | str) -> Column:
    """The ``yyyyMMdd_HHmmss`` load stamp in a landed file path, NULL if absent.

    The last one counts, as parent folders may carry stamps of their own.

    Stamps sort as text in time order, so ``max`` picks the newest load.
    """
    return F.nullif(F.regexp_extract(_col(path), LOAD_STAMP_PATTERN, 1), F.lit(""))


def load_order(stamp: Column | str) -> Column:
    """A load stamp as the number yyyyMMddHHmmss: same order, cheaper to compare and aggregate."""
    return F.translate(_col(stamp), "_", "").try_cast("bigint")


def stamp_time(stamp: Column | str) -> Column:
    """The UTC instant a ``yyyyMMdd_HHmmss`` load stamp names."""
    s = _col(stamp)
    iso = F.concat(F.substring(s, 1, 4), F.lit("-"), F.substring(s, 5, 2), F.lit("-"), F.substring(s, 7, 2),
                   F.lit("T"), F.substring(s, 10, 2), F.lit(":"), F.substring(s, 12, 2), F.lit(":"),
                   F.substring(s, 14, 2), F.lit("Z"))
    return F.try_to_timestamp(iso)


def parse_order_time(text: Column | str) -> Column:
    """Parse ISO-8601 order text to a timestamp; anything else gives NULL.

    A date alone means midnight UTC and a time without an offset is UTC, so the
    result is the same instant whatever the session time zone. Impossible
    dates (2021-02-30, month 13) and other formats give NULL instead of failing.
    """
    t = _col(text)
    # One regular-expression test decides the shape; the accepted shapes have
    # fixed positions, so the rewrite to date 'T' hh:mm:ss[.f] zone, which
    # Spark parses exactly, needs only substrings.
    date_only = F.length(t) == 10
    with_seconds = F.when(F.substring(t, 17, 1) == ":", t).otherwise(
        F.concat(F.substring(t, 1, 16), F.lit(":00"), F.substring(t, 17, 8)))
    zoned = (F.substring(with_seconds, -1, 1) == "Z") | F.substring(with_seconds, -6, 1).isin("+", "-")
    explicit = (F.when(~t.rlike(_ISO_PATTERN), F.lit(None).cast("string"))
                .when(date_only, F.concat(t, F.lit("T00:00:00Z")))
                .when(zoned, with_seconds)
                .otherwise(F.concat(with_seconds, F.lit("Z"))))
    return F.try_to_timestamp(explicit)


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, independent of the session zone."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_stamp(ts: Column | str) -> Column:
    """``yyyyMMdd_HHmmss`` text of a timestamp's UTC wall clock."""
    micros = F.unix_micros(_col(ts))
    secs = F.floor(F.pmod(micros, F.lit(_MICROS_PER_DAY)) / F.lit(1_000_000)).cast("int")
    return F.concat(
        F.date_format(utc_date(ts), "yyyyMMdd"), F.lit("_"),
        F.format_string("%02d%02d%02d", (secs / 3600).cast("int"),
                        ((secs % 3600) / 60).cast("int"), secs % 60),
    )


def utc_date_parts(ts: Column | str) -> tuple[Column, Column, Column]:
    """UTC year, month and day of month of a timestamp, as ints."""
    d = utc_date(ts)
    return F.year(d), F.month(d), F.dayofmonth(d)


def title_case(text: Column | str) -> Column:
    """Upper-case the first letter of each space-separated word, lower-case the rest.

    Words split on single spaces only, so ``anne-marie`` stays ``Anne-marie``
    and padding is kept.
    """
    return F.initcap(_col(text))


def full_name(first: Column | str, last: Column | str) -> Column:
    """Title-cased first and last name joined by one space; NULL if either is NULL."""
    return F.concat(title_case(first), F.lit(" "), title_case(last))


def email_flag(email: Column | str) -> Column:
    """True when the address contains ``@``; NULL for NULL. Flags, never filters."""
    return _col(email).contains("@")


def price_cents(price: Column | str) -> Column:
    """Exact price in cents: half-up rounding of the double's shortest decimal text.

    NULL, NaN and values that do not fit ``decimal(10,2)`` give NULL.
    """
    return _col(price).try_cast("decimal(10,2)")


def band(value: Column | str, bounds: Sequence[tuple[float, str]], default: str,
         descending: bool = False) -> Column:
    """Label a value by thresholds; values falling through every test get ``default``.

    Ascending bands test ``value < bound``; descending bands ``value >= bound``.
    A NULL value fails every test and so gets the default.
    """
    v = _col(value)
    expr = None
    for bound, label in bounds:
        test = v >= F.lit(bound) if descending else v < F.lit(bound)
        expr = F.when(test, label) if expr is None else expr.when(test, label)
    return expr.otherwise(default)


def price_band(price: Column | str) -> Column:
    """``Budget`` below 20, ``Mid-Range`` below 100, otherwise (NULL too) ``Premium``."""
    return band(price, PRICE_BANDS, PRICE_BAND_DEFAULT)


def rating_band(rate: Column | str) -> Column:
    """``Excellent`` from 4.5, ``Good`` from 3.5, ``Average`` from 2.5, else ``Poor``.

    NULL rates get ``Poor``; NaN sorts above every number in Spark, so it gets
    ``Excellent``.
    """
    return band(rate, RATING_BANDS, RATING_BAND_DEFAULT, descending=True)


def line_total(quantity: Column | str, price: Column | str) -> Column:
    """Quantity times unit price, exact: ``bigint * decimal(10,2)`` is ``decimal(31,2)``."""
    return _col(quantity) * _col(price)


def round_money(amount: Column | str) -> Column:
    """Round to cents. Values of two-place decimals do not change; the type widens by one."""
    return F.round(_col(amount), 2)
