"""Scalar column expressions.

Every helper returns a ``Column`` built from Spark's built-in functions, so it
stays inside whole-stage code generation; none of them is a Python UDF.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

__all__ = [
    "col_of", "utc_timestamp_lit", "nan_to_null", "zero_if_missing", "whole_number", "parse_decimal",
    "is_valid_price", "utc_date", "utc_day_text", "utc_hour", "utc_minute", "normalize_symbol",
    "strip_quote_suffix", "ends_with_quote", "price_gap_pct", "range_pct",
    "change_direction", "money_text", "plain_fixed", "QUOTE_CURRENCIES", "quote_of",
    "base_of",
]

# Quote currencies recognised on exchange pairs, longest match wins.
QUOTE_CURRENCIES = ("USDT", "FDUSD", "BTC", "ETH", "TRY", "EUR")


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_timestamp_lit(value) -> Column:
    """A zone-less UTC timestamp literal from a datetime, a Column or ISO text.
    Going through text keeps the wall-clock value whatever the session and
    Python time zones are."""
    if isinstance(value, Column):
        return value.cast("timestamp_ntz")
    if hasattr(value, "isoformat"):
        if getattr(value, "tzinfo", None) is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        value = value.isoformat(sep=" ")
    return F.lit(value).cast("timestamp_ntz")


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL; Spark orders NaN above every number, so it must go."""
    c = col_of(c)
    return F.when(~F.isnan(c), c)


def zero_if_missing(c: Column | str) -> Column:
    """NULL or NaN becomes 0.0."""
    c = col_of(c)
    return F.when(c.isNull() | F.isnan(c), F.lit(0.0)).otherwise(c)


DECIMAL_TEXT = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def whole_number(c: Column | str) -> Column:
    """Double to bigint, truncating toward zero; NULL, NaN or overflow give NULL."""
    return col_of(c).try_cast("bigint")


def parse_decimal(c: Column | str) -> Column:
    """Decimal text to double; any other text, and overflow, give NULL.

    The pattern comes first because a cast alone also reads ``12d`` and ``0x1p3``.
    """
    c = col_of(c)
    v = c.try_cast("double")
    return F.when(c.cast("string").rlike(DECIMAL_TEXT) & (F.abs(v) < F.lit(float("inf"))), v)


def is_valid_price(c: Column | str) -> Column:
    """True for a usable price: not NULL, not NaN and above zero."""
    c = col_of(c)
    return F.coalesce(c.isNotNull() & ~F.isnan(c) & (c > 0), F.lit(False))


def utc_date(c: Column | str) -> Column:
    """Calendar date of a UTC timestamp (stored without zone)."""
    return F.to_date(col_of(c))


def utc_day_text(c: Column | str) -> Column:
    """The UTC date as 'yyyy-MM-dd' text, as bronze partitions store it."""
    return utc_date(c).cast("string")


def utc_hour(c: Column | str) -> Column:
    """A zone-less UTC timestamp truncated to its hour.  Built from the
    wall-clock fields, so the session time zone plays no part (``date_trunc``
    would return a zoned timestamp)."""
    c = col_of(c)
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c),
                                F.lit(0), F.lit(0))


def utc_minute(c: Column | str) -> Column:
    """A zone-less UTC timestamp truncated to its minute."""
    c = col_of(c)
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c),
                                F.minute(c), F.lit(0))


def normalize_symbol(c: Column | str) -> Column:
    """Upper-case a symbol; no trimming, so dirty spacing stays visible."""
    return F.upper(col_of(c))


def ends_with_quote(c: Column | str, quote: str = "USDT") -> Column:
    """Case-sensitive suffix test, pushed down to Parquet as StringEndsWith."""
    return col_of(c).endswith(F.lit(quote))


def strip_quote_suffix(c: Column | str, quote: str = "USDT") -> Column:
    """Remove one trailing ``quote`` ('USDTUSDT' -> 'USDT', 'USDT' -> '')."""
    c = col_of(c)
    return F.when(c.endswith(F.lit(quote)),
                  c.substr(F.lit(1), F.length(c) - F.lit(len(quote)))).otherwise(c)


def price_gap_pct(price: Column | str, venue_price: Column | str) -> Column:
    """Signed gap of a venue price from the reference price, in percent of it."""
    p, q = col_of(price), col_of(venue_price)
    return F.try_divide(p - q, p) * F.lit(100.0)


def range_pct(high: Column | str, low: Column | str) -> Column:
    """Daily range relative to the low, in percent; NULL when low is zero."""
    h, lo = col_of(high), col_of(low)
    return F.try_divide(h - lo, lo) * F.lit(100.0)


def change_direction(c: Column | str) -> Column:
    """'up' above zero, 'down' below, 'flat' otherwise (zero, NULL or NaN)."""
    c = col_of(c)
    return (F.when(c > 0, F.lit("up")).when(c < 0, F.lit("down")).otherwise(F.lit("flat")))


def money_text(c: Column | str, decimals: int) -> Column:
    """'$' and the number with ',' thousands separators, rounded half to even
    on its exact binary value (Java's DecimalFormat)."""
    return F.concat(F.lit("$"), F.format_number(col_of(c), decimals))


def plain_fixed(c: Column | str, decimals: int) -> Column:
    """Fixed-point text without thousands separators, half-even rounding."""
    return F.regexp_replace(F.format_number(col_of(c), decimals), ",", "")


def quote_of(symbol: Column | str, quotes=QUOTE_CURRENCIES, other: str | None = None) -> Column:
    """Longest listed quote the pair ends with, leaving a non-empty base."""
    s = col_of(symbol)
    expr = None
    for q in sorted(quotes, key=len, reverse=True):
        cond = s.endswith(F.lit(q)) & (F.length(s) > F.lit(len(q)))
        expr = F.when(cond, F.lit(q)) if expr is None else expr.when(cond, F.lit(q))
    return expr.otherwise(F.lit(other)) if other is not None else expr


def base_of(symbol: Column | str, quote: Column) -> Column:
    """The pair's base: the symbol without its quote suffix."""
    s = col_of(symbol)
    return s.substr(F.lit(1), F.length(s) - F.length(quote))
