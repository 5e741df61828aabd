"""Scalar Column builders for cleaning, time features, ratios, flags and risk bands.

All builders are null-safe in the way pandas is: NaN counts as missing, a comparison with a
missing value is false, and a ratio with a zero divisor is missing rather than an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

__all__ = [
    "as_col",
    "nan_to_null",
    "finite_or_null",
    "zero_if_missing",
    "hour_of_day",
    "day_of_week",
    "is_weekend",
    "is_business_hours",
    "safe_ratio",
    "engagement_score",
    "high_support_tickets",
    "low_engagement",
    "clip_to_long",
    "risk_category",
    "risk_category_left_closed",
    "normalized_token",
    "customer_number",
    "timestamp_literal",
]

# Upper bounds of the right-closed risk bands (0, 0.3], (0.3, 0.7], (0.7, 1].
RISK_BANDS = [("Low", 0.0, 0.3), ("Medium", 0.3, 0.7), ("High", 0.7, 1.0)]
HIGH_RISK_THRESHOLD = 0.7


def timestamp_literal(value) -> Column:
    """A naive ``datetime`` as a timezone-free timestamp literal, whatever the session time zone."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes null; everything else is unchanged."""
    c = as_col(c)
    return F.when(~F.isnan(c), c)


def finite_or_null(c: str | Column) -> Column:
    """NaN and +/-infinity become null; finite values and nulls are unchanged."""
    c = as_col(c)
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)


def zero_if_missing(c: str | Column) -> Column:
    """A double that is 0.0 where the input is null, NaN or infinite."""
    return F.coalesce(finite_or_null(as_col(c).cast("double")), F.lit(0.0))


def hour_of_day(ts: str | Column) -> Column:
    return F.hour(as_col(ts))


def day_of_week(ts: str | Column) -> Column:
    """Monday = 0 ... Sunday = 6."""
    return F.weekday(as_col(ts))


def is_weekend(ts: str | Column) -> Column:
    return F.when(F.weekday(as_col(ts)) >= 5, 1).otherwise(0)


def is_business_hours(ts: str | Column) -> Column:
    """1 for clock hours 9 to 17 inclusive (so 17:59 counts), on any day."""
    return F.when(F.hour(as_col(ts)).between(9, 17), 1).otherwise(0)


def safe_ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """numerator / denominator as a double; null for a zero divisor, a null input or a non-finite result."""
    return finite_or_null(F.try_divide(as_col(numerator).cast("double"), as_col(denominator).cast("double")))


def engagement_score(app_flag: str | Column, opens: str | Column) -> Column:
    """2 x app flag + 3 x clip(opens / 10, 0, 1); null when either input is missing."""
    app, o = as_col(app_flag), nan_to_null(opens)
    clipped = F.least(F.greatest(o / 10.0, F.lit(0.0)), F.lit(1.0))
    return F.when(app.isNotNull() & o.isNotNull(), 2.0 * app.cast("int") + 3.0 * clipped)


def high_support_tickets(tickets: str | Column) -> Column:
    return F.when(as_col(tickets) > 2, 1).otherwise(0)


def low_engagement(opens: str | Column) -> Column:
    return F.when(nan_to_null(opens) < 2, 1).otherwise(0)


def clip_to_long(x: str | Column, lo: int | None = None, hi: int | None = None) -> Column:
    """Clamped to lo..hi where these are given, then without its fraction.

    Null, NaN, infinite values and those too large for the type become null, never a bound.
    """
    x = finite_or_null(as_col(x).cast("double")).try_cast("bigint") if lo is None and hi is None else as_col(x)
    present = finite_or_null(x.cast("double")).isNotNull()
    if lo is not None:
        x = F.greatest(x, F.lit(lo))
    if hi is not None:
        x = F.least(x, F.lit(hi))
    return F.when(present, x.try_cast("bigint"))


def risk_category(p: str | Column) -> Column:
    """Right-closed bands: Low (0, 0.3], Medium (0.3, 0.7], High (0.7, 1]; anything else is null."""
    p = nan_to_null(p)
    out = None
    for label, lo, hi in RISK_BANDS:
        cond = (p > lo) & (p <= hi)
        out = F.when(cond, label) if out is None else out.when(cond, label)
    return out


def risk_category_left_closed(p: str | Column) -> Column:
    """Left-closed bands without outer bounds: below 0.3 Low, below 0.7 Medium, otherwise High."""
    p = nan_to_null(p)
    return F.when(p < 0.3, "Low").when(p < 0.7, "Medium").when(p.isNotNull(), "High")


def normalized_token(c: str | Column) -> Column:
    """Lower-cased text with surrounding white space removed."""
    return F.lower(F.regexp_replace(as_col(c), r"^\s+|\s+$", ""))


def customer_number(customer_id: str | Column) -> Column:
    """The integer after the 'CUST_' prefix of a customer id, else null."""
    digits = F.regexp_extract(as_col(customer_id), r"^CUST_([0-9]+)$", 1)
    return F.when(digits != "", digits.cast("long"))
