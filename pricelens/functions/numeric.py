"""Numeric column expressions for discount and deal-size features.

All expressions are ANSI-safe: divisions by zero are branched explicitly, NaN
is turned into null on input, and null stays null unless a rule says otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Discounts below -10% (markups) or above 50% are outliers and are clamped.
DISCOUNT_LOW = -10.0
DISCOUNT_HIGH = 50.0


def nan_to_null(col: Column | str) -> Column:
    """Double column with NaN replaced by null."""
    c = _col(col).cast("double")
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def discount_pct(msrp: Column | str, price: Column | str) -> Column:
    """((MSRP - PRICEEACH) / MSRP) * 100; a negative value is a markup.

    With MSRP 0 the result is +/-infinity by the sign of the numerator, and
    null when the numerator is 0 as well.
    """
    m, p = _col(msrp), _col(price)
    num = m - p
    return (F.when(m == 0, F.when(num > 0, F.lit(float("inf")))
                   .when(num < 0, F.lit(float("-inf"))))
            .otherwise(F.try_divide(num, m) * 100.0))


def discount_pct_rounded(msrp: Column | str, price: Column | str) -> Column:
    """Discount rounded half-to-even to 2 places; missing inputs or MSRP 0 give 0."""
    m, p = _col(msrp), _col(price)
    raw = F.try_divide(m - p, m) * 100.0
    return (F.when(m.isNull() | p.isNull() | (m == 0), F.lit(0.0))
            .otherwise(F.coalesce(F.rint(raw * 100.0) / 100.0, F.lit(0.0))))


def outlier_flag(x: Column | str, lo: float = DISCOUNT_LOW, hi: float = DISCOUNT_HIGH) -> Column:
    """1 when strictly outside [lo, hi]; null gives 0."""
    c = _col(x)
    return F.when((c < lo) | (c > hi), 1).otherwise(0)


def clip(x: Column | str, lo: float = DISCOUNT_LOW, hi: float = DISCOUNT_HIGH) -> Column:
    """Clamp to [lo, hi]; null stays null."""
    c = _col(x)
    return F.when(c.isNotNull(), F.least(F.greatest(c, F.lit(lo)), F.lit(hi)))


def log_one_plus(x: Column | str) -> Column:
    """ln(1 + x), null at or below -1."""
    c = F.lit(1.0) + _col(x)
    return F.when(c > 0, F.ln(c))


def safe_ratio(num: Column | str, den: Column | str) -> Column:
    """num / den, null when den is 0 or either side is null."""
    return F.try_divide(_col(num), _col(den))


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col
