"""Column expressions shared by the operators.

Spark runs with ANSI mode on, where ``x / 0`` raises; every division here is guarded.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def bad_number(x) -> Column:
    """True when a value is null or NaN (Spark's ``isnan`` is false for null)."""
    x = _c(x)
    return x.isNull() | F.isnan(x)


def per_kwh(measure, load) -> Column:
    """``measure / load``, null when the load is 0 (or null)."""
    return F.try_divide(_c(measure), _c(load))


def ratio_zero_safe(num, den, scale: float = 1.0) -> Column:
    """``num / den * scale`` where 0/0 gives 0 and a nonzero over 0 gives null."""
    num, den = _c(num), _c(den)
    ratio = F.try_divide(num, den)
    if scale != 1.0:
        ratio = ratio * F.lit(scale)
    return F.when(den == 0, F.when(num == 0, F.lit(0.0))).otherwise(ratio)


def round_half_even(x, decimals: int) -> Column:
    """Display rounding: scale by 10^decimals, round to the nearest integer with exact halves to
    the even integer (on the stored double, so 1.015 gives 1.01), and divide back."""
    scale = float(10 ** decimals)
    return F.rint(_c(x) * F.lit(scale)) / F.lit(scale)


def clamp(x, lo, hi) -> Column:
    """``min(hi, max(lo, x))``."""
    return F.least(_c(hi), F.greatest(_c(lo), _c(x)))


def strict_date(s) -> Column:
    """Parse a ``YYYY-MM-DD`` string naming a real calendar day; anything else gives null.

    Surrounding spaces, other separators and single-digit parts fail."""
    s = _c(s)
    parsed = F.try_to_timestamp(s, F.lit("yyyy-MM-dd"))
    return F.when(s.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.to_date(parsed))
