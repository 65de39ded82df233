"""Exact statistics on money.

Medians of money are taken on integer cents so that the midpoint of an even
group is exact (x.5 cents at most) and then rescaled to decimals; a double
median of decimals would lose that half cent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_cents(amount: Column) -> Column:
    """A two-place money decimal as integer cents."""
    return (amount * F.lit(100)).cast("long")


def exact_median(values: Column) -> Column:
    """Exact median aggregate (mean of the two middle values when even), as a double."""
    return F.percentile(values, F.lit(0.5))


def cents_to_decimal(cents: Column, scale: int = 4, precision: int = 18) -> Column:
    """Cents held in a double with at most two fractional digits, rescaled to a money decimal."""
    return (cents.cast("decimal(30,2)") / F.lit(100)).cast(f"decimal({precision},{scale})")


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as a double, null when den is 0 or null."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def rounded_quotient(numerator: Column, denominator: Column) -> Column:
    """Quotient of two whole numbers rounded half away from zero, without an intermediate rounding."""
    n, d = F.abs(numerator).cast("decimal(38,0)"), F.abs(denominator).cast("decimal(38,0)")
    size = F.call_function("div", n * 2 + d, d * 2)
    return F.when(F.signum(numerator) * F.signum(denominator) < 0, -size).otherwise(size)


def mean_money(total: Column, count: Column) -> Column:
    """total / count of a money sum, rounded once to two places, half away from zero."""
    return (rounded_quotient(to_cents(total), count) / 100).cast("decimal(38,2)")


def exact_mean(total: Column, count: Column) -> Column:
    """total / count of a money sum as a decimal with 12 places (no double rounding)."""
    return (total.cast("decimal(28,2)") / count.cast("decimal(10,0)")).cast("decimal(38,12)")
