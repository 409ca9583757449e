"""Numeric column expressions shared by the profit and live jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Profit split between the two partners: 60% and 40%, unrounded.
PROFIT_SHARES = (0.6, 0.4)

MONEY = "decimal(38,2)"


def round_half_even(x: Column, places: int = 2) -> Column:
    """Round a double like NumPy: scale, round half to even, unscale; -0.0 becomes 0.0."""
    scale = float(10 ** places)
    return F.rint(x * scale) / scale + F.lit(0.0)


def margin_pct(profit: Column, revenue: Column) -> Column:
    """profit / revenue × 100, rounded half-even to 2 places.

    Zero revenue gives +Infinity or -Infinity with the sign of the profit, and
    null when the profit is 0 too (an undefined margin, never NaN).
    """
    p = profit.cast("double")
    r = revenue.cast("double")
    rounded = round_half_even(F.when(r != 0, p / r * F.lit(100.0)), 2)
    return (F.when(revenue == 0,
                   F.when(profit > 0, F.lit(float("inf")))
                   .when(profit < 0, F.lit(float("-inf"))))
            .otherwise(rounded))


def share(amount: Column, fraction: float) -> Column:
    """A fraction of a money amount, as an unrounded double."""
    return amount.cast("double") * F.lit(fraction)


def ratio_or_zero(num: Column, den: Column, scale: float = 1.0) -> Column:
    """num / den × scale as a double, or 0 unless den > 0."""
    d = den.cast("double")
    return F.when(d > 0, num.cast("double") / d * F.lit(scale)).otherwise(F.lit(0.0))


def mean_with_infinities(x: Column) -> Column:
    """Mean of a double column that may hold ±Infinity: an infinity of one sign
    wins, both signs give null (the mean is undefined), nulls are ignored."""
    has_pos = F.max(F.when(x == float("inf"), 1))
    has_neg = F.max(F.when(x == float("-inf"), 1))
    finite_mean = F.avg(F.when(~F.isnan(x) & (F.abs(x) != float("inf")), x))
    return (F.when(has_pos.isNotNull() & has_neg.isNotNull(), F.lit(None).cast("double"))
            .when(has_pos.isNotNull(), F.lit(float("inf")))
            .when(has_neg.isNotNull(), F.lit(float("-inf")))
            .otherwise(finite_mean))


def nan_to_null(x: Column) -> Column:
    return F.when(~F.isnan(x), x)
