"""Exact decimal means of binary-double prices.

Signals compare a moving average with its previous value strictly, so the
last bit of a floating-point sum decides ties: ``(0.1 + 0.2) / 2`` is not
``0.15`` in doubles.  Prices are therefore also summed as decimals, using the
shortest decimal text of each double, and means are divided in decimal at a
fixed scale.  Equal means then compare equal whatever the order of summation,
and partial sums merge exactly across partitions, panes and sources.

A group has no exact mean if one of its prices has no such decimal form (NaN,
infinity, or digits beyond its scale); comparisons then fall back to doubles.

Every summary is four columns, all mergeable by ``sum``:

* ``n``   number of non-null prices
* ``s``   double sum of prices
* ``xs``  decimal sum of the prices that have a decimal form
* ``xn``  number of prices that entered ``xs``
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal form of one price: 18 integer and 10 fractional digits.
PRICE_DECIMAL = "decimal(28,10)"
# Scale used for means; their integer part stays far below 18 digits.
MEAN_DECIMAL = "decimal(38,20)"
COUNT_DECIMAL = "decimal(20,0)"
# Basket means are rounded to this many digits before comparing, which
# absorbs the rounding of each symbol's mean inside the basket.
COMPARE_SCALE = 18

SUMMARY_COLUMNS = ("n", "s", "xs", "xn")


def exact_price(price: Column) -> Column:
    """The decimal that reads back as the same double, or null if there is none."""
    x = price.try_cast(PRICE_DECIMAL)
    return F.when(x.cast("double") == price, x)


def exact_sum(total: Column) -> Column:
    """The decimal behind a double sum of prices, but for the sum's rounding, or null."""
    x = total.try_cast(PRICE_DECIMAL)
    return F.when(F.abs(x.cast("double") - total) <= F.abs(total) * 1e-13, x)


def price_summary(price: Column) -> list[Column]:
    """Aggregate expressions summarising the prices of a group."""
    x = exact_price(price)
    return [
        F.count(price).alias("n"),
        F.sum(price).alias("s"),
        F.sum(x).alias("xs"),
        F.count(x).alias("xn"),
    ]


def merge_summary() -> list[Column]:
    """Aggregate expressions merging price summaries of the same group."""
    return [
        F.sum("n").alias("n"),
        F.sum("s").alias("s"),
        F.sum("xs").alias("xs"),
        F.sum("xn").alias("xn"),
    ]


def exact_mean(n: Column, xs: Column, xn: Column) -> Column:
    """Decimal mean when every price of the group has a decimal form, else null."""
    q = xs.try_cast(MEAN_DECIMAL) / n.cast(COUNT_DECIMAL)
    return F.when((n > 0) & (xn == n), q)


def double_mean(n: Column, s: Column, exact: Column) -> Column:
    """The mean as a double: the rounded exact mean, else the double one."""
    return F.when(n > 0, F.coalesce(exact.cast("double"), s / n))


def compare_key(exact: Column) -> Column:
    """Value used for strict comparisons of exact means."""
    return F.round(exact, COMPARE_SCALE)


def greater(cur_d: Column, cur_x: Column, prev_d: Column, prev_x: Column) -> Column:
    """Strict ``cur > prev``: exact when both sides are, else on doubles.

    NaN is never greater and nothing is greater than NaN, unlike Spark's
    ordering, in which NaN sorts above every number.
    """
    exact = cur_x.isNotNull() & prev_x.isNotNull()
    by_double = ~F.isnan(cur_d) & ~F.isnan(prev_d) & (cur_d > prev_d)
    return F.when(exact, compare_key(cur_x) > compare_key(prev_x)).otherwise(by_double)


def nan_safe_greater(a: Column, b: Column) -> Column:
    """Strict ``a > b`` on doubles where NaN compares false both ways."""
    return ~F.isnan(a) & ~F.isnan(b) & (a > b)
