"""Price aggregates: per-group means, pane and window summaries, baskets.

Means follow :mod:`pairtrend.functions.exact`: every summary keeps a count,
a double sum and an exact decimal sum, so summaries merge by plain ``sum``
and equal means compare equal.  ``latest`` is the max of the struct
``(ts, trade_id, price)``: the latest trade by time, then id, then price
(NaN highest), which also merges by ``max``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairtrend.config import pane_seconds as pane_width
from pairtrend.functions.exact import (
    double_mean, exact_mean, merge_summary, price_summary, MEAN_DECIMAL, COUNT_DECIMAL)
from pairtrend.operators.windows import pane_of, window_bounds, window_indexes_of_pane


def latest_trade() -> Column:
    """Aggregate picking the latest trade as a struct ``(ts, trade_id, price)``."""
    return F.max(F.struct("ts", "trade_id", "price")).alias("latest")


def with_means(df: DataFrame, exact: str = "x", mean: str = "avg_price") -> DataFrame:
    """Add the exact mean ``x`` and the double mean of a summary."""
    x = exact_mean(F.col("n"), F.col("xs"), F.col("xn"))
    return df.withColumn(exact, x).withColumn(mean, double_mean(F.col("n"), F.col("s"), F.col(exact)))


def average_price(trades: DataFrame) -> DataFrame:
    """Sum, count and mean of prices per symbol; an empty group has mean 0.0.

    Null symbols form one group, rows without a time still count.
    """
    summary = trades.groupBy("symbol").agg(*price_summary(F.col("price")))
    means = with_means(summary)
    return means.select(
        "symbol",
        F.when(F.col("n") > 0, F.col("s")).otherwise(F.lit(0.0)).alias("price_sum"),
        F.col("n").alias("trade_count"),
        F.coalesce(F.col("avg_price"), F.lit(0.0)).alias("avg_price"))


def pane_summary(trades: DataFrame, pane_seconds: int | Column, keys: Sequence[str] = ("symbol",),
                 latest: bool = False, prices: bool = False) -> DataFrame:
    """Summaries of valid trades per ``keys`` and pane (tumbling, ``pane_seconds`` wide).

    This is the only aggregation over trades; everything downstream merges panes.
    """
    aggs = list(price_summary(F.col("price")))
    if latest:
        aggs.append(latest_trade())
    if prices:
        aggs.append(F.array_sort(F.collect_list(F.struct("ts", "trade_id", "price"))).alias("plist"))
    return trades.groupBy(*keys, pane_of(F.col("ts"), pane_seconds).alias("pane")).agg(*aggs)


def window_summary(panes: DataFrame, pane_seconds: int | Column, window_seconds: int | Column,
                   slide_seconds: int | Column, keys: Sequence[str] = ("symbol",),
                   latest: bool = False, prices: bool = False) -> DataFrame:
    """Merge pane summaries into sliding-window summaries keyed by ``keys`` and ``k``.

    Window ``k`` is ``[k * slide, k * slide + window)``.
    """
    exploded = panes.withColumn(
        "k", F.explode(window_indexes_of_pane(F.col("pane"), pane_seconds, window_seconds,
                                              slide_seconds)))
    aggs = list(merge_summary())
    if latest:
        aggs.append(F.max("latest").alias("latest"))
    if prices:
        # Panes split on time, so pane lists in pane order concatenate in order.
        aggs.append(F.flatten(F.transform(
            F.array_sort(F.collect_list(F.struct("pane", "plist"))),
            lambda e: e["plist"])).alias("plist"))
    return exploded.groupBy(*keys, "k").agg(*aggs)


def symbol_windows(trades: DataFrame, window_seconds: int, slide_seconds: int,
                   latest: bool = False, prices: bool = False) -> DataFrame:
    """Per symbol and sliding window: summary, exact and double means, bounds."""
    g = pane_width(window_seconds, slide_seconds)
    panes = pane_summary(trades, g, latest=latest, prices=prices)
    windows = window_summary(panes, g, window_seconds, slide_seconds, latest=latest, prices=prices)
    return with_means(windows).select(
        "*", *window_bounds(F.col("k"), window_seconds, slide_seconds))


def basket(symbol_level: DataFrame, keys: Sequence[str] = ("k",)) -> DataFrame:
    """Mean over symbols of each symbol's mean: every symbol present counts once.

    Expects one row per ``keys`` and symbol with ``x`` and ``avg_price``; adds
    ``symbol_count``, exact ``basket_x`` and double ``basket_avg``.
    """
    agg = symbol_level.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("symbol_count"),
        F.sum("x").alias("_xsum"), F.count("x").alias("_xn"), F.sum("avg_price").alias("_dsum"))
    return with_basket_means(agg)


def with_basket_means(agg: DataFrame, count: str = "symbol_count", xsum: str = "_xsum",
                      xn: str = "_xn", dsum: str = "_dsum", exact: str = "basket_x",
                      mean: str = "basket_avg") -> DataFrame:
    n = F.col(count)
    bx = F.when((n > 0) & (F.col(xn) == n),
                F.col(xsum).try_cast(MEAN_DECIMAL) / n.cast(COUNT_DECIMAL))
    return (agg.withColumn(exact, bx)
            .withColumn(mean, F.when(n > 0, F.coalesce(F.col(exact).cast("double"), F.col(dsum) / n)))
            .drop(xsum, xn, dsum))
