"""Signals for many strategies at once.

Each strategy row names a target, its subscribed symbols (target and peers),
a window size and a slide.  Trades are summarised once, per symbol, into
panes whose width divides every strategy's window and slide; each pane
summary is then joined to the strategies that subscribe its symbol and
expanded into that strategy's windows.  The trade-sized work does not grow
with the number of strategies.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairtrend.functions.exact import merge_summary
from pairtrend.operators.aggregates import pane_summary, with_means
from pairtrend.operators.filters import drop_null_trades
from pairtrend.operators.windows import window_bounds, window_indexes_of_pane
from pairtrend.plans.signals import legs_from_symbol_windows, signals_from_legs, with_previous_legs

STRATEGY_KEYS = ("strategy_id", "target", "window_seconds", "slide_seconds")


def strategy_symbols(strategies: DataFrame) -> DataFrame:
    """One row per strategy and distinct subscribed symbol.

    A strategy whose target is missing from its own list has no target leg and
    so no signals; it is left out here.
    """
    usable = strategies.where(F.array_contains(F.col("symbols"), F.col("target")))
    return usable.select(*STRATEGY_KEYS, F.explode(F.array_distinct("symbols")).alias("symbol"))


def per_strategy(rows: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Each row once for every strategy that subscribes its ``symbol``.

    Strategies are settings and fit every task.  By its own estimates Spark may
    broadcast the rows instead, as their compressed files look small, and then
    joins all of them in the few tasks that read the strategies.
    """
    return rows.join(F.broadcast(subscriptions), "symbol")


def common_pane_seconds(strategies: DataFrame) -> int:
    """Greatest width dividing every strategy's window and slide.

    Reads only the distinct (window, slide) pairs of the configuration.
    """
    shapes = strategies.select("window_seconds", "slide_seconds").distinct().collect()
    if not shapes:
        return 1
    for r in shapes:
        if r.slide_seconds <= 0 or r.window_seconds < r.slide_seconds:
            raise ValueError(f"bad window {r.window_seconds} s / slide {r.slide_seconds} s")
    return reduce(math.gcd, [v for r in shapes for v in (r.window_seconds, r.slide_seconds)])


def strategy_legs(trades: DataFrame, strategies: DataFrame) -> DataFrame:
    """Per strategy and window: both legs and their previous values."""
    subs = strategy_symbols(strategies)
    g = common_pane_seconds(strategies)
    valid = drop_null_trades(trades).select("symbol", "price", "ts").join(
        F.broadcast(subs.select("symbol").distinct()), "symbol", "left_semi")
    panes = pane_summary(valid, g)
    k = window_indexes_of_pane(F.col("pane"), g, F.col("window_seconds"), F.col("slide_seconds"))
    sw = (per_strategy(panes, subs).withColumn("k", F.explode(k))
          .groupBy(*STRATEGY_KEYS, "k", "symbol").agg(*merge_summary()))
    sw = with_means(sw)
    legs = legs_from_symbol_windows(sw, F.col("symbol") == F.col("target"), keys=STRATEGY_KEYS)
    legs = with_previous_legs(legs, F.col("slide_seconds"), keys=["strategy_id"])
    return legs.select("*", *window_bounds(F.col("k"), F.col("window_seconds"),
                                           F.col("slide_seconds")))


def strategy_signals(trades: DataFrame, strategies: DataFrame) -> DataFrame:
    """Signals of every strategy, each with its own parameters; rows carry ``strategy_id``."""
    return signals_from_legs(strategy_legs(trades, strategies), keys=["strategy_id"])
