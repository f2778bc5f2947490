"""Per-symbol statistics over windows, days and the whole history, and
partial price summaries that later jobs merge instead of rereading trades.

Summaries of 30 s panes are the unit of exchange: any number of sources may
summarise the same symbol and pane with overlapping trades.  Rows sharing a
``summary_id`` are copies of one summary and count once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairtrend.config import DEFAULTS, pane_seconds
from pairtrend.functions.exact import exact_sum, price_summary
from pairtrend.functions.timefns import utc_day
from pairtrend.operators.aggregates import (
    basket, pane_summary, symbol_windows, window_summary, with_means)
from pairtrend.operators.filters import drop_null_trades, subscribed_trades, target_trades
from pairtrend.sources.writes import replace_partitions
from pairtrend.operators.windows import pane_of, window_bounds, window_indexes_of_pane
from pairtrend.plans.signals import legs_from_symbol_windows, signals_from_legs, with_previous_legs

SUMMARY_PANE_SECONDS = 30


def _price_sum() -> F.Column:
    """Sum of prices: the exact decimal sum where all prices have one."""
    return F.when(F.col("xn") == F.col("n"), F.col("xs").cast("double")).otherwise(F.col("s"))


def symbol_average(trades: DataFrame, window_seconds: int = DEFAULTS.window_seconds,
                   slide_seconds: int = DEFAULTS.slide_seconds) -> DataFrame:
    """Mean price of every symbol in every sliding window."""
    sw = symbol_windows(drop_null_trades(trades), window_seconds, slide_seconds)
    return sw.select("window_start", "window_end", "symbol",
                     F.col("n").alias("trade_count"), "avg_price")


def symbol_window_stats(trades: DataFrame, window_seconds: int = DEFAULTS.window_seconds,
                        slide_seconds: int = DEFAULTS.slide_seconds) -> DataFrame:
    """Count, sum, mean and latest price per symbol and sliding window."""
    sw = symbol_windows(drop_null_trades(trades), window_seconds, slide_seconds, latest=True)
    return sw.select("window_start", "window_end", "symbol", F.col("n").alias("trade_count"),
                     _price_sum().alias("price_sum"), "avg_price",
                     F.col("latest.price").alias("latest_price"))


def basket_average(trades: DataFrame, window_seconds: int = DEFAULTS.window_seconds,
                   slide_seconds: int = DEFAULTS.slide_seconds,
                   symbols: Sequence[str] | None = None) -> DataFrame:
    """Equally weighted basket per window: the mean of per-symbol means."""
    valid = drop_null_trades(trades)
    if symbols is not None:
        valid = subscribed_trades(valid, symbols)
    sw = symbol_windows(valid, window_seconds, slide_seconds)
    b = basket(sw, keys=("k",))
    return b.select(*window_bounds(F.col("k"), window_seconds, slide_seconds),
                    "symbol_count", "basket_avg")


def distinct_symbols(trades: DataFrame, window_seconds: int = DEFAULTS.window_seconds,
                     slide_seconds: int = DEFAULTS.slide_seconds) -> DataFrame:
    """Exact number of distinct symbols trading in each sliding window."""
    g = pane_seconds(window_seconds, slide_seconds)
    panes = drop_null_trades(trades).select("symbol", pane_of(F.col("ts"), g).alias("pane")).distinct()
    ks = panes.select("symbol", F.explode(window_indexes_of_pane(
        F.col("pane"), g, window_seconds, slide_seconds)).alias("k"))
    counted = ks.groupBy("k").agg(F.count_distinct("symbol").alias("symbol_count"))
    return counted.select(*window_bounds(F.col("k"), window_seconds, slide_seconds), "symbol_count")


def target_moving_average(trades: DataFrame, target: str = DEFAULTS.target,
                          window_seconds: int = DEFAULTS.window_seconds,
                          slide_seconds: int = DEFAULTS.slide_seconds) -> DataFrame:
    """Target leg: mean price of the target's trades per sliding window."""
    sw = symbol_windows(target_trades(drop_null_trades(trades), target), window_seconds,
                        slide_seconds)
    return sw.select("window_start", "window_end", F.col("n").alias("trade_count"),
                     _price_sum().alias("price_sum"), "avg_price")


def peer_moving_average(trades: DataFrame, target: str = DEFAULTS.target,
                        symbols: Sequence[str] = DEFAULTS.symbols,
                        window_seconds: int = DEFAULTS.window_seconds,
                        slide_seconds: int = DEFAULTS.slide_seconds) -> DataFrame:
    """Peer leg: mean over peer symbols of each one's mean, per sliding window."""
    peers = [s for s in dict.fromkeys(symbols) if s != target]
    out = basket_average(trades, window_seconds, slide_seconds, symbols=peers)
    return out.withColumnRenamed("basket_avg", "peer_avg")


def latest_price(trades: DataFrame) -> DataFrame:
    """Latest trade of every symbol over the whole history.

    Latest means the greatest ``(ts, trade_id)``, then the greatest price
    (NaN highest); arrival order plays no part.
    """
    latest = drop_null_trades(trades).groupBy("symbol").agg(
        F.max(F.struct("ts", "trade_id", "price")).alias("latest"))
    return latest.select("symbol", "latest.ts", "latest.trade_id", "latest.price")


def daily_symbol_summary(trades: DataFrame) -> DataFrame:
    """Per UTC day and symbol: trade count, mean price and closing price."""
    daily = drop_null_trades(trades).groupBy(utc_day(F.col("ts")).alias("day"), "symbol").agg(
        *price_summary(F.col("price")), F.max(F.struct("ts", "trade_id", "price")).alias("latest"))
    daily = with_means(daily)
    return daily.select("day", "symbol", F.col("n").alias("trade_count"), "avg_price",
                        F.col("latest.price").alias("latest_price"))


def price_history(trades: DataFrame, symbols: Sequence[str] = DEFAULTS.symbols,
                  window_seconds: int = DEFAULTS.window_seconds,
                  slide_seconds: int = DEFAULTS.slide_seconds) -> DataFrame:
    """Every price of each subscribed symbol per window, ordered by (ts, trade_id, price)."""
    valid = subscribed_trades(drop_null_trades(trades), symbols)
    sw = symbol_windows(valid, window_seconds, slide_seconds, prices=True)
    return sw.select("window_start", "window_end", "symbol",
                     F.transform("plist", lambda e: e["price"]).alias("prices"))


def build_price_summaries(trades: DataFrame, source: str = "trade_history") -> DataFrame:
    """Summaries of valid trades per symbol and 30 s pane, in the stored summary shape."""
    g = SUMMARY_PANE_SECONDS
    panes = pane_summary(drop_null_trades(trades), g, latest=True, prices=True)
    start = F.col("pane") * g
    return panes.select(
        F.xxhash64(F.lit(source), F.col("symbol"), F.col("pane")).alias("summary_id"),
        F.lit(source).alias("source"), "symbol",
        F.timestamp_seconds(start).alias("window_start"),
        F.timestamp_seconds(start + g).alias("window_end"),
        _price_sum().alias("price_sum"), F.col("n").alias("trade_count"),
        F.col("latest.ts").alias("latest_ts"), F.col("latest.trade_id").alias("latest_trade_id"),
        F.col("latest.price").alias("latest_price"),
        F.transform("plist", lambda e: e["price"]).alias("prices"))


def write_price_summaries(summaries: DataFrame, path: str) -> None:
    """Store summaries as Parquet by source and UTC day.

    A rerun replaces the days it writes of its own source; other sources stay.
    """
    replace_partitions(summaries.withColumn("day", utc_day(F.col("window_start"))), path, ["source", "day"])


def unique_summaries(summaries: DataFrame) -> DataFrame:
    """One row per summary (copies are identical), without null sums.

    Source, symbol and pane tell summaries apart whose hashed ids collide.
    """
    return summaries.where(F.col("price_sum").isNotNull()).dropDuplicates(
        ["summary_id", "source", "symbol", "window_start"])


def merge_average_summaries(summaries: DataFrame) -> DataFrame:
    """One mean per symbol and pane from any number of partial summaries."""
    merged = unique_summaries(summaries).groupBy("symbol", "window_start", "window_end").agg(
        F.sum("price_sum").alias("price_sum"), F.sum("trade_count").alias("trade_count"))
    avg = F.when(F.col("trade_count") == 0, F.lit(0.0)).otherwise(
        F.col("price_sum") / F.col("trade_count"))
    return merged.withColumn("avg_price", avg)


def merge_basket_summaries(summaries: DataFrame) -> DataFrame:
    """Per pane: symbols present, mean of their means, and each one's latest price."""
    rows = unique_summaries(summaries)
    has_latest = (F.col("latest_ts").isNotNull() & F.col("latest_trade_id").isNotNull()
                  & F.col("latest_price").isNotNull())
    per_symbol = rows.groupBy("window_start", "window_end", "symbol").agg(
        F.sum("price_sum").alias("price_sum"), F.sum("trade_count").alias("trade_count"),
        F.max(F.when(has_latest, F.struct("latest_ts", "latest_trade_id", "latest_price")))
        .alias("latest"))
    present = per_symbol.where(F.col("trade_count") > 0)
    entry = F.when(F.col("latest").isNotNull(),
                   F.struct(F.col("symbol"), F.col("latest.latest_price")))
    return present.groupBy("window_start", "window_end").agg(
        F.count(F.lit(1)).alias("symbol_count"),
        F.avg(F.col("price_sum") / F.col("trade_count")).alias("basket_avg"),
        F.map_from_entries(F.collect_list(entry)).alias("latest_prices"))


def _aligned_panes(summaries: DataFrame, g: int = SUMMARY_PANE_SECONDS) -> DataFrame:
    start = F.unix_micros("window_start")
    end = F.unix_micros("window_end")
    return unique_summaries(summaries).where(
        (end - start == g * 1_000_000) & (F.pmod(start, F.lit(g * 1_000_000)) == 0))


def _summary_pane_rows(summaries: DataFrame, g: int = SUMMARY_PANE_SECONDS) -> DataFrame:
    """Aligned summaries as pane summaries ``(symbol, pane, n, s, xs, xn)``."""
    rows = _aligned_panes(summaries, g)
    x = exact_sum(F.col("price_sum"))
    return rows.groupBy(
        "symbol", (F.unix_micros("window_start") / (g * 1_000_000)).cast("long").alias("pane")).agg(
        F.sum("trade_count").alias("n"), F.sum("price_sum").alias("s"), F.sum(x).alias("xs"),
        F.sum(F.when(x.isNotNull(), F.col("trade_count")).otherwise(0)).alias("xn"))


def _check_tiling(window_seconds: int, slide_seconds: int) -> None:
    if window_seconds % SUMMARY_PANE_SECONDS or slide_seconds % SUMMARY_PANE_SECONDS:
        raise ValueError(f"stored panes of {SUMMARY_PANE_SECONDS} s do not tile windows of "
                         f"{window_seconds} s sliding by {slide_seconds} s")


def sliding_from_summaries(summaries: DataFrame, window_seconds: int = DEFAULTS.window_seconds,
                           slide_seconds: int = DEFAULTS.slide_seconds) -> DataFrame:
    """Each symbol's sliding-window mean merged from stored 30 s pane summaries."""
    _check_tiling(window_seconds, slide_seconds)
    g = SUMMARY_PANE_SECONDS
    panes = _summary_pane_rows(summaries, g)
    windows = window_summary(panes, g, window_seconds, slide_seconds).where(F.col("n") > 0)
    windows = with_means(windows)
    return windows.select("symbol", *window_bounds(F.col("k"), window_seconds, slide_seconds),
                          F.col("n").alias("trade_count"), "avg_price")


def summary_trade_signals(summaries: DataFrame, target: str = DEFAULTS.target,
                          symbols: Sequence[str] = DEFAULTS.symbols,
                          window_seconds: int = DEFAULTS.window_seconds,
                          slide_seconds: int = DEFAULTS.slide_seconds) -> DataFrame:
    """The signal job over stored pane summaries instead of raw trades."""
    _check_tiling(window_seconds, slide_seconds)
    g = SUMMARY_PANE_SECONDS
    panes = _summary_pane_rows(summaries.where(F.col("symbol").isin(list(symbols))), g)
    sw = window_summary(panes, g, window_seconds, slide_seconds).where(F.col("n") > 0)
    sw = with_means(sw)
    legs = legs_from_symbol_windows(sw, F.col("symbol") == F.lit(target))
    legs = with_previous_legs(legs, slide_seconds)
    legs = legs.select("*", *window_bounds(F.col("k"), window_seconds, slide_seconds))
    return signals_from_legs(legs)
