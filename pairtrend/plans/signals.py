"""The signal job: trades to BUY/SELL decisions, window by window.

Plan, for every window ``[k * slide, k * slide + window)``:

1. valid trades of the subscribed symbols (filters pushed into the scan);
2. one summary per symbol and pane -- the only aggregation over trades;
3. pane summaries merged into window summaries per symbol;
4. per window, the target leg (the target's mean) and the peer leg (the mean
   of the other symbols' means), either possibly absent;
5. each leg's previous value: its value in the latest earlier window that has
   it, even where the other leg is missing, else 0.0;
6. one signal per window that has both legs.

No join between legs is needed: both come out of one grouping by window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairtrend.config import DEFAULTS, pane_seconds
from pairtrend.functions.exact import MEAN_DECIMAL, COUNT_DECIMAL
from pairtrend.functions.timefns import floor_div, utc_day
from pairtrend.operators.aggregates import pane_summary, window_summary, with_means
from pairtrend.operators.filters import valid_subscribed
from pairtrend.operators.previous import carry_previous
from pairtrend.operators.signals import classify_legs, signal_message
from pairtrend.operators.windows import window_bounds

SIGNAL_COLUMNS = ("window_start", "window_end", "target_avg", "target_prev", "peer_avg",
                  "peer_prev", "signal")


def _leg(d: Column, x: Column) -> Column:
    return F.struct(d.alias("d"), x.alias("x"))


def zero_leg() -> Column:
    """The previous value of a leg before its first window: 0.0."""
    return _leg(F.lit(0.0), F.lit(0).cast(MEAN_DECIMAL))


def legs_from_symbol_windows(sw: DataFrame, is_target: Column, keys: Sequence[str] = ()) -> DataFrame:
    """Both legs per window from per-symbol window means (``x``, ``avg_price``).

    ``target`` and ``peer`` are structs ``(d, x)``, null where the leg has no trade.
    """
    not_target = ~is_target
    agg = sw.groupBy(*keys, "k").agg(
        F.count(F.when(is_target, F.lit(1))).alias("_tn"),
        F.max(F.when(is_target, F.col("avg_price"))).alias("_td"),
        F.max(F.when(is_target, F.col("x"))).alias("_tx"),
        F.count(F.when(not_target, F.lit(1))).alias("peer_count"),
        F.sum(F.when(not_target, F.col("x"))).alias("_xsum"),
        F.count(F.when(not_target, F.col("x"))).alias("_xn"),
        F.sum(F.when(not_target, F.col("avg_price"))).alias("_dsum"))
    n = F.col("peer_count")
    px = F.when((n > 0) & (F.col("_xn") == n), F.col("_xsum").try_cast(MEAN_DECIMAL) / n.cast(COUNT_DECIMAL))
    pd = F.coalesce(px.cast("double"), F.col("_dsum") / n)
    return (agg.withColumn("target", F.when(F.col("_tn") > 0, _leg(F.col("_td"), F.col("_tx"))))
            .withColumn("peer", F.when(n > 0, _leg(pd, px)))
            .drop("_tn", "_td", "_tx", "_xsum", "_xn", "_dsum"))


def with_previous_legs(legs: DataFrame, slide_seconds: int | Column, keys: Sequence[str] = ()) -> DataFrame:
    """Add ``prev_target`` and ``prev_peer``, bucketing each series by UTC day."""
    slide = slide_seconds if isinstance(slide_seconds, Column) else F.lit(slide_seconds)
    bucket = floor_div(F.col("k") * slide, 86_400)
    return carry_previous(legs, values=["target", "peer"], order=["k"], series=list(keys),
                          bucket=bucket)


def leg_windows(trades: DataFrame, target: str = DEFAULTS.target,
                symbols: Sequence[str] = DEFAULTS.symbols,
                window_seconds: int = DEFAULTS.window_seconds,
                slide_seconds: int = DEFAULTS.slide_seconds) -> DataFrame:
    """Per window: bounds, ``target`` and ``peer`` legs and their previous values."""
    g = pane_seconds(window_seconds, slide_seconds)
    trades = valid_subscribed(trades, symbols).select("symbol", "price", "ts")
    panes = pane_summary(trades, g)
    sw = with_means(window_summary(panes, g, window_seconds, slide_seconds))
    legs = legs_from_symbol_windows(sw, F.col("symbol") == F.lit(target))
    legs = with_previous_legs(legs, slide_seconds)
    return legs.select("*", *window_bounds(F.col("k"), window_seconds, slide_seconds))


def signals_from_legs(legs: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """One signal per window having both legs; previous values default to 0.0."""
    tp = F.coalesce(F.col("prev_target"), zero_leg())
    pp = F.coalesce(F.col("prev_peer"), zero_leg())
    both = legs.where(F.col("target").isNotNull() & F.col("peer").isNotNull())
    return both.select(
        *keys, "window_start", "window_end",
        F.col("target.d").alias("target_avg"), tp["d"].alias("target_prev"),
        F.col("peer.d").alias("peer_avg"), pp["d"].alias("peer_prev"),
        classify_legs(F.col("target"), tp, F.col("peer"), pp).alias("signal"))


def trade_signals(trades: DataFrame, target: str = DEFAULTS.target,
                  symbols: Sequence[str] = DEFAULTS.symbols,
                  window_seconds: int = DEFAULTS.window_seconds,
                  slide_seconds: int = DEFAULTS.slide_seconds) -> DataFrame:
    """BUY or SELL per window, comparing target and peer-basket moving averages.

    Only valid trades (symbol, price and time present) of the subscribed
    symbols count, each repeated row again.  See the module notes for the plan.
    """
    legs = leg_windows(trades, target, symbols, window_seconds, slide_seconds)
    return signals_from_legs(legs)


def leg_averages(trades: DataFrame, **params) -> DataFrame:
    """Each leg's value per window where it traded, with its previous value."""
    legs = leg_windows(trades, **params)
    out = []
    for leg in ("target", "peer"):
        prev = F.coalesce(F.col(f"prev_{leg}.d"), F.lit(0.0))
        out.append(legs.where(F.col(leg).isNotNull()).select(
            F.lit(leg).alias("leg"), "window_start", "window_end",
            F.col(f"{leg}.d").alias("avg_price"), prev.alias("prev_avg_price")))
    return out[0].unionByName(out[1])


def unmatched_leg_windows(trades: DataFrame, **params) -> DataFrame:
    """Windows where exactly one leg traded: no signal there, yet that leg advances."""
    legs = leg_windows(trades, **params)
    only = legs.where(F.col("target").isNull() != F.col("peer").isNull())
    return only.select(
        "window_start", "window_end",
        F.when(F.col("target").isNotNull(), F.lit("target")).otherwise(F.lit("peer")).alias("leg"),
        F.coalesce(F.col("target.d"), F.col("peer.d")).alias("avg_price"))


def signal_messages(signals: DataFrame) -> DataFrame:
    """Each signal with its one-line sentence."""
    return signals.select(
        "window_end", "signal",
        signal_message(F.col("signal"), F.col("target_avg"), F.col("target_prev"),
                       F.col("peer_avg"), F.col("peer_prev")).alias("message"))


def signal_counts(signals: DataFrame) -> DataFrame:
    """Daily numbers of BUY and SELL signals, by UTC date of the window start."""
    return signals.where(F.col("signal").isNotNull()).groupBy(
        utc_day(F.col("window_start")).alias("day")).agg(
        F.count(F.when(F.col("signal") == "BUY", 1)).alias("buy"),
        F.count(F.when(F.col("signal") == "SELL", 1)).alias("sell"))
