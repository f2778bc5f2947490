"""Backtests, peer correlations and revisions against plain loops over the same rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import numpy as np
import pytest

from pairtrend import jobs
from pairtrend.plans import strategies
from pairtrend.plans.review import signal_revisions
from pairtrend.plans.selection import peer_correlations, strategy_backtest, strategy_overlaps
from pairtrend.plans.signals import trade_signals
from pairtrend.sources import tables
from pairtrend.streaming import jobs as streams
from tests.test_streaming import GOLDEN, GOLDEN_SIGNALS, T0, signal_rows, trade_message

TRADES = "symbol string, trade_id long, price double, ts timestamp"
STRATEGIES = "strategy_id long, target string, symbols array<string>, window_seconds int, slide_seconds int"


def priced(trades):
    return [row for row in trades.collect() if row.symbol is not None and row.ts is not None
            and row.price is not None and 0 < row.price < math.inf]


def backtest(signals, trades, strategies, held=None):
    fills = defaultdict(list)
    for row in trades:
        fills[row.symbol].append((row.ts, row.trade_id, row.price))
    found = {}
    for strategy in strategies:
        own = sorted((row.window_end, row.signal) for row in signals if row.strategy_id == strategy.strategy_id)
        opened, trips, wins, growth = None, 0, 0, 1.0
        for end, signal in own:
            at, _, price = min((fill for fill in fills[strategy.target] if fill[0] >= end), default=(None,) * 3)
            if price is None:
                continue
            if signal == "BUY" and opened is None:
                opened, since = price, at
            elif signal == "SELL" and opened is not None:
                trips, wins, growth, opened = trips + 1, wins + (price > opened), growth * price / opened, None
                if held is not None:
                    held[strategy.strategy_id].append((since, at))
        found[strategy.strategy_id] = (len(own), trips, wins, pytest.approx(growth))
    return found


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_backtest_of_stored_trades(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    signals = jobs.strategy_signals(spark, root).collect()
    strategies = tables.strategies(spark, root).collect()[:40]
    out = {row[0]: tuple(row[1:]) for row in jobs.strategy_backtest(spark, root).collect()}
    assert len(out) == tables.strategies(spark, root).count()
    expected = backtest(signals, priced(tables.trade_history(spark, root)), strategies)
    assert {key: out[key] for key in expected} == expected
    assert sum(trips for _, trips, _, _ in out.values()) > 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_overlaps_of_stored_trades(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    held = defaultdict(list)
    strategies = tables.strategies(spark, root).orderBy("strategy_id").collect()[:25]
    backtest(jobs.strategy_signals(spark, root).collect(), priced(tables.trade_history(spark, root)), strategies, held)
    expected = {}
    for a in strategies:
        for b in strategies:
            times = [min(x[1], y[1]) - max(x[0], y[0]) for x in held[a.strategy_id] for y in held[b.strategy_id]]
            shared = sum(time.total_seconds() for time in times if time > dt.timedelta(0))
            if a.strategy_id < b.strategy_id and shared:
                alone = [sum((y - x).total_seconds() for x, y in held[one.strategy_id]) for one in (a, b)]
                expected[a.strategy_id, b.strategy_id] = (a.target == b.target, *map(pytest.approx, (shared, *alone)))
    known = {row.strategy_id for row in strategies}
    out = {tuple(row[:2]): tuple(row[2:]) for row in jobs.strategy_overlaps(spark, root).collect()}
    assert {pair: row for pair, row in out.items() if set(pair) <= known} == expected and expected


def test_backtest_without_trades_or_signals(spark):
    strategies = spark.createDataFrame([(1, "A", ["A", "B"], 60, 30)], STRATEGIES)
    nothing = spark.createDataFrame([], TRADES)
    assert [tuple(row) for row in strategy_backtest(nothing, strategies).collect()] == [(1, 0, 0, 0, 1.0)]
    assert peer_correlations(nothing, strategies).collect() == []
    assert strategy_overlaps(nothing, strategies).collect() == []


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_correlations_of_stored_trades(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    prices = defaultdict(list)
    for row in priced(tables.trade_history(spark, root)):
        last = math.floor(row.ts.replace(tzinfo=row.ts.tzinfo or dt.datetime.now().astimezone().tzinfo).timestamp()) // 30
        for k in (last - 1, last):
            prices[row.symbol, k].append(row.price)
    means = defaultdict(list)
    for (symbol, k), own in sorted(prices.items()):
        means[symbol].append((k, sum(own) / len(own)))
    moves = {symbol: {k: b / a - 1 for (_, a), (k, b) in zip(own, own[1:])} for symbol, own in means.items()}
    expected = {}
    for target in {row.target for row in tables.strategies(spark, root).collect()} & set(moves):
        for symbol in set(moves) - {target}:
            both = sorted(set(moves[target]) & set(moves[symbol]))
            if len(both) > 1:
                x, y = (np.array([moves[name][k] for k in both]) for name in (target, symbol))
                known = min(x.std(ddof=1), y.std(ddof=1)) >= 1e-9
                expected[target, symbol] = (len(both), pytest.approx(np.corrcoef(x, y)[0, 1], abs=1e-6) if known else None)
    out = {(row.target, row.symbol): (row.windows, row.correlation) for row in jobs.peer_correlations(spark, root).collect()}
    assert out == expected and out


def test_only_changed_signals_are_revisions(spark):
    trades = spark.createDataFrame([(symbol, i, float(price), T0 + dt.timedelta(seconds=second))
                                    for i, (symbol, price, second) in enumerate(GOLDEN)], TRADES)
    signals = trade_signals(trades)
    assert signal_revisions(signals, trades).collect() == []
    ends = sorted(row.window_end for row in signals.collect())
    other = signals.where(signals.window_end != ends[0]).replace("BUY", "SELL", "signal")
    found = {row.window_end: (row.live_signal, row.full_signal) for row in signal_revisions(other, trades).collect()}
    first = signals.where(signals.window_end == ends[0]).first().signal
    assert found.pop(ends[0]) == (None, first)
    assert found and set(found.values()) == {("SELL", "BUY")}


def test_json_objects_are_read_as_a_stream(spark, scratch_dir):
    rows = [(i, T0, trade_message(*trade, i)) for i, trade in enumerate(GOLDEN)]
    spark.createDataFrame(rows, streams.FEED_DDL).write.json(scratch_dir + "/landing")
    messages = streams.read_folder_stream(spark, scratch_dir + "/landing", streams.FEED_DDL, format="json")
    assert signal_rows(streams.stream_trade_signals(spark, messages, scratch_dir + "/job", finish=True)) == GOLDEN_SIGNALS


def test_the_strategies_are_broadcast_and_not_the_trades(spark):
    trades = spark.createDataFrame([("AAPL", 1.5)], "symbol string, price double")
    subscriptions = spark.range(3).selectExpr("id AS strategy_id", "'AAPL' AS symbol")
    joined = strategies.per_strategy(trades, subscriptions)
    assert joined.count() == 3
    assert "rightHint=(strategy=broadcast)" in joined._jdf.queryExecution().optimizedPlan().toString()
