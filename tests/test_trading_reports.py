"""Misprints, trading costs, learnt moves and walk-forward tests against plain loops."""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import defaultdict
from decimal import Decimal

import pytest

from pairtrend import jobs
from pairtrend.plans import prices
from pairtrend.plans.review import predicted_moves
from pairtrend.plans.selection import walk_forward_test
from pairtrend.sources import tables
from tests.test_selection import STRATEGIES, TRADES, priced

DAY = dt.datetime(2024, 3, 5, 15, tzinfo=dt.timezone.utc)


def suspects(trades):
    series = defaultdict(set)
    for row in trades:
        if row.symbol is not None and row.ts is not None and row.price is not None and math.isfinite(row.price):
            series[row.symbol].add((row.ts, row.trade_id, row.price))
    found = set()
    for symbol, own in series.items():
        own = sorted(own)
        exact = [int(Decimal(repr(price)).scaleb(10)) for _, _, price in own]
        for i, (ts, trade_id, price) in enumerate(own):
            near = sorted(exact[max(0, i - 25):i] + exact[i + 1:i + 26])
            if len(near) >= 10:
                twice = near[(len(near) - 1) // 2] + near[len(near) // 2]
                off = abs(2 * exact[i] - twice)
                if off * len(near) > 10 * sum(abs(2 * x - twice) for x in near) and 200 * off > twice:
                    found.add((symbol, ts, trade_id, price, float(Decimal(twice).scaleb(-10) / 2)))
    return found


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_suspect_trades_agree_with_plain_medians(spark, data_dir, folder, monkeypatch):
    monkeypatch.setattr(prices, "_BLOCK_TRADES", 64)
    root = f"{data_dir}/{folder}"
    found = list(map(tuple, jobs.suspect_trades(spark, root).collect()))
    assert len(found) == len(set(found))
    assert set(found) == suspects(tables.trade_history(spark, root).collect())
    assert found or folder == "odd"


def test_misprints_stand_out_and_ties_do_not(spark):
    rows = [("A", i, 10.0 + i % 3 / 100, DAY + dt.timedelta(seconds=i)) for i in range(60)]
    rows += [("A", 100, 100.2, rows[30][3]), ("A", 100, 100.2, rows[30][3]), ("A", 101, 0.0, rows[58][3]),
             ("A", 102, math.nan, DAY), (None, 103, 5.0, DAY), ("A", 104, 5.0, None), ("A", 105, None, DAY)]
    rows += [("B", i, 5.0, DAY) for i in range(10)] + [("C", i, 5.0, DAY) for i in range(9)] + [("C", 9, 50.0, DAY)]
    rows += [("B", 10, 5.025, DAY)]  # exactly half a percent above
    found = prices.suspect_trades(spark.createDataFrame(rows, TRADES)).collect()
    assert sorted((row.symbol, row.trade_id, row.usual_price) for row in found) == [("A", 100, 10.01), ("A", 101, 10.01)]
    assert prices.suspect_trades(spark.createDataFrame([], TRADES)).collect() == []


def test_costs_of_trades_by_the_quotes_they_met(spark):
    def at(seconds):
        return (DAY + dt.timedelta(seconds=seconds)).strftime("%Y-%m-%dT%H:%M:%SZ")

    def quote(symbol, seconds, bid, ask):
        return {"type": "quote", "symbol": symbol, "ts": at(seconds), "bid_price": bid, "ask_price": ask}

    def trade(symbol, seconds, price):
        return {"type": "trade", "symbol": symbol, "ts": at(seconds), "price": price}

    values = [trade("A", 5, 10.0), quote("A", 10, 9.0, 11.0), quote("A", 10, 9.5, 10.5), trade("A", 10, 10.2),
              trade("A", 4000, 9.9), quote("A", 11, 11.0, 10.0), quote("A", 12, "9", 10.0), quote("A", 13, 0, 10.0),
              trade("A", 86400, 7.0), trade("B", 20, 1.0), quote("B", 21, 1.0, 1.0), trade("B", 22, 1.0), trade("B", 22, 0),
              trade("C", 1, "3"), {"type": "quote"}, [], None]
    messages = [(i, DAY, json.dumps(value) if value is not None else None) for i, value in enumerate(values)]
    messages += [(90, DAY, "{broken"), (91, DAY, "")]
    table = spark.createDataFrame(messages, "msg_id long, received_at timestamp, value string")
    found = {(str(row.day), row.symbol): tuple(row[2:]) for row in prices.trading_costs(table).collect()}
    assert found == {("2024-03-05", "A"): (3, 2, pytest.approx(0.1), pytest.approx(0.03)),
                     ("2024-03-06", "A"): (1, 0, None, None), ("2024-03-05", "B"): (2, 1, 0.0, 0.0)}


def test_learnt_moves_use_earlier_days_alone(spark, data_dir):
    trades = tables.trade_history(spark, f"{data_dir}/sf0.1").where("symbol IN ('AAPL', 'GOOG', 'MSFT', 'TSLA')")
    found = {row.window_end: row for row in predicted_moves(trades).collect()}
    outcomes = [row for row in jobs.signal_outcomes(spark, f"{data_dir}/sf0.1").collect()
                if row.as_expected is not None and math.isfinite(row.target_avg) and math.isfinite(row.next_target_avg)]
    squares, constant = [], []
    for day in sorted({row.window_end.date() for row in outcomes}):
        start = dt.datetime.combine(day, dt.time())
        known = [row.next_target_avg > row.target_avg for row in outcomes if row.window_end + dt.timedelta(seconds=60) <= start]
        for row in outcomes:
            if row.window_end.date() == day:
                assert (row.window_end in found) == bool(known)
                if known:
                    one = found[row.window_end]
                    assert one.rose == (row.next_target_avg > row.target_avg)
                    squares.append((one.p_up - one.rose) ** 2)
                    constant.append((sum(known) / len(known) - one.rose) ** 2)
    assert len(squares) == len(found) > 500
    assert sum(squares) / len(squares) <= sum(constant) / len(constant) + 0.005
    cut = sorted(found)[len(found) // 2]
    earlier = {row.window_end: row.p_up for row in predicted_moves(trades.where(trades.ts < cut)).collect()}
    assert earlier and all(found[end].p_up == chance for end, chance in earlier.items())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_walk_forward_agrees_with_trading_day_by_day(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    fills, signals, trips = defaultdict(list), defaultdict(list), []
    for row in priced(tables.trade_history(spark, root)):
        fills[row.symbol].append((row.ts, row.trade_id, row.price))
    for row in jobs.strategy_signals(spark, root).collect():
        signals[row.strategy_id].append((row.window_end, row.signal))
    strategies = tables.strategies(spark, root).collect()
    for own in fills.values():
        own.sort()
    for strategy in strategies:
        opened = None
        for end, signal in sorted(signals[strategy.strategy_id]):
            fill = next((fill for fill in fills[strategy.target] if fill[0] >= end), None)
            if fill and signal == "BUY" and opened is None:
                opened = fill
            elif fill and signal == "SELL" and opened is not None:
                trips.append((strategy.strategy_id, opened[0].date(), fill[0].date(), fill[2] / opened[2]))
                opened = None
    expected = {}
    for day in {trip[1] for trip in trips}:
        if any(trip[2] < day for trip in trips):
            past, own = ({row.strategy_id: 1.0 for row in strategies} for _ in range(2))
            for strategy, opened, closed, growth in trips:
                past[strategy] *= growth if closed < day else 1
                own[strategy] *= growth if opened == day else 1
            best = min(key for key, growth in past.items() if growth >= max(past.values()) * (1 - 1e-9))
            expected[day] = (best, *map(pytest.approx, (past[best], own[best], sum(own.values()) / len(own))))
    found = {row.day: tuple(row[1:]) for row in jobs.walk_forward_test(spark, root).collect()}
    assert found == expected and found


def test_walk_forward_without_trades(spark):
    strategies = spark.createDataFrame([(1, "A", ["A", "B"], 60, 30)], STRATEGIES)
    assert walk_forward_test(spark.createDataFrame([], TRADES), strategies).collect() == []
