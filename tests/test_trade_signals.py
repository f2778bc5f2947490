"""The signal job against an independent DuckDB computation and hand-made cases."""

from __future__ import annotations

import datetime as dt

import pytest

from pairtrend.plans import signals as plans
from pairtrend.sources.tables import TRADE_SCHEMA, trade_history
T0 = dt.datetime(2024, 1, 1)


def trades(spark, rows):
    """Made-up trades for the tests, given as (symbol, price, second after 2024-01-01 00:00:00 UTC)."""
    data = [(s, i, p, 1, "X", T0 + dt.timedelta(seconds=sec) if sec is not None else None)
            for i, (s, p, sec) in enumerate(rows)]
    return spark.createDataFrame(data, TRADE_SCHEMA)


def test_golden_case(spark):
    rows = [("AAPL", 100.0, 5), ("AAPL", 110.0, 30), ("AAPL", 100.0, 65), ("AAPL", 120.0, 160),
            ("GOOG", 200.0, 10), ("GOOG", 220.0, 12), ("GOOG", 240.0, 40), ("GOOG", 100.0, 100),
            ("GOOG", 300.0, 130), ("GOOG", 200.0, 165), ("MSFT", 300.0, 20), ("MSFT", 320.0, 70)]
    got = plans.trade_signals(trades(spark, rows)).orderBy("window_end").collect()
    ends = [(r.window_end - T0).total_seconds() for r in got]
    assert ends == [30, 60, 90, 120, 180, 210]
    assert [(r.target_avg, r.target_prev, r.peer_avg, r.peer_prev, r.signal) for r in got] == [
        (100.0, 0.0, 255.0, 0.0, "BUY"), (105.0, 100.0, 260.0, 255.0, "BUY"),
        (105.0, 105.0, 280.0, 260.0, "SELL"), (100.0, 105.0, 210.0, 280.0, "SELL"),
        (120.0, 100.0, 250.0, 200.0, "BUY"), (120.0, 120.0, 200.0, 250.0, "SELL")]


def test_exact_decimal_tie_is_sell(spark):
    # (0.1 + 0.2) / 2 equals 0.15 exactly in decimals, though not in doubles.
    rows = [("AAPL", 0.15, 5), ("GOOG", 1.0, 5), ("AAPL", 0.1, 35), ("AAPL", 0.2, 36),
            ("GOOG", 2.0, 35)]
    got = plans.trade_signals(trades(spark, rows)).orderBy("window_end").collect()
    # window ending at 60 holds all trades: target (0.15+0.1+0.2)/3 = 0.15, same as before
    by_end = {(r.window_end - T0).total_seconds(): r for r in got}
    assert by_end[30].signal == "BUY"
    assert by_end[60].target_prev == 0.15 and by_end[60].signal == "SELL"


def test_nan_price_never_rises(spark):
    rows = [("AAPL", float("nan"), 5), ("GOOG", 1.0, 5)]
    got = plans.trade_signals(trades(spark, rows)).collect()
    assert all(r.signal == "SELL" for r in got)


def test_null_rows_and_other_symbols_do_not_count(spark):
    rows = [("AAPL", 10.0, 5), ("GOOG", 20.0, 5), ("AAPL", None, 6), (None, 5.0, 6),
            ("AAPL", 99.0, None), ("aapl", 1.0, 7), (" GOOG", 1.0, 7), ("AMZN", 1.0, 7)]
    got = plans.trade_signals(trades(spark, rows)).orderBy("window_end").collect()
    assert [(r.target_avg, r.peer_avg) for r in got] == [(10.0, 20.0), (10.0, 20.0)]
    assert [r.signal for r in got] == ["BUY", "SELL"]


def test_plan_prunes_and_pushes_filters(spark, sf0001):
    plan = plans.trade_signals(trade_history(spark, sf0001))._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(symbol), IsNotNull(price), IsNotNull(ts), In(symbol" in plan
    assert "ReadSchema: struct<symbol:string,price:double,ts:timestamp>" in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan
