"""Operators on small hand-built inputs with known results."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from pairtrend.operators import aggregates, previous, signals
from pairtrend.plans import approx, summaries
from pairtrend.plans.signals import signal_messages
from pairtrend.sources.tables import TRADE_SCHEMA

T0 = dt.datetime(2024, 1, 1)


def trades(spark, rows):
    """Made-up trades for the tests, given as (symbol, price, second after 2024-01-01 00:00:00 UTC[, trade_id])."""
    data = []
    for i, r in enumerate(rows):
        s, p, sec = r[:3]
        tid = r[3] if len(r) > 3 else i
        data.append((s, tid, p, 1, "X", T0 + dt.timedelta(seconds=sec) if sec is not None else None))
    return spark.createDataFrame(data, TRADE_SCHEMA)


def test_average_price_cases(spark):
    empty = aggregates.average_price(trades(spark, [("A", None, 1)])).collect()
    assert [(r.price_sum, r.trade_count, r.avg_price) for r in empty] == [(0.0, 0, 0.0)]
    two = aggregates.average_price(trades(spark, [("A", 1.0, 1), ("A", 2.0, 2)])).collect()
    assert [(r.price_sum, r.trade_count, r.avg_price) for r in two] == [(3.0, 2, 1.5)]
    nan = aggregates.average_price(trades(spark, [("A", float("nan"), 1), ("A", 2.0, 2)])).first()
    assert math.isnan(nan.price_sum) and math.isnan(nan.avg_price)


def test_merge_average_summaries_adds_sums_and_counts(spark):
    ddl = ("summary_id bigint, source string, symbol string, window_start timestamp, "
           "window_end timestamp, price_sum double, trade_count bigint")
    rows = [(1, "a", "S", T0, T0 + dt.timedelta(seconds=30), 10.0, 2),
            (2, "b", "S", T0, T0 + dt.timedelta(seconds=30), 20.0, 3),
            (2, "b", "S", T0, T0 + dt.timedelta(seconds=30), 20.0, 3),
            (3, "c", "S", T0, T0 + dt.timedelta(seconds=30), None, 7)]
    got = summaries.merge_average_summaries(spark.createDataFrame(rows, ddl)).collect()
    assert [(r.price_sum, r.trade_count, r.avg_price) for r in got] == [(30.0, 5, 6.0)]


def test_basket_counts_each_symbol_once(spark):
    rows = [("AAPL", 100.0, 5), ("AAPL", 110.0, 6), ("GOOG", 200.0, 7)]
    got = summaries.basket_average(trades(spark, rows)).orderBy("window_end").collect()
    # (105 + 200) / 2, not the pooled (100 + 110 + 200) / 3
    assert [(r.symbol_count, r.basket_avg) for r in got] == [(2, 152.5), (2, 152.5)]


def test_merge_basket_summaries_shared_symbol(spark):
    ddl = ("summary_id bigint, source string, symbol string, window_start timestamp, "
           "window_end timestamp, price_sum double, trade_count bigint, latest_ts timestamp, "
           "latest_trade_id bigint, latest_price double")
    end = T0 + dt.timedelta(seconds=30)
    rows = [(1, "a", "GOOG", T0, end, 100.0, 1, T0 + dt.timedelta(seconds=1), 1, 100.0),
            (2, "b", "GOOG", T0, end, 200.0, 1, T0 + dt.timedelta(seconds=2), 2, 200.0),
            (3, "b", "AAPL", T0, end, 100.0, 1, None, None, None)]
    got = summaries.merge_basket_summaries(spark.createDataFrame(rows, ddl)).first()
    assert (got.symbol_count, got.basket_avg) == (2, 125.0)
    assert got.latest_prices == {"GOOG": 200.0}


def test_latest_price_by_time_then_id_then_price(spark):
    rows = [("A", 1.0, 10, 5), ("A", 2.0, 10, 7), ("A", 3.0, 9, 99), ("A", 0.5, 10, 7),
            ("B", float("nan"), 1, 1), ("B", 5.0, 1, 1)]
    got = {r.symbol: (r.trade_id, r.price) for r in summaries.latest_price(trades(spark, rows)).collect()}
    assert got["A"] == (7, 2.0)
    assert got["B"][0] == 1 and math.isnan(got["B"][1])


def test_price_history_orders_by_time_id_price(spark):
    rows = [("AAPL", 3.0, 20, 2), ("AAPL", 1.0, 10, 5), ("AAPL", 2.0, 10, 5), ("AAPL", 9.0, 10, 1),
            ("AAPL", 7.0, 40, 1)]
    got = {(r.window_end - T0).total_seconds(): r.prices
           for r in summaries.price_history(trades(spark, rows)).collect()}
    assert got[30.0] == [9.0, 1.0, 2.0, 3.0]
    assert got[60.0] == [9.0, 1.0, 2.0, 3.0, 7.0]
    assert got[90.0] == [7.0]


def test_previous_average_pairs_in_time_order_across_days(spark):
    ddl = "value_id bigint, leg string, ts timestamp, avg_price double"
    day = dt.timedelta(days=1)
    rows = [(3, "1:target", T0 + 2 * day, 3.0), (1, "1:target", T0, 1.0),
            (2, "1:target", T0 + day, 2.0), (4, "1:peer", T0, None), (5, "1:peer", T0 + 3 * day, 5.0),
            (6, "1:peer", T0 + 3 * day, 6.0)]
    got = {r.value_id: r.prev_avg_price for r in
           previous.previous_average(spark.createDataFrame(rows, ddl)).collect()}
    assert got == {1: 0.0, 2: 1.0, 3: 2.0, 4: 0.0, 5: None, 6: 5.0}


def test_classify_doubles(spark):
    ddl = "t double, tp double, p double, pp double"
    nan = float("nan")
    rows = [(2.0, 1.5, 3.0, 2.5), (2.0, 1.5, 2.2, 3.0), (1.8, 2.0, 3.0, 2.5), (1.8, 2.0, 2.2, 3.0),
            (None, 1.0, 2.0, 1.0), (nan, 1.0, 2.0, 1.0), (2.0, nan, 2.0, 1.0), (1.0, 1.0, 2.0, 1.0)]
    df = spark.createDataFrame(rows, ddl)
    got = [r.s for r in df.select(signals.classify_doubles(
        F.col("t"), F.col("tp"), F.col("p"), F.col("pp")).alias("s")).collect()]
    assert got == ["BUY", "SELL", "SELL", "SELL", None, "SELL", "SELL", "SELL"]


# Sample published signal lines: each is re-rendered from its four averages.
SAMPLE_LINES = [
    "SELL Signal triggered with currentTargetAvgPrice: 191.8071875 lastTargetAvgPrice: 191.97793103448274 currentOtherStockAvgPrice: 247.86621290545202 lastOtherStockAvgPrice: 247.762923564135",
    "BUY Signal triggered with currentTargetAvgPrice: 191.70828124999994 lastTargetAvgPrice: 191.7021428571429 currentOtherStockAvgPrice: 248.03098350451296 lastOtherStockAvgPrice: 248.02881868131865",
    "SELL Signal triggered with currentTargetAvgPrice: 191.66 lastTargetAvgPrice: 191.744375 currentOtherStockAvgPrice: 248.49456673052362 lastOtherStockAvgPrice: 248.73921687370603",
    "BUY Signal triggered with currentTargetAvgPrice: 191.69420000000002 lastTargetAvgPrice: 191.66 currentOtherStockAvgPrice: 248.51621362979253 lastOtherStockAvgPrice: 248.49456673052362",
    "BUY Signal triggered with currentTargetAvgPrice: 2.0 lastTargetAvgPrice: 1.5 currentOtherStockAvgPrice: 3.0 lastOtherStockAvgPrice: 2.5",
]


def test_signal_sentences_reproduce_sample_lines(spark):
    ddl = ("window_end timestamp, target_avg double, target_prev double, peer_avg double, "
           "peer_prev double")
    rows = []
    for line in SAMPLE_LINES:
        words = line.split()
        rows.append((T0, float(words[5]), float(words[7]), float(words[9]), float(words[11])))
    df = spark.createDataFrame(rows, ddl)
    df = df.withColumn("signal", signals.classify_doubles(
        F.col("target_avg"), F.col("target_prev"), F.col("peer_avg"), F.col("peer_prev")))
    got = [r.message for r in signal_messages(df).collect()]
    assert got == SAMPLE_LINES


def test_number_text_uses_java_forms(spark):
    df = spark.createDataFrame([(1e7,), (1e-4,), (0.001,), (float("nan"),), (2.0,)], "x double")
    got = [r.t for r in df.select(signals.java_double_text(F.col("x")).alias("t")).collect()]
    assert got == ["1.0E7", "1.0E-4", "0.001", "NaN", "2.0"]


def test_approximate_statistics_within_bounds(spark, sf001):
    from pairtrend.sources.tables import trade_history
    th = trade_history(spark, sf001)
    valid = th.where(F.col("symbol").isNotNull() & F.col("price").isNotNull() & F.col("ts").isNotNull())
    exact = {r.h: r.n for r in valid.groupBy(F.date_trunc("hour", "ts").alias("h")).agg(
        F.count_distinct("symbol").alias("n")).collect()}
    for r in approx.approx_distinct_symbols(th).collect():
        assert abs(r.approx_symbols - exact[r.hour_start]) <= 0.05 * exact[r.hour_start]
    top = {(r.day, r.symbol): r.est_count for r in approx.approx_top_symbols(th).collect()}
    counts = valid.groupBy(F.to_date("ts").alias("day"), "symbol").count()
    totals = {r.day: r.n for r in valid.groupBy(F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n")).collect()}
    for r in counts.collect():
        share = r["count"] / totals[r.day]
        if share >= 0.02:
            assert abs(top[(r.day, r.symbol)] - r["count"]) <= 0.01 * r["count"]
        if share < 0.015:
            assert (r.day, r.symbol) not in top


def _within_rank(values, q, got):
    """True when ``got`` is one of the values at a position within 1% of n of ceil(q n)."""
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    slack = math.ceil(0.01 * n)
    lo, hi = max(1, target - slack), min(n, target + slack)
    return any(values[i - 1] == got for i in range(lo, hi + 1))


def test_price_quantiles_within_rank_bounds(spark, sf001):
    from pairtrend.sources.tables import trade_history
    th = trade_history(spark, sf001)
    valid = th.where(F.col("symbol").isNotNull() & F.col("price").isNotNull() & F.col("ts").isNotNull()
                     & ~F.isnan("price"))
    prices = {}
    for r in valid.select(F.to_date("ts").alias("day"), "symbol", "price").collect():
        prices.setdefault((r.day, r.symbol), []).append(r.price)
    got = approx.approx_price_quantiles(th).collect()
    assert len(got) == len(prices)
    for r in got:
        values = prices[(r.day, r.symbol)]
        assert _within_rank(values, 0.5, r.p50) and _within_rank(values, 0.95, r.p95)


def test_feed_delay_quantiles_within_rank_bounds(spark, sf001):
    from pairtrend.sources import feed
    from pairtrend.sources.tables import feed_messages
    trades = feed.feed_trades(feed_messages(spark, sf001))
    delays = {}
    for r in trades.select(F.date_trunc("hour", "received_at").alias("h"),
                           ((F.unix_micros("received_at") - F.unix_micros("ts")) / 1000.0).alias("d")).collect():
        delays.setdefault(r.h, []).append(r.d)
    got = approx.feed_delay_quantiles(trades).collect()
    assert {r.hour_start for r in got} == set(delays)
    for r in got:
        assert r.n == len(delays[r.hour_start])
        assert _within_rank(delays[r.hour_start], 0.5, r.p50_ms)
        assert _within_rank(delays[r.hour_start], 0.99, r.p99_ms)
