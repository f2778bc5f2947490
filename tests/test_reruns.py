"""Runs over corrected, clean or empty input, and reports; all rows are made up."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from pairtrend.plans import incremental, review, sinks, summaries
from pairtrend.plans.signals import trade_signals
from pairtrend.sources import feed
from pairtrend.sources.tables import TRADE_SCHEMA

NOON = dt.datetime(2024, 3, 4, 12, tzinfo=dt.timezone.utc)
LINES = "line_id long, file_name string, line_no int, value string"
MESSAGES = "msg_id long, received_at timestamp, value string"


def trades(spark, *rows):
    """Trades as (symbol, seconds after noon, price)."""
    return spark.createDataFrame(
        [(symbol, i, price, 1, "X", NOON + dt.timedelta(seconds=at)) for i, (symbol, at, price) in enumerate(rows)],
        TRADE_SCHEMA)


def message(**members):
    return json.dumps({"type": "trade", "symbol": "AAPL", "price": 1.5, "ts": "2024-03-04T15:00:00Z"} | members)


@pytest.mark.parametrize("unit", [1e-11, 1.0, 1e9])
def test_tiny_prices_keep_their_means_and_signals(spark, unit):
    found = trade_signals(trades(spark, ("AAPL", 0, unit), ("GOOG", 0, unit), ("AAPL", 60, 2 * unit), ("GOOG", 60, 2 * unit)))
    in_order = found.orderBy("window_end").collect()
    assert [row.target_avg for row in in_order] == [unit, unit, 2 * unit, 2 * unit]
    assert [row.signal for row in in_order] == ["BUY", "SELL", "BUY", "SELL"]


def test_sources_of_summaries_do_not_replace_each_other(spark, scratch_dir):
    for source in ("a", "b", "a"):
        summaries.write_price_summaries(
            summaries.build_price_summaries(trades(spark, ("AAPL", 0, 1.5)), source), scratch_dir + "/s")
    assert sorted(row.source for row in spark.read.parquet(scratch_dir + "/s").collect()) == ["a", "b"]
    with pytest.raises(ValueError, match="tile"):
        summaries.sliding_from_summaries(spark.read.parquet(scratch_dir + "/s"), 50, 20)


def test_signals_that_a_correction_removes_are_gone(spark, scratch_dir):
    before = trades(spark, ("AAPL", 0, 1.5), ("GOOG", 0, 1.5))
    after = trades(spark, ("AAPL", 0, 1.5))
    assert sinks.write_signal_lines(trade_signals(before), scratch_dir + "/lines").count() == 2
    assert sinks.write_signal_lines(trade_signals(after), scratch_dir + "/lines").count() == 0
    assert spark.read.text(scratch_dir + "/lines").count() == 0
    assert incremental.incremental_trade_signals(before, scratch_dir + "/days").count() == 2
    assert incremental.incremental_trade_signals(after, scratch_dir + "/days").count() == 2
    assert incremental.incremental_trade_signals(after, scratch_dir + "/days", again=True).count() == 0


def test_malformed_messages_are_no_trades(spark):
    good = [message(), f"  {message(extra={'a': [1]})}\n"]
    bad = [message().replace('"', "'"), message(price=float("nan")), message() + " x", message() + "," + message(),
           message()[:-1], "", "[]", "null", "3", "[" + message() + "]"]
    rows = [(i, NOON, value) for i, value in enumerate(good + bad)]
    kinds = {row.msg_id: row.kind for row in feed.with_message_fields(spark.createDataFrame(rows, MESSAGES)).collect()}
    assert [kinds[i] for i in range(len(rows))] == ["trade_ok"] * len(good) + ["not_json"] * len(bad)
    others = [(0, NOON, "{}"), (1, NOON, '{"a": 1}'), (2, NOON, '{"type": "quote"}'), (3, NOON, None)]
    report = feed.feed_quality_report(spark.createDataFrame(others, MESSAGES))
    assert dict(map(tuple, report.collect())) == {"untyped": 2, "quote": 1, "null": 1}


def test_signals_of_the_first_half_hour_are_marked(spark):
    noon = int(NOON.timestamp())
    rows = [(noon + 9000 + at, "BUY") for at in (-30, 0, 30, 1800, 1830, 86_400, 86_430)]
    signals = spark.createDataFrame(rows, "at long, signal string").selectExpr("timestamp_seconds(at) AS window_end", "signal")
    found = review.session_open_signals(signals).orderBy("window_end").collect()
    assert [row.at_open for row in found] == [False, False, True, True, False, False, True]


def test_outcomes_compare_with_the_next_separate_window(spark):
    rows = [("AAPL", 0, 1.0), ("GOOG", 0, 1.0), ("AAPL", 30, 3.0), ("GOOG", 30, 3.0), ("AAPL", 70, 5.0)]
    found = {(row.window_end.minute, row.window_end.second): row for row in review.signal_outcomes(trades(spark, *rows)).collect()}
    assert (found[0, 30].next_target_avg, found[0, 30].signal, found[0, 30].as_expected) == (4.0, "BUY", True)
    assert (found[1, 0].target_avg, found[1, 0].next_target_avg, found[1, 0].as_expected) == (2.0, 5.0, True)
    assert found[1, 30].next_target_avg is None and found[1, 30].as_expected is None


def test_divergence_is_scored_against_the_last_hour(spark):
    rows = [(NOON + dt.timedelta(minutes=m), NOON + dt.timedelta(minutes=m + 1), "BUY", value, 0.0)
            for m, value in ((0, 1.0), (30, 3.0), (59, float("nan")), (60, 5.0), (200, 1.0))]
    table = spark.createDataFrame(rows, "window_start timestamp, window_end timestamp, signal string, target_avg double, peer_avg double")
    scores = [row.z_score for row in review.leg_divergence(table).orderBy("window_end").collect()]
    assert scores[0] is None and scores[2] is None and scores[4] is None
    assert scores[1] == pytest.approx(0.5 ** 0.5) and scores[3] == pytest.approx(0.5 ** 0.5)


def test_gaps_cover_the_session_and_silent_symbols(spark):
    times = {"A": ["14:00:00", "15:30:00", "15:30:00", "20:00:00"], "B": ["22:00:00"], "C": ["14:30:00", "17:45:00"]}
    rows = [(i, NOON, message(symbol=symbol, ts=f"2024-03-04T{time}Z"))
            for i, (symbol, time) in enumerate((s, t) for s, own in times.items() for t in own)]
    found = {row.symbol: row for row in review.feed_symbol_gaps(spark.createDataFrame(rows, MESSAGES)).collect()}
    assert {s: (r.trade_count, r.gap_start.strftime("%H:%M"), r.gap_end.strftime("%H:%M"), r.gap_seconds) for s, r in found.items()} == {
        "A": (3, "15:30", "20:00", 16200.0), "B": (0, "14:30", "21:00", 23400.0), "C": (2, "14:30", "17:45", 11700.0)}


def test_gaps_parse_each_message_once(spark):
    # Made-up messages: a null text, a broken one, a repeated trade and trades out of session only.
    texts = [None, "{", message(symbol="A", ts="2024-03-04T15:00:00Z"), message(symbol="A", ts="2024-03-04T15:00:00Z"),
             message(symbol="A", ts="2024-03-05T21:00:00Z"), message(symbol="B", ts="2024-03-06T14:29:59.999999Z")]
    parsed = spark.sparkContext.accumulator(0)

    def counted(text):
        parsed.add(1)
        return text

    rows = spark.createDataFrame([(i, NOON, text) for i, text in enumerate(texts)], MESSAGES)
    found = review.feed_symbol_gaps(rows.withColumn("value", F.udf(counted)("value"))).collect()
    assert sorted((str(r.day), r.symbol, r.trade_count, r.gap_seconds) for r in found) == [
        ("2024-03-04", "A", 2, 21600.0), ("2024-03-04", "B", 0, 23400.0)]
    assert parsed.value == len(texts)
    assert review.feed_symbol_gaps(rows.limit(2)).count() == 0
