"""Streaming jobs over small feeds, text files and running streams; all trades are made up."""

from __future__ import annotations

import datetime as dt
import os
import threading
import time

import pytest

from pairtrend.plans.signals import trade_signals
from pairtrend.sources.text_files import number_lines, read_lines
from pairtrend.streaming import jobs as streams
from tests.test_streaming import GOLDEN, GOLDEN_SIGNALS, T0, Feed, signal_rows, trade_message


def seconds(time_):
    return (time_ - T0).total_seconds()


def csv_line(symbol, price, second, trade_id=1):
    return f"{symbol},{trade_id},{price},1,X,{T0 + dt.timedelta(seconds=second)}"


def land_text(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w") as file:
        file.write("\n".join(lines) + "\n")


@pytest.fixture()
def feed(spark, scratch_dir):
    feed = Feed(spark, os.path.join(scratch_dir, "landing"))
    feed.land(GOLDEN[:5])
    feed.land(GOLDEN[5:])
    return feed


def test_moving_averages_of_both_legs(spark, feed, scratch_dir):
    out = streams.stream_moving_averages(spark, feed.folder, scratch_dir + "/job", finish=True, max_files_per_trigger=1)
    found = {(row.leg, seconds(row.window_end)): row.avg_price for row in out.collect()}
    assert found == {("target", 30): 100, ("target", 60): 105, ("target", 90): 105, ("target", 120): 100,
                     ("target", 180): 120, ("target", 210): 120, ("peer", 30): 255, ("peer", 60): 260,
                     ("peer", 90): 280, ("peer", 120): 210, ("peer", 150): 200, ("peer", 180): 250, ("peer", 210): 200}


def test_symbol_averages_and_pane_summaries(spark, feed, scratch_dir):
    out = streams.stream_symbol_averages(spark, feed.folder, scratch_dir + "/averages", finish=True)
    found = {(row.symbol, seconds(row.window_end)): (row.trade_count, row.avg_price) for row in out.collect()}
    assert found["GOOG", 60] == (3, 220) and found["GOOG", 30] == (2, 210) and found["MSFT", 120] == (1, 320)
    # Windows with trades: AAPL 6, GOOG 7, MSFT 4.
    assert len(found) == 6 + 7 + 4
    out = streams.stream_price_summaries(spark, feed.folder, scratch_dir + "/panes", finish=True)
    found = {(row.symbol, seconds(row.window_start)): (row.price_sum, row.trade_count, row.latest_price) for row in out.collect()}
    assert found["GOOG", 0] == (420, 2, 220) and found["AAPL", 30] == (110, 1, 110)
    assert sum(count for _, count, _ in found.values()) == len(GOLDEN)


def test_strategies_have_their_own_windows(spark, feed, scratch_dir):
    symbols = ["AAPL", "GOOG", "MSFT"]
    strategies = spark.createDataFrame(
        [(1, "AAPL", symbols, 60, 30, 5), (2, "GOOG", ["GOOG", "AAPL"], 200, 200, 0), (3, "TSLA", symbols, 60, 30, 5)],
        "strategy_id long, target string, symbols array<string>, window_seconds int, slide_seconds int, delay_seconds int")
    out = streams.stream_strategy_signals(spark, feed.folder, scratch_dir + "/job", strategies, finish=True)
    assert signal_rows(out.where("strategy_id = 1")) == GOLDEN_SIGNALS
    (only,) = out.where("strategy_id > 1").collect()
    assert (only.strategy_id, only.target_avg, only.peer_avg, only.signal) == (2, 210, 107.5, "BUY")


def test_signals_from_json_lines(spark, scratch_dir):
    land_text(scratch_dir + "/landing", "feed.json", [trade_message(*trade, i) for i, trade in enumerate(GOLDEN)])
    out = streams.stream_trade_signals(spark, read_lines(spark.readStream, scratch_dir + "/landing"),
                                       scratch_dir + "/job", finish=True)
    assert signal_rows(out) == GOLDEN_SIGNALS


def test_lines_of_a_file_in_many_blocks_keep_their_numbers(spark, scratch_dir):
    land_text(scratch_dir + "/text", "long.txt", [f"line {i}" for i in range(1, 2001)])
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        lines = number_lines(read_lines(spark.read, scratch_dir + "/text"), batch_id=2)
        assert lines.select("file_name", "value").rdd.getNumPartitions() > 1
        found = lines.collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted((row.line_no, row.value) for row in found) == [(i, f"line {i}") for i in range(1, 2001)]
    assert sorted(row.line_id - (2 << 40) for row in found) == list(range(2000))


def test_landed_trades_stand_once_after_a_restart(spark, scratch_dir):
    feed = Feed(spark, scratch_dir + "/landing")
    feed.land(GOLDEN[:5])
    assert streams.stream_land_feed_trades(spark, feed.folder, scratch_dir + "/job").count() == 5
    feed.land(GOLDEN[5:])
    out = streams.stream_land_feed_trades(spark, feed.folder, scratch_dir + "/job").collect()
    assert sorted((row.msg_id, row.symbol, row.price, seconds(row.ts)) for row in out) == [
        (i, *trade) for i, trade in enumerate(GOLDEN)]


def test_window_join_pairs_and_keeps_two_snapshots(spark, scratch_dir):
    landing, work = scratch_dir + "/landing", scratch_dir + "/job"
    values = [("7:target", 1, 1.0), ("7:peer", 2, 2.0), ("7:peer", 3, 3.0), ("8:peer", 4, 9.0), ("7:target", 40, 4.0),
              ("7:peer", 5, 5.0), ("7:peer", 41, 6.0)]
    for i, (leg, second, value) in enumerate(values):
        spark.createDataFrame([(i, leg, T0 + dt.timedelta(seconds=second), value)], streams.LEG_VALUES_DDL).coalesce(
            1).write.mode("append").parquet(landing)
    out = streams.stream_window_join(spark, landing, work, finish=True, max_files_per_trigger=1)
    assert sorted((row.target_value_id, row.peer_value_id) for row in out.collect()) == [(0, 1), (0, 2), (4, 6)]
    with pytest.raises(RuntimeError, match="finished"):
        streams.stream_window_join(spark, landing, work)
    streams.stream_previous_average(spark, landing, scratch_dir + "/previous", max_files_per_trigger=1)
    for folder in (work + "/state/open", scratch_dir + "/previous/state/last"):
        assert sorted(name for name in os.listdir(folder) if name.startswith("batch=")) == ["batch=5", "batch=6"]


def test_a_running_stream_takes_what_lands_until_it_is_stopped(spark, scratch_dir):
    feed, found = Feed(spark, scratch_dir + "/landing"), []
    feed.land(GOLDEN[:5])
    job = threading.Thread(target=lambda: found.append(signal_rows(
        streams.stream_trade_signals(spark, feed.folder, scratch_dir + "/job", every="1 second"))))
    job.start()
    while not spark.streams.active:
        time.sleep(0.1)
    (query,) = spark.streams.active
    query.processAllAvailable()
    feed.land(GOLDEN[5:])
    query.processAllAvailable()
    query.stop()
    job.join()
    assert found == [GOLDEN_SIGNALS[:4]]
    with pytest.raises(ValueError, match="keeps running"):
        streams.stream_trade_signals(spark, feed.folder, scratch_dir + "/job", finish=True, every="1 second")
