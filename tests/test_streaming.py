"""Streaming jobs over files landed by the test, one file per micro-batch."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from pairtrend.streaming import jobs as streams
from pairtrend.streaming.snapshots import Snapshots
from pairtrend.streaming.windowed import Windowing, WindowedStream

T0 = dt.datetime(2024, 1, 1)
FEED_DDL = "msg_id bigint, received_at timestamp, value string"


def trade_message(symbol: str, price: float, second: float, trade_id: int) -> str:
    ts = (T0 + dt.timedelta(seconds=second)).strftime("%Y-%m-%dT%H:%M:%S.%fZ")
    return json.dumps({"type": "trade", "symbol": symbol, "trade_id": trade_id, "price": price,
                       "size": 1, "exchange": "X", "ts": ts})


class Feed:
    """Lands made-up feed messages as files, in arrival order."""

    def __init__(self, spark, folder):
        self.spark, self.folder, self.next_id = spark, folder, 0

    def land(self, trades):
        rows = []
        for symbol, price, second in trades:
            rows.append((self.next_id, T0, trade_message(symbol, price, second, self.next_id)))
            self.next_id += 1
        self.spark.createDataFrame(rows, FEED_DDL).coalesce(1).write.mode("append").parquet(self.folder)


GOLDEN = [("AAPL", 100.0, 5), ("GOOG", 200.0, 10), ("GOOG", 220.0, 12), ("MSFT", 300.0, 20),
          ("AAPL", 110.0, 30), ("GOOG", 240.0, 40), ("AAPL", 100.0, 65), ("MSFT", 320.0, 70),
          ("GOOG", 100.0, 100), ("GOOG", 300.0, 130), ("AAPL", 120.0, 160), ("GOOG", 200.0, 165)]
GOLDEN_SIGNALS = [(30, 100.0, 0.0, 255.0, 0.0, "BUY"), (60, 105.0, 100.0, 260.0, 255.0, "BUY"),
                  (90, 105.0, 105.0, 280.0, 260.0, "SELL"), (120, 100.0, 105.0, 210.0, 280.0, "SELL"),
                  (180, 120.0, 100.0, 250.0, 200.0, "BUY"), (210, 120.0, 120.0, 200.0, 250.0, "SELL")]


def signal_rows(df):
    return sorted(((r.window_end - T0).total_seconds(), r.target_avg, r.target_prev, r.peer_avg,
                   r.peer_prev, r.signal) for r in df.collect())


def test_golden_case_with_restart(spark, scratch_dir):
    feed = Feed(spark, os.path.join(scratch_dir, "landing"))
    work = os.path.join(scratch_dir, "job")
    feed.land(GOLDEN[:5])
    feed.land(GOLDEN[5:10])
    first = streams.stream_trade_signals(spark, feed.folder, work, finish=False,
                                         max_files_per_trigger=1, lines=True)
    assert signal_rows(first) == GOLDEN_SIGNALS[:4]
    feed.land(GOLDEN[10:])
    final = streams.stream_trade_signals(spark, feed.folder, work, finish=True,
                                         max_files_per_trigger=1, lines=True)
    assert signal_rows(final) == GOLDEN_SIGNALS
    published = [r.value for r in streams.read_signal_lines(spark, work).collect()]
    assert len(published) == len(GOLDEN_SIGNALS)
    assert ("BUY Signal triggered with currentTargetAvgPrice: 100.0 lastTargetAvgPrice: 0.0 "
            "currentOtherStockAvgPrice: 255.0 lastOtherStockAvgPrice: 0.0") in published


@pytest.mark.parametrize("per_file", [1, 2])
def test_late_trades_left_out_of_closed_windows_only(spark, scratch_dir, per_file):
    feed = Feed(spark, os.path.join(scratch_dir, "landing"))
    batches = [[("AAPL", 10.0, 10), ("AAPL", 20.0, 40)], [("AAPL", 30.0, 70)], [("AAPL", 40.0, 71)],
               [("AAPL", 50.0, 45), ("AAPL", 60.0, 15)]]
    for b in batches:
        feed.land(b)
    out = streams.stream_late_data(spark, feed.folder, os.path.join(scratch_dir, "job"), finish=True,
                                   max_files_per_trigger=per_file)
    got = sorted(((r.window_end - T0).total_seconds(), r.avg_price, r.trade_count)
                 for r in out.collect())
    assert got == [(30, 10.0, 1), (60, 15.0, 2), (90, 35.0, 4), (120, 35.0, 2)]
    if per_file == 1:
        kept = sorted(os.listdir(os.path.join(scratch_dir, "job", "state", "open")))
        assert [k for k in kept if k.startswith("batch=")] == ["batch=2", "batch=3"]
    late = streams.late_trades(spark, feed.folder, os.path.join(scratch_dir, "late"), finish=True,
                               max_files_per_trigger=per_file)
    assert sorted((r.msg_id, r.dropped) for r in late.collect()) == [(4, 1), (5, 2)]


def test_watermark_reports_closing_message(spark, scratch_dir):
    feed = Feed(spark, os.path.join(scratch_dir, "landing"))
    feed.land([("AAPL", 1.0, 10), ("AAPL", 1.0, 34), ("AAPL", 1.0, 35)])
    feed.land([("AAPL", 1.0, 200)])
    out = streams.stream_watermark(spark, feed.folder, os.path.join(scratch_dir, "job"), finish=True,
                                   max_files_per_trigger=1)
    got = {(r.window_end - T0).total_seconds(): (r.accepted_count, r.closed_by) for r in out.collect()}
    assert got[30] == (1, 2)        # closed by the trade at 35 s (msg 2), not the one at 34 s
    assert got[60] == (3, 3)
    assert got[90] == (2, 3)
    assert got[240] == (1, None)    # never closed before the input ended


def test_result_does_not_depend_on_batches(spark, scratch_dir):
    import random
    rng = random.Random(7)
    trades = [(rng.choice(["AAPL", "GOOG", "MSFT", "TSLA", "AMZN"]), round(rng.uniform(1, 5), 2),
               max(0, i * 7 + rng.randint(-40, 10))) for i in range(300)]
    one = Feed(spark, os.path.join(scratch_dir, "one"))
    one.land(trades)
    many = Feed(spark, os.path.join(scratch_dir, "many"))
    for i in range(0, 300, 37):
        many.land(trades[i:i + 37])
    a = streams.stream_trade_signals(spark, one.folder, os.path.join(scratch_dir, "a"), finish=True)
    b = streams.stream_trade_signals(spark, many.folder, os.path.join(scratch_dir, "b"), finish=True,
                                     max_files_per_trigger=1)
    assert signal_rows(a) == signal_rows(b)
    assert len(signal_rows(a)) > 10


def test_previous_value_stream_survives_restart(spark, scratch_dir):
    ddl = "value_id bigint, leg string, ts timestamp, avg_price double"
    folder = os.path.join(scratch_dir, "landing")
    work = os.path.join(scratch_dir, "job")
    spark.createDataFrame([(1, "1:target", T0, 1.0), (2, "1:peer", T0, None)], ddl) \
        .write.mode("append").parquet(folder)
    streams.stream_previous_average(spark, folder, work)
    spark.createDataFrame([(3, "1:target", T0, 2.0), (4, "1:peer", T0, 5.0), (5, "1:target", T0, 3.0)],
                          ddl).write.mode("append").parquet(folder)
    out = streams.stream_previous_average(spark, folder, work)
    assert {r.value_id: r.prev_avg_price for r in out.collect()} == {
        1: 0.0, 2: 0.0, 3: 1.0, 4: None, 5: 2.0}


def test_finished_streams_and_lost_state_are_refused(spark, scratch_dir):
    feed = Feed(spark, os.path.join(scratch_dir, "landing"))
    feed.land(GOLDEN[:5])
    work = os.path.join(scratch_dir, "job")
    found = signal_rows(streams.stream_trade_signals(spark, feed.folder, work, finish=True))
    feed.land(GOLDEN[5:])
    with pytest.raises(RuntimeError, match="finished"):
        streams.stream_trade_signals(spark, feed.folder, work)
    assert len(found) == len(set(map(str, found)))
    job = WindowedStream(Windowing(), None, os.path.join(scratch_dir, "lost"), os.path.join(scratch_dir, "out"))
    with pytest.raises(RuntimeError, match="missing"):
        job.process(spark.createDataFrame([], "msg_id long, symbol string, price double, ts timestamp"), 3)


def test_writing_state_keeps_rows_cached_from_the_batch_before(spark, scratch_dir):
    state = Snapshots(scratch_dir)
    before = state.write(spark.range(3), "clock", "0").persist()
    assert before.count() == 3
    cached = set(spark.sparkContext._jsc.getPersistentRDDs())
    assert state.write(spark.range(2), "clock", "1").count() == 2
    assert cached and cached <= set(spark.sparkContext._jsc.getPersistentRDDs())
    before.unpersist()
    # A batch that runs again replaces what it left, also by nothing.
    assert state.write(spark.range(0), "clock", "1").count() == 0
    assert state.read(spark, "clock", "0", "id bigint").count() == 3
