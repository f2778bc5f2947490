"""Landing and export jobs: round trips and idempotent reruns."""

from __future__ import annotations

import datetime as dt
import os

from pairtrend.plans import sinks
from pairtrend.plans.signals import trade_signals
from pairtrend.sources.tables import feed_messages, trade_history, trade_lines


def test_signal_sink_writes_each_line_once(spark, data_dir, scratch_dir):
    signals = trade_signals(trade_history(spark, f"{data_dir}/sf0.001"))
    folder = os.path.join(scratch_dir, "lines")
    sinks.write_signal_lines(signals, folder)
    lines = sinks.write_signal_lines(signals, folder).collect()
    assert len(lines) == signals.count()
    assert sorted(r.value for r in spark.read.text(folder).collect()) == sorted(r.value for r in lines)
    assert all(r.value.split()[0] in ("BUY", "SELL") for r in lines)
