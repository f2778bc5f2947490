"""Day-by-day signal runs equal one run over the whole history."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from pairtrend.plans import incremental
from pairtrend.plans.signals import trade_signals
from pairtrend.sources.tables import trade_history
from tests.helpers import assert_same_rows


def test_day_runs_equal_whole_run(spark, data_dir, scratch_dir):
    trades = trade_history(spark, f"{data_dir}/sf0.01")
    got = incremental.incremental_trade_signals(trades, scratch_dir).collect()
    want = trade_signals(trades).collect()
    assert_same_rows([tuple(r) for r in got], [tuple(r) for r in want], key=[1])


def test_rerunning_a_day_then_later_days_leaves_same_table(spark, data_dir, scratch_dir):
    trades = trade_history(spark, f"{data_dir}/sf0.001")
    days = incremental.trade_days(trades)
    for day in days:
        incremental.run_day(trades, day, scratch_dir)
    first = sorted(tuple(r) for r in incremental.read_signals(spark, scratch_dir).collect())
    for day in days[1:]:
        incremental.run_day(trades, day, scratch_dir)
    again = sorted(tuple(r) for r in incremental.read_signals(spark, scratch_dir).collect())
    assert first == again
    assert_same_rows(again, [tuple(r) for r in trade_signals(trades).collect()], key=[1])


def test_a_day_that_broke_off_runs_again(spark, data_dir, scratch_dir, monkeypatch):
    trades = trade_history(spark, f"{data_dir}/sf0.001")
    write = incremental._write

    def failing(df, path, *days):
        if path.endswith("/legs"):
            raise OSError("disk full")
        write(df, path, *days)

    monkeypatch.setattr(incremental, "_write", failing)
    with pytest.raises(OSError):
        incremental.incremental_trade_signals(trades, scratch_dir)
    monkeypatch.setattr(incremental, "_write", write)
    got = incremental.incremental_trade_signals(trades, scratch_dir).collect()
    assert_same_rows([tuple(r) for r in got], [tuple(r) for r in trade_signals(trades).collect()], key=[1])


def test_a_later_call_reads_only_trades_of_new_days(spark, data_dir, scratch_dir):
    trades = trade_history(spark, f"{data_dir}/sf0.001")
    days = incremental.trade_days(trades)
    incremental.incremental_trade_signals(trades.where(F.col("ts") < F.lit(days[2])), scratch_dir)
    runs = {row.day: row.finished for row in incremental.read_covered(
        spark, f"{scratch_dir}/runs", incremental.RUNS_DDL).collect()}
    assert sorted(runs) == days[:2]
    plan = incremental.new_trades(trades, runs)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(ts", plan)
    got = incremental.incremental_trade_signals(trades, scratch_dir).collect()
    assert_same_rows([tuple(r) for r in got], [tuple(r) for r in trade_signals(trades).collect()], key=[1])
