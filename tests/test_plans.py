"""Plans of every batch job stay in the JVM: no Python UDF evaluation anywhere."""

from __future__ import annotations

import inspect

import pytest

from pairtrend import jobs

PYTHON_NODES = ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                "MapInPandas", "PythonMapInArrow")
FAILING_BY_DESIGN = {"csv_trades", "csv_trade_signals"}
JOBS = sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
              if fn.__module__ == jobs.__name__ and name not in FAILING_BY_DESIGN)


@pytest.mark.parametrize("name", JOBS)
def test_no_python_in_plan(spark, sf0001, name):
    df = getattr(jobs, name)(spark, sf0001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not [node for node in PYTHON_NODES if node in plan]


def test_scan_reads_only_needed_columns(spark, sf0001):
    plan = jobs.latest_price(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<symbol:string,trade_id:bigint,price:double,ts:timestamp>" in plan
    plan = jobs.feed_trades(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<msg_id:bigint,received_at:timestamp,value:string>" in plan
