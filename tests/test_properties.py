"""Properties: order and partitioning do not matter; summaries merge exactly."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pairtrend.plans import summaries
from pairtrend.plans.signals import trade_signals
from pairtrend.sources.tables import TRADE_SCHEMA

T0 = dt.datetime(2024, 1, 1)
SYMBOLS = ["AAPL", "GOOG", "MSFT", "TSLA", "AMZN"]

trade_rows = st.lists(
    st.tuples(st.sampled_from(SYMBOLS),
              st.integers(min_value=1, max_value=50_000).map(lambda c: c / 100),
              st.integers(min_value=0, max_value=600)),
    min_size=1, max_size=60)

SLOW = settings(max_examples=6, deadline=None,
                suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])


def frame(spark, rows, partitions=1):
    data = [(s, i, p, 1, "X", T0 + dt.timedelta(seconds=sec)) for i, (s, p, sec) in enumerate(rows)]
    return spark.createDataFrame(data, TRADE_SCHEMA).repartition(partitions)


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


@SLOW
@given(rows=trade_rows, seed=st.integers(0, 1000))
def test_signals_ignore_row_order_and_partitioning(spark, rows, seed):
    import random
    shuffled = rows[:]
    random.Random(seed).shuffle(shuffled)
    a = rows_of(trade_signals(frame(spark, rows, 1)))
    b = rows_of(trade_signals(frame(spark, shuffled, 7)))
    assert a == b


@SLOW
@given(rows=trade_rows, cut=st.integers(0, 60))
def test_merging_any_split_of_summaries_equals_the_whole(spark, rows, cut):
    whole = summaries.build_price_summaries(frame(spark, rows), source="whole")
    left = summaries.build_price_summaries(frame(spark, rows[:cut]), source="left")
    right = summaries.build_price_summaries(frame(spark, rows[cut:]), source="right")
    merged_whole = summaries.merge_average_summaries(whole)
    merged_split = summaries.merge_average_summaries(left.unionByName(right))
    key = ["symbol", "window_start"]
    a = {tuple(r[k] for k in key): (round(r.price_sum, 6), r.trade_count)
         for r in merged_whole.collect()}
    b = {tuple(r[k] for k in key): (round(r.price_sum, 6), r.trade_count)
         for r in merged_split.collect()}
    assert a == b
    twice = summaries.merge_average_summaries(
        merged_split.withColumn("summary_id", F.monotonically_increasing_id())
        .withColumn("source", F.lit("merged")))
    assert {tuple(r[k] for k in key): r.trade_count for r in twice.collect()} == \
        {k: v[1] for k, v in a.items()}
