"""Joins of leg series within tumbling windows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairtrend.operators.windows import tumbling_windows


def split_series_name(values: DataFrame) -> DataFrame:
    """Split a series name ``"k:leg"`` into ``strategy`` and ``leg_name``."""
    return values.withColumns({
        "strategy": F.substring_index(F.col("leg"), ":", 1),
        "leg_name": F.when(F.col("leg").contains(":"),
                           F.expr("substring(leg, instr(leg, ':') + 1)")),
    })


def window_join(values: DataFrame, window_seconds: int = 30) -> DataFrame:
    """Pair every ``k:target`` value with every ``k:peer`` value of the same window.

    An inner equi-join on ``(strategy, window_start)``: m target and n peer
    rows of one window give m x n rows.  Null averages still join.
    """
    legs = tumbling_windows(split_series_name(values), window_seconds)
    target = legs.where(F.col("leg_name") == "target").select(
        "strategy", "window_start", "window_end",
        F.col("value_id").alias("target_value_id"), F.col("avg_price").alias("target_avg"))
    peer = legs.where(F.col("leg_name") == "peer").select(
        "strategy", "window_start",
        F.col("value_id").alias("peer_value_id"), F.col("avg_price").alias("peer_avg"))
    return target.join(peer, ["strategy", "window_start"], "inner").select(
        "strategy", "window_start", "window_end", "target_value_id", "peer_value_id",
        "target_avg", "peer_avg")
