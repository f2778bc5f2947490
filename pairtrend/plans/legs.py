"""Jobs over stored leg series (``leg_values``): previous values, joins, decisions.

A series is named ``"k:leg"`` -- strategy ``k`` and leg ``target`` or ``peer``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairtrend.operators.joins import split_series_name
from pairtrend.operators.previous import previous_average
from pairtrend.operators.signals import classify_doubles


def classify_signal(values: DataFrame) -> DataFrame:
    """Decide BUY or SELL for every target value paired with a peer value of the same time.

    Each value first gets the value before it in its own series; then
    ``k:target`` rows pair with ``k:peer`` rows at the same ``ts`` (m x n pairs).
    """
    with_prev = split_series_name(previous_average(values))
    target = with_prev.where(F.col("leg_name") == "target").select(
        "strategy", "ts", F.col("value_id").alias("target_value_id"),
        F.col("avg_price").alias("target_avg"), F.col("prev_avg_price").alias("target_prev"))
    peer = with_prev.where(F.col("leg_name") == "peer").select(
        "strategy", "ts", F.col("value_id").alias("peer_value_id"),
        F.col("avg_price").alias("peer_avg"), F.col("prev_avg_price").alias("peer_prev"))
    pairs = target.join(peer, ["strategy", "ts"], "inner")
    return pairs.select(
        "strategy", "ts", "target_value_id", "peer_value_id", "target_avg", "target_prev",
        "peer_avg", "peer_prev",
        classify_doubles(F.col("target_avg"), F.col("target_prev"), F.col("peer_avg"),
                         F.col("peer_prev")).alias("signal"))
