"""Whole-table operators over stored trades: de-duplication and rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pairtrend.operators.filters import drop_null_trades
from pairtrend.sources.tables import TRADE_COLUMNS


def dedup_trades(trades: DataFrame) -> DataFrame:
    """One row per distinct trade row with ``copies``, the rows it stands for.

    Grouping compares nulls as equal and NaN as equal to NaN, so exact
    redeliveries collapse while corrections (same id, other fields) stay apart.
    """
    return trades.groupBy(*TRADE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def most_traded_symbols(trades: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` symbols with the most valid trades, ties by symbol (binary order)."""
    counts = drop_null_trades(trades).groupBy("symbol").agg(F.count(F.lit(1)).alias("trade_count"))
    top = counts.orderBy(F.col("trade_count").desc(), F.col("symbol").asc()).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("trade_count").desc(), F.col("symbol").asc()))
    return top.select(rank.cast("int").alias("rank"), "symbol", "trade_count")
