"""Row filters and projections over trades.

Symbols are compared as exact text: case, surrounding spaces and look-alike
Unicode letters all make a different symbol.  Filters are plain predicates so
that Spark pushes them into the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_valid(symbol: str = "symbol", price: str = "price", ts: str = "ts") -> Column:
    """A trade that can be placed and priced: symbol, price and time present."""
    return F.col(symbol).isNotNull() & F.col(price).isNotNull() & F.col(ts).isNotNull()


def drop_null_trades(trades: DataFrame) -> DataFrame:
    """Drop trades with a null symbol, price or time; NaN and 0.0 prices stay."""
    return trades.where(is_valid())


def subscribed_trades(trades: DataFrame, symbols: Iterable[str]) -> DataFrame:
    """Trades whose symbol exactly equals one of ``symbols``; null never matches."""
    return trades.where(F.col("symbol").isin(list(dict.fromkeys(symbols))))


def target_trades(trades: DataFrame, target: str) -> DataFrame:
    """Trades of the target symbol only."""
    return trades.where(F.col("symbol") == F.lit(target))


def peer_trades(trades: DataFrame, target: str) -> DataFrame:
    """Every trade that is not of the target, null symbols included.

    With :func:`target_trades` it partitions the input exactly.
    """
    return trades.where(~F.col("symbol").eqNullSafe(F.lit(target)))


def trade_prices(trades: DataFrame) -> DataFrame:
    """Event time and price, the only inputs of the target leg."""
    return trades.select("ts", "price")


def valid_subscribed(trades: DataFrame, symbols: Iterable[str]) -> DataFrame:
    """Valid trades of the subscribed symbols, reduced to the columns a leg needs."""
    return subscribed_trades(drop_null_trades(trades), symbols)
