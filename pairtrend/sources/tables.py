"""Stored tables, read from a folder of Parquet files named after each table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TRADE_COLUMNS = ("symbol", "trade_id", "price", "size", "exchange", "ts")
TRADE_SCHEMA = ("symbol string, trade_id bigint, price double, size int, "
                "exchange string, ts timestamp")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A stored table by name; Spark prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(root, name))


def trade_history(spark: SparkSession, root: str) -> DataFrame:
    """Stored trades: one row per received trade, dirty rows included."""
    return read_table(spark, root, "trade_history")


def feed_messages(spark: SparkSession, root: str) -> DataFrame:
    """Landed feed messages: ``msg_id``, ``received_at`` and the JSON text ``value``."""
    return read_table(spark, root, "feed_messages")


def trade_lines(spark: SparkSession, root: str) -> DataFrame:
    """Raw lines of landed CSV trade files."""
    return read_table(spark, root, "trade_lines")


def price_summaries(spark: SparkSession, root: str) -> DataFrame:
    """Partial price summaries of 30 s panes from several sources."""
    return read_table(spark, root, "price_summaries")


def leg_values(spark: SparkSession, root: str) -> DataFrame:
    """Series of window averages, one series per strategy and leg."""
    return read_table(spark, root, "leg_values")


def strategies(spark: SparkSession, root: str) -> DataFrame:
    """Signal parameters, one row per strategy."""
    return read_table(spark, root, "strategies")
