"""Approximate statistics for monitoring: distinct counts, quantiles, heavy hitters.

Sketches are Spark's built-in aggregates (HyperLogLog++ for distinct counts,
Greenwald-Khanna summaries for quantiles), which merge map-side, so a hot
group never gathers its rows in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pairtrend.functions.timefns import utc_day, utc_hour_start
from pairtrend.operators.filters import drop_null_trades

QUANTILE_ACCURACY = 10_000   # rank error at most n / 10,000
DISTINCT_RSD = 0.01          # relative standard deviation of distinct counts


def approx_distinct_symbols(trades: DataFrame) -> DataFrame:
    """Estimated number of distinct symbols trading in each UTC hour."""
    return drop_null_trades(trades).groupBy(utc_hour_start(F.col("ts")).alias("hour_start")).agg(
        F.approx_count_distinct("symbol", DISTINCT_RSD).cast("double").alias("approx_symbols"))


def approx_price_quantiles(trades: DataFrame) -> DataFrame:
    """Approximate median and 95th percentile of each symbol's price per UTC day."""
    priced = drop_null_trades(trades).where(~F.isnan("price"))
    q = F.percentile_approx("price", [0.5, 0.95], QUANTILE_ACCURACY)
    out = priced.groupBy(utc_day(F.col("ts")).alias("day"), "symbol").agg(q.alias("q"))
    return out.select("day", "symbol", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"))


def approx_top_symbols(trades: DataFrame, share: float = 0.02) -> DataFrame:
    """Symbols making up at least ``share`` of a UTC day's valid trades, with counts.

    Counts per day and symbol are exact: the grouped table holds one row per
    day and symbol, so the day totals come from a small window over it.
    """
    counts = drop_null_trades(trades).groupBy(utc_day(F.col("ts")).alias("day"), "symbol").agg(
        F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy("day"))
    return (counts.withColumn("day_total", total)
            .where(F.col("n") >= F.lit(share) * F.col("day_total"))
            .select("day", "symbol", F.col("n").cast("double").alias("est_count")))


def feed_delay_quantiles(feed_trades: DataFrame) -> DataFrame:
    """Arrival delay of feed trades per UTC hour of receipt: count, median, 99th percentile."""
    delay = (F.unix_micros("received_at") - F.unix_micros("ts")) / 1000.0
    q = F.percentile_approx(delay, [0.5, 0.99], QUANTILE_ACCURACY)
    out = feed_trades.groupBy(utc_hour_start(F.col("received_at")).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("n"), q.alias("q"))
    return out.select("hour_start", "n", F.col("q")[0].alias("p50_ms"), F.col("q")[1].alias("p99_ms"))
