"""Reports on the prices behind the signals: misprints, and what trading costs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pairtrend.config import job_folder
from pairtrend.functions.exact import PRICE_DECIMAL
from pairtrend.functions.timefns import floor_div, utc_day
from pairtrend.operators.previous import carry_previous
from pairtrend.sources import feed

_BLOCK_TRADES = 4096


def _numbered(trades: DataFrame) -> DataFrame:
    """Trades with their ``place`` in the series of their symbol, from 0.

    Trades are numbered within each minute, and minutes by their counts, so no task
    puts a whole series in order.
    """
    minute = floor_div(F.unix_micros("ts"), 60_000_000)
    trades = trades.withColumn("minute", minute)
    before = Window.partitionBy("symbol").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    starts = trades.groupBy("symbol", "minute").agg(F.count("*").alias("n")).select(
        "symbol", "minute", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    within = F.row_number().over(Window.partitionBy("symbol", "minute").orderBy("ts", "trade_id", "price"))
    return trades.withColumn("within", within).join(starts, ["symbol", "minute"]).select(
        "symbol", "ts", "trade_id", "price", (F.col("start") + F.col("within") - 1).alias("place"))


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often it is named."""
    return F.transform(F.array(value), use)[0]


def _usual_if_far(price: Column, near: Column, twice: Column, spreads: int, share: float) -> Column:
    """Half of ``twice``, the doubled median of ``near``, if ``price`` is far from it, else null."""
    def off(one: Column) -> Column:
        return F.abs(one + one - twice).cast("decimal(30,10)")

    total = F.aggregate(near, F.lit(0).cast("decimal(32,10)"), lambda so_far, one: (so_far + off(one)).cast("decimal(32,10)"))
    # The cheaper test comes first; few trades pass it.
    return F.when((off(price) > twice * F.lit(str(share)).cast("decimal(5,4)"))
                  & (off(price) * F.size(near).cast("decimal(4,0)") > total * F.lit(spreads).cast("decimal(4,0)")),
                  (twice.cast("decimal(30,10)") / 2).cast("double"))


def suspect_trades(trades: DataFrame, reach: int = 25, least: int = 10, spreads: int = 10, share: float = 0.005) -> DataFrame:
    """Trades priced far off those before and after them, such as misprints.

    ``usual_price`` is the median of up to ``reach`` trades of the symbol on each side.
    A trade is suspect if it has ``least`` such neighbours and differs from that median
    by more than ``spreads`` times their mean distance from it and by more than its
    ``share``.  Repeated rows count once; trades without a symbol, a time or a finite
    price not at all.  Prices are compared as decimals with ten digits after the point.
    """
    spark, path = trades.sparkSession, job_folder(trades.sparkSession, "distinct_trades")
    (trades.where("symbol IS NOT NULL AND ts IS NOT NULL AND abs(price) < double('infinity')")
     .select("symbol", "ts", "trade_id", "price").distinct().write.parquet(path))
    series = _numbered(spark.read.schema("symbol string, ts timestamp, trade_id long, price double").parquet(path))
    # Blocks of a series overlap by the reach, so each trade meets all its neighbours in its own.
    block = lambda place: floor_div(place, _BLOCK_TRADES)
    place = F.col("place")
    series = series.withColumns({
        "own": block(place), "near_to": F.least(F.greatest("price", F.lit(-9e17)), F.lit(9e17)),
        "block": F.explode(F.array_distinct(F.array(block(place - reach), block(place), block(place + reach))))})
    order = Window.partitionBy("symbol", "block").orderBy("place")
    near = F.sort_array(F.concat(F.collect_list("near_to").over(order.rowsBetween(-reach, -1)),
                                 F.collect_list("near_to").over(order.rowsBetween(1, reach))))

    def twice_median(near: Column) -> Column:
        # Twice the median, so that all comparisons stay exact.
        return F.get(near, ((F.size(near) - 1) / 2).cast("int")) + F.get(near, (F.size(near) / 2).cast("int"))

    def exactly(near: Column) -> Column:
        return _let(F.transform(near, lambda one: one.cast(PRICE_DECIMAL)), lambda near: _let(
            twice_median(near), lambda twice: _usual_if_far(F.col("near_to").cast(PRICE_DECIMAL), near, twice, spreads, share)))

    def judged(near: Column) -> Column:
        # Doubles rule out nearly all trades; the margin is far above their rounding.
        largest = F.greatest(F.abs(F.get(near, F.lit(0))), F.abs(F.get(near, F.size(near) - 1)), F.abs("near_to"))
        maybe = lambda twice: F.abs(2 * F.col("near_to") - twice) + 1e-8 + largest * 1e-13 > twice * share
        return F.when(F.size(near) >= least, F.when(_let(twice_median(near), maybe), exactly(near)))

    found = series.withColumn("near", near).where(F.col("own") == F.col("block"))
    return found.select("symbol", "ts", "trade_id", "price", F.explode(F.array_compact(F.array(
        _let(F.col("near"), judged)))).alias("usual_price"))


def trading_costs(messages: DataFrame) -> DataFrame:
    """What trading each symbol cost on each UTC day, by the quotes its trades met.

    A trade meets the latest quote of its symbol from the same day.  ``quoted_spread`` is
    the mean distance of bid and ask and ``effective_spread`` twice that of the price from
    their middle, both as shares of the middle; they are null if no trade met a quote.
    """
    spark, path = messages.sparkSession, job_folder(messages.sparkSession, "trades_and_quotes")
    feed.trades_and_quotes(messages).withColumns({
        "day": utc_day(F.col("ts")), "quote": F.when(F.col("bid").isNotNull(), F.struct("bid", "ask")),
        "side": F.col("price").isNotNull().cast("int")}).select(
        "msg_id", "symbol", "ts", "day", "side", "price", "quote").write.parquet(path)
    both = spark.read.schema("msg_id long, symbol string, ts timestamp, day date, side int, price double, "
                             "quote struct<bid: double, ask: double>").parquet(path)
    # Quotes come before trades of the same time; a minute of one symbol is ordered at once.
    met = carry_previous(both, values=["quote"], order=["ts", "side", "msg_id"], series=["symbol", "day"],
                         bucket=floor_div(F.unix_micros("ts"), 60_000_000)).where("price IS NOT NULL")
    bid, ask = F.col("prev_quote.bid"), F.col("prev_quote.ask")
    middle = (bid + ask) / 2
    costs = met.groupBy("day", "symbol").agg(
        F.count("*").alias("trades"), F.count("prev_quote").alias("quoted"), F.avg((ask - bid) / middle).alias("quoted_spread"),
        F.avg(2 * F.abs(F.col("price") - middle) / middle).alias("effective_spread"))
    tiny = lambda name: F.when(F.col(name) < 1e-9, 0.0).otherwise(F.col(name)).alias(name)
    return costs.select("day", "symbol", "trades", "quoted", tiny("quoted_spread"), tiny("effective_spread"))
