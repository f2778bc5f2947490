"""Reports that help to choose strategies and the peers they compare with."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pairtrend.config import DEFAULTS, job_folder
from pairtrend.functions.timefns import floor_div, utc_day
from pairtrend.operators.aggregates import symbol_windows
from pairtrend.operators.previous import carry_previous, day_bucket
from pairtrend.operators.windows import pane_of
from pairtrend.plans.strategies import common_pane_seconds, strategy_signals


def _priced(trades: DataFrame) -> DataFrame:
    """Trades with a symbol, a time and a price that money could be paid at."""
    return trades.where("symbol IS NOT NULL AND ts IS NOT NULL AND price > 0 AND price < double('infinity')")


def peer_correlations(trades: DataFrame, strategies: DataFrame,
                      window_seconds: int = DEFAULTS.window_seconds,
                      slide_seconds: int = DEFAULTS.slide_seconds) -> DataFrame:
    """How closely the moving average of every symbol follows that of each target.

    Compares relative changes from one window with trades to the next, over the
    windows in which both symbols have one.  ``correlation`` is null if either
    hardly changes, and exactly 0.0 if it is nearer to 0 than 1e-9.
    """
    means = symbol_windows(_priced(trades), window_seconds, slide_seconds).select("symbol", "k", "avg_price")
    day = floor_div(F.col("k") * slide_seconds, 86_400)
    moves = (carry_previous(means, values=["avg_price"], order=["k"], series=["symbol"], bucket=day)
             .where("prev_avg_price IS NOT NULL")
             .select("symbol", "k", (F.col("avg_price") / F.col("prev_avg_price") - 1).alias("move")))
    targets = strategies.select(F.col("target").alias("symbol")).distinct()
    followed = moves.join(targets, "symbol", "left_semi").select(
        F.col("symbol").alias("target"), "k", F.col("move").alias("target_move"))
    found = moves.join(followed, "k").where("symbol != target").groupBy("target", "symbol").agg(
        F.count("*").alias("windows"), F.covar_samp("target_move", "move").alias("both"),
        F.stddev("target_move").alias("one"), F.stddev("move").alias("other"))
    r = F.try_divide("both", F.col("one") * F.col("other"))
    return found.where("windows >= 2").select(
        "target", "symbol", "windows",
        F.when(F.least("one", "other") >= 1e-9, F.when(F.abs(r) < 1e-9, 0.0).otherwise(r)).alias("correlation"))


def _fills(trades: DataFrame, ends: DataFrame, pane_seconds: int) -> DataFrame:
    """The first trade of each ``target`` in or after each ``pane`` of ``ends``.

    Trades shrink to the first one of each pane before anything is put in order.
    """
    wanted = ends.select(F.col("target").alias("symbol"), "pane").distinct()
    first = (_priced(trades).join(ends.select(F.col("target").alias("symbol")).distinct(), "symbol", "left_semi")
             .groupBy("symbol", pane_of(F.col("ts"), pane_seconds).alias("pane"))
             .agg(F.min(F.struct("ts", "trade_id", "price")).alias("first")))
    both = first.join(wanted, ["symbol", "pane"], "full").withColumn("_back", -F.col("pane"))
    later = carry_previous(both, values=["first"], order=["_back"], series=["symbol"],
                           bucket=-floor_div(F.col("pane") * pane_seconds, 86_400))
    return later.select(F.col("symbol").alias("target"), "pane",
                        F.coalesce("first", "prev_first").alias("fill"))


def _changes(filled: DataFrame, value: str) -> DataFrame:
    return carry_previous(filled, values=[value], order=["window_end"], series=["strategy_id"],
                          bucket=day_bucket(F.col("window_end")))


def _trips(trades: DataFrame, strategies: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All signals of each strategy, and its closed positions with the trades that
    opened (``opened``) and closed them (``closed``).

    Signals are kept below the checkpoint folder, as they are read repeatedly.
    """
    spark, width = trades.sparkSession, common_pane_seconds(strategies)
    path = job_folder(spark, "backtest_signals")
    strategy_signals(trades, strategies).select("strategy_id", "window_end", "signal").write.parquet(path)
    signals = spark.read.schema("strategy_id long, window_end timestamp, signal string").parquet(path).join(
        strategies.select("strategy_id", "target"), "strategy_id").withColumn("pane", pane_of(F.col("window_end"), width))
    filled = signals.join(_fills(trades, signals, width), ["target", "pane"]).where("fill IS NOT NULL")
    # A signal acts only if it differs from the one before; the first must be a BUY.
    acting = (_changes(filled, "signal").where("signal != coalesce(prev_signal, 'SELL')")
              .select("strategy_id", "window_end", "signal", "fill"))
    return signals, _changes(acting, "fill").where("signal = 'SELL'").select(
        "strategy_id", F.col("prev_fill").alias("opened"), F.col("fill").alias("closed"))


def strategy_backtest(trades: DataFrame, strategies: DataFrame) -> DataFrame:
    """What each strategy's signals would have earned with one position in its target.

    A BUY opens the position and the next SELL closes it, each at the target's
    first trade from the end of the signal's window on; a signal without such a
    trade does nothing.  ``trips`` counts closed positions, ``wins`` those closed
    above their opening price, and ``growth`` is the product of closing over opening
    prices.
    """
    signals, closed = _trips(trades, strategies)
    before, after = F.col("opened.price"), F.col("closed.price")
    trips = closed.groupBy("strategy_id").agg(F.count("*").alias("trips"), F.count_if(after > before).alias("wins"),
                                              F.product(after / before).alias("growth"))
    counts = signals.groupBy("strategy_id").agg(F.count("*").alias("signals"))
    return (strategies.select("strategy_id").join(counts, "strategy_id", "left").join(trips, "strategy_id", "left")
            .select("strategy_id", *[F.coalesce(name, F.lit(0).cast("long")).alias(name) for name in ("signals", "trips", "wins")],
                    F.coalesce("growth", F.lit(1.0)).alias("growth")))


def strategy_overlaps(trades: DataFrame, strategies: DataFrame, span_seconds: int = 3600) -> DataFrame:
    """How long each two strategies hold positions at the same time.

    A position of ``strategy_backtest`` is held from the trade that opens it to the one
    that closes it.  Only strategies that share any time are paired.  Positions are cut
    at multiples of ``span_seconds``, so that only those of one span meet in the join.
    """
    spark, span = trades.sparkSession, span_seconds * 1_000_000
    start, end = F.unix_micros("opened.ts"), F.unix_micros("closed.ts")
    held = _trips(trades, strategies)[1].select("strategy_id", start.alias("start"), end.alias("end")).where("start < end")
    spans = F.sequence(floor_div(F.col("start"), span), floor_div(F.col("end") - 1, span))
    path = job_folder(spark, "held_positions")
    held.withColumn("span", F.explode(spans)).select(
        "strategy_id", "span", F.greatest("start", F.col("span") * span).alias("start"),
        F.least("end", (F.col("span") + 1) * span).alias("end")).write.parquet(path)
    held = spark.read.schema("strategy_id long, span long, start long, end long").parquet(path)
    seconds = F.sum(F.col("end") - F.col("start")) / 1_000_000
    total = held.groupBy("strategy_id").agg(seconds.alias("seconds")).join(strategies.select("strategy_id", "target"), "strategy_id")

    def side(table: DataFrame, name: str) -> DataFrame:
        return table.select([F.col(column).alias(column if column == "span" else f"{name}_{column}") for column in table.columns])

    both = side(held, "a").join(side(held, "b"), "span").where(
        "a_strategy_id < b_strategy_id AND a_start < b_end AND b_start < a_end")
    shared = both.groupBy("a_strategy_id", "b_strategy_id").agg(
        (F.sum(F.least("a_end", "b_end") - F.greatest("a_start", "b_start")) / 1_000_000).alias("shared_seconds"))
    return shared.join(side(total, "a"), "a_strategy_id").join(side(total, "b"), "b_strategy_id").select(
        F.col("a_strategy_id").alias("strategy_a"), F.col("b_strategy_id").alias("strategy_b"),
        (F.col("a_target") == F.col("b_target")).alias("same_target"), "shared_seconds", "a_seconds", "b_seconds")


def walk_forward_test(trades: DataFrame, strategies: DataFrame) -> DataFrame:
    """What following the strategy that has grown most so far would have earned each day.

    Growths multiply the closing over the opening prices of positions of
    ``strategy_backtest``.  For each UTC day that opens positions, ``past_growth`` takes
    those closed on earlier days and ``day_growth`` those opened that day, both of the
    chosen strategy; ``mean_growth`` is the latter over all strategies.  Of growths that
    differ by a billionth at most, the smallest id is chosen.
    """
    spark, path = trades.sparkSession, job_folder(trades.sparkSession, "closed_positions")
    _trips(trades, strategies)[1].select(
        "strategy_id", utc_day(F.col("opened.ts")).alias("opened"), utc_day(F.col("closed.ts")).alias("closed"),
        (F.col("closed.price") / F.col("opened.price")).alias("growth")).write.parquet(path)
    trips = spark.read.schema("strategy_id long, opened date, closed date, growth double").parquet(path)
    ids = strategies.select("strategy_id")
    # Every strategy starts at 1.0 when the first position closes, and keeps each growth until its next closing.
    ends = trips.agg(F.min("closed").alias("first"), F.max("opened").alias("last"))
    start = ids.join(F.broadcast(ends.withColumn("one", F.lit(1))), F.col("one") == 1).select(
        "strategy_id", F.col("first").alias("day"), F.lit(1.0).alias("growth"))
    series = Window.partitionBy("strategy_id").orderBy("day")
    grown = (trips.select("strategy_id", F.col("closed").alias("day"), "growth").union(start)
             .groupBy("strategy_id", "day").agg(F.product("growth").alias("growth"))
             .select("strategy_id", "day", F.lead("day").over(series).alias("next"),
                     F.product("growth").over(series.rowsBetween(Window.unboundedPreceding, 0)).alias("past_growth"))
             .join(F.broadcast(ends.select("last", F.lit(1).alias("one"))), F.col("one") == 1)
             .withColumn("until", F.coalesce("next", "last")).where("day < until")
             .select("strategy_id", "past_growth", F.explode(F.sequence(F.date_add("day", 1), "until")).alias("day")))
    largest = grown.groupBy("day").agg(F.max("past_growth").alias("largest"))
    chosen = (grown.join(largest, "day").where(F.col("past_growth") >= F.col("largest") * (1 - 1e-9))
              .groupBy("day").agg(F.min(F.struct("strategy_id", "past_growth")).alias("best")).select("day", "best.*"))
    opened = trips.groupBy("strategy_id", F.col("opened").alias("day")).agg(F.product("growth").alias("day_growth"))
    count = ids.agg(F.count("*").alias("strategies"), F.lit(1).alias("one"))
    means = (opened.groupBy("day").agg(F.sum(F.col("day_growth") - 1).alias("gain")).join(F.broadcast(count), F.col("one") == 1)
             .select("day", (1 + F.col("gain") / F.col("strategies")).alias("mean_growth")))
    return chosen.join(means, "day").join(opened, ["strategy_id", "day"], "left").select(
        "day", "strategy_id", "past_growth", F.coalesce("day_growth", F.lit(1.0)).alias("day_growth"), "mean_growth")
