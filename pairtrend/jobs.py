"""Ready-to-run jobs over a folder of stored tables.

Each function takes a Spark session and the folder holding the tables
(``trade_history.parquet``, ``feed_messages.parquet`` and so on) and returns
the job's result as a DataFrame.  They wire sources to the operators and
plans with the standard parameters; call the underlying functions directly
to change a parameter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairtrend.config import DEFAULTS, job_folder
from pairtrend.functions import timefns
from pairtrend.operators import aggregates, filters, joins, previous, trades as trade_ops, windows
from pairtrend.plans import signals as signal_plans
from pairtrend.plans import approx, incremental, ingest, legs, prices, review, selection, sinks, strategies, summaries
from pairtrend.sources import csv_lines, feed, tables


def trade_signals(spark: SparkSession, root: str) -> DataFrame:
    """BUY/SELL per window from stored trades with the standard parameters."""
    return signal_plans.trade_signals(tables.trade_history(spark, root))


def leg_averages(spark: SparkSession, root: str) -> DataFrame:
    """Both legs' moving averages with their previous values, before pairing."""
    return signal_plans.leg_averages(tables.trade_history(spark, root))


def unmatched_leg_windows(spark: SparkSession, root: str) -> DataFrame:
    """Windows where only one leg traded."""
    return signal_plans.unmatched_leg_windows(tables.trade_history(spark, root))


def signal_messages(spark: SparkSession, root: str) -> DataFrame:
    """Each standard signal with its one-line sentence."""
    return signal_plans.signal_messages(trade_signals(spark, root))


def signal_counts(spark: SparkSession, root: str) -> DataFrame:
    """Daily BUY and SELL counts of the standard signals."""
    return signal_plans.signal_counts(trade_signals(spark, root))


# --- trade filters and projections -------------------------------------------------

def subscribed_trades(spark: SparkSession, root: str) -> DataFrame:
    """Stored trades of the standard subscribed symbols."""
    return filters.subscribed_trades(tables.trade_history(spark, root), DEFAULTS.symbols)


def drop_null_trades(spark: SparkSession, root: str) -> DataFrame:
    """Stored trades that have a symbol, a price and a time."""
    return filters.drop_null_trades(tables.trade_history(spark, root))


def target_trades(spark: SparkSession, root: str) -> DataFrame:
    """Stored trades of the standard target symbol."""
    return filters.target_trades(tables.trade_history(spark, root), DEFAULTS.target)


def peer_trades(spark: SparkSession, root: str) -> DataFrame:
    """Stored trades of every symbol but the target, null symbols included."""
    return filters.peer_trades(tables.trade_history(spark, root), DEFAULTS.target)


def trade_prices(spark: SparkSession, root: str) -> DataFrame:
    """Event time and price of every stored trade."""
    return filters.trade_prices(tables.trade_history(spark, root))


def event_time_millis(spark: SparkSession, root: str) -> DataFrame:
    """Each stored trade's event time as epoch milliseconds."""
    th = tables.trade_history(spark, root)
    return th.select("trade_id", "ts", timefns.event_millis(F.col("ts")).alias("event_ms"))


def dedup_trades(spark: SparkSession, root: str) -> DataFrame:
    """Distinct stored trade rows with the number of copies of each."""
    return trade_ops.dedup_trades(tables.trade_history(spark, root))


def most_traded_symbols(spark: SparkSession, root: str) -> DataFrame:
    """The ten symbols with the most valid trades."""
    return trade_ops.most_traded_symbols(tables.trade_history(spark, root), 10)


# --- windows ---------------------------------------------------------------------

def sliding_windows(spark: SparkSession, root: str) -> DataFrame:
    """Every stored trade in each 60 s window, sliding by 30 s, containing it."""
    th = tables.trade_history(spark, root).select("trade_id", "ts")
    return windows.sliding_windows(th, DEFAULTS.window_seconds, DEFAULTS.slide_seconds)


def tumbling_windows(spark: SparkSession, root: str) -> DataFrame:
    """Each series value in the 30 s tumbling window containing its time."""
    lv = tables.leg_values(spark, root).select("value_id", "leg", "ts")
    return windows.tumbling_windows(lv, DEFAULTS.slide_seconds)


# --- aggregates -------------------------------------------------------------------

def average_price(spark: SparkSession, root: str) -> DataFrame:
    """Sum, count and mean price per symbol over all stored trades."""
    return aggregates.average_price(tables.trade_history(spark, root))


def symbol_average(spark: SparkSession, root: str) -> DataFrame:
    """Every symbol's mean price per sliding window."""
    return summaries.symbol_average(tables.trade_history(spark, root))


def basket_average(spark: SparkSession, root: str) -> DataFrame:
    """Equally weighted basket of all symbols per sliding window."""
    return summaries.basket_average(tables.trade_history(spark, root))


def distinct_symbols(spark: SparkSession, root: str) -> DataFrame:
    """Number of distinct symbols trading per sliding window."""
    return summaries.distinct_symbols(tables.trade_history(spark, root))


def latest_price(spark: SparkSession, root: str) -> DataFrame:
    """Latest trade of every symbol."""
    return summaries.latest_price(tables.trade_history(spark, root))


def price_history(spark: SparkSession, root: str) -> DataFrame:
    """Ordered prices of each subscribed symbol per sliding window."""
    return summaries.price_history(tables.trade_history(spark, root))


def symbol_window_stats(spark: SparkSession, root: str) -> DataFrame:
    """Count, sum, mean and latest price per symbol and sliding window."""
    return summaries.symbol_window_stats(tables.trade_history(spark, root))


def daily_symbol_summary(spark: SparkSession, root: str) -> DataFrame:
    """Daily count, mean and closing price per symbol."""
    return summaries.daily_symbol_summary(tables.trade_history(spark, root))


def target_moving_average(spark: SparkSession, root: str) -> DataFrame:
    """The target leg per sliding window."""
    return summaries.target_moving_average(tables.trade_history(spark, root))


def peer_moving_average(spark: SparkSession, root: str) -> DataFrame:
    """The peer leg per sliding window."""
    return summaries.peer_moving_average(tables.trade_history(spark, root))


def build_price_summaries(spark: SparkSession, root: str) -> DataFrame:
    """Summarise stored trades into 30 s panes, store them and return the stored rows."""
    path = job_folder(spark, "price_summaries")
    summaries.write_price_summaries(
        summaries.build_price_summaries(tables.trade_history(spark, root)), path)
    return spark.read.parquet(path).drop("summary_id", "source")


def merge_average_summaries(spark: SparkSession, root: str) -> DataFrame:
    """One mean per symbol and pane from the stored partial summaries."""
    return summaries.merge_average_summaries(tables.price_summaries(spark, root))


def merge_basket_summaries(spark: SparkSession, root: str) -> DataFrame:
    """One basket per pane from the stored partial summaries."""
    return summaries.merge_basket_summaries(tables.price_summaries(spark, root))


def sliding_from_summaries(spark: SparkSession, root: str) -> DataFrame:
    """Sliding-window means per symbol from the stored 30 s summaries."""
    return summaries.sliding_from_summaries(tables.price_summaries(spark, root))


def summary_trade_signals(spark: SparkSession, root: str) -> DataFrame:
    """The standard signals computed from the stored 30 s summaries."""
    return summaries.summary_trade_signals(tables.price_summaries(spark, root))


# --- CSV trade files ---------------------------------------------------------------

def skip_header_rows(spark: SparkSession, root: str) -> DataFrame:
    """Landed CSV lines without header lines."""
    return csv_lines.skip_header_rows(tables.trade_lines(spark, root))


def parse_trade_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every non-header CSV line typed field by field."""
    return csv_lines.parse_trade_lines(tables.trade_lines(spark, root))


def parse_trade_time(spark: SparkSession, root: str) -> DataFrame:
    """The time field of every CSV data line, parsed as UTC."""
    return csv_lines.parse_trade_time(tables.trade_lines(spark, root))


def csv_line_errors(spark: SparkSession, root: str) -> DataFrame:
    """Validation report: every malformed CSV line with its reason."""
    return csv_lines.csv_line_errors(tables.trade_lines(spark, root))


def csv_trades(spark: SparkSession, root: str) -> DataFrame:
    """Typed trades of the landed CSV lines; a malformed line fails the read."""
    return csv_lines.read_trades_strict(tables.trade_lines(spark, root))


def csv_trade_signals(spark: SparkSession, root: str) -> DataFrame:
    """The standard signals over the landed CSV lines; a malformed line fails the job."""
    return signal_plans.trade_signals(csv_trades(spark, root))


def load_trade_files(spark: SparkSession, root: str) -> DataFrame:
    """Load the CSV lines into a trade table, quarantining malformed lines."""
    folder = job_folder(spark, "trade_files")
    loaded, _ = ingest.load_trade_files(tables.trade_lines(spark, root), f"{folder}/trades",
                                        f"{folder}/quarantine")
    return loaded.select("file_name", "line_no", "symbol", "trade_id", "price", "size",
                         "exchange", "ts")


def write_trade_csv(spark: SparkSession, root: str) -> DataFrame:
    """Export stored trades as CSV files with a header line; returns the lines written."""
    folder = job_folder(spark, "trade_csv")
    return ingest.write_trade_csv(tables.trade_history(spark, root), folder)


# --- feed messages -----------------------------------------------------------------

def trade_messages(spark: SparkSession, root: str) -> DataFrame:
    """Feed messages that are trades."""
    return feed.trade_messages(tables.feed_messages(spark, root))


def feed_trades(spark: SparkSession, root: str) -> DataFrame:
    """Typed trades of the subscribed symbols from the feed."""
    return feed.feed_trades(tables.feed_messages(spark, root), DEFAULTS.symbols)


def feed_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Feed messages counted by kind."""
    return feed.feed_quality_report(tables.feed_messages(spark, root))


def land_feed_trades(spark: SparkSession, root: str) -> DataFrame:
    """Land every trade message of the feed into a trade table."""
    folder = job_folder(spark, "feed_trades")
    return ingest.land_feed_trades(tables.feed_messages(spark, root), folder)


# --- strategies, leg series and monitoring ------------------------------------------

def strategy_signals(spark: SparkSession, root: str) -> DataFrame:
    """Signals of every configured strategy."""
    return strategies.strategy_signals(tables.trade_history(spark, root),
                                       tables.strategies(spark, root))


def previous_average(spark: SparkSession, root: str) -> DataFrame:
    """Each stored series value with the value before it."""
    return previous.previous_average(tables.leg_values(spark, root))


def window_join(spark: SparkSession, root: str) -> DataFrame:
    """Target and peer values of each strategy paired within 30 s windows."""
    return joins.window_join(tables.leg_values(spark, root))


def classify_signal(spark: SparkSession, root: str) -> DataFrame:
    """BUY or SELL for stored target and peer values of the same time."""
    return legs.classify_signal(tables.leg_values(spark, root))


def approx_distinct_symbols(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct symbols per UTC hour."""
    return approx.approx_distinct_symbols(tables.trade_history(spark, root))


def approx_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate daily median and 95th percentile price per symbol."""
    return approx.approx_price_quantiles(tables.trade_history(spark, root))


def approx_top_symbols(spark: SparkSession, root: str) -> DataFrame:
    """Symbols with at least 2% of a day's trades."""
    return approx.approx_top_symbols(tables.trade_history(spark, root))


def feed_delay_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Arrival delay quantiles of feed trades per hour."""
    return approx.feed_delay_quantiles(feed.feed_trades(tables.feed_messages(spark, root)))


def signal_sink(spark: SparkSession, root: str) -> DataFrame:
    """Publish the standard signals as text lines; returns the lines as read back."""
    folder = job_folder(spark, "signal_lines")
    return sinks.write_signal_lines(trade_signals(spark, root), folder)


def incremental_trade_signals(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """The standard signals built day by day, carrying open windows and last leg values.

    A later call with the same ``work`` folder runs only the days that are new.
    """
    folder = work or job_folder(spark, "incremental_signals")
    return incremental.incremental_trade_signals(tables.trade_history(spark, root), folder)


def signal_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Whether the target moved as each standard signal said."""
    return review.signal_outcomes(tables.trade_history(spark, root))


def session_open_signals(spark: SparkSession, root: str) -> DataFrame:
    """The standard signals, those of each session's first half hour marked."""
    return review.session_open_signals(trade_signals(spark, root))


def leg_divergence(spark: SparkSession, root: str) -> DataFrame:
    """How far the target's mean lay from its peers', against the last hour."""
    return review.leg_divergence(trade_signals(spark, root))


def feed_symbol_gaps(spark: SparkSession, root: str) -> DataFrame:
    """The longest silence of every symbol in each day's session."""
    return review.feed_symbol_gaps(tables.feed_messages(spark, root))


def peer_correlations(spark: SparkSession, root: str) -> DataFrame:
    """How closely every symbol follows each configured target."""
    return selection.peer_correlations(tables.trade_history(spark, root), tables.strategies(spark, root))


def strategy_backtest(spark: SparkSession, root: str) -> DataFrame:
    """What each configured strategy would have earned on the stored trades."""
    return selection.strategy_backtest(tables.trade_history(spark, root), tables.strategies(spark, root))


def strategy_overlaps(spark: SparkSession, root: str) -> DataFrame:
    """How long each two configured strategies hold positions at the same time."""
    return selection.strategy_overlaps(tables.trade_history(spark, root), tables.strategies(spark, root))


def walk_forward_test(spark: SparkSession, root: str) -> DataFrame:
    """What following the best strategy so far would have earned each day."""
    return selection.walk_forward_test(tables.trade_history(spark, root), tables.strategies(spark, root))


def trading_costs(spark: SparkSession, root: str) -> DataFrame:
    """What trading each symbol of the feed costs, by day."""
    return prices.trading_costs(tables.feed_messages(spark, root))


def predicted_moves(spark: SparkSession, root: str) -> DataFrame:
    """The learnt chance of the target rising after each standard signal."""
    return review.predicted_moves(tables.trade_history(spark, root))


def suspect_trades(spark: SparkSession, root: str) -> DataFrame:
    """Stored trades priced far off their neighbours."""
    return prices.suspect_trades(tables.trade_history(spark, root))
