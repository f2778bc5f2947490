"""Streaming jobs over landed files: feed messages, CSV trade lines, leg series.

Every job reads a folder as a file stream (new files are picked up in the
order they landed), keeps its progress in ``<work>/checkpoint`` and its state
in ``<work>/state``, and appends results to ``<work>/output``.  Each function
runs the stream until it has caught up with the folder.  ``finish=True``
declares the input complete and closes every open window; leave it False
while more input may land, and call the job again later with the same
``work`` folder to resume where it stopped.  With ``every`` ("30 seconds") a job
keeps running, a micro-batch at that interval, and returns once its query is stopped.

``source`` is a folder of Parquet files or an open streaming DataFrame with the same
columns, such as ``read_folder_stream(..., format="json")``.  Text files, CSV lines or one JSON message a line, come from
``read_lines(spark.readStream, folder)`` of ``pairtrend.sources.text_files``; the
jobs then number the lines in the order in which their files were changed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairtrend.config import DEFAULTS
from pairtrend.sources import csv_lines, feed
from pairtrend.sources.text_files import number_lines
from pairtrend.streaming.emitters import (
    DroppedEmitter, LegsEmitter, RowsEmitter, SignalsEmitter, WatermarkEmitter)
from pairtrend.streaming.series import LEG_VALUES_DDL, PreviousValueStream, WindowJoinStream
from pairtrend.streaming.snapshots import write_batch
from pairtrend.streaming.windowed import (
    Emitter, Windowing, WindowedStream, run_stream)
from pairtrend.plans.strategies import per_strategy, strategy_symbols

FEED_DDL = "msg_id bigint, received_at timestamp, value string"
LINES_DDL = "line_id bigint, file_name string, line_no int, value string"
SIGNALS_DDL = ("window_start timestamp, window_end timestamp, target_avg double, "
               "target_prev double, peer_avg double, peer_prev double, signal string")
TRADE_DDL = ("msg_id bigint, received_at timestamp, symbol string, trade_id bigint, price double, "
             "size int, exchange string, ts timestamp")


def read_folder_stream(spark: SparkSession, folder: str, ddl: str,
                       max_files_per_trigger: int | None = None, format: str = "parquet") -> DataFrame:
    """A file stream over files landing in ``folder``: Parquet, or ``json`` with an object a line."""
    reader = spark.readStream.schema(ddl)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.format(format).load(folder)


def _feed_trades(symbols: Sequence[str] | None):
    def prepare(batch: DataFrame, batch_id: int) -> DataFrame:
        if "msg_id" not in batch.columns:
            batch = number_lines(batch, batch_id).withColumnsRenamed({"line_id": "msg_id", "changed_at": "received_at"})
        return feed.feed_trades(batch, None if symbols is None else tuple(symbols))
    return prepare


def _run(spark: SparkSession, source: str | DataFrame, ddl: str, job, work: str, finish: bool,
         max_files_per_trigger: int | None, every: str | None) -> None:
    if job.state.is_finished(spark):
        raise RuntimeError(f"the stream below {work} is finished; start a new one in another folder")
    if finish and every:
        raise ValueError("a stream that keeps running has no complete input to finish")
    stream = (source if isinstance(source, DataFrame)
              else read_folder_stream(spark, source, ddl, max_files_per_trigger))
    last = run_stream(stream, job, f"{work}/checkpoint", every)
    if finish:
        job.close_all(spark, last)


def _windowed(emitter: Emitter, work: str, windowing: Windowing, symbols, order: str = "msg_id",
              prepare=None) -> WindowedStream:
    return WindowedStream(windowing, emitter, state_dir=f"{work}/state",
                          output_dir=f"{work}/output", order=order,
                          prepare=prepare or _feed_trades(symbols))


def stream_trade_signals(spark: SparkSession, source: str | DataFrame, work: str,
                         target: str = DEFAULTS.target, symbols: Sequence[str] = DEFAULTS.symbols,
                         window_seconds: int = DEFAULTS.window_seconds,
                         slide_seconds: int = DEFAULTS.slide_seconds,
                         delay_seconds: int = DEFAULTS.delay_seconds, finish: bool = False,
                         max_files_per_trigger: int | None = None,
                         every: str | None = None, lines: bool = False) -> DataFrame:
    """The signal job, continuously, over feed messages landing in ``source``.

    With ``lines=True`` every decided signal is also published as its one-line
    sentence under ``<work>/output/lines`` (see :func:`read_signal_lines`).
    """
    job = _windowed(SignalsEmitter(target, lines=lines), work,
                    Windowing(window_seconds, slide_seconds, delay_seconds), symbols)
    _run(spark, source, FEED_DDL, job, work, finish, max_files_per_trigger, every)
    return job.read_output(spark, "signals", SIGNALS_DDL)


def stream_moving_averages(spark: SparkSession, source: str | DataFrame, work: str,
                           target: str = DEFAULTS.target, symbols: Sequence[str] = DEFAULTS.symbols,
                           finish: bool = False, max_files_per_trigger: int | None = None,
                           every: str | None = None) -> DataFrame:
    """Both legs' moving averages, each emitted once its window closes."""
    job = _windowed(LegsEmitter(target), work, Windowing(), symbols)
    _run(spark, source, FEED_DDL, job, work, finish, max_files_per_trigger, every)
    return job.read_output(spark, "legs", "leg string, window_start timestamp, "
                           "window_end timestamp, avg_price double")


def stream_symbol_averages(spark: SparkSession, source: str | DataFrame, work: str, finish: bool = False,
                           max_files_per_trigger: int | None = None,
                           every: str | None = None) -> DataFrame:
    """Every symbol's sliding-window mean price, continuously."""
    rows = RowsEmitter("symbol_averages", lambda d: d.select(
        "window_start", "window_end", "symbol", F.col("n").alias("trade_count"), "avg_price"))
    job = _windowed(rows, work, Windowing(), None)
    _run(spark, source, FEED_DDL, job, work, finish, max_files_per_trigger, every)
    return job.read_output(spark, "symbol_averages", "window_start timestamp, window_end timestamp, "
                           "symbol string, trade_count bigint, avg_price double")


def stream_price_summaries(spark: SparkSession, source: str | DataFrame, work: str, finish: bool = False,
                           max_files_per_trigger: int | None = None,
                           every: str | None = None) -> DataFrame:
    """30 s pane summaries per symbol, appended as panes close."""
    price_sum = F.when(F.col("xn") == F.col("n"), F.col("xs").cast("double")).otherwise(F.col("s"))
    rows = RowsEmitter("summaries", lambda d: d.select(
        "symbol", "window_start", "window_end", price_sum.alias("price_sum"),
        F.col("n").alias("trade_count"), F.col("latest.price").alias("latest_price")))
    job = _windowed(rows, work, Windowing(30, 30, DEFAULTS.delay_seconds), None)
    _run(spark, source, FEED_DDL, job, work, finish, max_files_per_trigger, every)
    return job.read_output(spark, "summaries", "symbol string, window_start timestamp, "
                           "window_end timestamp, price_sum double, trade_count bigint, "
                           "latest_price double")


def stream_late_data(spark: SparkSession, source: str | DataFrame, work: str, target: str = DEFAULTS.target,
                     symbols: Sequence[str] = DEFAULTS.symbols, finish: bool = False,
                     max_files_per_trigger: int | None = None,
                     every: str | None = None) -> DataFrame:
    """The target's mean and count per window, late trades left out of closed windows."""
    rows = RowsEmitter("target_windows", lambda d: d.where(F.col("symbol") == F.lit(target)).select(
        "window_start", "window_end", F.col("n").alias("trade_count"), "avg_price"))
    job = _windowed(rows, work, Windowing(), symbols)
    _run(spark, source, FEED_DDL, job, work, finish, max_files_per_trigger, every)
    return job.read_output(spark, "target_windows", "window_start timestamp, window_end timestamp, "
                           "trade_count bigint, avg_price double")


class _NoRows(Emitter):
    def emit(self, stream, closed, batch, previous):
        return None


def late_trades(spark: SparkSession, source: str | DataFrame, work: str,
                symbols: Sequence[str] = DEFAULTS.symbols, finish: bool = False,
                max_files_per_trigger: int | None = None,
                every: str | None = None) -> DataFrame:
    """Side output: trades the tolerated disorder leaves out of one or both windows."""
    emitter = DroppedEmitter(_NoRows(), ("msg_id", "symbol", "ts", "received_at"))
    job = _windowed(emitter, work, Windowing(), symbols)
    _run(spark, source, FEED_DDL, job, work, finish, max_files_per_trigger, every)
    return job.read_output(spark, "dropped", "msg_id bigint, symbol string, ts timestamp, "
                           "received_at timestamp, dropped int")


def stream_watermark(spark: SparkSession, source: str | DataFrame, work: str,
                     symbols: Sequence[str] = DEFAULTS.symbols, finish: bool = False,
                     max_files_per_trigger: int | None = None,
                     every: str | None = None) -> DataFrame:
    """Per window: trades it took and the message whose arrival closed it."""
    job = _windowed(WatermarkEmitter(), work, Windowing(), symbols)
    _run(spark, source, FEED_DDL, job, work, finish, max_files_per_trigger, every)
    return job.read_output(spark, "windows", "window_start timestamp, window_end timestamp, "
                           "accepted_count bigint, closed_by bigint")


def stream_strategy_signals(spark: SparkSession, source: str | DataFrame, work: str, strategies: DataFrame,
                            finish: bool = False,
                            max_files_per_trigger: int | None = None,
                            every: str | None = None) -> DataFrame:
    """Signals of every strategy, each with its own window, slide and tolerated disorder."""
    config = strategy_symbols(strategies).join(
        strategies.select("strategy_id", "delay_seconds"), "strategy_id")
    config = config.select("strategy_id", "symbol", "window_seconds", "slide_seconds",
                           "delay_seconds")
    targets = strategy_symbols(strategies).select("strategy_id", "target").distinct()
    trades = _feed_trades(None)

    def prepare(batch: DataFrame, batch_id: int) -> DataFrame:
        # Dealt out once typed, so a message is not parsed again for each of its strategies.
        return per_strategy(trades(batch, batch_id).repartition("msg_id"), config)

    job = WindowedStream(
        Windowing(None, None, None, partition=(("strategy_id", "bigint"),)),
        SignalsEmitter(targets=targets, output_keys=("strategy_id",)),
        state_dir=f"{work}/state", output_dir=f"{work}/output", order="msg_id", prepare=prepare)
    _run(spark, source, FEED_DDL, job, work, finish, max_files_per_trigger, every)
    return job.read_output(spark, "signals", "strategy_id bigint, " + SIGNALS_DDL)


def stream_csv_signals(spark: SparkSession, source: str | DataFrame, work: str,
                       target: str = DEFAULTS.target, symbols: Sequence[str] = DEFAULTS.symbols,
                       finish: bool = False, max_files_per_trigger: int | None = None,
                       every: str | None = None) -> DataFrame:
    """Signals from CSV trade lines landing in ``source``; bad lines go to a quarantine."""
    quarantine = f"{work}/quarantine"

    def prepare(batch: DataFrame, batch_id: int) -> DataFrame:
        if "line_id" not in batch.columns:
            batch = number_lines(batch, batch_id)
        checked = csv_lines.with_parsed_fields(csv_lines.skip_header_rows(batch))
        write_batch(checked.where(~F.col("parsed")).select(
            "line_id", "file_name", "line_no", "value", "reason"), quarantine, str(batch_id))
        trades = checked.where(F.col("parsed") & F.col("symbol").isin(list(symbols)))
        return trades.select("line_id", "symbol", "trade_id", "price", "ts")

    job = _windowed(SignalsEmitter(target), work, Windowing(), symbols, order="line_id",
                    prepare=prepare)
    _run(spark, source, LINES_DDL, job, work, finish, max_files_per_trigger, every)
    return job.read_output(spark, "signals", SIGNALS_DDL)


def read_signal_lines(spark: SparkSession, work: str) -> DataFrame:
    """The sentences a signal stream published, one row per signal."""
    return spark.read.text(f"{work}/output/lines").select("value")


def read_quarantine(spark: SparkSession, work: str) -> DataFrame:
    """Lines a CSV stream set aside, with their reason."""
    return spark.read.parquet(f"{work}/quarantine").drop("batch")


def stream_previous_average(spark: SparkSession, source: str | DataFrame, work: str,
                            max_files_per_trigger: int | None = None,
                            every: str | None = None) -> DataFrame:
    """Each arriving series value with the last earlier-arriving value of its series."""
    job = PreviousValueStream(state_dir=f"{work}/state", output_dir=f"{work}/output")
    _run(spark, source, LEG_VALUES_DDL, job, work, False, max_files_per_trigger, every)
    return spark.read.schema("value_id bigint, leg string, ts timestamp, avg_price double, "
                             "prev_avg_price double, batch string").parquet(
        f"{work}/output").drop("batch")


def stream_window_join(spark: SparkSession, source: str | DataFrame, work: str, finish: bool = False,
                       max_files_per_trigger: int | None = None,
                       every: str | None = None) -> DataFrame:
    """Target and peer series values paired within 30 s windows as they arrive."""
    job = WindowJoinStream(state_dir=f"{work}/state", output_dir=f"{work}/output")
    _run(spark, source, LEG_VALUES_DDL, job, work, finish, max_files_per_trigger, every)
    return spark.read.schema("strategy string, window_start timestamp, window_end timestamp, "
                             "target_value_id bigint, peer_value_id bigint, target_avg double, "
                             "peer_avg double, batch string").parquet(
        f"{work}/output").drop("batch")


def stream_land_feed_trades(spark: SparkSession, source: str | DataFrame, work: str,
                            max_files_per_trigger: int | None = None,
                            every: str | None = None) -> DataFrame:
    """Append every usable trade message to a trade table, exactly once across restarts.

    A plain file sink: Spark commits each micro-batch's files with the
    checkpoint, so a stop at any point neither loses nor repeats rows.
    """
    stream = (source if isinstance(source, DataFrame)
              else read_folder_stream(spark, source, FEED_DDL, max_files_per_trigger))
    trigger = {"processingTime": every} if every else {"availableNow": True}
    query = (feed.feed_trades(stream).writeStream.format("parquet").option("path", f"{work}/table")
             .option("checkpointLocation", f"{work}/checkpoint").trigger(**trigger).start())
    query.awaitTermination()
    return spark.read.schema(TRADE_DDL).parquet(f"{work}/table")
