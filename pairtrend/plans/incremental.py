"""The signal job run once per UTC day, carrying state between runs.

Tables below one folder:

* ``panes``   -- per-symbol 30 s pane summaries of each day's trades,
                 partitioned by ``day``: a window spanning midnight merges
                 the last panes of the day before, read back from here;
* ``legs``    -- both legs of every window a run produced, partitioned by
                 the day of the window's last instant: later runs take each
                 leg's latest earlier value from here, however old;
* ``signals`` -- the signal table, partitioned like ``legs``;
* ``runs``    -- whether the run of each ``day`` was finished, written before
                 and after the others: a run that broke off is done again.

A run for day D writes pane partition D, and the legs and signals of every
window holding a pane of day D: those ending on day D (final) and those
running past midnight (provisional until day D + 1 runs, final if it has no
trades).  Partitions are overwritten whole, so running a day again replaces
its rows, and running the later days again afterwards restores theirs.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairtrend.config import DEFAULTS, pane_seconds
from pairtrend.functions.timefns import MICROS_PER_DAY, floor_div, utc_day
from pairtrend.operators.aggregates import pane_summary, window_summary, with_means
from pairtrend.operators.filters import valid_subscribed
from pairtrend.operators.previous import carry_previous
from pairtrend.operators.windows import window_bounds
from pairtrend.plans.signals import legs_from_symbol_windows, signals_from_legs
from pairtrend.sources.writes import read_covered, replace_covered

LEG = "struct<d: double, x: decimal(38,20)>"
PANES_DDL = "symbol string, pane bigint, n bigint, s double, xs decimal(38,10), xn bigint, day date"
LEGS_DDL = f"k bigint, target {LEG}, peer {LEG}, day date"
RUNS_DDL = "finished boolean, day date"


def _write(df: DataFrame, path: str, *days: dt.date) -> None:
    replace_covered(df, path, df.sparkSession.createDataFrame([(day,) for day in days], "day date"))


def _mark(spark: SparkSession, folder: str, finished: bool, *days: dt.date) -> None:
    if days:
        _write(spark.createDataFrame([(finished, day) for day in days], RUNS_DDL), f"{folder}/runs", *days)


def trade_days(trades: DataFrame, symbols: Sequence[str] = DEFAULTS.symbols) -> list[dt.date]:
    """UTC dates holding valid subscribed trades, in order (one row per day)."""
    days = valid_subscribed(trades, symbols).select(utc_day(F.col("ts")).alias("day")).distinct()
    return sorted(r["day"] for r in days.collect())


def new_trades(trades: DataFrame, runs: dict[dt.date, bool]) -> DataFrame:
    """Trades from the first day on that broke off, else after the last finished day."""
    if not runs:
        return trades
    start = min((day for day, finished in runs.items() if not finished), default=max(runs) + dt.timedelta(days=1))
    return trades.where(F.col("ts") >= F.timestamp_seconds(F.lit((start - dt.date(1970, 1, 1)).days * 86_400)))


def run_day(trades: DataFrame, day: dt.date, folder: str, target: str = DEFAULTS.target,
            symbols: Sequence[str] = DEFAULTS.symbols,
            window_seconds: int = DEFAULTS.window_seconds,
            slide_seconds: int = DEFAULTS.slide_seconds) -> None:
    """One run: the trades of ``day`` plus what earlier runs saved."""
    spark = trades.sparkSession
    _mark(spark, folder, False, day)
    g = pane_seconds(window_seconds, slide_seconds)
    day_lit = F.lit(day).cast("date")
    day_start = (day - dt.date(1970, 1, 1)).days * 86_400
    # A range of times, unlike a computed date, reaches the scan of the trades.
    valid = valid_subscribed(trades, symbols).where(
        (F.col("ts") >= F.timestamp_seconds(F.lit(day_start)))
        & (F.col("ts") < F.timestamp_seconds(F.lit(day_start + 86_400))))
    panes = pane_summary(valid.select("symbol", "price", "ts"), g).withColumn("day", day_lit)
    _write(panes, f"{folder}/panes", day)

    reach = day_start - window_seconds          # earliest pane start a window of this day needs
    all_panes = read_covered(spark, f"{folder}/panes", PANES_DDL).where(
        (F.col("day") >= F.lit(day - dt.timedelta(days=(window_seconds // 86_400) + 1)))
        & (F.col("day") <= day_lit) & (F.col("pane") * g >= F.lit(reach)))
    sw = with_means(window_summary(all_panes.drop("day"), g, window_seconds, slide_seconds))
    # keep the windows that hold a pane of this day
    sw = sw.where((F.col("k") * slide_seconds + window_seconds > F.lit(day_start))
                  & (F.col("k") * slide_seconds < F.lit(day_start + 86_400)))
    legs = legs_from_symbol_windows(sw, F.col("symbol") == F.lit(target))
    last_instant = (F.col("k") * slide_seconds + window_seconds) * 1_000_000 - 1
    legs = legs.withColumn("day", F.date_from_unix_date(
        floor_div(last_instant, MICROS_PER_DAY).cast("int")))

    # Windows of this day can run into the following ones.
    touched = [day + dt.timedelta(days=n) for n in range((window_seconds - 1) // 86_400 + 2)]

    earlier = read_covered(spark, f"{folder}/legs", LEGS_DDL).where(F.col("day") < day_lit)
    carried = earlier.agg(
        F.max_by("target", F.when(F.col("target").isNotNull(), F.col("k"))).alias("last_target"),
        F.max_by("peer", F.when(F.col("peer").isNotNull(), F.col("k"))).alias("last_peer"))
    with_prev = carry_previous(legs, ["target", "peer"], order=["k"],
                               bucket=floor_div(F.col("k") * slide_seconds, 86_400))
    with_prev = with_prev.withColumn("_one", F.lit(1)).join(
        F.broadcast(carried.withColumn("_one", F.lit(1))), "_one").drop("_one").withColumns({
        "prev_target": F.coalesce("prev_target", "last_target"),
        "prev_peer": F.coalesce("prev_peer", "last_peer")}).drop("last_target", "last_peer")
    _write(legs.select("k", "target", "peer", "day"), f"{folder}/legs", *touched)
    bounded = with_prev.select("*", *window_bounds(F.col("k"), window_seconds, slide_seconds))
    _write(signals_from_legs(bounded, keys=["day"]), f"{folder}/signals", *touched)
    _mark(spark, folder, True, day)


def read_signals(spark: SparkSession, folder: str) -> DataFrame:
    return read_covered(spark, f"{folder}/signals",
                 "window_start timestamp, window_end timestamp, target_avg double, "
                 "target_prev double, peer_avg double, peer_prev double, signal string, day date"
                 ).drop("day")


def incremental_trade_signals(trades: DataFrame, folder: str, again: bool = False, **params) -> DataFrame:
    """Run the days of ``trades`` that ``folder`` lacks, in order; returns the signal table.

    Only trades after the last finished day are read, and those of days that broke
    off.  With ``again`` every day runs, also those that an earlier call has done:
    use it when trades of earlier days were added.
    """
    spark = trades.sparkSession
    symbols = params.get("symbols", DEFAULTS.symbols)
    if again:
        _mark(spark, folder, False, *trade_days(trades, symbols))
    runs = {row.day: row.finished for row in read_covered(spark, f"{folder}/runs", RUNS_DDL).collect()}
    done = {day for day, finished in runs.items() if finished}
    for day in trade_days(new_trades(trades, runs), symbols):
        if day not in done:
            run_day(trades, day, folder, **params)
    return read_signals(trades.sparkSession, folder)
