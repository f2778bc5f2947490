"""Reports on how good the signals and the feed behind them were."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pairtrend.config import DEFAULTS, job_folder
from pairtrend.functions.exact import greater
from pairtrend.functions.timefns import MICROS_PER_DAY, floor_div, utc_day
from pairtrend.operators.previous import day_bucket
from pairtrend.plans.signals import leg_windows, signals_from_legs, trade_signals
from pairtrend.sources import feed


def _followed(trades: DataFrame, window_seconds: int, slide_seconds: int, **params) -> DataFrame:
    """Each signal with the target's mean in the next window that shares no trade with it.

    ``rose`` and ``fell`` compare the two means; they are null if one is missing or NaN.
    """
    if window_seconds % slide_seconds:
        raise ValueError("windows follow one another only if the slide divides them")
    legs = leg_windows(trades, window_seconds=window_seconds, slide_seconds=slide_seconds, **params)
    signals = signals_from_legs(legs.withColumn("leg", F.col("target")), keys=["k", "leg"])
    following = legs.where("target IS NOT NULL").select(
        (F.col("k") - window_seconds // slide_seconds).alias("k"), F.col("target").alias("next"))
    now, then = F.col("leg"), F.col("next")
    known = then.isNotNull() & ~F.isnan(then["d"]) & ~F.isnan(now["d"])
    return signals.join(following, "k", "left").withColumns({
        "next_target_avg": then["d"], "rose": F.when(known, greater(then["d"], then["x"], now["d"], now["x"])),
        "fell": F.when(known, greater(now["d"], now["x"], then["d"], then["x"]))})


def signal_outcomes(trades: DataFrame, window_seconds: int = DEFAULTS.window_seconds,
                    slide_seconds: int = DEFAULTS.slide_seconds, **params) -> DataFrame:
    """Each signal with the target's mean in the next window that shares no trade with it.

    ``as_expected`` says whether the target rose after a BUY or fell after a
    SELL; it is null if the target did not trade then or a mean is NaN.
    """
    return _followed(trades, window_seconds, slide_seconds, **params).select(
        "window_start", "window_end", "signal", "target_avg", "next_target_avg",
        F.when(F.col("signal") == "BUY", F.col("rose")).otherwise(F.col("fell")).alias("as_expected"))


def _move(now: str, before: str) -> Column:
    """Which of seven sizes a relative change has, from large falls to large rises; 0 if unknown."""
    change = F.try_divide(F.col(now), F.col(before)) - 1
    cuts = (-0.003, -0.001, -0.0001, 0.0001, 0.001, 0.003)
    size = sum(((change > cut).cast("int") for cut in cuts), F.lit(1))
    return F.when(change.isNotNull() & ~F.isnan(change) & (F.abs(change) < float("inf")), size).otherwise(0)


def predicted_moves(trades: DataFrame, window_seconds: int = DEFAULTS.window_seconds,
                    slide_seconds: int = DEFAULTS.slide_seconds, prior_rows: int = 50, **params) -> DataFrame:
    """How likely the target rises after each signal's window, learnt from earlier days.

    ``p_up`` is the share of rises after earlier windows with the same signal and
    changes of target and peers of similar size, drawn towards the share of all
    earlier rises as if ``prior_rows`` more rows had it.  A day learns from outcomes
    known at its start; days without any are left out.
    """
    spark, path = trades.sparkSession, job_folder(trades.sparkSession, "signal_moves")
    finite = F.abs("target_avg") < float("inf"), F.abs("next_target_avg") < float("inf")
    case = (_move("target_avg", "target_prev") * 8 + _move("peer_avg", "peer_prev")) * 2 + (F.col("signal") == "BUY").cast("int")
    (_followed(trades, window_seconds, slide_seconds, **params).where(F.col("rose").isNotNull() & finite[0] & finite[1])
     .select("window_start", "window_end", "signal", "rose", case.alias("case"), day_bucket(F.col("window_end")).alias("day"))
     .write.parquet(path))
    rows = spark.read.schema("window_start timestamp, window_end timestamp, signal string, rose boolean, case int, day long").parquet(path)
    # An outcome is known when the next window ends, and is learnt from the next midnight on.
    known = floor_div(F.unix_micros("window_end") + window_seconds * 1_000_000 - 1, MICROS_PER_DAY) + 1
    learnt = rows.groupBy("case", known.alias("day")).agg(F.count("*").alias("n"), F.count_if("rose").alias("ups"))
    asked = rows.select("case", "day", F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("ups")).distinct()
    # Case -1 stands for all cases together.
    sums = (learnt.union(asked).withColumn("case", F.explode(F.array("case", F.lit(-1))))
            .groupBy("case", "day").agg(F.sum("n").alias("n"), F.sum("ups").alias("ups")))
    so_far = Window.partitionBy("case").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    sums = sums.select("case", "day", F.sum("n").over(so_far).alias("n"), F.sum("ups").over(so_far).alias("ups"))
    every = sums.where("case = -1 AND n > 0").select("day", (F.col("ups") / F.col("n")).alias("share"))
    chance = (F.col("ups") + prior_rows * F.col("share")) / (F.col("n") + prior_rows)
    return rows.join(sums, ["case", "day"]).join(every, "day").select(
        "window_start", "window_end", "signal", "rose", chance.alias("p_up"))


def session_open_signals(signals: DataFrame, opens: str = "14:30", minutes: int = 30) -> DataFrame:
    """Each signal with ``at_open``: whether its window ended in the first minutes of a session.

    Prices jump when a session opens, so signals from then may deserve less trust.
    ``opens`` is a UTC time of day; a window that ends right then lies before the session.
    """
    start = (int(opens[:2]) * 60 + int(opens[3:])) * 60_000_000
    since = F.pmod(F.unix_micros("window_end") - start, F.lit(86_400_000_000))
    return signals.withColumn("at_open", (since > 0) & (since <= minutes * 60_000_000))


def leg_divergence(signals: DataFrame, span_seconds: int = 3600) -> DataFrame:
    """Target mean less peer mean of each signal, and how unusual that is.

    ``z_score`` compares it with the divergences of the signals of the last hour,
    its own included.  The hour is looked up within two calendar hours, so no task
    orders the whole history.
    """
    rows = signals.select("window_start", "window_end", "signal",
                          (F.col("target_avg") - F.col("peer_avg")).alias("divergence"))
    at = F.unix_micros("window_end")
    span = span_seconds * 1_000_000
    finite = ~F.isnan("divergence") & (F.abs("divergence") < float("inf"))
    rows = rows.withColumns({"_at": at, "_part": F.floor(at / span), "_value": F.when(finite, F.col("divergence"))})
    both = rows.withColumn("_use", F.explode(F.array(F.col("_part"), F.col("_part") + 1)))
    hour = Window.partitionBy("_use").orderBy("_at").rangeBetween(-span + 1, 0)
    spread = F.stddev_samp("_value").over(hour)
    score = F.when(F.col("_value").isNotNull() & (F.count("_value").over(hour) > 1) & (spread >= 1e-6),
                   (F.col("_value") - F.avg("_value").over(hour)) / spread)
    return both.withColumn("z_score", score).where("_use = _part").select(
        "window_start", "window_end", "signal", "divergence", "z_score")


def signal_revisions(live: DataFrame, trades: DataFrame, **params) -> DataFrame:
    """Windows whose signal changes once trades that came too late are counted.

    ``live`` has the signals that a stream published, ``trades`` all trades it was
    sent.  ``live_signal`` is null where the stream had no signal for the window.
    """
    full = trade_signals(trades, **params).select("window_start", "window_end", F.col("signal").alias("full_signal"))
    return (full.join(live.select("window_end", F.col("signal").alias("live_signal")), "window_end", "left")
            .where(~F.col("full_signal").eqNullSafe(F.col("live_signal")))
            .select("window_start", "window_end", "live_signal", "full_signal"))


def _gap(start: Column, end: Column) -> Column:
    """Orders gaps by length, the earliest of equal ones last."""
    return F.struct((end - start).alias("length"), (-start).alias("from"))


def feed_symbol_gaps(messages: DataFrame, opens: str = "14:30", closes: str = "21:00") -> DataFrame:
    """The longest part of each regular session in which a symbol had no trade.

    A row per symbol of the feed and UTC day with any trade in session; a symbol
    without trades that day has the whole session.  Of equally long parts the
    earliest counts.
    """
    start, end = ((int(t[:2]) * 60 + int(t[3:])) * 60_000_000 for t in (opens, closes))
    spark, path = messages.sparkSession, job_folder(messages.sparkSession, "symbol_gaps")
    inside = F.pmod(F.unix_micros("ts"), F.lit(MICROS_PER_DAY))
    # Trades out of session have no time here: they only show that the symbol exists.
    # Equal times say nothing new, so a busy symbol shrinks before it is ordered.
    times = (feed.feed_trades(messages)
             .groupBy("symbol", F.when((inside >= start) & (inside < end), F.unix_micros("ts")).alias("at"))
             .agg(F.count("*").alias("n"))
             .withColumn("day", utc_day(F.timestamp_micros("at"))))
    day_start = F.unix_date("day").cast("long") * MICROS_PER_DAY
    in_order = Window.partitionBy("symbol", "day").orderBy("at")
    gaps = times.withColumns({
        "before": F.coalesce(F.lag("at").over(in_order), day_start + start),
        "after": F.when(F.lead("at").over(in_order).isNull(), day_start + end)})
    # Kept, as symbols, days and gaps all come from it: messages are parsed only once.
    gaps.groupBy("symbol", "day").agg(
        F.sum("n").alias("trade_count"),
        F.greatest(F.max(_gap(F.col("before"), F.col("at"))),
                   F.max(F.when(F.col("after").isNotNull(), _gap(F.col("at"), F.col("after"))))).alias("gap")
    ).write.parquet(path)
    longest = spark.read.schema(
        "symbol string, day date, trade_count long, gap struct<length: long, from: long>").parquet(path)
    # Each symbol has a row for every trading day, of which there are few.
    every = longest.select("symbol").distinct().crossJoin(
        longest.where("day IS NOT NULL").select("day").distinct())
    whole = _gap(day_start + start, day_start + end)
    found = every.join(longest, ["symbol", "day"], "left").withColumn("gap", F.coalesce("gap", whole))
    return found.select("day", "symbol", F.coalesce("trade_count", F.lit(0)).cast("long").alias("trade_count"),
                        F.timestamp_micros(-F.col("gap.from")).alias("gap_start"),
                        F.timestamp_micros(F.col("gap.length") - F.col("gap.from")).alias("gap_end"),
                        (F.col("gap.length") / 1_000_000).alias("gap_seconds"))
