"""Event-time windows: sliding and tumbling windows, and the panes under them.

Windows are ``[start, end)`` with starts at multiples of the slide since the
epoch.  Aggregating jobs never expand trades into their windows: they first
summarise trades into *panes* -- tumbling intervals of width
``gcd(window, slide)`` that tile every window -- and expand only the pane
summaries.  The trade-sized work is then one partial-then-final aggregation,
whose map-side combine also absorbs hot symbols, and the window expansion
runs over a table bounded by ``panes x symbols``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairtrend.functions.timefns import MICROS_PER_SECOND


def _as_col(x: int | Column) -> Column:
    return x if isinstance(x, Column) else F.lit(x)


def floor_div_col(value: Column, divisor: int | Column) -> Column:
    d = _as_col(divisor)
    return ((value - F.pmod(value, d)) / d).cast("long")


def pane_of(ts: Column, pane_seconds: int | Column) -> Column:
    """Index of the pane holding an instant: floor(seconds since epoch / width)."""
    return floor_div_col(F.unix_micros(ts), _as_col(pane_seconds).cast("long") * MICROS_PER_SECOND)


def window_indexes_of_pane(pane: Column, pane_seconds: int | Column,
                           window_seconds: int | Column, slide_seconds: int | Column) -> Column:
    """Array of window indexes ``k`` (start ``k * slide``) whose window holds the pane."""
    g, size, slide = (_as_col(x).cast("long") for x in (pane_seconds, window_seconds, slide_seconds))
    start = pane * g
    lo = floor_div_col(start + g - size + slide - 1, slide)
    hi = floor_div_col(start, slide)
    return F.sequence(lo, hi)


def window_bounds(k: Column, window_seconds: int | Column, slide_seconds: int | Column,
                  ) -> list[Column]:
    """``window_start`` and ``window_end`` of window index ``k``."""
    start = k.cast("long") * _as_col(slide_seconds).cast("long")
    return [F.timestamp_seconds(start).alias("window_start"),
            F.timestamp_seconds(start + _as_col(window_seconds).cast("long")).alias("window_end")]


def sliding_windows(df: DataFrame, window_seconds: int = 60, slide_seconds: int = 30,
                    ts: str = "ts") -> DataFrame:
    """One row per row and window containing its ``ts``; rows without a time drop out.

    Each row appears ``window / slide`` times when the slide divides the window.
    """
    if slide_seconds > window_seconds:
        raise ValueError("the slide may not exceed the window size")
    w = F.window(ts, f"{window_seconds} seconds", f"{slide_seconds} seconds")
    return (df.where(F.col(ts).isNotNull())
            .withColumn("_w", w)
            .withColumns({"window_start": F.col("_w.start"), "window_end": F.col("_w.end")})
            .drop("_w"))


def tumbling_windows(df: DataFrame, window_seconds: int = 30, ts: str = "ts") -> DataFrame:
    """The one tumbling window ``[start, start + width)`` containing each row's ``ts``."""
    k = floor_div_col(F.unix_micros(F.col(ts)), window_seconds * MICROS_PER_SECOND)
    return df.withColumns({
        "window_start": F.timestamp_seconds(k * window_seconds),
        "window_end": F.timestamp_seconds((k + 1) * window_seconds),
    })
