"""Durable outputs of signals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairtrend.operators.signals import signal_message

#: The one partition of a folder of signal lines.
_PUBLISHED = "lines=signals"


def signal_lines(signals: DataFrame) -> DataFrame:
    """One text line per decided signal: its sentence."""
    decided = signals.where(F.col("signal").isNotNull())
    return decided.select(signal_message(F.col("signal"), F.col("target_avg"), F.col("target_prev"),
                                         F.col("peer_avg"), F.col("peer_prev")).alias("value"))


def write_signal_lines(signals: DataFrame, folder: str) -> DataFrame:
    """Write signal lines to ``folder``; returns them read back.

    They replace all lines that an earlier run published there, so reading the folder
    as text gives exactly these.  Until the run ends the folder may be without lines.
    """
    published = f"{folder}/{_PUBLISHED}"
    signal_lines(signals).write.mode("overwrite").text(published)
    return signals.sparkSession.read.text(published)
