"""The BUY/SELL decision and its one-line message.

A window is a BUY when both legs rose strictly against their previous
values, otherwise a SELL: ties and mixed moves sell, there is no hold.  A
missing input gives no decision (null), and NaN never counts as a rise.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pairtrend.functions.exact import greater, nan_safe_greater
from pairtrend.functions.text import shortest_double_text

BUY = "BUY"
SELL = "SELL"


def classify(target_rose: Column, peer_rose: Column, present: Column) -> Column:
    return F.when(present, F.when(target_rose & peer_rose, F.lit(BUY)).otherwise(F.lit(SELL)))


def classify_doubles(target_avg: Column, target_prev: Column, peer_avg: Column,
                     peer_prev: Column) -> Column:
    """Signal from four doubles; null when any is null."""
    present = (target_avg.isNotNull() & target_prev.isNotNull() & peer_avg.isNotNull()
               & peer_prev.isNotNull())
    return classify(nan_safe_greater(target_avg, target_prev),
                    nan_safe_greater(peer_avg, peer_prev), present)


def classify_legs(target: Column, target_prev: Column, peer: Column, peer_prev: Column) -> Column:
    """Signal from leg structs ``(d double, x exact decimal)``.

    Rises are decided on the exact means where both sides have one.
    """
    present = (target["d"].isNotNull() & target_prev["d"].isNotNull()
               & peer["d"].isNotNull() & peer_prev["d"].isNotNull())
    return classify(greater(target["d"], target["x"], target_prev["d"], target_prev["x"]),
                    greater(peer["d"], peer["x"], peer_prev["d"], peer_prev["x"]), present)


def java_double_text(x: Column) -> Column:
    """A double as the shortest text that reads back to it, Java style.

    ``2.0``, ``150.25``, ``1.0E7``, ``1.0E-4``, ``NaN``: Spark casts doubles to
    strings in this form.
    """
    return shortest_double_text(x)


def signal_message(signal: Column, target_avg: Column, target_prev: Column, peer_avg: Column,
                   peer_prev: Column) -> Column:
    """The one-line sentence published for each signal."""
    return F.concat(
        signal, F.lit(" Signal triggered with currentTargetAvgPrice: "), java_double_text(target_avg),
        F.lit(" lastTargetAvgPrice: "), java_double_text(target_prev),
        F.lit(" currentOtherStockAvgPrice: "), java_double_text(peer_avg),
        F.lit(" lastOtherStockAvgPrice: "), java_double_text(peer_prev))
