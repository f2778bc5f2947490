"""Arrival-order clocks and window admission.

``running_max_before`` gives each row the largest value among rows that
arrived before it.  A single window function over the whole arrival order
would run in one task; instead rows are cut into arrival-order buckets, each
bucket is scanned in parallel, and the bucket maxima are combined over a
table with one row per bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


MICROS = 1_000_000


BUCKET_WIDTH = 1 << 16   # arrival positions per bucket of the two-level scan


def running_max_before(df: DataFrame, order: str, value: str, partition: Sequence[str] = (),
                       initial: str | None = None, bucket_width: int = BUCKET_WIDTH,
                       out: str = "max_before") -> DataFrame:
    """Add ``out``: the max of ``value`` over rows of the same partition earlier in ``order``.

    ``initial`` names a column holding a carried-in maximum (from earlier
    batches) that is folded in; rows with nothing earlier get null.
    ``order`` must be a unique integer arrival position within a partition.
    Buckets hold at most ``bucket_width`` consecutive positions, so no task
    scans more than that many rows of one partition.
    """
    partition = list(partition)
    data = df.withColumn("_b", F.floor(F.col(order) / F.lit(bucket_width)).cast("long"))
    per_bucket = data.groupBy(*partition, "_b").agg(F.max(value).alias("_bmax"))
    earlier = Window.partitionBy(*partition).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_bucket.select(*partition, "_b", F.max("_bmax").over(earlier).alias("_carry"))
    within = Window.partitionBy(*partition, "_b").orderBy(order).rowsBetween(
        Window.unboundedPreceding, -1)
    data = data.withColumn("_in", F.max(value).over(within))
    data = data.join(carried, [*partition, "_b"], "left")
    parts = [F.col("_in"), F.col("_carry")] + ([F.col(initial)] if initial else [])
    return data.withColumn(out, F.greatest(*parts)).drop("_b", "_in", "_carry")


def _long(x: int | Column) -> Column:
    return (x if isinstance(x, Column) else F.lit(x)).cast("long")


def window_indexes_of_instant(ts_micros: Column, window_seconds: int | Column,
                              slide_seconds: int | Column) -> Column:
    """Indexes ``k`` of the windows ``[k * slide, k * slide + window)`` holding an instant."""
    size = _long(window_seconds) * MICROS
    slide = _long(slide_seconds) * MICROS

    def fdiv(a: Column, b: Column) -> Column:
        return ((a - F.pmod(a, b)) / b).cast("long")

    return F.sequence(fdiv(ts_micros - size, slide) + 1, fdiv(ts_micros, slide))


def window_close_micros(k: Column, window_seconds: int | Column, slide_seconds: int | Column,
                        delay_seconds: int | Column) -> Column:
    """Clock value at which window ``k`` closes: its end plus the tolerated disorder."""
    return (k.cast("long") * _long(slide_seconds) + _long(window_seconds)
            + _long(delay_seconds)) * MICROS
