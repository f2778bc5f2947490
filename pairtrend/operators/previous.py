"""Previous values of a series: each value paired with an earlier one.

A plain ``lag`` over a whole series sends the series to one task, and a
series grows with history.  Here each series is cut into time buckets (a day
by default).  Inside a bucket a window function finds the last earlier value;
the first rows of a bucket take the last value of the nearest earlier bucket,
found over a table with one row per series and bucket.  Work per task is then
bounded by one bucket of one series, however long the history.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pairtrend.functions.timefns import MICROS_PER_DAY, floor_div

DAY_BUCKET_SECONDS = 86_400


def day_bucket(ts: Column) -> Column:
    return floor_div(F.unix_micros(ts), MICROS_PER_DAY)


def carry_previous(df: DataFrame, values: Sequence[str], order: Sequence[str],
                   series: Sequence[str] = (), bucket: Column | None = None,
                   prefix: str = "prev_") -> DataFrame:
    """Add ``prev_<v>``: the latest non-null ``v`` of an earlier row of the same series.

    ``order`` sorts the rows of a series and must be unique within it;
    ``bucket`` is a column that never decreases along that order (a day, say).
    A null ``v`` marks a row without a value: it is skipped as a source but
    still gets a previous value.  Use a struct for ``v`` to carry several
    fields, or to treat null fields as values.  No earlier value gives null.
    """
    series = list(series)
    b = bucket if bucket is not None else F.lit(0)
    data = df.withColumn("_bucket", b)
    order_key = F.struct(*[F.col(c) for c in order])

    within = Window.partitionBy(*series, "_bucket").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, -1)
    out = data.withColumns(
        {f"_in_{v}": F.last(F.col(v), ignorenulls=True).over(within) for v in values})

    per_bucket = data.groupBy(*series, "_bucket").agg(*[
        F.max_by(F.col(v), F.when(F.col(v).isNotNull(), order_key)).alias(f"_last_{v}")
        for v in values])
    earlier = Window.partitionBy(*series).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    carried = per_bucket.select(
        *series, "_bucket",
        *[F.last(F.col(f"_last_{v}"), ignorenulls=True).over(earlier).alias(f"_carry_{v}")
          for v in values])

    joined = out.join(carried, on=[*series, "_bucket"], how="left")
    for v in values:
        joined = joined.withColumn(prefix + v, F.coalesce(F.col(f"_in_{v}"), F.col(f"_carry_{v}")))
    return joined.drop("_bucket", *[f"_in_{v}" for v in values], *[f"_carry_{v}" for v in values])


def previous_average(values: DataFrame, bucket_seconds: int = DAY_BUCKET_SECONDS) -> DataFrame:
    """Each series value with the value of the row before it, 0.0 for the first.

    Series are named by ``leg`` and ordered by ``(ts, value_id)``.  The previous
    value is taken as stored, so a null or NaN there stays null or NaN.
    """
    bucket = floor_div(F.unix_micros(F.col("ts")), bucket_seconds * 1_000_000)
    with_prev = carry_previous(
        values.withColumn("_v", F.struct(F.col("avg_price").alias("a"))),
        values=["_v"], order=["ts", "value_id"], series=["leg"], bucket=bucket)
    return with_prev.select(
        "value_id", "leg", "ts", "avg_price",
        F.when(F.col("prev__v").isNull(), F.lit(0.0)).otherwise(F.col("prev__v.a"))
        .alias("prev_avg_price"))
