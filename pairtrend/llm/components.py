"""Connected components of links between many items."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairtrend.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """The smallest item reachable from each linked item.

    ``links`` has two columns of numbers; the result has ``item`` and
    ``component``.  Every round hangs the larger neighbours of each item, then the
    smaller ones, onto its smallest neighbour, until only stars are left; paths
    shorten by a constant factor a round and the number of links never grows.
    """
    a, b = links.columns
    current = (links.where(F.col(a) != F.col(b))
               .select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct())
    current, before = stored(current, "links"), None
    while True:
        state = current.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return current.select(F.col("high").alias("item"), F.col("low").alias("component")).union(
                current.select("low", "low").distinct())
        before = state
        both = current.union(current.select("low", "high"))
        # Links compress well, so Spark would take many for few and broadcast them.
        join = "merge" if state[0] > 500_000 else "broadcast"
        least = both.groupBy("high").agg(F.min("low").alias("least"))
        least = least.select("high", F.least("high", "least").alias("least")).hint(join)
        larger = (both.join(least, "high").where("low > high")
                  .select(F.col("low").alias("high"), F.col("least").alias("low")))
        least = larger.groupBy("high").agg(F.min("low").alias("least"))
        smaller = larger.join(least.hint(join), "high")
        current = stored(smaller.select(F.col("low").alias("high"), F.col("least").alias("low"))
                         .where("high > low").union(least).distinct(), "links")
