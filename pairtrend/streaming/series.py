"""Streams of leg series values: keyed previous values and windowed joins."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairtrend.operators.joins import split_series_name
from pairtrend.operators.previous import carry_previous
from pairtrend.streaming.admission import BUCKET_WIDTH, running_max_before
from pairtrend.streaming.snapshots import Snapshots, write_batch

LEG_VALUES_DDL = "value_id bigint, leg string, ts timestamp, avg_price double"


@dataclass
class PreviousValueStream:
    """Each arriving series value with the last value that arrived before it.

    Keyed state holds the last value of every series; arrival order is
    ``value_id``.  Inside a batch the values of a series are ordered by arrival
    and paired with their predecessor, the first with the stored one (0.0 when
    the series is new).  Stored values never expire.
    """

    state_dir: str
    output_dir: str

    def __post_init__(self) -> None:
        self.state = Snapshots(self.state_dir)

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        previous = str(batch_id - 1) if batch_id > 0 else None
        self.state.check(spark, previous)
        state_ddl = "leg string, last struct<value_id: bigint, a: double>"
        state = self.state.read(spark, "last", previous, state_ddl)
        rows = batch_df.select("value_id", "leg", "ts", "avg_price").withColumn(
            "_v", F.struct(F.col("avg_price").alias("a")))
        # Arrival buckets bound the rows one task orders, even for a series that
        # holds most of a batch.
        rows = carry_previous(rows, ["_v"], order=["value_id"], series=["leg"],
                              bucket=F.floor(F.col("value_id") / F.lit(BUCKET_WIDTH)).cast("long"))
        rows = rows.join(state, "leg", "left")
        prev = F.when(F.col("prev__v").isNotNull(), F.col("prev__v.a")).when(
            F.col("last").isNotNull(), F.col("last.a")).otherwise(F.lit(0.0))
        out = rows.select("value_id", "leg", "ts", "avg_price", prev.alias("prev_avg_price"))
        write_batch(out, self.output_dir, str(batch_id))
        latest = batch_df.groupBy("leg").agg(
            F.max(F.struct("value_id", F.col("avg_price").alias("a"))).alias("new"))
        merged = state.join(latest, "leg", "full").select(
            "leg", F.coalesce("new", "last").alias("last"))
        self.state.write(merged, "last", str(batch_id))
        self.state.complete(spark, batch_id)


@dataclass
class WindowJoinStream:
    """Target and peer values joined within 30 s tumbling windows as they arrive.

    A window closes once any value arrives whose time is at least the window
    end plus the delay; a value arriving after its window closed is dropped.
    Open windows keep their values in state; a closing window emits all its
    target x peer pairs of each strategy.
    """

    state_dir: str
    output_dir: str
    window_seconds: int = 30
    delay_seconds: int = 5

    OPEN_DDL = "strategy string, leg_name string, k bigint, value_id bigint, avg_price double"

    def __post_init__(self) -> None:
        self.state = Snapshots(self.state_dir)

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        previous, batch = str(batch_id - 1) if batch_id > 0 else None, str(batch_id)
        self.state.check(spark, previous)
        w_us = self.window_seconds * 1_000_000
        clock = self.state.read(spark, "clock", previous, "clock bigint").first()
        clock0 = clock["clock"] if clock else None
        rows = batch_df.withColumns({"_us": F.unix_micros("ts"), "_p": F.lit(0)})
        rows = running_max_before(rows.withColumn("_c0", F.lit(clock0).cast("bigint")), "value_id",
                                  "_us", ["_p"], initial="_c0", out="_before")
        k = ((F.col("_us") - F.pmod(F.col("_us"), F.lit(w_us))) / w_us).cast("long")
        close_at = (k + 1) * w_us + self.delay_seconds * 1_000_000
        kept = split_series_name(rows).where(
            F.col("_before").isNull() | (close_at > F.col("_before")))
        kept = kept.where(F.col("leg_name").isin("target", "peer")).select(
            "strategy", "leg_name", k.alias("k"), "value_id", "avg_price")
        opened = self.state.read(spark, "open", previous, self.OPEN_DDL).unionByName(kept)
        max_ts = rows.agg(F.max("_us")).first()[0]
        seen = [x for x in (clock0, max_ts) if x is not None]
        new_clock = max(seen) if seen else None
        self.state.write(spark.createDataFrame([(new_clock,)], "clock bigint"), "clock", batch)
        is_closed = F.lit(new_clock is not None) & (
            (F.col("k") + 1) * w_us + self.delay_seconds * 1_000_000 <= F.lit(new_clock))
        judged = opened.withColumn("_closed", is_closed)
        self.state.write(judged.where(~F.col("_closed")).drop("_closed"), "open", batch)
        self._emit(judged.where(F.col("_closed")).drop("_closed"), batch)
        self.state.complete(spark, batch_id)

    def _emit(self, closed: DataFrame, batch: str) -> None:
        w = self.window_seconds
        t = closed.where(F.col("leg_name") == "target").select(
            "strategy", "k", F.col("value_id").alias("target_value_id"),
            F.col("avg_price").alias("target_avg"))
        p = closed.where(F.col("leg_name") == "peer").select(
            "strategy", "k", F.col("value_id").alias("peer_value_id"),
            F.col("avg_price").alias("peer_avg"))
        pairs = t.join(p, ["strategy", "k"]).select(
            "strategy", F.timestamp_seconds(F.col("k") * w).alias("window_start"),
            F.timestamp_seconds((F.col("k") + 1) * w).alias("window_end"),
            "target_value_id", "peer_value_id", "target_avg", "peer_avg")
        write_batch(pairs, self.output_dir, batch)

    def close_all(self, spark: SparkSession, last_batch_id: int | None) -> None:
        previous = None if last_batch_id is None else str(last_batch_id)
        self.state.check(spark, previous)
        self._emit(self.state.read(spark, "open", previous, self.OPEN_DDL), "final")
        self.state.finish(spark, previous)
