"""Sliding-window aggregation of a stream under a per-message clock.

:class:`WindowedStream` runs inside ``foreachBatch``.  For every micro-batch
it

1. gives each trade the clock it saw on arrival: the largest event time of
   any earlier trade of its partition, this batch or before;
2. admits the trade into each of its windows that the clock has not closed
   (end + delay above the clock), and reports the rest as dropped;
3. merges the admitted trades, as per-symbol window summaries, into the
   open windows kept from the previous batch;
4. closes the windows whose end + delay the batch's clock has reached and
   hands them to an :class:`Emitter`, which appends its rows to the output.

State lives in Parquet folders named by batch id below a state folder on the
shared checkpoint file system: open window summaries, the clock of every
partition, and whatever an emitter keeps.  A batch reads the state of the
batch before it and replaces its own, so a batch that Spark re-runs after a
failure produces the same state and output again.  Once a batch is written,
state snapshots that this job wrote earlier in the same run and that no
re-run can need (all but the last ``retain_batches``) are removed; outputs
are never removed.  When the input is known to be complete,
:meth:`WindowedStream.close_all` emits the open windows.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pairtrend.functions.exact import merge_summary, price_summary
from pairtrend.operators.aggregates import latest_trade
from pairtrend.streaming.admission import (
    running_max_before, window_close_micros, window_indexes_of_instant)
from pairtrend.streaming.snapshots import Snapshots, write_batch

SHAPE = ("window_seconds", "slide_seconds", "delay_seconds")
SUMMARY_DDL = ("n bigint, s double, xs decimal(38,10), xn bigint, "
               "latest struct<ts: timestamp, trade_id: bigint, price: double>")


@dataclass
class Windowing:
    """Window shape and clock partitioning of a windowed stream.

    ``window_seconds``, ``slide_seconds`` and ``delay_seconds`` are fixed
    values, or None to take them from the trade rows' columns of that name.
    ``partition`` lists ``(column, sql type)`` pairs of rows that share one
    clock (every row shares one clock when empty).
    """

    window_seconds: int | None = 60
    slide_seconds: int | None = 30
    delay_seconds: int | None = 5
    partition: tuple[tuple[str, str], ...] = ()

    @property
    def keys(self) -> list[str]:
        return [name for name, _ in self.partition] or ["_clock"]

    def key_ddl(self) -> str:
        pairs = list(self.partition) or [("_clock", "int")]
        return ", ".join(f"{n} {t}" for n, t in pairs)

    def shape_columns(self) -> dict[str, Column]:
        values = dict(zip(SHAPE, (self.window_seconds, self.slide_seconds, self.delay_seconds)))
        return {name: (F.lit(v).cast("int") if v is not None else F.col(name).cast("int"))
                for name, v in values.items()}


class Emitter:
    """Turns closed window summaries into output rows; may keep state of its own."""

    def emit(self, stream: "WindowedStream", closed: DataFrame, batch: str,
             previous: str | None) -> None:
        raise NotImplementedError

    def on_dropped(self, stream: "WindowedStream", dropped: DataFrame, batch: str) -> None:
        """Called with the (trade, window) pairs left out of closed windows."""

    def on_batch(self, stream: "WindowedStream", rows: DataFrame, batch: str) -> None:
        """Called with the batch's trades and their arrival clocks."""


@dataclass
class WindowedStream:
    """Per-message-clock windowed aggregation, one call per micro-batch."""

    windowing: Windowing
    emitter: Emitter
    state_dir: str
    output_dir: str
    order: str = "msg_id"
    prepare: Callable[[DataFrame, int], DataFrame] | None = None
    retain_batches: int = 2

    def __post_init__(self) -> None:
        self.state = Snapshots(self.state_dir, self.retain_batches)

    def read_state(self, spark: SparkSession, kind: str, batch: str | None, ddl: str) -> DataFrame:
        return self.state.read(spark, kind, batch, ddl)

    def write_state(self, df: DataFrame, kind: str, batch: str) -> DataFrame:
        return self.state.write(df, kind, batch)

    def write_output(self, df: DataFrame, kind: str, batch: str) -> None:
        write_batch(df, f"{self.output_dir}/{kind}", batch)

    def read_output(self, spark: SparkSession, kind: str, ddl: str) -> DataFrame:
        try:
            return spark.read.schema(ddl + ", batch string").parquet(
                f"{self.output_dir}/{kind}").drop("batch")
        except Exception as exc:  # no batch has written this output yet
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return spark.createDataFrame([], ddl)
            raise

    def open_ddl(self) -> str:
        return (f"{self.windowing.key_ddl()}, window_seconds int, slide_seconds int, "
                f"delay_seconds int, k bigint, symbol string, {SUMMARY_DDL}")

    def clock_ddl(self) -> str:
        return f"{self.windowing.key_ddl()}, clock bigint"

    # -- one micro-batch ------------------------------------------------------------

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        self.process(batch_df, batch_id)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        trades = self.prepare(batch_df, batch_id) if self.prepare else batch_df
        previous = str(batch_id - 1) if batch_id > 0 else None
        batch = str(batch_id)
        self.state.check(spark, previous)
        w = self.windowing
        keys = w.keys
        if not w.partition:
            trades = trades.withColumn("_clock", F.lit(0))
        trades = trades.withColumns(w.shape_columns()).withColumn("_us", F.unix_micros("ts"))
        trades = trades.persist(StorageLevel.MEMORY_AND_DISK)

        clock = self.read_state(spark, "clock", previous, self.clock_ddl())
        # The clock table holds one row per clock partition: a bounded broadcast.
        rows = trades.join(F.broadcast(clock.withColumnRenamed("clock", "_clock0")), keys, "left")
        rows = running_max_before(rows, self.order, "_us", keys, initial="_clock0", out="_before")
        rows = rows.withColumn("_incl", F.greatest(F.col("_before"), F.col("_us")))
        rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            self.emitter.on_batch(self, rows, batch)
            pairs = rows.withColumn(
                "k", F.explode(window_indexes_of_instant(F.col("_us"), F.col("window_seconds"),
                                                         F.col("slide_seconds"))))
            close_at = window_close_micros(F.col("k"), F.col("window_seconds"),
                                           F.col("slide_seconds"), F.col("delay_seconds"))
            pairs = pairs.withColumn("_accepted", F.col("_before").isNull() | (close_at > F.col("_before")))
            self.emitter.on_dropped(self, pairs.where(~F.col("_accepted")), batch)

            group = [*keys, *SHAPE, "k", "symbol"]
            new = pairs.where(F.col("_accepted")).groupBy(*group).agg(
                *price_summary(F.col("price")), latest_trade())
            old = self.read_state(spark, "open", previous, self.open_ddl())
            merged = new.unionByName(old).groupBy(*group).agg(
                *merge_summary(), F.max("latest").alias("latest"))

            batch_clock = rows.groupBy(*keys).agg(F.max("_us").alias("clock"))
            new_clock = self.write_state(
                batch_clock.unionByName(clock).groupBy(*keys).agg(F.max("clock").alias("clock")),
                "clock", batch)
            judged = merged.join(F.broadcast(new_clock), keys, "left").withColumn(
                "_closed", F.coalesce(close_at <= F.col("clock"), F.lit(False))).drop("clock")
            judged = judged.persist(StorageLevel.MEMORY_AND_DISK)
            try:
                self.write_state(judged.where(~F.col("_closed")).drop("_closed"), "open", batch)
                self.emitter.emit(self, judged.where(F.col("_closed")).drop("_closed"), batch, previous)
            finally:
                judged.unpersist()
        finally:
            rows.unpersist()
            trades.unpersist()
        self.state.complete(spark, batch_id)

    # -- end of input -----------------------------------------------------------------

    def close_all(self, spark: SparkSession, last_batch_id: int | None) -> None:
        """Emit every open window: the input is complete, and the stream cannot go on."""
        previous = None if last_batch_id is None else str(last_batch_id)
        self.state.check(spark, previous)
        opened = self.read_state(spark, "open", previous, self.open_ddl())
        self.emitter.emit(self, opened, "final", previous)
        self.state.finish(spark, previous)


def last_committed_batch(spark: SparkSession, checkpoint: str) -> int | None:
    """Id of the last micro-batch a query committed to its checkpoint, if any."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{checkpoint}/commits")
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return None
    ids = [int(st.getPath().getName()) for st in fs.listStatus(path)
           if st.getPath().getName().isdigit()]
    return max(ids) if ids else None


def run_stream(stream: DataFrame, job: Callable[[DataFrame, int], None], checkpoint: str,
               every: str | None = None) -> int | None:
    """Process everything the source holds now, then stop.

    With ``every`` (such as "30 seconds") the stream goes on, starting a micro-batch
    at that interval, until its query is stopped.  Returns the id of the last
    committed micro-batch (of this or earlier runs).
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream.writeStream.foreachBatch(job).option("checkpointLocation", checkpoint)
    writer.trigger(**trigger).start().awaitTermination()
    return last_committed_batch(stream.sparkSession, checkpoint)
