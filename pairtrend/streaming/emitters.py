"""What a windowed stream writes when windows close."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairtrend.functions.timefns import floor_div
from pairtrend.operators.aggregates import with_means
from pairtrend.operators.previous import carry_previous
from pairtrend.operators.windows import window_bounds
from pairtrend.plans.signals import legs_from_symbol_windows, signals_from_legs
from pairtrend.plans.sinks import signal_lines
from pairtrend.sources.writes import replace_partitions
from pairtrend.streaming.admission import window_close_micros
from pairtrend.streaming.windowed import SHAPE, Emitter, WindowedStream

LEG_DDL = "struct<d: double, x: decimal(38,20)>"


def _bounds() -> list:
    return window_bounds(F.col("k"), F.col("window_seconds"), F.col("slide_seconds"))


class RowsEmitter(Emitter):
    """Stateless output: ``rows(closed summaries with means and bounds)``."""

    def __init__(self, kind: str, rows: Callable[[DataFrame], DataFrame]):
        self.kind = kind
        self.rows = rows

    def emit(self, stream: WindowedStream, closed: DataFrame, batch: str, previous: str | None) -> None:
        out = self.rows(with_means(closed).select("*", *_bounds()))
        stream.write_output(out, self.kind, batch)


class LegsEmitter(Emitter):
    """Both legs of each closed window: the target mean and the peer basket."""

    kind = "legs"

    def __init__(self, target: str):
        self.target = target

    def emit(self, stream: WindowedStream, closed: DataFrame, batch: str, previous: str | None) -> None:
        legs = legs_from_symbol_windows(with_means(closed), F.col("symbol") == F.lit(self.target),
                                        keys=[*stream.windowing.keys, *SHAPE])
        legs = legs.select("*", *_bounds())
        out = [legs.where(F.col(leg).isNotNull()).select(
            F.lit(leg).alias("leg"), "window_start", "window_end", F.col(f"{leg}.d").alias("avg_price"))
            for leg in ("target", "peer")]
        stream.write_output(out[0].unionByName(out[1]), self.kind, batch)


class SignalsEmitter(Emitter):
    """Signals of closed windows, with each leg's previous value kept in state.

    ``target`` is the target symbol, or None to take it per clock partition
    from ``targets`` (a small table of partition keys and ``target``).
    """

    kind = "signals"

    def __init__(self, target: str | None = None, targets: DataFrame | None = None,
                 output_keys: tuple[str, ...] = (), lines: bool = False):
        self.target = target
        self.targets = targets
        self.output_keys = output_keys
        self.lines = lines

    def legs_ddl(self, stream: WindowedStream) -> str:
        return f"{stream.windowing.key_ddl()}, last_target {LEG_DDL}, last_peer {LEG_DDL}"

    def emit(self, stream: WindowedStream, closed: DataFrame, batch: str, previous: str | None) -> None:
        spark = closed.sparkSession
        keys = stream.windowing.keys
        sw = with_means(closed)
        if self.target is not None:
            is_target = F.col("symbol") == F.lit(self.target)
        else:
            sw = sw.join(F.broadcast(self.targets), keys, "inner")
            is_target = F.col("symbol") == F.col("target")
        legs = legs_from_symbol_windows(sw, is_target, keys=[*keys, *SHAPE])
        bucket = floor_div(F.col("k") * F.col("slide_seconds"), 86_400)
        legs = carry_previous(legs, ["target", "peer"], order=["k"], series=keys, bucket=bucket)
        state = stream.read_state(spark, "legs", previous, self.legs_ddl(stream))
        legs = legs.join(state, keys, "left").withColumns({
            "prev_target": F.coalesce("prev_target", "last_target"),
            "prev_peer": F.coalesce("prev_peer", "last_peer")})
        legs = legs.select("*", *_bounds())
        signals = signals_from_legs(legs, keys=list(self.output_keys))
        stream.write_output(signals, self.kind, batch)
        if self.lines:
            replace_partitions(signal_lines(signals).withColumn("batch", F.lit(batch)),
                               f"{stream.output_dir}/lines", ["batch"], fmt="text")

        latest = legs.groupBy(*keys).agg(
            F.max_by("target", F.when(F.col("target").isNotNull(), F.col("k"))).alias("t"),
            F.max_by("peer", F.when(F.col("peer").isNotNull(), F.col("k"))).alias("p"))
        merged = state.join(latest, keys, "full").select(
            *keys, F.coalesce("t", "last_target").alias("last_target"),
            F.coalesce("p", "last_peer").alias("last_peer"))
        stream.write_state(merged, "legs", batch)


class WatermarkEmitter(Emitter):
    """Per closed window: trades accepted and the message that closed it."""

    kind = "windows"

    def __init__(self):
        self.rows = None

    def on_batch(self, stream: WindowedStream, rows: DataFrame, batch: str) -> None:
        self.rows = rows

    def emit(self, stream: WindowedStream, closed: DataFrame, batch: str, previous: str | None) -> None:
        keys = stream.windowing.keys
        windows = closed.groupBy(*keys, *SHAPE, "k").agg(F.sum("n").alias("accepted_count"))
        windows = windows.withColumn(
            "_v", window_close_micros(F.col("k"), F.col("window_seconds"), F.col("slide_seconds"),
                                      F.col("delay_seconds")))
        if batch == "final" or self.rows is None:
            out = windows.withColumn("closed_by", F.lit(None).cast("bigint"))
        else:
            setters = self.rows.where(F.col("_before").isNull() | (F.col("_us") > F.col("_before")))
            marks = setters.select(*keys, F.col("_incl").alias("_v"), F.lit(0).alias("_t"),
                                   F.col(stream.order).alias("_setter"))
            probes = windows.select(*keys, "_v", F.lit(1).alias("_t"), F.lit(None).cast("bigint")
                                    .alias("_setter"), "k")
            both = marks.withColumn("k", F.lit(None).cast("bigint")).unionByName(probes)
            both = both.withColumn("_neg", -F.col("_v"))
            found = carry_previous(both, ["_setter"], order=["_neg", "_t"], series=keys,
                                   bucket=floor_div(F.col("_neg"), 86_400 * 1_000_000))
            found = found.where(F.col("_t") == 1).select(*keys, "k", F.col("prev__setter").alias("closed_by"))
            out = windows.join(found, [*keys, "k"], "left")
        stream.write_output(out.select(*_bounds(), "accepted_count", "closed_by"), self.kind, batch)


class DroppedEmitter(Emitter):
    """Wraps another emitter and also writes the trades left out of closed windows."""

    def __init__(self, inner: Emitter, columns: tuple[str, ...]):
        self.inner = inner
        self.columns = columns

    def on_batch(self, stream, rows, batch):
        self.inner.on_batch(stream, rows, batch)

    def emit(self, stream, closed, batch, previous):
        self.inner.emit(stream, closed, batch, previous)

    def on_dropped(self, stream: WindowedStream, dropped: DataFrame, batch: str) -> None:
        late = dropped.groupBy(*self.columns).agg(F.count(F.lit(1)).cast("int").alias("dropped"))
        stream.write_output(late, "dropped", batch)
