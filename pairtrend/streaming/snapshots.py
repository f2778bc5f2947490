"""What a micro-batch leaves for the next one, in Parquet folders named by batch id."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pairtrend.sources.writes import replace_partitions


def read_batch(spark: SparkSession, folder: str, batch: str | None,
               ddl: str | StructType) -> DataFrame:
    """Rows one micro-batch wrote to ``folder``; a batch that wrote none reads as empty."""
    if batch is None:
        return spark.createDataFrame([], ddl)
    try:
        return spark.read.schema(ddl).parquet(f"{folder}/batch={batch}")
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        return spark.createDataFrame([], ddl)


def write_batch(df: DataFrame, folder: str, batch: str) -> None:
    """Write one micro-batch's rows as partition ``batch=<id>`` of ``folder``.

    A micro-batch that Spark runs again replaces its own partition only.
    """
    replace_partitions(df.withColumn("batch", F.lit(batch)), folder, ["batch"])


class Snapshots:
    """The state of a stream, kept per kind and micro-batch below ``folder``.

    A batch reads what the one before it left and replaces its own.  Snapshots
    that this object wrote and that no re-run can need, all but those of the last
    ``retain`` batches, are removed as the stream goes on.
    """

    def __init__(self, folder: str, retain: int = 2):
        self.folder = folder
        self.retain = retain
        self._written: list[tuple[str, str]] = []

    def read(self, spark: SparkSession, kind: str, batch: str | None, ddl: str) -> DataFrame:
        return read_batch(spark, f"{self.folder}/{kind}", batch, ddl)

    def write(self, df: DataFrame, kind: str, batch: str) -> DataFrame:
        # Spark drops cached rows that were read below a path it writes to, so only
        # the batch's own folder is named, not the one that also holds its predecessor.
        df.write.mode("overwrite").parquet(f"{self.folder}/{kind}/batch={batch}")
        self._written.append((kind, batch))
        return read_batch(df.sparkSession, f"{self.folder}/{kind}", batch, df.schema)

    def check(self, spark: SparkSession, batch: str | None) -> None:
        """Fails if the state that ``batch`` left is gone; it must not count as empty."""
        if batch is not None and not self.read(spark, "done", batch, "done bigint").head(1):
            raise RuntimeError(f"the state of micro-batch {batch} is missing below {self.folder}")

    def complete(self, spark: SparkSession, batch_id: int) -> None:
        """Marks a batch's state as whole, then removes this object's superseded snapshots."""
        self.write(spark.createDataFrame([(batch_id,)], "done bigint"), "done", str(batch_id))
        stale = [(kind, batch) for kind, batch in self._written
                 if batch.isdigit() and int(batch) <= batch_id - self.retain]
        jvm = spark.sparkContext._jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        for kind, batch in stale:
            path = jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{kind}/batch={batch}")
            path.getFileSystem(conf).delete(path, True)
            self._written.remove((kind, batch))

    def finish(self, spark: SparkSession, last: str | None) -> None:
        """Records that the input was complete after batch ``last``."""
        write_batch(spark.createDataFrame([(str(last),)], "last string"), f"{self.folder}/finished", "final")

    def is_finished(self, spark: SparkSession) -> bool:
        return bool(self.read(spark, "finished", "final", "last string").head(1))
