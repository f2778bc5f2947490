"""Text files read line by line, where each line keeps its place.

Spark cuts large files into blocks that tasks read in parallel, so a line does not
know its number.  ``read_lines`` keeps the block of every line, and
``number_lines`` counts the lines of each block and adds up the counts, a table of
one row per block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

PLACE = ("file_name", "changed_at", "block")
_BATCH_LINES = 1 << 40


def read_lines(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Lines of the text files at ``path``, from ``spark.read`` or ``spark.readStream``."""
    meta = {"file_name": "file_path", "changed_at": "file_modification_time", "block": "file_block_start"}
    return reader.text(path).select("value", *[F.col(f"_metadata.{meta[name]}").alias(name) for name in PLACE])


def number_lines(lines: DataFrame, batch_id: int = 0) -> DataFrame:
    """Adds ``line_no``, from 1 in each file, and ``line_id``.

    Ids rise in the order in which the files were last changed and never repeat
    between the micro-batches of a stream.
    """
    lines = lines.withColumn("_at", F.monotonically_increasing_id())
    blocks = lines.groupBy(*PLACE).agg(F.min("_at").alias("_first"), F.count("*").alias("_lines"))
    arrival = Window.orderBy("changed_at", "file_name", "block").rowsBetween(Window.unboundedPreceding, -1)
    in_file = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(*PLACE, "_first", F.coalesce(F.sum("_lines").over(arrival), F.lit(0)).alias("_before"),
                           F.coalesce(F.sum("_lines").over(in_file), F.lit(0)).alias("_above"))
    place = F.col("_at") - F.col("_first")
    return lines.join(blocks, list(PLACE)).select(
        (F.lit(batch_id * _BATCH_LINES) + F.col("_before") + place).alias("line_id"), "file_name",
        (F.col("_above") + place + 1).cast("int").alias("line_no"), "value", "changed_at")
