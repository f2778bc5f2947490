"""Reading tables and keeping intermediate ones in the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairtrend.config import checkpoint_root


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` of a folder of Parquet tables."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stream_table(spark: SparkSession, folder: str, name: str, batches: int = 4) -> DataFrame:
    """The files of a table as a stream that takes about ``batches`` micro-batches."""
    path = f"{folder}/{name}.parquet"
    table = spark.read.parquet(path)
    files = max(1, -(-len(table.inputFiles()) // batches))
    # A stream reads a table that is a single file only if its path is a pattern.
    return spark.readStream.schema(table.schema).option("maxFilesPerTrigger", files).parquet(f"{path[:-1]}[t]")


def id_and_text(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` alone, without rows that lack an id."""
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"),
                            F.col("text").cast("string").alias("text")).where("doc_id IS NOT NULL")


def new_path(spark: SparkSession, name: str) -> str:
    """A path below ``spark.checkpoint.dir`` that nothing uses yet."""
    return f"{checkpoint_root(spark)}/pairtrend/llm/{name}-{uuid.uuid4().hex}"


def stored(table: DataFrame, name: str) -> DataFrame:
    """``table`` written below ``spark.checkpoint.dir`` and read again.

    This cuts the lineage, survives the loss of executors and gives the
    optimizer the true size of the table.
    """
    spark = table.sparkSession
    path = new_path(spark, name)
    table.write.parquet(path)
    return spark.read.schema(table.schema).parquet(path)


def sized(table: DataFrame, rows: int = 500_000) -> DataFrame:
    """A stored ``table`` of short rows, marked for the kind of join that its row count asks for.

    Spark judges tables by their compressed files.  Those of repeated numbers are
    so small that it would broadcast many millions of rows, this table's or the
    other one's.  Up to ``rows`` rows this table is broadcast, else both are shuffled.
    """
    return table.hint("broadcast" if table.count() <= rows else "merge")


def broadcast_up_to(table: DataFrame, rows: int = 1_000_000) -> DataFrame:
    """``table`` marked for broadcast if it holds at most ``rows`` short rows.

    A larger table is returned as it is, so Spark joins it by shuffling.  Use it
    on stored tables of a few numbers a row only: counting those reads no data.
    """
    return F.broadcast(table) if table.count() <= rows else table
