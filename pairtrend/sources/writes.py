"""Idempotent writes: a rerun replaces the partitions it covers, nothing else.

Every job output is partitioned (by day, file, message day or micro-batch id)
and written with dynamic partition overwrite.  That alone would keep the old rows
of a partition that a rerun leaves empty, so such a partition is given one empty
row, marked in the column ``is_filler``, which readers leave out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

FILLER = "is_filler"


def gathered(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rows of a partition together, in tasks of even size.

    A writer puts all rows of its task in order of their partitions first, so its
    memory would grow with the files it reads.
    """
    return df.hint("rebalance", *[F.col(name) for name in partition_by])


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str], fmt: str = "parquet",
                       **options: str) -> None:
    """Replaces the partitions that ``df`` has rows of."""
    writer = (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
              .partitionBy(*partition_by))
    for key, value in options.items():
        writer = writer.option(key, value)
    writer.format(fmt).save(path)


def replace_covered(df: DataFrame, path: str, covered: DataFrame) -> None:
    """Replaces every partition listed in ``covered``, also those ``df`` leaves empty.

    The columns of ``covered`` are the partition columns.
    """
    keys = covered.columns
    fillers = covered.distinct().withColumn(FILLER, F.lit(True))
    rows = df.withColumn(FILLER, F.lit(False)).unionByName(fillers, allowMissingColumns=True)
    replace_partitions(gathered(rows, keys), path, keys)


def read_covered(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """The rows that :func:`replace_covered` wrote; none if it never ran."""
    empty = spark.createDataFrame([], schema)
    try:
        rows = spark.read.schema(empty.withColumn(FILLER, F.lit(False)).schema).parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        return empty
    return rows.where(~F.col(FILLER)).select(empty.columns)
