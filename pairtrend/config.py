"""Defaults of the signal job and helpers for session-level settings."""

from __future__ import annotations

import math
import tempfile
import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Defaults:
    """Parameters of the standard signal job.

    The target symbol is compared with the basket of the other subscribed
    symbols over 60 s windows that slide by 30 s; a streaming job tolerates
    5 s of event-time disorder.
    """

    target: str = "AAPL"
    symbols: tuple[str, ...] = ("AAPL", "GOOG", "MSFT", "TSLA")
    window_seconds: int = 60
    slide_seconds: int = 30
    delay_seconds: int = 5


DEFAULTS = Defaults()


def pane_seconds(window_seconds: int, slide_seconds: int) -> int:
    """Width of the panes that tile both the windows and their slide."""
    if slide_seconds <= 0 or window_seconds <= 0:
        raise ValueError("window and slide must be positive")
    if slide_seconds > window_seconds:
        raise ValueError("the slide may not exceed the window size")
    return math.gcd(window_seconds, slide_seconds)


def recommended_settings(shuffle_partitions: int | None = None) -> dict[str, str]:
    """Session settings the jobs are planned for.

    Adaptive execution coalesces the small post-aggregation shuffles, splits
    skewed join partitions and turns joins against small tables into
    broadcasts at runtime; the advisory size keeps shuffle partitions near
    128 MiB whatever the input volume.  Set ``shuffle_partitions`` to about
    two or three times the cluster's cores for the first, trade-sized stage.
    """
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 << 20),
        "spark.sql.files.maxPartitionBytes": str(128 << 20),
        "spark.sql.session.timeZone": "UTC",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    return conf


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Durable job state (stream checkpoints, landed tables, carried state of
    incremental runs) lives below it, so it must be visible to every
    executor.  Only a local-mode session without the setting gets a fresh
    scratch folder of its own; a cluster session without it is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="pairtrend-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def job_folder(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A fresh folder below the checkpoint root for one run of ``job``."""
    return f"{checkpoint_root(spark)}/pairtrend/{job}/{run_id or uuid.uuid4().hex}"
