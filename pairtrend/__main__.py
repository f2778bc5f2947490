"""Run one job from the command line and store its result as Parquet.

    python -m pairtrend trade_signals --tables /data/tables --out /data/out/signals

``--tables`` names the folder of stored tables (``trade_history.parquet`` and so
on).  Jobs are the functions of :mod:`pairtrend.jobs`; ``--list`` prints them.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from pairtrend import jobs
from pairtrend.config import recommended_settings


def available() -> dict:
    return {name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
            if fn.__module__ == jobs.__name__}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="pairtrend", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("--tables", help="folder holding the stored tables")
    parser.add_argument("--out", help="folder to write the result to, as Parquet")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    table = available()
    if args.list or not args.job:
        for name, fn in sorted(table.items()):
            print(f"{name:28s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in table or not args.tables or not args.out:
        parser.error("give a known job, --tables and --out")
    builder = SparkSession.builder.appName(f"pairtrend {args.job}")
    for key, value in recommended_settings().items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    table[args.job](spark, args.tables).write.parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
