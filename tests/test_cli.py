"""The command-line runner lists the jobs and stores a job's result."""

from __future__ import annotations

import os
import subprocess
import sys

from pairtrend.__main__ import available, main


def test_lists_every_job(capsys):
    assert main(["--list"]) == 0
    listed = [line.split()[0] for line in capsys.readouterr().out.splitlines()]
    assert listed == sorted(available())
    assert "trade_signals" in listed and "strategy_signals" in listed


def test_runs_a_job_into_a_new_folder(data_dir, scratch_dir):
    out = os.path.join(scratch_dir, "signals")
    env = dict(os.environ, PYSPARK_SUBMIT_ARGS="--master local[2] pyspark-shell")
    done = subprocess.run(
        [sys.executable, "-m", "pairtrend", "trade_signals", "--tables", f"{data_dir}/sf0.001",
         "--out", out], env=env, capture_output=True, text=True, timeout=600)
    assert done.returncode == 0, done.stderr[-2000:]
    assert any(name.endswith(".parquet") for name in os.listdir(out))
