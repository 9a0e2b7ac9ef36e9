"""The command line runs a job end to end in its own process."""

import os
import subprocess
import sys

from table_folders import tables

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def _run(*args, timeout=600):
    env = dict(os.environ, PYTHONPATH=ROOT)
    return subprocess.run(
        [sys.executable, "-m", "surgeplane", *args], capture_output=True, text=True, timeout=timeout, env=env
    )


def test_list():
    out = _run("list")
    assert out.returncode == 0
    assert "history_area_rates" in out.stdout and "rates" in out.stdout


def test_run_writes_result(spark, tmp_path):
    target = str(tmp_path / "rates")
    out = _run("run", "history_area_rates", "--tables", tables("sf0.001"), "--out", target, "--master", "local[2]")
    assert out.returncode == 0, out.stderr[-2000:]
    written = {r["area"] for r in spark.read.parquet(target).collect()}
    assert written <= {"JAKARTA", "BANDUNG", "SURABAYA"} and written


def test_two_runs_append_to_one_log(spark, tmp_path):
    log = str(tmp_path / "rate_feed.parquet")
    for run in ("first", "second"):
        out = _run(
            "run", "publish_rates", "--tables", tables("sf0.001"), "--out", str(tmp_path / run), "--keep", log, "--master", "local[2]"
        )
        assert out.returncode == 0, out.stderr[-2000:]
    places = spark.read.parquet(log).select("log_partition", "log_offset")
    assert places.count() == places.distinct().count() == 2 * spark.read.parquet(str(tmp_path / "first")).count()
    assert _run("run", "surge_rate", "--tables", "x", "--out", "y", "--keep", log).returncode != 0
