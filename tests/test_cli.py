"""The nightly command: success writes every output; a failure exits 1 and publishes no snapshot."""

from __future__ import annotations

import os
import shutil
import subprocess
import sys

from tests.conftest import data_dir

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def _run(args, cwd):
    env = dict(os.environ, PYTHONPATH=ROOT)
    return subprocess.run([sys.executable, "-m", "claimlens.cli", *args], cwd=cwd, env=env,
                          capture_output=True, text=True, timeout=600)


def test_cli_success_and_failure(scratch):
    for table, folder in (("cities", "cities"), ("prescriber_claims", "claims")):
        os.makedirs(os.path.join(scratch, folder))
        shutil.copy(os.path.join(data_dir("sf0.001"), f"{table}.parquet"),
                    os.path.join(scratch, folder, "part-0.parquet"))
    common = ["--output", os.path.join(scratch, "out"), "--jdbc-driver", "org.apache.derby.jdbc.EmbeddedDriver",
              "--run-ts", "2024-05-06T07:08:09"]
    ok = _run(["--cities", os.path.join(scratch, "cities"), "--claims", os.path.join(scratch, "claims"),
               "--snapshots", os.path.join(scratch, "snap"), "--database", "cli_ok",
               "--database-location", os.path.join(scratch, "wh", "cli_ok.db"),
               "--jdbc-url", "jdbc:derby:memory:cli_ok;create=true", *common], scratch)
    assert ok.returncode == 0, ok.stderr[-2000:]
    for report in ("city_report", "top_prescribers"):
        assert os.path.exists(os.path.join(scratch, "snap", report, "2024-05-06-07-08-09", "_SUCCESS"))
    failed = _run(["--cities", os.path.join(scratch, "missing"), "--claims", os.path.join(scratch, "claims"),
                   "--snapshots", os.path.join(scratch, "snap2"), "--database", "cli_bad",
                   "--jdbc-url", "jdbc:derby:memory:cli_bad;create=true", *common], scratch)
    assert failed.returncode == 1
    assert not os.path.exists(os.path.join(scratch, "snap2"))


def test_cli_reads_csv_input_folders(spark, scratch):
    src = data_dir("sf0.001")
    for table, folder in (("cities", "cities"), ("prescriber_claims", "claims")):
        df = spark.read.parquet(os.path.join(src, f"{table}.parquet"))
        # Reversed column order: the run must bind CSV columns by header name.
        df.select(*reversed(df.columns)).write.option("header", True).csv(os.path.join(scratch, folder))
    ok = _run(["--cities", os.path.join(scratch, "cities"), "--claims", os.path.join(scratch, "claims"),
               "--output", os.path.join(scratch, "out"), "--snapshots", os.path.join(scratch, "snap"),
               "--database", "cli_csv", "--database-location", os.path.join(scratch, "wh", "cli_csv.db"),
               "--jdbc-url", "jdbc:derby:memory:cli_csv;create=true",
               "--jdbc-driver", "org.apache.derby.jdbc.EmbeddedDriver", "--run-ts", "2024-05-06T07:08:09"], scratch)
    assert ok.returncode == 0, ok.stderr[-2000:]
    assert os.path.exists(os.path.join(scratch, "snap", "city_report", "2024-05-06-07-08-09", "_SUCCESS"))
