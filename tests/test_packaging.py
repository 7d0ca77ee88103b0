"""Pandas UDFs run even where Python workers cannot import the package."""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile

from tests.conftest import data_root

SCRIPT = """
import sys
sys.path.insert(0, {repo!r})
from pyspark.sql import SparkSession
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
         .config("spark.ui.showConsoleProgress", "false").getOrCreate())
from panelcast.plans import workload
row = workload.price_regression(spark, {root!r}).first()
assert row.n > 0 and row.p_value is not None
print("ok")
"""


def test_udf_query_runs_from_another_folder():
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    root = os.path.join(data_root(), "sf0.001")
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run(
        [sys.executable, "-c", SCRIPT.format(repo=repo, root=root)],
        cwd=tempfile.mkdtemp(prefix="panelcast-elsewhere-"),
        env=env,
        capture_output=True,
        text=True,
        timeout=600,
    )
    assert done.returncode == 0, done.stderr[-2000:]
    assert done.stdout.strip().endswith("ok")
