"""Tables that jobs store on their way."""

from __future__ import annotations

import os
import subprocess
import sys

import pytest

SHUFFLES_LEFT = """
import sys, time
from pathlib import Path
from pyspark.sql import SparkSession, functions as F
from panelcast import session

folder = Path(sys.argv[2])
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "2")
         .config("spark.local.dir", str(folder / "local")).config("spark.checkpoint.dir", str(folder / "shared")).getOrCreate())
before = spark.conf.get(session.CLEANUP) if hasattr(session, "CLEANUP") else None
kept = getattr(session, sys.argv[1])(spark.range(1000).groupBy((F.col("id") % 100).alias("k")).count())
for _ in range(50):
    left = list((folder / "local").rglob("shuffle_*.data"))
    if not left:
        break
    time.sleep(0.1)
assert kept.count() == 100 and kept.agg(F.sum("count")).first()[0] == 1000
assert before is None or spark.conf.get(session.CLEANUP) == before
print("left:", len(left))
"""


@pytest.mark.parametrize("how", ["stable", "stored"])
def test_a_stored_table_leaves_no_shuffle_files(how, tmp_path):
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    found = subprocess.run([sys.executable, "-c", SHUFFLES_LEFT, how, str(tmp_path)], capture_output=True, text=True, cwd=root, timeout=120)
    assert "left: 0" in found.stdout, found.stderr[-2000:]
