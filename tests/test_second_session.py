"""Refreshes in several sessions that share one warehouse but no catalog."""

from __future__ import annotations

import os
import subprocess
import sys

RUN = """
import sys
from pyspark.sql import SparkSession
from basketry import jobs
spark = (SparkSession.builder.master("local[4]").config("spark.ui.enabled", "false")
         .config("spark.sql.shuffle.partitions", "4")
         .config("spark.sql.warehouse.dir", sys.argv[1] + "/warehouse")
         .config("spark.checkpoint.dir", sys.argv[1] + "/checkpoints").getOrCreate())
jobs.refresh_all(spark, sys.argv[2])
jobs.refresh_all_cleaned(spark, sys.argv[2])
jobs.rebuild_with_upstream(spark, sys.argv[2])
print("reports:", spark.table("shop_runs.run_reports").count())
"""


def test_refreshes_run_again_in_a_new_session(tmp_path, small_dir):
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    for stored in (23, 46):
        run = subprocess.run([sys.executable, "-c", RUN, str(tmp_path), small_dir], cwd=root,
                             capture_output=True, text=True, timeout=600)
        assert f"reports: {stored}" in run.stdout, run.stderr[-2000:]
