"""Each report, load and cleaning view publishes itself and keeps its row count and first rows."""

from __future__ import annotations

import json

import pytest

from basketry import jobs


@pytest.mark.parametrize("table", ["customers", "orders", "items"])
def test_loads_keep_count_and_preview(spark, small_dir, table):
    _check_report(spark, table, getattr(jobs, f"ingest_{table}")(spark, small_dir))


def _check_report(spark, name, rows):
    kept = spark.table("shop_runs.run_reports").filter(f"dataset = '{name}'").orderBy("reported_at").collect()[-1]
    assert kept["row_count"] == rows.count()
    assert len(kept["preview"]) == min(10, kept["row_count"])
    assert set(json.loads(kept["preview"][0])) == set(rows.columns)
