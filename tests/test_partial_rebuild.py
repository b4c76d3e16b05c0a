"""Rebuilding one dataset with what it depends on, and the reports kept of each run."""

from __future__ import annotations

import pytest

from basketry import jobs
from basketry.plans import refresh
from basketry.sources.exports import read_export


def _exports(spark, source_dir):
    return [read_export(spark, source_dir, name)
            for name in ("shoppers", "order_headers", "order_lines")]


def test_other_datasets_stay(spark, small_dir):
    customers, orders, items = _exports(spark, small_dir)
    full = refresh.refresh_all(spark, customers, orders, items, database="partial")
    part = refresh.refresh_all(spark, customers.limit(0), orders, items.limit(0),
                               database="partial", only="most_purchased_customers")
    assert set(part.row_counts) == {"customers", "orders", "cleaned_customers", "cleaned_orders",
                                    "most_purchased_customers"}
    assert part.row_counts["cleaned_customers"] == 0
    assert spark.table("partial.items").count() == full.row_counts["items"] > 0


def test_unknown_dataset_changes_nothing(spark, small_dir):
    with pytest.raises(ValueError, match="unknown dataset"):
        refresh.refresh_all(spark, *_exports(spark, small_dir), database="never_made", only="sales")
    assert not spark.catalog.databaseExists("never_made")


def test_counts_and_previews_can_be_read_later(spark, small_dir):
    summary = {r["dataset"]: r["row_count"]
               for r in jobs.rebuild_with_upstream(spark, small_dir, "cleaned_items").collect()}
    assert set(summary) == {"items", "cleaned_items"}
    stored = spark.table("shop_runs.run_reports").orderBy("reported_at").collect()[-2:]
    assert {r["dataset"]: r["row_count"] for r in stored} == summary
    assert all(len(r["preview"]) == min(10, r["row_count"]) for r in stored)
