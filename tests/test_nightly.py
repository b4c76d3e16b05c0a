"""Nightly runs: whatever step a run stops at, the next one ends like a clean run."""

from __future__ import annotations

import pytest

from basketry import jobs
from basketry.plans import nightly, orders, refresh
from basketry.sources import catalog, commits
from basketry.sources.exports import read_export
from tests.oracle import assert_same_rows, duck

TABLES = ("customers", "orders", "items", "quarantined_lines", "loaded_files", "applied_changes",
          "total_revenue_by_category")


@pytest.fixture(scope="module")
def inputs(spark, small_dir):
    return {name: read_export(spark, small_dir, name)
            for name in ("shoppers", "order_headers", "order_lines", "landing_files", "order_updates")}


def start(spark, inputs, database):
    nightly.load_exports(spark, inputs["shoppers"], inputs["order_headers"], inputs["order_lines"], database)


def run(spark, inputs, database):
    return nightly.nightly_refresh(spark, inputs["landing_files"], inputs["order_updates"], database)


def contents(spark, database):
    return {name: sorted(map(repr, spark.table(f"{database}.{name}").drop("load").collect()))
            for name in TABLES}


@pytest.fixture(scope="module")
def clean(spark, inputs):
    start(spark, inputs, "nightly_clean")
    counts = run(spark, inputs, "nightly_clean").row_counts
    return counts, contents(spark, "nightly_clean")


def test_second_run_changes_nothing(spark, inputs, clean):
    run(spark, inputs, "nightly_clean")
    assert contents(spark, "nightly_clean") == clean[1]


def test_new_files_and_changes_in_several_runs(spark, inputs, clean):
    start(spark, inputs, "nightly_parts")
    files, feed = inputs["landing_files"], inputs["order_updates"]
    middle = feed.approxQuantile("change_seq", [0.5], 0.1)[0]
    early = files.filter("crc32(file_name) % 2 = 0")
    nightly.nightly_refresh(spark, early, feed.filter(feed["change_seq"] <= middle), "nightly_parts")
    run(spark, inputs, "nightly_parts")
    assert contents(spark, "nightly_parts") == clean[1]


@pytest.mark.parametrize("module,step", [
    (catalog, "write_snapshot"), (commits, "store"), (commits, "recover"), (refresh, "publish_derived")])
def test_stopped_run_can_be_repeated(spark, inputs, clean, monkeypatch, module, step):
    database = f"nightly_{step}"
    start(spark, inputs, database)
    real, calls = getattr(module, step), []

    def stops_later(*args, **kwargs):
        calls.append(step)
        # The second call writes the second of several tables, or first shows what was committed.
        if len(calls) == (1 if step in ("store", "publish_derived") else 2):
            raise RuntimeError("stopped")
        return real(*args, **kwargs)

    with monkeypatch.context() as patched:
        patched.setattr(module, step, stops_later)
        with pytest.raises(RuntimeError, match="stopped"):
            run(spark, inputs, database)
    run(spark, inputs, database)
    assert contents(spark, database) == clean[1]


def test_without_landed_files_equals_revenue_after_changes(spark, mid_dir):
    tables = [read_export(spark, mid_dir, name) for name in ("shoppers", "order_headers", "order_lines")]
    nightly.load_exports(spark, *tables, "nightly_no_files")
    nightly.nightly_refresh(spark, read_export(spark, mid_dir, "landing_files").limit(0),
                            read_export(spark, mid_dir, "order_updates"), "nightly_no_files")
    assert_same_rows(spark.table("nightly_no_files.total_revenue_by_category"), duck(mid_dir),
                     orders.REPORTS_AFTER_ORDER_UPDATES_SQL)


def test_job_returns_revenue_in_order(spark, small_dir):
    revenue = [row["total_revenue"] for row in jobs.nightly_refresh(spark, small_dir).collect()]
    known = [value for value in revenue if value is not None]
    assert known == sorted(known, reverse=True) and revenue[:len(known)] == known
