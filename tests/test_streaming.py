"""Streaming jobs fed in several files, stopped and restarted, equal the batch jobs."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from basketry import jobs
from basketry.operators.versions import ORDER_COLUMNS
from basketry.plans import orders as order_plans
from basketry.sources.exports import read_export, read_stream_export
from basketry.streaming import aggregates, updates
from tests.oracle import assert_same_rows, duck


def _split(source_dir: str, table: str, parts: int, sort_by: str | None = None) -> str:
    """Copy one export into a folder of ``parts`` files, in arrival order."""
    data = pq.read_table(os.path.join(source_dir, f"{table}.parquet"))
    if sort_by:
        data = data.sort_by(sort_by)
    root = tempfile.mkdtemp(prefix="stream-src-")
    folder = os.path.join(root, f"{table}.parquet")
    os.makedirs(folder)
    step = -(-data.num_rows // parts)
    for i in range(parts):
        pq.write_table(data.slice(i * step, step), os.path.join(folder, f"part-{i:03d}.parquet"))
    return root


def _hide_after(root: str, table: str, keep: int) -> list[str]:
    """Move files beyond the first ``keep`` aside, to be delivered later."""
    folder = os.path.join(root, f"{table}.parquet")
    later = sorted(os.listdir(folder))[keep:]
    aside = os.path.join(root, "_later")
    os.makedirs(aside, exist_ok=True)
    for name in later:
        os.rename(os.path.join(folder, name), os.path.join(aside, name))
    return later


def _deliver(root: str, table: str, names: list[str]) -> None:
    for name in names:
        os.rename(os.path.join(root, "_later", name),
                  os.path.join(root, f"{table}.parquet", name))


def _run_twice(start, root: str, table: str, keep: int):
    """Run the stream on the first files, stop, deliver the rest, restart."""
    later = _hide_after(root, table, keep)
    start().awaitTermination()
    _deliver(root, table, later)
    start().awaitTermination()


@pytest.fixture()
def paths(tmp_path):
    return str(tmp_path / "out"), str(tmp_path / "checkpoint")


def test_orders_per_hour_stream(spark, mid_dir, paths):
    out, ck = paths
    root = _split(mid_dir, "order_headers", 6)
    _run_twice(lambda: aggregates.start_orders_per_hour(
        read_stream_export(spark, root, "order_headers", max_files_per_trigger=1), out, ck),
        root, "order_headers", 3)
    assert_same_rows(aggregates.read_latest_snapshot(spark, out), duck(mid_dir),
                     aggregates.STREAM_ORDERS_PER_HOUR_SQL)


def test_dedup_stream(spark, odd_dir, paths):
    out, ck = paths
    root = _split(odd_dir, "order_headers", 5)
    _run_twice(lambda: aggregates.start_dedup_order_rows(
        read_stream_export(spark, root, "order_headers", max_files_per_trigger=2), out, ck),
        root, "order_headers", 2)
    assert_same_rows(spark.read.parquet(out), duck(odd_dir),
                     aggregates.STREAM_DEDUP_ORDER_ROWS_SQL)


def test_revenue_stream(spark, odd_dir, paths):
    out, ck = paths
    root = _split(odd_dir, "order_lines", 4)
    orders = read_export(spark, odd_dir, "order_headers")
    _run_twice(lambda: aggregates.start_revenue_by_category(
        read_stream_export(spark, root, "order_lines", max_files_per_trigger=1), orders, out, ck),
        root, "order_lines", 2)
    assert_same_rows(aggregates.read_latest_snapshot(spark, out), duck(odd_dir),
                     aggregates.STREAM_REVENUE_BY_CATEGORY_SQL)


def test_watermarked_stream_drops_only_late_rows(spark, mid_dir, paths):
    out, ck = paths
    root = _split(mid_dir, "order_headers", 8)
    _run_twice(lambda: aggregates.start_orders_per_hour_watermarked(
        read_stream_export(spark, root, "order_headers", max_files_per_trigger=1), out, ck,
        delay="1 day"), root, "order_headers", 4)
    got = {r["window_start"]: r["orders"] for r in spark.read.parquet(out).collect()}
    exact = {r["window_start"]: r["orders"]
             for r in aggregates.hourly_orders(read_export(spark, mid_dir, "order_headers"))
             .collect()}
    assert got
    for hour, n in got.items():
        assert 0 < n <= exact[hour]
    assert sum(got.values()) >= 0.9 * sum(exact[h] for h in got)


def test_apply_updates_stream(spark, odd_dir, paths):
    out, ck = paths
    root = _split(odd_dir, "order_updates", 6)
    orders = read_export(spark, odd_dir, "order_headers")
    updates.initialise_orders_table(orders, out)
    _run_twice(lambda: updates.start_apply_order_updates(
        read_stream_export(spark, root, "order_updates", max_files_per_trigger=1), out, ck,
        merge_every=2), root, "order_updates", 3)
    assert_same_rows(updates.read_orders_table(spark, out), duck(odd_dir),
                     order_plans.APPLY_ORDER_UPDATES_SQL)


def test_apply_updates_replay_is_a_no_op(spark, odd_dir, tmp_path):
    orders = read_export(spark, odd_dir, "order_headers")
    changes = read_export(spark, odd_dir, "order_updates")
    table = str(tmp_path / "orders")
    updates.initialise_orders_table(orders, table)
    apply = updates.apply_batch(table, merge_every=2)
    apply(changes, 0)
    first = sorted(tuple(r) for r in updates.read_orders_table(spark, table).collect())
    apply(changes, 0)
    apply(changes.limit(50), 1)
    again = sorted(tuple(r) for r in updates.read_orders_table(spark, table).collect())
    assert first == again
    batch = order_plans.apply_order_updates(orders, changes).select(*ORDER_COLUMNS)
    assert sorted(tuple(r) for r in batch.collect()) == first


def test_a_stopped_write_loses_no_order(spark, odd_dir, tmp_path, monkeypatch):
    orders, changes = (read_export(spark, odd_dir, name) for name in ("order_headers", "order_updates"))
    table = str(tmp_path / "orders")
    updates.initialise_orders_table(orders, table)
    early, late = changes.filter("change_seq % 2 = 0"), changes.filter("change_seq % 2 = 1")
    apply = updates.apply_batch(table, merge_every=2)
    apply(late, 0)
    before = sorted(map(str, updates.read_orders_table(spark, table).collect()))
    # Files of a second batch that never ended: its write left no mark of success.
    early.write.parquet(f"{table}/changes/000000000001-stopped")
    os.remove(f"{table}/changes/000000000001-stopped/_SUCCESS")
    assert sorted(map(str, updates.read_orders_table(spark, table).collect())) == before
    apply(early, 1)
    assert_same_rows(updates.read_orders_table(spark, table), duck(odd_dir),
                     order_plans.APPLY_ORDER_UPDATES_SQL)


def test_jobs_go_on_where_they_stopped(spark, odd_dir, tmp_path):
    root, progress = _split(odd_dir, "order_updates", 4), str(tmp_path / "progress")
    os.symlink(os.path.join(odd_dir, "order_headers.parquet"), os.path.join(root, "order_headers.parquet"))
    later = _hide_after(root, "order_updates", 3)
    jobs.stream_apply_order_updates(spark, root, progress)
    _deliver(root, "order_updates", later)
    assert_same_rows(jobs.stream_apply_order_updates(spark, root, progress), duck(odd_dir),
                     order_plans.APPLY_ORDER_UPDATES_SQL)
    stored = f"{progress}/apply-order-updates/output/changes"
    first, second = (spark.read.parquet(f"{stored}/{name}") for name in sorted(os.listdir(stored)))
    new = spark.read.parquet(os.path.join(root, "order_updates.parquet", later[0]))
    assert second.count() == new.filter("id is not null").select("id").distinct().count() < first.count()
