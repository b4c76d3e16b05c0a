"""Figures kept up to date from changes, erasure of customers, and arranged tables."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from basketry.plans import erasure, maintenance, reach, restatement
from basketry.sources import catalog
from basketry.sources.exports import read_export


def rows(df):
    return sorted(map(repr, df.collect()))


def test_restated_revenue_does_not_depend_on_the_parts(spark, odd_dir):
    items, orders, feed = (read_export(spark, odd_dir, name)
                           for name in ("order_lines", "order_headers", "order_updates"))
    found = []
    for parts in (1, 4):
        restatement.start_totals(spark, items, orders, "totals")
        for part in restatement.parts_in_order(feed, parts):
            restatement.correct_totals(spark, items, part, "totals")
        found.append(rows(restatement.restated_revenue(spark, "totals")))
    # Repeated and older parts change nothing, as after a stopped run.
    for part in list(restatement.parts_in_order(feed, 3))[:2]:
        restatement.correct_totals(spark, items, part, "totals")
    found.append(rows(restatement.restated_revenue(spark, "totals")))
    assert found[0] == found[1] == found[2]
    assert any("revenue_change=Decimal('0" not in row for row in found[0])


def test_distinct_customers_of_random_ranges(spark, mid_dir):
    orders = read_export(spark, mid_dir, "order_headers")
    late = F.pmod(F.xxhash64("id"), F.lit(3)) == 0
    reach.start_days(spark, orders.filter(~late), "reach")
    for _ in range(2):  # the second time, all of them are known
        reach.add_orders(spark, orders.filter(F.coalesce(late, F.lit(True))), "reach")
    rng = random.Random(4)
    days = [dt.date(2022, 12, 20) + dt.timedelta(days=rng.randrange(760)) for _ in range(40)]
    ranges = [(a, b) for a, b in zip(days, days[1:])]
    known = [(row["customer__id"], row["created_at"].date()) for row in orders.filter(
        "cancelled_at is null and customer__id is not null").select("customer__id", "created_at").collect()]
    found = reach.distinct_customers(spark, "reach", spark.createDataFrame(ranges, "from_day date, to_day date"))
    assert {(r[0], r[1]): r[2] for r in found.collect()} == {
        (a, b): len({c for c, day in known if a <= day <= b}) for a, b in ranges}


def stored_text(root):
    """All stored rows below a folder, read file by file."""
    import pyarrow.parquet as pq
    for folder, _, names in os.walk(root):
        for name in names:
            if name.endswith(".parquet") and "/_commits" not in folder:
                yield from pq.read_table(os.path.join(folder, name), partitioning=None).to_pylist()


@pytest.fixture
def no_broadcast(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_arranged_tables_join_without_exchange(spark, odd_dir, no_broadcast):
    exports = {"customers": "shoppers", "orders": "order_headers", "items": "order_lines"}
    for table, export in list(exports.items()) * 2:
        catalog.replace_table(read_export(spark, odd_dir, export), "arranged", table)
    for _ in range(2):
        maintenance.arrange_tables(spark, "arranged", buckets=4)
        for table, export in exports.items():
            assert rows(spark.table(f"arranged.{table}")) == rows(read_export(spark, odd_dir, export))
    folders = os.listdir(catalog.ensure_database(spark, "arranged").replace("file:", "") + "/_snapshots/items")
    assert len(folders) == 1
    joined = spark.table("arranged.items").join(spark.table("arranged.orders").withColumnRenamed(
        "id", "order_key"), F.col("order_id") == F.col("order_key"))
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Exchange" not in plan
    # A later plain load takes the arrangement away again, and readers notice.
    catalog.replace_table(read_export(spark, odd_dir, "order_lines"), "arranged", "items")
    assert spark.table("arranged.items").filter("order_id is not null").groupBy("order_id").count().count() == \
        read_export(spark, odd_dir, "order_lines").select("order_id").dropna().distinct().count()


def test_buckets_grow_with_the_tables(spark, odd_dir, monkeypatch):
    small, large = (read_export(spark, odd_dir, name) for name in ("shoppers", "order_lines"))
    assert catalog.buckets_for(small, large) == 8
    monkeypatch.setattr(catalog, "BUCKET_BYTES", 100)
    assert catalog.buckets_for(small, large) >= catalog.buckets_for(large) > 8


def test_corrections_do_not_move_the_order_lines(spark, odd_dir, no_broadcast):
    items, orders = (read_export(spark, odd_dir, name) for name in ("order_lines", "order_headers"))
    lines = restatement.arrange_lines(spark, items, "arranged_totals")
    assert lines.count() == items.filter("order_id is not null").count()
    changed = orders.groupBy(F.col("id").alias("order_id")).agg(F.max("updated_at"))
    plan = lines.join(changed, "order_id")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
