"""Snapshot tables: replaced not appended, unchanged by a failed load."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from basketry import jobs
from basketry.sources import catalog
from basketry.sources.exports import read_export


def test_ingest_twice_replaces(spark, small_dir):
    first = jobs.ingest_orders(spark, small_dir).count()
    second = jobs.ingest_orders(spark, small_dir).count()
    expected = read_export(spark, small_dir, "order_headers").count()
    assert first == second == expected
    assert spark.table("shop.orders").count() == expected


def test_failed_load_keeps_previous_snapshot(spark, small_dir):
    items = read_export(spark, small_dir, "order_lines")
    good = catalog.replace_table(items, "catalog_checks", "items")
    snapshots = os.path.dirname(good.location.replace("file:", ""))
    before = set(os.listdir(snapshots))
    poison = items.agg(F.max("id")).first()[0]
    broken = items.repartition(4).withColumn(
        "id", F.when(F.col("id") == poison, F.raise_error(F.lit("load stopped")))
               .otherwise(F.col("id")))
    with pytest.raises(Exception):
        catalog.replace_table(broken, "catalog_checks", "items")
    assert spark.table("catalog_checks.items").count() == good.row_count
    assert set(os.listdir(snapshots)) == before


def test_schema_change_recreates_table(spark, small_dir):
    items = read_export(spark, small_dir, "order_lines")
    catalog.replace_table(items, "catalog_checks", "wide")
    narrow = items.select("id", "sku")
    published = catalog.replace_table(narrow, "catalog_checks", "wide")
    table = spark.table("catalog_checks.wide")
    assert table.columns == ["id", "sku"]
    assert table.count() == published.row_count
