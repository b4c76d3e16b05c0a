"""Comparing and checking new exports, and handing out a customer's data."""

from __future__ import annotations

import json
import os
from collections import Counter

from basketry.plans import deliveries, refresh
from basketry.sources.exports import read_export

ORDERS = "order_id long, customer__id long, total_price_usd decimal(18,2), cancelled_at timestamp"


def test_changes_between_two_exports(spark):
    stored = spark.createDataFrame([(1, 5, None, None), (2, None, None, None), (3, 5, None, None)], ORDERS)
    new = spark.createDataFrame([(2, 7, None, None), (3, 5, None, None), (4, None, None, None)], ORDERS)

    def changes(a, b):
        return {tuple(map(str, row)) for row in deliveries.export_changes(a, b).collect()}

    assert changes(stored, new) == {
        ("1", "removed", "[]"), ("2", "changed", "['customer__id']"), ("4", "added", "[]")}
    assert changes(new, stored) == {
        ("1", "added", "[]"), ("2", "changed", "['customer__id']"), ("4", "removed", "[]")}
    assert changes(new, new) == set()


def test_a_bad_delivery_changes_nothing(spark, small_dir):
    exports = [read_export(spark, small_dir, name) for name in ("shoppers", "order_headers", "order_lines")]
    nothing = exports[2].limit(0)
    first = deliveries.checked_refresh(spark, *exports[:2], nothing, "deliveries").collect()
    assert [(r["published"], r["stored_rows"]) for r in first] == [(False, 0)] * 3
    good = deliveries.checked_refresh(spark, *exports, "deliveries").collect()
    assert [r["stored_rows"] for r in good] == [rows.count() for rows in exports]
    before = {d.name: Counter(map(str, spark.table(f"deliveries.{d.name}").collect())) for d in refresh.DATASETS}
    bad = deliveries.checked_refresh(spark, exports[0], exports[1].limit(5), nothing, "deliveries").collect()
    assert [(r["dataset"], r["passed"], r["published"]) for r in bad] == [
        ("customers", True, False), ("orders", True, False), ("items", False, False)]
    assert [r["stored_rows"] for r in bad] == [r["stored_rows"] for r in good]
    assert before == {d.name: Counter(map(str, spark.table(f"deliveries.{d.name}").collect()))
                      for d in refresh.DATASETS}
