"""Identity resolution, the per-person report and sampling against brute force."""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from basketry import jobs
from basketry.plans import orders as order_plans
from tests.oracle import duck

SCALES = ["mid", "odd"]


def _source(scale, mid_dir, odd_dir):
    return mid_dir if scale == "mid" else odd_dir


def _union_find_persons(path):
    rows = pq.read_table(path, columns=["id", "email"]).to_pylist()
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    by_email = defaultdict(list)
    for r in rows:
        if r["id"] is None:
            continue
        parent.setdefault(r["id"], r["id"])
        email = r["email"]
        if email is None:
            continue
        key = email.strip(" \t\n\r\f\v").lower()
        if "@" in key:
            by_email[key].append(r["id"])
    for ids in by_email.values():
        for other in ids[1:]:
            union(ids[0], other)
    comp = {i: find(i) for i in parent}
    sizes = Counter(comp.values())
    return {i: (c, sizes[c]) for i, c in comp.items()}


@pytest.mark.parametrize("scale", SCALES)
def test_identity_resolution_matches_union_find(spark, mid_dir, odd_dir, scale):
    src = _source(scale, mid_dir, odd_dir)
    want = _union_find_persons(os.path.join(src, "shoppers.parquet"))
    got = {r["customer_id"]: (r["person_id"], r["component_size"])
           for r in jobs.customer_identity_resolution(spark, src).collect()}
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_most_purchased_persons_matches_sql(spark, mid_dir, odd_dir, scale):
    src = _source(scale, mid_dir, odd_dir)
    persons = _union_find_persons(os.path.join(src, "shoppers.parquet"))
    con = duck(src)
    con.execute("CREATE TABLE persons (customer_id BIGINT, person_id BIGINT)")
    con.executemany("INSERT INTO persons VALUES (?, ?)",
                    [(k, v[0]) for k, v in persons.items()])
    want = con.execute("""
        SELECT p.person_id, COUNT(DISTINCT o.id) AS order_count,
               CAST(SUM(o.total_price_usd) AS DECIMAL(28,2)) AS total_spent
        FROM shoppers c JOIN order_headers o ON c.id = o.customer__id
        JOIN persons p ON p.customer_id = c.id
        WHERE o.cancelled_at IS NULL
        GROUP BY p.person_id
        ORDER BY order_count DESC, total_spent DESC NULLS LAST, person_id
        LIMIT 50""").fetchall()
    got = [tuple(r) for r in jobs.most_purchased_persons(spark, src).collect()]
    assert got == [tuple(r) for r in want]


@pytest.mark.parametrize("scale", SCALES)
def test_sample_is_reproducible_and_within_tolerance(spark, mid_dir, odd_dir, scale):
    src = _source(scale, mid_dir, odd_dir)
    first = jobs.sampled_orders_by_month(spark, src)
    rows = [tuple(r) for r in first.collect()]
    again = [tuple(r) for r in jobs.sampled_orders_by_month(spark, src).collect()]
    assert Counter(rows) == Counter(again)
    eligible = Counter(tuple(r) for r in duck(src).execute(
        "SELECT * FROM order_headers WHERE cancelled_at IS NULL").fetchall())
    kept = Counter(rows)
    for row, k in kept.items():
        assert row[3] is None
    per_month = Counter()
    kept_month = Counter()
    for (m, k) in duck(src).execute("""
            SELECT CAST(date_trunc('month', created_at AT TIME ZONE 'UTC') AS DATE), COUNT(*)
            FROM order_headers WHERE cancelled_at IS NULL GROUP BY 1""").fetchall():
        per_month[m] = k
    for r in first.selectExpr("trunc(to_date(created_at), 'month') AS m").collect():
        kept_month[r["m"]] += 1
    for m, eligible_rows in per_month.items():
        k = kept_month.get(m, 0)
        assert abs(k - 0.01 * eligible_rows) <= 4 * math.sqrt(0.01 * eligible_rows) + 1
    assert sum(eligible.values()) > 0


def test_sample_keeps_repeated_rows_independently(spark):
    # Made-up orders: one row repeated many times; copies are distinct physical rows.
    base = (1, 2, None, None, "2024-01-01 00:00:00", "2024-01-01 00:00:00", "web", None)
    schema = ("id BIGINT, customer__id BIGINT, total_price_usd DECIMAL(18,2), "
              "cancelled_at TIMESTAMP, created_at STRING, updated_at STRING, "
              "source_name STRING, note STRING")
    df = spark.createDataFrame([base] * 5000, schema).selectExpr(
        "id", "customer__id", "total_price_usd", "cancelled_at",
        "CAST(created_at AS TIMESTAMP) AS created_at", "CAST(updated_at AS TIMESTAMP) AS updated_at",
        "source_name", "note", "monotonically_increasing_id() AS _pos")
    kept = order_plans.sampled_orders_by_month(df, 0.5, 7, row_identity=["_pos"]).count()
    assert 0 < kept < 5000
    assert abs(kept - 2500) <= 4 * math.sqrt(2500) + 1
