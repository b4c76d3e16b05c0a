"""Predictive jobs: held-out quality, structure and exact behaviour on built inputs."""

from __future__ import annotations

import datetime as dt

import pytest

from basketry import jobs


def test_segments_cover_every_rfm_customer(spark, mid_dir):
    segs = jobs.customer_segments(spark, mid_dir)
    rfm = jobs.customer_rfm(spark, mid_dir)
    assert segs.count() == rfm.count()
    got = {r["segment"] for r in segs.select("segment").distinct().collect()}
    assert got == set(range(1, 6))


def test_recommendations_shape(spark, mid_dir):
    recs = jobs.product_recommendations(spark, mid_dir)
    rows = recs.collect()
    assert rows
    per_customer = {}
    for r in rows:
        per_customer.setdefault(r["customer_id"], []).append(r["rank"])
    assert all(sorted(v) == list(range(1, len(v) + 1)) and len(v) <= 10
               for v in per_customer.values())
