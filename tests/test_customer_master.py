"""Master records equal a plain merge of each person's rows."""

from __future__ import annotations

from collections import defaultdict

from basketry import jobs
from basketry.sources.exports import read_export


def _latest(rows, field, usable, form=lambda value: value):
    found = [(-r["created_at"].timestamp(), form(r[field])) for r in rows if usable(r[field])]
    return min(found)[1] if found else None


def test_matches_plain_merge(spark, odd_dir):
    person = {r["customer_id"]: r["person_id"]
              for r in jobs.customer_identity_resolution(spark, odd_dir).collect()}
    groups = defaultdict(list)
    for row in read_export(spark, odd_dir, "shoppers").collect():
        if row["id"] is not None:
            groups[person[row["id"]]].append(row)
    want = {key: (
        key, sorted({r["id"] for r in rows}),
        _latest(rows, "email", lambda v: v and "@" in v, lambda v: v.strip().lower()),
        _latest(rows, "country", lambda v: v is not None),
        _latest(rows, "accepts_marketing", lambda v: v is not None),
        sorted({t.strip().lower() for r in rows for t in r["tags"] or [] if t and t.strip()}),
        min(r["created_at"] for r in rows)) for key, rows in groups.items()}
    got = {r["person_id"]: tuple(r) for r in jobs.customer_master(spark, odd_dir).collect()}
    assert got == want


def test_merged_orders_and_quarantine_are_stored(spark, odd_dir):
    merged = jobs.apply_order_updates(spark, odd_dir)
    assert spark.table("shop.orders").exceptAll(merged).count() == 0
    assert jobs.apply_order_updates(spark, odd_dir).exceptAll(merged).count() == 0
    bad = jobs.quarantine_bad_landing_rows(spark, odd_dir)
    assert spark.table("shop.quarantined_lines").count() == bad.count() > 0
