"""Calendar buckets are UTC whatever the session time zone."""

from __future__ import annotations

import pytest

from basketry import jobs
from basketry.plans import sales
from basketry.streaming import aggregates
from tests.oracle import assert_same_rows, duck


@pytest.mark.parametrize("zone", ["America/New_York", "Asia/Kolkata"])
def test_daily_and_monthly_buckets_ignore_session_zone(spark, mid_dir, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        con = duck(mid_dir)
        assert_same_rows(jobs.daily_revenue(spark, mid_dir), con, sales.DAILY_REVENUE_SQL)
        assert_same_rows(jobs.monthly_revenue_by_category(spark, mid_dir), con,
                         sales.MONTHLY_REVENUE_BY_CATEGORY_SQL)
        hourly = aggregates.hourly_orders(jobs.active_orders(spark, mid_dir))
        assert_same_rows(hourly, con, aggregates.STREAM_ORDERS_PER_HOUR_SQL)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
