"""Sales analytics agree with direct DuckDB SQL."""

from __future__ import annotations

import pytest

from basketry import jobs
from basketry.plans import sales
from tests.oracle import assert_same_rows, duck

CASES = [
    (jobs.daily_revenue, sales.DAILY_REVENUE_SQL),
    (jobs.monthly_revenue_by_category, sales.MONTHLY_REVENUE_BY_CATEGORY_SQL),
    (jobs.top_categories_per_month, sales.TOP_CATEGORIES_PER_MONTH_SQL),
    (jobs.rolling_7day_revenue_by_category, sales.ROLLING_7DAY_REVENUE_BY_CATEGORY_SQL),
    (jobs.net_revenue_by_category, sales.NET_REVENUE_BY_CATEGORY_SQL),
    (jobs.cancelled_revenue_by_category, sales.CANCELLED_REVENUE_BY_CATEGORY_SQL),
    (jobs.gift_card_sales_by_month, sales.GIFT_CARD_SALES_BY_MONTH_SQL),
    (jobs.refund_lines_by_category, sales.REFUND_LINES_BY_CATEGORY_SQL),
    (jobs.revenue_by_channel, sales.REVENUE_BY_CHANNEL_SQL),
    (jobs.cancellation_rate_by_month, sales.CANCELLATION_RATE_BY_MONTH_SQL),
    (jobs.revenue_by_country, sales.REVENUE_BY_COUNTRY_SQL),
    (jobs.revenue_by_customer_tag, sales.REVENUE_BY_CUSTOMER_TAG_SQL),
    (jobs.revenue_subtotals_by_category, sales.REVENUE_SUBTOTALS_BY_CATEGORY_SQL),
    (jobs.price_outliers_by_category, sales.PRICE_OUTLIERS_BY_CATEGORY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["mid", "odd"])
def test_matches_duckdb(spark, mid_dir, odd_dir, scale, job, sql):
    source = mid_dir if scale == "mid" else odd_dir
    assert_same_rows(job(spark, source), duck(source), sql)
