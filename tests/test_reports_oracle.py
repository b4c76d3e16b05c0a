"""The reports and the datasets under them agree with direct DuckDB SQL."""

from __future__ import annotations

import pytest

from basketry import jobs
from basketry.plans import reports
from tests.oracle import assert_same_rows, duck

CASES = [
    (jobs.top_selling_items, reports.TOP_SELLING_ITEMS_SQL, True),
    (jobs.most_purchased_customers, reports.MOST_PURCHASED_CUSTOMERS_SQL, True),
    (jobs.total_revenue_by_category, reports.TOTAL_REVENUE_BY_CATEGORY_SQL, True),
    (jobs.top_selling_items_cleaned, reports.TOP_SELLING_ITEMS_CLEANED_SQL, True),
    (jobs.most_purchased_customers_cleaned, reports.MOST_PURCHASED_CUSTOMERS_CLEANED_SQL, True),
    (jobs.total_revenue_by_category_cleaned, reports.TOTAL_REVENUE_BY_CATEGORY_CLEANED_SQL, True),
    (jobs.item_sales, reports.ITEM_SALES_SQL, False),
    (jobs.customer_purchases, reports.CUSTOMER_PURCHASES_SQL, False),
    (jobs.order_line_revenue, reports.ORDER_LINE_REVENUE_SQL, False),
    (jobs.customer_orders, reports.CUSTOMER_ORDERS_SQL, False),
    (jobs.active_orders, reports.ACTIVE_ORDERS_SQL, False),
    (jobs.cleaned_orders, reports.CLEANED_ORDERS_SQL, False),
    (jobs.cleaned_items, reports.CLEANED_ITEMS_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["mid", "odd"])
def test_matches_duckdb(spark, mid_dir, odd_dir, scale, job, sql, ordered):
    source = mid_dir if scale == "mid" else odd_dir
    assert_same_rows(job(spark, source), duck(source), sql, ordered=ordered)
