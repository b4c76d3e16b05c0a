"""Physical-plan shape and laws the reports must obey."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from basketry import jobs
from basketry.operators import cleaning, versions
from basketry.plans import reports, sales
from basketry.sources.exports import read_export


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _computed(spark, source, job):
    """A job's computation. The reports' own jobs return rows that are already computed."""
    customers, orders, items = _frames(spark, source)
    return {jobs.top_selling_items: lambda: reports.top_selling_items(items, orders),
            jobs.most_purchased_customers: lambda: reports.most_purchased_customers(customers, orders),
            jobs.total_revenue_by_category: lambda: reports.total_revenue_by_category(items, orders),
            }.get(job, lambda: job(spark, source))()


@pytest.mark.parametrize("job", [jobs.top_selling_items, jobs.most_purchased_customers])
def test_top_reports_use_bounded_top_k(spark, mid_dir, job):
    plan = _plan(_computed(spark, mid_dir, job))
    assert "TakeOrderedAndProject" in plan


@pytest.mark.parametrize("job", [jobs.top_selling_items, jobs.most_purchased_customers,
                                 jobs.total_revenue_by_category, jobs.daily_revenue,
                                 jobs.running_spend_per_customer, jobs.revenue_by_country,
                                 jobs.latest_order_versions])
def test_no_python_udf_or_cartesian_product(spark, mid_dir, job):
    plan = _plan(_computed(spark, mid_dir, job))
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                      "BroadcastNestedLoopJoin"):
        assert forbidden not in plan


def test_filters_and_columns_reach_the_scan(spark, mid_dir):
    df = _computed(spark, mid_dir, jobs.total_revenue_by_category)
    text = df._jdf.queryExecution().executedPlan().toString()
    formatted = spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    assert "IsNull(cancelled_at)" in formatted
    assert "IsNotNull(order_id)" in formatted
    assert "ReadSchema: struct<id:bigint,cancelled_at:timestamp>" in formatted
    assert "note" not in formatted.split("ReadSchema")[1].split("\n")[0]
    assert "HashAggregate" in text


def _frames(spark, source):
    return (read_export(spark, source, "shoppers"), read_export(spark, source, "order_headers"),
            read_export(spark, source, "order_lines"))


def _hashable(value):
    return tuple(value) if isinstance(value, list) else value


def _bag(df):
    return Counter(tuple(_hashable(v) for v in r) for r in df.collect())


def test_cleaning_is_idempotent(spark, odd_dir):
    customers, orders, items = _frames(spark, odd_dir)
    for clean, df in ((cleaning.cleaned_customers, customers),
                      (cleaning.cleaned_orders, orders), (cleaning.cleaned_items, items)):
        once = clean(df)
        assert _bag(clean(once)) == _bag(once)


def test_adding_cancelled_orders_changes_no_report(spark, odd_dir):
    customers, orders, items = _frames(spark, odd_dir)
    cancelled_copies = orders.withColumn("cancelled_at", F.coalesce("cancelled_at", "created_at"))
    more = orders.unionByName(cancelled_copies)
    assert _bag(reports.item_sales(items, more)) == _bag(reports.item_sales(items, orders))
    assert _bag(reports.customer_purchases(customers, more)) == \
        _bag(reports.customer_purchases(customers, orders))
    assert _bag(cleaning.active_orders(more)) == _bag(cleaning.active_orders(orders))


def test_item_sales_roll_up_to_category_revenue(spark, odd_dir):
    _, orders, items = _frames(spark, odd_dir)
    rolled = (reports.item_sales(items, orders).groupBy("SKU")
              .agg(F.sum("total_revenue").alias("total_revenue")))
    assert _bag(rolled) == _bag(reports.total_revenue_by_category(items, orders))
    monthly = (sales.monthly_revenue_by_category(items, orders).groupBy("SKU")
               .agg(F.sum("revenue").alias("total_revenue")))
    assert _bag(monthly) == _bag(reports.total_revenue_by_category(items, orders))


def test_results_do_not_depend_on_partitioning(spark, odd_dir):
    customers, orders, items = _frames(spark, odd_dir)
    shuffled = (customers.repartition(7), orders.repartition(13, "created_at"),
                items.repartition(5))
    assert _bag(reports.top_selling_items(items, orders)) == \
        _bag(reports.top_selling_items(shuffled[2], shuffled[1]))
    assert _bag(reports.most_purchased_customers(customers, orders)) == \
        _bag(reports.most_purchased_customers(shuffled[0], shuffled[1]))


def test_merging_changes_shuffles_each_table_once(spark, small_dir):
    orders, updates = (read_export(spark, small_dir, name) for name in ("order_headers", "order_updates"))
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        merged = versions.apply_changes(versions.latest_order_versions(orders), updates)
        plan = merged._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    assert plan.count("Exchange hashpartitioning") == 2
