"""Joins of order lines to orders and of customers to orders.

Line-level jobs pair each order line with every active order row of its
order id (``active_line_pairs``): a plain inner equi-join, which is what
the reports' sums are defined over. Order ids are not hot keys, so the
join is left to Catalyst and adaptive execution: a side whose measured
size is under ``spark.sql.autoBroadcastJoinThreshold`` is broadcast,
anything larger is joined by sort-merge on the order id, and adaptive
execution splits a skewed partition if one appears. Nothing forces a
broadcast, since orders grow with the data.

Customer-level jobs are different: one guest-checkout account may hold a
third of all orders, so a join on customer id would send that third to
one task. ``active_spend_per_customer`` therefore reduces the order side
to one row per customer *before* the join. The reduction is a grouped
aggregate that Spark combines map-side, so the hot customer shrinks to one
row per task before anything is shuffled on its key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.operators.cleaning import active_orders


def active_line_pairs(items: DataFrame, orders: DataFrame,
                      carry: tuple = ()) -> DataFrame:
    """Each line joined to every active order row with ``order_id = id``.

    Keeps every line column and adds ``carry``: order columns or column
    expressions over the order row (their names must not clash with line
    columns). Null keys never match; a repeated order row pairs with its
    lines again.
    """
    o = active_orders(orders).select(F.col("id").alias("_order_key"), *carry)
    return items.join(o, items["order_id"] == o["_order_key"], "inner").drop("_order_key")


def customer_order_pairs(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Each customer row joined to every active order row of that customer."""
    o = active_orders(orders).select(
        F.col("customer__id").alias("_customer_key"),
        F.col("id").alias("order_id"), "total_price_usd",
        F.col("created_at").alias("order_created_at"))
    return customers.join(o, customers["id"] == o["_customer_key"], "inner") \
                    .drop("_customer_key")


def active_spend_per_customer(orders: DataFrame) -> DataFrame:
    """Active orders reduced to one row per customer id.

    ``order_ids`` counts distinct non-null order ids; ``spent`` sums
    ``total_price_usd`` over every active row (null when all are null).
    The distinct count is planned by Spark as an aggregate on
    (customer, order id) followed by one on customer, so even a customer
    with most of the orders is spread over many tasks first.
    """
    o = active_orders(orders).filter(F.col("customer__id").isNotNull())
    return (o.groupBy(F.col("customer__id").alias("_customer_key"))
             .agg(F.count_distinct("id").alias("order_ids"),
                  F.sum("total_price_usd").alias("spent")))
