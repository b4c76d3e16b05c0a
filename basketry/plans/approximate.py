"""Approximate monthly statistics and heavy hitters with bounded memory."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.functions.columns import utc_month
from basketry.operators.cleaning import active_orders
from basketry.operators.sketches import approx_distinct, approx_quantiles, heavy_hitters


def approx_distinct_customers_by_month(orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct ordering customers per UTC month (active orders)."""
    rows = active_orders(orders).filter(F.col("customer__id").isNotNull())
    return (rows.groupBy(utc_month("created_at").alias("month"))
                .agg(approx_distinct("customer__id", rsd).alias("customers_est")))


def approx_order_total_quantiles(orders: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Row count and approximate median, p90 and p99 of active order totals per month."""
    rows = active_orders(orders).filter(F.col("total_price_usd").isNotNull())
    q = approx_quantiles("total_price_usd", [0.5, 0.9, 0.99], accuracy)
    agg = (rows.groupBy(utc_month("created_at").alias("month"))
               .agg(F.count(F.lit(1)).alias("n"), q.alias("_q")))
    return agg.select("month", "n", *[F.col("_q")[i].cast("decimal(18,2)").alias(name)
                                      for i, name in enumerate(("p50", "p90", "p99"))])


def approx_heavy_hitter_skus(items: DataFrame, min_share: float = 0.01,
                             error_share: float = 0.005) -> DataFrame:
    """SKUs on at least ``min_share`` of all order lines, with estimated line counts."""
    hits = heavy_hitters(items, "sku", min_share, error_share)
    return hits.select(F.col("value").alias("SKU"), F.col("count_est").alias("lines_est"))
