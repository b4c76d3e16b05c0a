"""Market-basket analysis: frequent SKU sets and association rules.

A basket is an active order (a distinct non-null order id with at least
one non-cancelled row) and holds the distinct non-null SKUs of its lines.
Mining uses Spark ML's ``FPGrowth`` (parallel FP-growth: the frequent
single SKUs are counted first, then every task grows the conditional
FP-trees of its share of SKU prefixes), so no step gathers the baskets in
one place. A set is frequent when it appears in at least ``min_share`` of
the baskets and in at least ``min_baskets`` of them.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth, FPGrowthModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.operators.cleaning import active_orders


def order_baskets(items: DataFrame, orders: DataFrame) -> DataFrame:
    """(order_id, items) for every active order that has at least one SKU."""
    active_ids = (active_orders(orders).filter(F.col("id").isNotNull())
                  .select(F.col("id").alias("_order_key")).distinct())
    lines = items.filter(F.col("order_id").isNotNull() & F.col("sku").isNotNull())
    kept = lines.join(active_ids, lines["order_id"] == active_ids["_order_key"], "left_semi")
    return kept.groupBy("order_id").agg(F.array_sort(F.collect_set("sku")).alias("items"))


@dataclass
class BasketModel:
    """A fitted FP-growth model with the basket count it was fitted on."""

    model: FPGrowthModel
    baskets: int
    min_count: int


def minimum_count(baskets: int, min_share: float, min_baskets: int) -> int:
    """Smallest support count meeting both thresholds (exact integer arithmetic)."""
    share_count = math.ceil(baskets * min_share - 1e-9)
    return max(share_count, min_baskets)


def fit_baskets(items: DataFrame, orders: DataFrame, min_share: float = 0.001,
                min_baskets: int = 5, min_confidence: float = 0.2) -> BasketModel:
    """Count the baskets and fit FP-growth with the matching support threshold."""
    baskets = order_baskets(items, orders).cache()
    total = baskets.count()
    min_count = minimum_count(total, min_share, min_baskets)
    # Half a basket below the threshold, so FP-growth's ceil(support * T)
    # lands exactly on ``min_count`` whatever the floating-point rounding.
    support = (min_count - 0.5) / total if total else 1.0
    model = FPGrowth(itemsCol="items", minSupport=min(support, 1.0),
                     minConfidence=min_confidence).fit(baskets)
    return BasketModel(model=model, baskets=total, min_count=min_count)


def frequent_itemsets(items: DataFrame, orders: DataFrame, min_share: float = 0.001,
                      min_baskets: int = 5) -> DataFrame:
    """Every SKU set in enough baskets, with its basket count and share."""
    fitted = fit_baskets(items, orders, min_share, min_baskets)
    total = max(fitted.baskets, 1)
    return fitted.model.freqItemsets.filter(F.col("freq") >= fitted.min_count).select(
        F.array_sort("items").alias("items"), F.col("freq").alias("support_count"),
        (F.col("freq").cast("double") / F.lit(float(total))).alias("support"))


def association_rules(items: DataFrame, orders: DataFrame, min_share: float = 0.001,
                      min_baskets: int = 5, min_confidence: float = 0.2) -> DataFrame:
    """Rules 'these SKUs -> that SKU' from frequent sets, with confidence and lift."""
    fitted = fit_baskets(items, orders, min_share, min_baskets, min_confidence)
    total = float(max(fitted.baskets, 1))
    rules = fitted.model.associationRules
    return rules.select(
        F.array_sort("antecedent").alias("antecedent"),
        F.col("consequent")[0].alias("consequent"),
        F.round(F.col("support") * F.lit(total)).cast("bigint").alias("support_count"),
        "confidence", "lift").filter(F.col("support_count") >= fitted.min_count)
