"""Choosing one current row per key, and merging a change feed.

The orders export holds exact repeats and several versions of one order.
The current version of an order id is the row with the latest
``updated_at``; ties go to the larger ``total_price_usd`` (nulls lowest),
then to a row with ``cancelled_at`` set.

Both operations are grouped aggregations, not windows: ``max`` over a
struct whose leading fields are the ranking keys picks the winning row, and
``max`` can be combined map-side, so repeated versions of one id are
reduced inside each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ORDER_COLUMNS = ("id", "customer__id", "total_price_usd", "cancelled_at", "created_at",
                 "updated_at", "source_name", "note")


def pick_latest(df: DataFrame, key: str, ranking: list, columns: list[str]) -> DataFrame:
    """One row per non-null ``key``: the row with the greatest ``ranking``.

    ``ranking`` is a list of column expressions compared in order (nulls
    lowest); the remaining ``columns`` are carried along from the winner.

    The key itself comes from the grouping. So Spark knows that the rows are
    dealt by it already, and does not shuffle them again to join on it.
    """
    ranked = F.struct(*[r.alias(f"_r{i}") for i, r in enumerate(ranking)],
                      *[F.col(c).alias(c) for c in columns if c != key])
    best = (df.filter(F.col(key).isNotNull())
              .groupBy(F.col(key).alias("_key"))
              .agg(F.max(ranked).alias("_best")))
    return best.select(*[F.col("_key" if c == key else f"_best.{c}").alias(c) for c in columns])


def latest_order_versions(orders: DataFrame, columns: tuple[str, ...] = ORDER_COLUMNS) -> DataFrame:
    """The current row of every non-null order id, its ``columns`` unchanged."""
    ranking = [F.col("updated_at"), F.col("total_price_usd"),
               F.col("cancelled_at").isNotNull()]
    return pick_latest(orders, "id", ranking, list(columns))


def current_active_orders(orders: DataFrame) -> DataFrame:
    """Current versions that are not cancelled and name a customer."""
    return (latest_order_versions(orders)
            .filter(F.col("cancelled_at").isNull() & F.col("customer__id").isNotNull()))


def last_change_per_order(updates: DataFrame) -> DataFrame:
    """The change with the largest ``change_seq`` for every non-null order id.

    Rows sharing a ``change_seq`` are one change delivered more than once,
    so any of them stands for it.
    """
    fields = ["change_seq", "change_type", "customer__id", "total_price_usd",
              "cancelled_at", "updated_at"]
    return pick_latest(updates, "id", [F.col("change_seq")], ["id"] + fields)


def apply_changes(target: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge the last change of each order into one-row-per-id ``target``.

    A ``delete`` removes the order; an ``upsert`` replaces customer, total,
    cancellation and update time (nulls included) and keeps ``created_at``,
    ``source_name`` and ``note`` from the target (null for new ids). Ids
    without a change keep their row. Applying the same changes twice gives
    the same table, because only the last change per id is used and it
    overwrites rather than accumulates.
    """
    last = last_change_per_order(changes).select(
        F.col("id").alias("_cid"), F.col("change_type").alias("_type"),
        F.col("customer__id").alias("_customer"), F.col("total_price_usd").alias("_total"),
        F.col("cancelled_at").alias("_cancelled"), F.col("updated_at").alias("_updated"))
    merged = target.join(last, target["id"] == last["_cid"], "full_outer")
    changed = F.col("_cid").isNotNull()
    upsert = F.col("_type") == F.lit("upsert")
    kept = merged.filter(~changed | upsert)
    return kept.select(
        F.coalesce(F.col("_cid"), F.col("id")).alias("id"),
        F.when(changed, F.col("_customer")).otherwise(F.col("customer__id")).alias("customer__id"),
        F.when(changed, F.col("_total")).otherwise(F.col("total_price_usd"))
         .alias("total_price_usd"),
        F.when(changed, F.col("_cancelled")).otherwise(F.col("cancelled_at")).alias("cancelled_at"),
        "created_at",
        F.when(changed, F.col("_updated")).otherwise(F.col("updated_at")).alias("updated_at"),
        "source_name", "note")
