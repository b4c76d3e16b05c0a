"""Looking at new exports before they replace what is stored."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators.cleaning import REQUIRED_COLUMNS, all_present
from basketry.plans import refresh
from basketry.sources import catalog

log = logging.getLogger(__name__)

ORDER_VALUES = ("customer__id", "total_price_usd", "cancelled_at")


def export_changes(stored: DataFrame, new: DataFrame, key: str = "order_id",
                   values: Sequence[str] = ORDER_VALUES) -> DataFrame:
    """Rows ``added``, ``removed`` or ``changed`` between two tables with one row per key.

    Returns the key, ``change`` and ``changed_columns``: the names of the values that differ, in
    sorted order, and none for added and removed rows. Two nulls are equal. Equal rows are absent.
    """
    def side(rows: DataFrame, name: str) -> DataFrame:
        return rows.select(key, F.struct(*values).alias(name))

    both = side(stored, "old").join(side(new, "new"), key, "full_outer")
    differing = F.array_compact(F.array(*[
        F.when(~F.col(f"old.{name}").eqNullSafe(F.col(f"new.{name}")), F.lit(name))
        for name in sorted(values)]))
    change = (F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed")
              .when(F.size(differing) > 0, "changed"))
    none = F.array().cast("array<string>")
    return both.select(key, change.alias("change"),
                       F.when(change == "changed", differing).otherwise(none).alias("changed_columns")
                       ).filter(F.col("change").isNotNull())


def checked_refresh(spark: SparkSession, customers: DataFrame, orders: DataFrame, items: DataFrame,
                    database: str) -> DataFrame:
    """Rebuild all datasets of ``database`` if each export is mostly valid, or else change none.

    A row is valid if the cleaning rules keep it, and an export passes if more than half of its
    rows are; an empty one fails. Returns per export: ``dataset``, ``delivered_rows``,
    ``valid_rows``, ``passed``, ``published`` (all three passed) and ``stored_rows``, the rows of
    the stored table afterwards (0 if there is none).
    """
    exports = {"customers": customers, "orders": orders, "items": items}
    counts = {name: tuple(rows.agg(
        F.count("*"), F.count_if(all_present(*REQUIRED_COLUMNS[name]))).first())
        for name, rows in exports.items()}
    passed = {name: 2 * valid > delivered for name, (delivered, valid) in counts.items()}
    published = all(passed.values())
    if published:
        stored = refresh.refresh_all(spark, customers, orders, items, database=database).row_counts
    else:
        log.warning("datasets stay as they are; exports that fail: %s",
                    ", ".join(name for name in exports if not passed[name]))
        catalog.ensure_database(spark, database)
        stored = {name: spark.table(catalog.qualified(database, name)).count()
                  if catalog.table_exists(spark, database, name) else 0 for name in exports}
    return spark.createDataFrame(
        [(name, *counts[name], passed[name], published, stored[name]) for name in exports],
        "dataset string, delivered_rows long, valid_rows long, passed boolean, published boolean, "
        "stored_rows long")
