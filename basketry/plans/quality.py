"""Data-quality jobs: what cleaning drops, repeated keys, dangling references."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from basketry.operators.cleaning import REQUIRED_COLUMNS, all_present


def _profile_table(df: DataFrame, table_name: str) -> DataFrame:
    """One aggregation pass over a table, unpivoted to one row per required column."""
    required = REQUIRED_COLUMNS[table_name]
    aggs = [F.count(F.lit(1)).alias("total_rows"),
            F.count(F.when(~all_present(*required), True)).alias("dropped_rows")]
    for c in required:
        aggs.append(F.count(F.when(F.col(c).isNull(), True)).alias(f"null_{c}"))
        if isinstance(df.schema[c].dataType, StringType):
            blank = F.col(c).rlike(r"^\s*$")
            aggs.append(F.count(F.when(blank, True)).alias(f"blank_{c}"))
        else:
            aggs.append(F.lit(0).cast("bigint").alias(f"blank_{c}"))
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), "total_rows",
                              F.col(f"null_{c}").alias("null_rows"),
                              F.col(f"blank_{c}").alias("blank_text_rows"), "dropped_rows")
                     for c in required])
    return df.agg(*aggs).select(F.lit(table_name).alias("table_name"), F.inline(rows))


def data_quality_profile(customers: DataFrame, orders: DataFrame,
                         items: DataFrame) -> DataFrame:
    """Per table and required column: rows, nulls, blank strings and rows cleaning drops."""
    return reduce(DataFrame.unionByName, [
        _profile_table(customers, "customers"),
        _profile_table(orders, "orders"),
        _profile_table(items, "items")])


def _duplicates(df: DataFrame, table_name: str) -> DataFrame:
    """Ids on two or more rows, with the number of distinct whole rows among them.

    Whole rows are grouped first (an exact repeat collapses map-side, and
    the many versions of one hot id are spread over tasks by their other
    columns), then the per-version counts are summed per id.
    """
    versions = (df.filter(F.col("id").isNotNull())
                  .groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n")))
    per_id = (versions.groupBy("id")
                      .agg(F.sum("_n").alias("occurrences"),
                           F.count(F.lit(1)).alias("distinct_versions")))
    return (per_id.filter(F.col("occurrences") >= 2)
                  .select(F.lit(table_name).alias("table_name"), "id", "occurrences",
                          "distinct_versions",
                          (F.col("distinct_versions") > 1).alias("conflicting")))


def duplicate_keys(customers: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """Ids occurring more than once in the customers, orders or items exports."""
    return reduce(DataFrame.unionByName, [
        _duplicates(customers, "customers"), _duplicates(orders, "orders"),
        _duplicates(items, "items")])


def orphan_rows(items: DataFrame, orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Lines pointing to no order and orders pointing to no customer.

    Each check is a left anti join against the distinct referenced ids, one
    output row per dangling source row (repeats stay repeated).
    """
    order_ids = orders.filter(F.col("id").isNotNull()).select(F.col("id").alias("_ref")).distinct()
    customer_ids = (customers.filter(F.col("id").isNotNull())
                             .select(F.col("id").alias("_ref")).distinct())
    lines = (items.filter(F.col("order_id").isNotNull())
                  .join(order_ids, F.col("order_id") == F.col("_ref"), "left_anti")
                  .select(F.lit("line_without_order").alias("kind"),
                          F.col("id").alias("row_id"), F.col("order_id").alias("ref_id")))
    headers = (orders.filter(F.col("customer__id").isNotNull())
                     .join(customer_ids, F.col("customer__id") == F.col("_ref"), "left_anti")
                     .select(F.lit("order_without_customer").alias("kind"),
                             F.col("id").alias("row_id"), F.col("customer__id").alias("ref_id")))
    return lines.unionByName(headers)


def sku_name_variants(items: DataFrame) -> DataFrame:
    """SKUs sold under several item names, and whether they differ only in case or spacing.

    Names are compared exactly (``spellings``) and after trimming white
    space and lower-casing (``products``). A SKU whose spellings collapse
    to one product is split into several rows by the item report, which
    groups by name and SKU as stored.
    """
    named = items.filter(F.col("sku").isNotNull() & F.col("name").isNotNull()).select(
        "sku", "name", F.lower(F.regexp_replace("name", r"^\s+|\s+$", "")).alias("_norm"))
    per_sku = (named.groupBy("sku")
                    .agg(F.count_distinct("name").alias("spellings"),
                         F.count_distinct("_norm").alias("products")))
    return (per_sku.filter(F.col("spellings") >= 2)
                   .select(F.col("sku").alias("SKU"), "spellings", "products",
                           (F.col("products") == 1).alias("case_or_space_only")))


DATA_QUALITY_PROFILE_SQL = """
SELECT 'customers' AS table_name, 'id' AS column_name, COUNT(*) AS total_rows,
       COUNT(*) FILTER (WHERE id IS NULL) AS null_rows, CAST(0 AS BIGINT) AS blank_text_rows,
       COUNT(*) FILTER (WHERE id IS NULL OR email IS NULL) AS dropped_rows FROM shoppers
UNION ALL
SELECT 'customers', 'email', COUNT(*), COUNT(*) FILTER (WHERE email IS NULL),
       COUNT(*) FILTER (WHERE regexp_matches(email, '^\\s*$')),
       COUNT(*) FILTER (WHERE id IS NULL OR email IS NULL) FROM shoppers
UNION ALL
SELECT 'orders', 'id', COUNT(*), COUNT(*) FILTER (WHERE id IS NULL), 0,
       COUNT(*) FILTER (WHERE id IS NULL OR customer__id IS NULL) FROM order_headers
UNION ALL
SELECT 'orders', 'customer__id', COUNT(*), COUNT(*) FILTER (WHERE customer__id IS NULL), 0,
       COUNT(*) FILTER (WHERE id IS NULL OR customer__id IS NULL) FROM order_headers
UNION ALL
SELECT 'items', 'order_id', COUNT(*), COUNT(*) FILTER (WHERE order_id IS NULL), 0,
       COUNT(*) FILTER (WHERE order_id IS NULL OR id IS NULL OR gift_card IS NULL)
FROM order_lines
UNION ALL
SELECT 'items', 'id', COUNT(*), COUNT(*) FILTER (WHERE id IS NULL), 0,
       COUNT(*) FILTER (WHERE order_id IS NULL OR id IS NULL OR gift_card IS NULL)
FROM order_lines
UNION ALL
SELECT 'items', 'gift_card', COUNT(*), COUNT(*) FILTER (WHERE gift_card IS NULL), 0,
       COUNT(*) FILTER (WHERE order_id IS NULL OR id IS NULL OR gift_card IS NULL)
FROM order_lines
"""

DUPLICATE_KEYS_SQL = """
WITH c AS (SELECT id, COUNT(*) AS n FROM shoppers WHERE id IS NOT NULL
           GROUP BY id, email, country, accepts_marketing, tags, created_at),
o AS (SELECT id, COUNT(*) AS n FROM order_headers WHERE id IS NOT NULL
      GROUP BY id, customer__id, total_price_usd, cancelled_at, created_at, updated_at,
               source_name, note),
i AS (SELECT id, COUNT(*) AS n FROM order_lines WHERE id IS NOT NULL
      GROUP BY id, order_id, name, sku, price, quantity, gift_card, total_discount)
SELECT 'customers' AS table_name, id, CAST(SUM(n) AS BIGINT) AS occurrences,
       CAST(COUNT(*) AS BIGINT) AS distinct_versions, COUNT(*) > 1 AS conflicting
FROM c GROUP BY id HAVING SUM(n) >= 2
UNION ALL
SELECT 'orders', id, CAST(SUM(n) AS BIGINT), CAST(COUNT(*) AS BIGINT), COUNT(*) > 1
FROM o GROUP BY id HAVING SUM(n) >= 2
UNION ALL
SELECT 'items', id, CAST(SUM(n) AS BIGINT), CAST(COUNT(*) AS BIGINT), COUNT(*) > 1
FROM i GROUP BY id HAVING SUM(n) >= 2
"""

ORPHAN_ROWS_SQL = """
SELECT 'line_without_order' AS kind, i.id AS row_id, i.order_id AS ref_id
FROM order_lines i
WHERE i.order_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM order_headers o WHERE o.id = i.order_id)
UNION ALL
SELECT 'order_without_customer', o.id, o.customer__id
FROM order_headers o
WHERE o.customer__id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM shoppers c WHERE c.id = o.customer__id)
"""

SKU_NAME_VARIANTS_SQL = """
SELECT sku AS SKU, CAST(COUNT(DISTINCT name) AS BIGINT) AS spellings,
       CAST(COUNT(DISTINCT lower(regexp_replace(name, '^\\s+|\\s+$', '', 'g'))) AS BIGINT)
         AS products,
       COUNT(DISTINCT lower(regexp_replace(name, '^\\s+|\\s+$', '', 'g'))) = 1
         AS case_or_space_only
FROM order_lines WHERE sku IS NOT NULL AND name IS NOT NULL
GROUP BY sku HAVING COUNT(DISTINCT name) >= 2
"""
