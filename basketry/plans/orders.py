"""Order-level jobs: current versions, change-feed merge, reconciliation,
basket sizes, order values and sampling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.columns import line_revenue, utc_month
from basketry.operators import versions
from basketry.operators.sampling import bernoulli_sample
from basketry.plans.reports import total_revenue_by_category


def latest_order_versions(orders: DataFrame) -> DataFrame:
    """One current row per non-null order id."""
    return versions.latest_order_versions(orders)


def apply_order_updates(orders: DataFrame, updates: DataFrame) -> DataFrame:
    """The orders table after merging the change feed into its current versions."""
    return versions.apply_changes(versions.latest_order_versions(orders), updates)


def order_history(orders: DataFrame, updates: DataFrame) -> DataFrame:
    """Every state of each order, with the change-log positions between which it held.

    The first state is the order's current export row and has no ``valid_from_seq``. Each
    change ends the open state; an ``upsert`` opens a new one, a ``delete`` opens none. A
    state that still holds has no ``valid_to_seq``.
    """
    values = ["customer__id", "total_price_usd", "cancelled_at"]
    first = versions.pick_latest(
        orders, "id", [F.col(c) for c in ("updated_at", "total_price_usd", "cancelled_at",
                                          "customer__id")], ["id", *values])
    # One shuffle by id serves both dropping repeated deliveries and the window.
    changes = (updates.filter(F.col("id").isNotNull()).repartition("id")
                      .dropDuplicates(["id", "change_seq"]))
    steps = first.select("id", F.lit(None).cast("bigint").alias("change_seq"),
                         F.lit("upsert").alias("change_type"), *values).unionByName(
        changes.select("id", "change_seq", "change_type", *values))
    following = Window.partitionBy("id").orderBy(F.col("change_seq").asc_nulls_first())
    return (steps.withColumn("valid_to_seq", F.lead("change_seq").over(following))
                 .filter(F.col("change_type") == "upsert")
                 .select(F.col("id").alias("order_id"), F.col("change_seq").alias("valid_from_seq"),
                         "valid_to_seq", *values))


def reports_after_order_updates(items: DataFrame, orders: DataFrame,
                                updates: DataFrame) -> DataFrame:
    """Revenue per SKU over the merged orders (late cancellations and deletes applied)."""
    return total_revenue_by_category(items, apply_order_updates(orders, updates))


def distinct_lines_by_order(items: DataFrame) -> DataFrame:
    """Order lines with a non-null order id, exact repeated rows once.

    The lines are hash-partitioned by order id once; the de-duplication
    (grouping on every column) and the per-order aggregates that follow are
    both satisfied by that partitioning, so the largest table is shuffled
    a single time.
    """
    return items.filter(F.col("order_id").isNotNull()).repartition("order_id").dropDuplicates()


def order_total_reconciliation(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Orders whose charged total differs from the net sum of their lines.

    The order is its latest row (ties to the larger total). Lines are
    de-duplicated first, so an exact repeated line counts once; lines with
    no price or quantity are skipped. Orders with no usable line, or no
    total, are listed too.
    """
    current = versions.pick_latest(orders, "id",
                                   [F.col("updated_at"), F.col("total_price_usd")],
                                   ["id", "total_price_usd"])
    net = line_revenue() - F.coalesce(F.col("total_discount"), F.lit(0).cast("decimal(18,2)"))
    lines = (distinct_lines_by_order(items)
                  .filter(F.col("price").isNotNull() & F.col("quantity").isNotNull())
                  .groupBy(F.col("order_id").alias("_order_key"))
                  .agg(F.sum(net).cast("decimal(38,2)").alias("lines_net")))
    joined = current.join(lines, current["id"] == lines["_order_key"], "left")
    differs = (F.col("total_price_usd").isNull() | F.col("lines_net").isNull()
               | (F.col("total_price_usd") != F.col("lines_net")))
    return joined.filter(differs).select(
        F.col("id").alias("order_id"), "total_price_usd", "lines_net",
        (F.col("total_price_usd") - F.col("lines_net")).cast("decimal(38,2)")
        .alias("difference"))


def basket_size_distribution(orders: DataFrame, items: DataFrame) -> DataFrame:
    """How many current active orders have each number of distinct lines."""
    current = versions.latest_order_versions(orders).filter(F.col("cancelled_at").isNull())
    per_order = (distinct_lines_by_order(items)
                      .groupBy(F.col("order_id").alias("_order_key"))
                      .agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units")))
    joined = current.select("id").join(per_order, F.col("id") == F.col("_order_key"), "left")
    sized = joined.select(F.coalesce(F.col("lines"), F.lit(0)).cast("bigint").alias("lines"),
                          "units")
    return (sized.groupBy("lines")
                 .agg(F.count(F.lit(1)).alias("order_count"),
                      F.avg(F.col("units").cast("double")).alias("avg_units")))


def average_order_value_by_month(orders: DataFrame) -> DataFrame:
    """Average, smallest and largest current active order total per UTC month."""
    current = (versions.latest_order_versions(orders)
               .filter(F.col("cancelled_at").isNull() & F.col("total_price_usd").isNotNull()))
    return (current.groupBy(utc_month("created_at").alias("month"))
                   .agg(F.count(F.lit(1)).alias("orders"),
                        F.avg(F.col("total_price_usd").cast("double")).alias("avg_total"),
                        F.min("total_price_usd").alias("min_total"),
                        F.max("total_price_usd").alias("max_total")))


def sampled_orders_by_month(orders: DataFrame, fraction: float = 0.01, seed: int = 42,
                            row_identity: list[str] | None = None) -> DataFrame:
    """A reproducible Bernoulli sample of active order rows, per UTC month.

    Each row is kept with probability ``fraction``, decided by a hash of the
    seed, its month and its identity, so every month is sampled on its own
    and the same input gives the same rows on any cluster layout.
    ``row_identity`` names columns that tell physical rows apart (such as a
    file name and row position); without it the row's own values are used,
    and exact repeated rows are then kept or dropped together.
    """
    active = orders.filter(F.col("cancelled_at").isNull()) \
                   .withColumn("_month", utc_month("created_at"))
    identity = row_identity or [c for c in active.columns if c != "_month"]
    kept = bernoulli_sample(active, fraction, seed, ["_month", *identity])
    return kept.select(*versions.ORDER_COLUMNS)


LATEST_ORDER_VERSIONS_SQL = """
SELECT id, customer__id, total_price_usd, cancelled_at, created_at, updated_at, source_name, note
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY id ORDER BY updated_at DESC,
             total_price_usd DESC NULLS LAST, (cancelled_at IS NOT NULL) DESC,
             customer__id DESC NULLS LAST, cancelled_at DESC NULLS LAST,
             created_at DESC NULLS LAST, source_name DESC NULLS LAST,
             note DESC NULLS LAST) AS rn
      FROM order_headers WHERE id IS NOT NULL)
WHERE rn = 1
"""

APPLY_ORDER_UPDATES_SQL = """
WITH t AS (""" + LATEST_ORDER_VERSIONS_SQL + """),
c AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY id ORDER BY change_seq DESC) rn
                     FROM order_updates WHERE id IS NOT NULL) WHERE rn = 1)
SELECT COALESCE(c.id, t.id) AS id,
       CASE WHEN c.id IS NOT NULL THEN c.customer__id ELSE t.customer__id END AS customer__id,
       CASE WHEN c.id IS NOT NULL THEN c.total_price_usd ELSE t.total_price_usd END
         AS total_price_usd,
       CASE WHEN c.id IS NOT NULL THEN c.cancelled_at ELSE t.cancelled_at END AS cancelled_at,
       t.created_at,
       CASE WHEN c.id IS NOT NULL THEN c.updated_at ELSE t.updated_at END AS updated_at,
       t.source_name, t.note
FROM t FULL OUTER JOIN c ON t.id = c.id
WHERE c.id IS NULL OR c.change_type = 'upsert'
"""

REPORTS_AFTER_ORDER_UPDATES_SQL = """
WITH m AS (""" + APPLY_ORDER_UPDATES_SQL + """)
SELECT i.sku AS SKU, CAST(SUM(i.price * i.quantity) AS DECIMAL(38,2)) AS total_revenue
FROM order_lines i JOIN m ON i.order_id = m.id
WHERE m.cancelled_at IS NULL
GROUP BY i.sku
ORDER BY total_revenue DESC NULLS LAST, SKU ASC NULLS LAST
"""

ORDER_TOTAL_RECONCILIATION_SQL = """
WITH o AS (SELECT id, total_price_usd FROM (
             SELECT id, total_price_usd, ROW_NUMBER() OVER (PARTITION BY id
                    ORDER BY updated_at DESC, total_price_usd DESC NULLS LAST) rn
             FROM order_headers WHERE id IS NOT NULL) WHERE rn = 1),
l AS (SELECT order_id, SUM(price * quantity - COALESCE(total_discount, 0)) AS lines_net
      FROM (SELECT DISTINCT * FROM order_lines WHERE order_id IS NOT NULL)
      WHERE price IS NOT NULL AND quantity IS NOT NULL GROUP BY order_id)
SELECT o.id AS order_id, o.total_price_usd, CAST(l.lines_net AS DECIMAL(38,2)) AS lines_net,
       CAST(o.total_price_usd - l.lines_net AS DECIMAL(38,2)) AS difference
FROM o LEFT JOIN l ON o.id = l.order_id
WHERE o.total_price_usd IS NULL OR l.lines_net IS NULL OR o.total_price_usd <> l.lines_net
"""

BASKET_SIZE_DISTRIBUTION_SQL = """
WITH o AS (SELECT id FROM (""" + LATEST_ORDER_VERSIONS_SQL + """) WHERE cancelled_at IS NULL),
l AS (SELECT order_id, COUNT(*) AS lines, SUM(quantity) AS units
      FROM (SELECT DISTINCT * FROM order_lines WHERE order_id IS NOT NULL) GROUP BY order_id)
SELECT CAST(COALESCE(l.lines, 0) AS BIGINT) AS lines, CAST(COUNT(*) AS BIGINT) AS order_count,
       AVG(CAST(l.units AS DOUBLE)) AS avg_units
FROM o LEFT JOIN l ON o.id = l.order_id
GROUP BY 1
"""

AVERAGE_ORDER_VALUE_BY_MONTH_SQL = """
SELECT CAST(date_trunc('month', created_at AT TIME ZONE 'UTC') AS DATE) AS month,
       CAST(COUNT(*) AS BIGINT) AS orders, AVG(CAST(total_price_usd AS DOUBLE)) AS avg_total,
       MIN(total_price_usd) AS min_total, MAX(total_price_usd) AS max_total
FROM (""" + LATEST_ORDER_VERSIONS_SQL + """)
WHERE cancelled_at IS NULL AND total_price_usd IS NOT NULL
GROUP BY 1
"""

ORDER_HISTORY_SQL = """
WITH steps AS (
  SELECT id, CAST(NULL AS BIGINT) AS seq, 'upsert' AS change_type,
         customer__id, total_price_usd, cancelled_at
  FROM order_headers WHERE id IS NOT NULL
  QUALIFY ROW_NUMBER() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST,
    total_price_usd DESC NULLS LAST, cancelled_at DESC NULLS LAST,
    customer__id DESC NULLS LAST) = 1
  UNION ALL
  SELECT DISTINCT id, change_seq, change_type, customer__id, total_price_usd, cancelled_at
  FROM order_updates WHERE id IS NOT NULL)
SELECT id AS order_id, seq AS valid_from_seq, valid_to_seq, customer__id, total_price_usd,
       cancelled_at
FROM (SELECT *, LEAD(seq) OVER (PARTITION BY id ORDER BY seq NULLS FIRST) AS valid_to_seq
      FROM steps)
WHERE change_type = 'upsert'
"""
