"""Sales analytics over active (non-cancelled) orders.

Every job here pairs order lines with order rows the way the reports do
(``order_id = id``, both non-null; repeated rows multiply) or groups the
order rows themselves. Calendar buckets are UTC days and months of the
order row's ``created_at``, computed from epoch microseconds so the session
time zone never changes a bucket.

Line-level jobs use ``active_line_pairs``, carrying the order row's
calendar bucket into the join; customer-level jobs reduce both sides per
customer before joining, because one guest account holds a large share of
all orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.columns import line_revenue, utc_date, utc_month
from basketry.operators.cleaning import active_orders, cancelled_orders
from basketry.operators.joins import active_line_pairs
from basketry.operators.ranking import rank_within


def _revenue():
    return line_revenue("price", "quantity")


def daily_revenue(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Revenue and distinct active orders per UTC calendar day.

    A day appears when it has at least one active order row with an id;
    its revenue is null when no line pairs with those orders.
    """
    day = utc_date("created_at").alias("day")
    order_counts = (active_orders(orders).filter(F.col("id").isNotNull())
                    .groupBy(day).agg(F.count_distinct("id").alias("order_count")))
    lines = active_line_pairs(items, orders, carry=(day,))
    revenue = lines.groupBy("day").agg(F.sum(_revenue()).alias("revenue"))
    return (order_counts.join(revenue, "day", "left")
            .select("day", "order_count", "revenue"))


def monthly_revenue_by_category(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Revenue and units per (UTC month, SKU) on active orders."""
    lines = active_line_pairs(items, orders, carry=(utc_month("created_at").alias("month"),))
    return (lines.groupBy("month", F.col("sku").alias("SKU"))
                 .agg(F.sum(_revenue()).alias("revenue"), F.sum("quantity").alias("units")))


def top_categories_per_month(items: DataFrame, orders: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest-revenue SKUs of each month; ties share a rank.

    Ranking runs on the monthly aggregate (one row per SKU and month), so
    each window partition holds one month's SKUs, never raw lines.
    """
    monthly = monthly_revenue_by_category(items, orders).filter(F.col("revenue").isNotNull())
    ranked = rank_within(monthly.select("month", "SKU", "revenue"), ["month"],
                         [F.desc("revenue")])
    return ranked.filter(F.col("rank") <= k).select("month", "SKU", "revenue", "rank")


def rolling_7day_revenue_by_category(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Per SKU and sales day, revenue over the seven days ending that day.

    The window runs over the daily aggregate, one row per (SKU, day), so a
    SKU's partition holds at most one row per calendar day however many
    lines it sells.
    """
    lines = active_line_pairs(items, orders, carry=(utc_date("created_at").alias("day"),))
    daily = (lines.groupBy(F.col("sku").alias("SKU"), "day")
                  .agg(F.sum(_revenue()).alias("revenue")))
    day_no = F.unix_date("day")
    w = Window.partitionBy("SKU").orderBy(day_no).rangeBetween(-6, 0)
    return daily.select("SKU", "day", F.sum("revenue").over(w).alias("revenue_7d"))


def net_revenue_by_category(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Gross revenue, line discounts and net revenue per SKU on active orders."""
    lines = active_line_pairs(items, orders)
    gross = line_revenue("price", "quantity")
    discount = F.coalesce(F.col("total_discount"), F.lit(0).cast("decimal(18,2)"))
    net = F.when(gross.isNotNull(), gross - discount)
    return (lines.groupBy(F.col("sku").alias("SKU"))
                 .agg(F.sum(_revenue()).alias("gross_revenue"),
                      F.coalesce(F.sum("total_discount"), F.lit(0)).cast("decimal(28,2)")
                      .alias("total_discount"),
                      F.sum(net).cast("decimal(38,2)").alias("net_revenue")))


def cancelled_revenue_by_category(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Revenue, units and distinct orders per SKU lost to cancelled orders."""
    cancelled = cancelled_orders(orders).select(F.col("id").alias("_order_key"))
    lines = items.join(cancelled, items["order_id"] == cancelled["_order_key"], "inner")
    return (lines.groupBy(F.col("sku").alias("SKU"))
                 .agg(F.count_distinct("order_id").alias("orders"),
                      F.sum("quantity").alias("lost_units"),
                      F.sum(_revenue()).alias("lost_revenue")))


def gift_card_sales_by_month(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Gift-card units and revenue per month and their share of all revenue."""
    lines = active_line_pairs(items, orders, carry=(utc_month("created_at").alias("month"),))
    is_gift = F.col("gift_card") == F.lit(True)
    zero = F.lit(0).cast("decimal(38,2)")
    agg = (lines.groupBy("month")
                .agg(F.coalesce(F.sum(F.when(is_gift, F.col("quantity"))), F.lit(0)).cast("bigint")
                     .alias("gift_units"),
                     F.coalesce(F.sum(F.when(is_gift, _revenue())), zero).alias("gift_revenue"),
                     F.coalesce(F.sum(_revenue()), zero).alias("total_revenue")))
    share = F.when(F.col("total_revenue") != 0,
                   F.col("gift_revenue").cast("double") / F.col("total_revenue").cast("double"))
    return agg.select("month", "gift_units", "gift_revenue", "total_revenue",
                      share.alias("gift_share"))


def refund_lines_by_category(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Refund lines (negative quantity) per SKU on active orders."""
    refunds = items.filter(F.col("quantity") < 0)
    lines = active_line_pairs(refunds, orders)
    return (lines.groupBy(F.col("sku").alias("SKU"))
                 .agg(F.count(F.lit(1)).alias("refund_lines"),
                      (-F.sum("quantity")).alias("refunded_units"),
                      (-F.sum(_revenue())).alias("refunded_amount")))


def revenue_by_channel(orders: DataFrame) -> DataFrame:
    """Orders, cancelled orders and active spend per sales channel.

    Exact repeated rows count once in the spend, so the rows are first
    de-duplicated; the order counts are taken per (channel, order id) and
    then summed, which avoids two distinct aggregates over the raw rows.
    The rows are hash-partitioned by order id once: both the
    de-duplication and the (channel, order id) aggregate are satisfied by
    that partitioning, so the raw rows are shuffled a single time.
    """
    rows = orders.filter(F.col("id").isNotNull()).repartition("id").dropDuplicates()
    per_order = (rows.groupBy("source_name", "id")
                     .agg(F.max(F.col("cancelled_at").isNotNull().cast("int")).alias("cancelled"),
                          F.sum(F.when(F.col("cancelled_at").isNull(), F.col("total_price_usd")))
                          .alias("spent")))
    return (per_order.groupBy("source_name")
                     .agg(F.count(F.lit(1)).alias("order_count"),
                          F.sum("cancelled").cast("bigint").alias("cancelled_count"),
                          F.sum("spent").cast("decimal(28,2)").alias("active_spent")))


def cancellation_rate_by_month(orders: DataFrame) -> DataFrame:
    """Share of orders cancelled, per UTC month of the order's first row."""
    per_order = (orders.filter(F.col("id").isNotNull())
                       .groupBy("id")
                       .agg(F.min("created_at").alias("placed_at"),
                            F.max(F.col("cancelled_at").isNotNull().cast("int")).alias("cancelled")))
    monthly = (per_order.groupBy(utc_month("placed_at").alias("month"))
                        .agg(F.count(F.lit(1)).alias("orders"),
                             F.sum("cancelled").cast("bigint").alias("cancelled")))
    return monthly.withColumn(
        "cancel_rate", F.col("cancelled").cast("double") / F.col("orders").cast("double"))


def _customer_order_spend(orders: DataFrame) -> DataFrame:
    """Active orders per (customer id, order id) with their summed totals."""
    return (active_orders(orders).filter(F.col("customer__id").isNotNull())
            .groupBy(F.col("customer__id").alias("_customer_key"), F.col("id").alias("order_id"))
            .agg(F.sum("total_price_usd").alias("spent")))


def revenue_by_country(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Active orders, customers and spend per customer country.

    Customer rows are reduced per (id, country) and order rows per
    (customer, order id) before the join, so sums over pairs become
    ``spent * rows``. The join is on customer id, where one guest account
    may hold a large share of all orders; adaptive execution splits that
    partition (skew join) and the reduced customer side is one row per id.
    """
    people = (customers.filter(F.col("id").isNotNull())
                       .groupBy("id", "country").agg(F.count(F.lit(1)).alias("_rows")))
    spend = _customer_order_spend(orders)
    joined = people.join(spend, people["id"] == spend["_customer_key"], "inner")
    return (joined.groupBy("country")
                  .agg(F.count_distinct("id").alias("customer_count"),
                       F.count_distinct("order_id").alias("order_count"),
                       F.sum(F.col("spent") * F.col("_rows")).cast("decimal(28,2)")
                       .alias("total_spent")))


def revenue_by_customer_tag(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Active orders, customers and spend per customer tag (tags as stored)."""
    tagged = (customers.filter(F.col("id").isNotNull())
                       .select("id", F.explode(F.array_distinct("tags")).alias("tag"))
                       .filter(F.col("tag").isNotNull())
                       .groupBy("id", "tag").agg(F.count(F.lit(1)).alias("_rows")))
    spend = _customer_order_spend(orders)
    joined = tagged.join(spend, tagged["id"] == spend["_customer_key"], "inner")
    return (joined.groupBy("tag")
                  .agg(F.count_distinct("id").alias("customers"),
                       F.count_distinct("order_id").alias("order_count"),
                       F.sum(F.col("spent") * F.col("_rows")).cast("decimal(28,2)")
                       .alias("total_spent")))


def price_outliers_by_category(items: DataFrame) -> DataFrame:
    """Lines priced below half or above twice the median price of their SKU.

    The exact median (mean of the two middle values for an even count)
    comes from Spark's ``median``, whose buffer is a map of distinct values
    to counts, so a SKU with a tenth of all lines costs only as much memory
    as its distinct prices. The median of two-decimal prices has at most
    three decimals, so it is rounded back to an exact decimal before the
    comparison.
    """
    priced = items.filter(F.col("sku").isNotNull() & F.col("price").isNotNull())
    medians = (priced.groupBy(F.col("sku").alias("_sku"))
                     .agg(F.median("price").alias("median_price")))
    joined = priced.join(medians, priced["sku"] == medians["_sku"], "inner")
    exact = F.round(F.col("median_price"), 3).cast("decimal(21,3)")
    far = (F.col("price") * 2 < exact) | (F.col("price") > exact * 2)
    return joined.filter(far).select(F.col("id").alias("line_id"), F.col("sku").alias("SKU"),
                                     "price", F.col("median_price").cast("double")
                                     .alias("median_price"))


#: Subtotal levels by the columns they group on.
SUBTOTAL_LEVELS = {("sku", "year", "month"): "sku_month", ("sku", "year"): "sku_year", ("sku",): "sku",
                   ("year", "month"): "month", ("year",): "year", (): "total"}


def revenue_subtotals_by_category(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Revenue and units per SKU, month and year, with every subtotal and the grand total.

    The order lines are summed up once, by SKU and month. All levels are made from those sums.
    ``level`` tells the row of lines without a SKU from a subtotal over all SKUs.
    """
    monthly = (active_line_pairs(items, orders, carry=(utc_month("created_at").alias("month"),))
               .groupBy("sku", "month").agg(F.sum(_revenue()).alias("revenue"), F.sum("quantity").alias("units"))
               .withColumn("year", F.year("month")))
    columns = ("sku", "year", "month")
    level = F.coalesce(*[
        F.when(F.grouping_id(*columns) == sum(4 >> n for n, c in enumerate(columns) if c not in group), name)
        for group, name in SUBTOTAL_LEVELS.items()])
    sets = [[F.col(c) for c in group] for group in SUBTOTAL_LEVELS]
    return monthly.groupingSets(sets, *columns).agg(
        level.alias("level"), F.sum("revenue").cast("decimal(38,2)").alias("revenue"),
        F.sum("units").alias("units")).select("level", F.col("sku").alias("SKU"), "year", "month",
                                              "revenue", "units")


DAILY_REVENUE_SQL = """
WITH o AS (SELECT id, CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day
           FROM order_headers WHERE cancelled_at IS NULL AND id IS NOT NULL),
c AS (SELECT day, CAST(COUNT(DISTINCT id) AS BIGINT) AS order_count FROM o GROUP BY day),
r AS (SELECT o.day, CAST(SUM(i.price * i.quantity) AS DECIMAL(38,2)) AS revenue
      FROM order_lines i JOIN o ON i.order_id = o.id GROUP BY o.day)
SELECT c.day, c.order_count, r.revenue FROM c LEFT JOIN r ON c.day = r.day
"""

MONTHLY_REVENUE_BY_CATEGORY_SQL = """
SELECT CAST(date_trunc('month', o.created_at AT TIME ZONE 'UTC') AS DATE) AS month,
       i.sku AS SKU, CAST(SUM(i.price * i.quantity) AS DECIMAL(38,2)) AS revenue,
       CAST(SUM(i.quantity) AS BIGINT) AS units
FROM order_lines i JOIN order_headers o ON i.order_id = o.id
WHERE o.cancelled_at IS NULL
GROUP BY 1, 2
"""

TOP_CATEGORIES_PER_MONTH_SQL = """
WITH m AS (
  SELECT CAST(date_trunc('month', o.created_at AT TIME ZONE 'UTC') AS DATE) AS month,
         i.sku AS SKU, CAST(SUM(i.price * i.quantity) AS DECIMAL(38,2)) AS revenue
  FROM order_lines i JOIN order_headers o ON i.order_id = o.id
  WHERE o.cancelled_at IS NULL GROUP BY 1, 2),
r AS (SELECT month, SKU, revenue,
             CAST(RANK() OVER (PARTITION BY month ORDER BY revenue DESC) AS INTEGER) AS rank
      FROM m WHERE revenue IS NOT NULL)
SELECT * FROM r WHERE rank <= 10
"""

ROLLING_7DAY_REVENUE_BY_CATEGORY_SQL = """
WITH d AS (
  SELECT i.sku AS SKU, CAST(o.created_at AT TIME ZONE 'UTC' AS DATE) AS day,
         SUM(i.price * i.quantity) AS revenue
  FROM order_lines i JOIN order_headers o ON i.order_id = o.id
  WHERE o.cancelled_at IS NULL GROUP BY 1, 2)
SELECT a.SKU, a.day, CAST(SUM(b.revenue) AS DECIMAL(38,2)) AS revenue_7d
FROM d a JOIN d b ON a.SKU IS NOT DISTINCT FROM b.SKU
  AND b.day BETWEEN a.day - INTERVAL 6 DAY AND a.day
GROUP BY a.SKU, a.day
"""

NET_REVENUE_BY_CATEGORY_SQL = """
SELECT i.sku AS SKU,
       CAST(SUM(i.price * i.quantity) AS DECIMAL(38,2)) AS gross_revenue,
       CAST(COALESCE(SUM(i.total_discount), 0) AS DECIMAL(28,2)) AS total_discount,
       CAST(SUM(i.price * i.quantity - COALESCE(i.total_discount, 0)) AS DECIMAL(38,2))
         AS net_revenue
FROM order_lines i JOIN order_headers o ON i.order_id = o.id
WHERE o.cancelled_at IS NULL
GROUP BY i.sku
"""

CANCELLED_REVENUE_BY_CATEGORY_SQL = """
SELECT i.sku AS SKU, CAST(COUNT(DISTINCT i.order_id) AS BIGINT) AS orders,
       CAST(SUM(i.quantity) AS BIGINT) AS lost_units,
       CAST(SUM(i.price * i.quantity) AS DECIMAL(38,2)) AS lost_revenue
FROM order_lines i JOIN order_headers o ON i.order_id = o.id
WHERE o.cancelled_at IS NOT NULL
GROUP BY i.sku
"""

GIFT_CARD_SALES_BY_MONTH_SQL = """
WITH p AS (
  SELECT CAST(date_trunc('month', o.created_at AT TIME ZONE 'UTC') AS DATE) AS month,
         i.gift_card, i.quantity, i.price * i.quantity AS revenue
  FROM order_lines i JOIN order_headers o ON i.order_id = o.id
  WHERE o.cancelled_at IS NULL),
a AS (
  SELECT month,
         CAST(COALESCE(SUM(CASE WHEN gift_card THEN quantity END), 0) AS BIGINT) AS gift_units,
         CAST(COALESCE(SUM(CASE WHEN gift_card THEN revenue END), 0) AS DECIMAL(38,2))
           AS gift_revenue,
         CAST(COALESCE(SUM(revenue), 0) AS DECIMAL(38,2)) AS total_revenue
  FROM p GROUP BY month)
SELECT month, gift_units, gift_revenue, total_revenue,
       CASE WHEN total_revenue <> 0
            THEN CAST(gift_revenue AS DOUBLE) / CAST(total_revenue AS DOUBLE) END AS gift_share
FROM a
"""

REFUND_LINES_BY_CATEGORY_SQL = """
SELECT i.sku AS SKU, CAST(COUNT(*) AS BIGINT) AS refund_lines,
       CAST(-SUM(i.quantity) AS BIGINT) AS refunded_units,
       CAST(-SUM(i.price * i.quantity) AS DECIMAL(38,2)) AS refunded_amount
FROM order_lines i JOIN order_headers o ON i.order_id = o.id
WHERE o.cancelled_at IS NULL AND i.quantity < 0
GROUP BY i.sku
"""

REVENUE_BY_CHANNEL_SQL = """
WITH r AS (SELECT DISTINCT * FROM order_headers WHERE id IS NOT NULL)
SELECT source_name, CAST(COUNT(DISTINCT id) AS BIGINT) AS order_count,
       CAST(COUNT(DISTINCT CASE WHEN cancelled_at IS NOT NULL THEN id END) AS BIGINT)
         AS cancelled_count,
       CAST(SUM(CASE WHEN cancelled_at IS NULL THEN total_price_usd END) AS DECIMAL(28,2))
         AS active_spent
FROM r GROUP BY source_name
"""

CANCELLATION_RATE_BY_MONTH_SQL = """
WITH o AS (SELECT id, MIN(created_at) AS placed_at,
                  MAX(CASE WHEN cancelled_at IS NOT NULL THEN 1 ELSE 0 END) AS cancelled
           FROM order_headers WHERE id IS NOT NULL GROUP BY id)
SELECT CAST(date_trunc('month', placed_at AT TIME ZONE 'UTC') AS DATE) AS month,
       CAST(COUNT(*) AS BIGINT) AS orders, CAST(SUM(cancelled) AS BIGINT) AS cancelled,
       CAST(SUM(cancelled) AS DOUBLE) / COUNT(*) AS cancel_rate
FROM o GROUP BY 1
"""

REVENUE_BY_COUNTRY_SQL = """
SELECT c.country, CAST(COUNT(DISTINCT c.id) AS BIGINT) AS customer_count,
       CAST(COUNT(DISTINCT o.id) AS BIGINT) AS order_count,
       CAST(SUM(o.total_price_usd) AS DECIMAL(28,2)) AS total_spent
FROM shoppers c JOIN order_headers o ON c.id = o.customer__id
WHERE o.cancelled_at IS NULL
GROUP BY c.country
"""

REVENUE_BY_CUSTOMER_TAG_SQL = """
WITH t AS (SELECT id, UNNEST(list_distinct(tags)) AS tag FROM shoppers)
SELECT t.tag, CAST(COUNT(DISTINCT t.id) AS BIGINT) AS customers,
       CAST(COUNT(DISTINCT o.id) AS BIGINT) AS order_count,
       CAST(SUM(o.total_price_usd) AS DECIMAL(28,2)) AS total_spent
FROM t JOIN order_headers o ON t.id = o.customer__id
WHERE o.cancelled_at IS NULL AND t.tag IS NOT NULL
GROUP BY t.tag
"""

PRICE_OUTLIERS_BY_CATEGORY_SQL = """
WITH m AS (SELECT sku, quantile_cont(CAST(price AS DOUBLE), 0.5) AS median_price
           FROM order_lines WHERE sku IS NOT NULL AND price IS NOT NULL GROUP BY sku)
SELECT i.id AS line_id, i.sku AS SKU, i.price, m.median_price
FROM order_lines i JOIN m ON i.sku = m.sku
WHERE i.price IS NOT NULL
  AND (CAST(i.price AS DOUBLE) * 2 < m.median_price
       OR CAST(i.price AS DOUBLE) > 2 * m.median_price)
"""

REVENUE_SUBTOTALS_BY_CATEGORY_SQL = """
WITH p AS (SELECT i.sku, CAST(date_trunc('month', o.created_at AT TIME ZONE 'UTC') AS DATE) AS month,
                  i.price * i.quantity AS revenue, i.quantity AS units
           FROM order_lines i JOIN order_headers o ON i.order_id = o.id WHERE o.cancelled_at IS NULL)
""" + "UNION ALL".join(f"""
SELECT '{name}' AS level, {'sku' if 'sku' in group else 'NULL'} AS SKU,
       {'CAST(year(month) AS INTEGER)' if 'year' in group else 'NULL'} AS year,
       {'month' if 'month' in group else 'NULL'} AS month,
       CAST(SUM(revenue) AS DECIMAL(38,2)) AS revenue, CAST(SUM(units) AS BIGINT) AS units
FROM p {'GROUP BY ' + ', '.join('year(month)' if c == 'year' else c for c in group) if group
        else 'HAVING COUNT(*) > 0'}
""" for group, name in SUBTOTAL_LEVELS.items())
