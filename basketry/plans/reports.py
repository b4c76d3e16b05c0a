"""The three sales reports and the datasets under them.

* ``top_selling_items`` - the 50 (item name, SKU) pairs with most revenue.
* ``most_purchased_customers`` - the 50 customers with most distinct orders.
* ``total_revenue_by_category`` - revenue of every SKU, highest first.

All three leave out cancelled orders and read the raw tables; passing the
cleaned tables instead gives the ``*_cleaned`` variants. Repeated rows
multiply exactly as an inner join would, NULL keys never join but do form
groups, and sums skip NULLs (an all-NULL sum stays NULL).

Plans (checked with ``explain``): the cancellation filter and the join-key
``IsNotNull`` filters reach the Parquet scans and only the used columns are
read; line reports join lines to active order rows on the order id, and
the customer report reduces both sides per customer before joining (see
``operators.joins``); grouping uses a partial and a final hash aggregate; the top-50 reports become a
``TakeOrderedAndProject`` that keeps at most 50 rows per task; the SKU
report is a range-partitioned sort and is never collected.

Each report also has Spark SQL text used to publish it as a catalog view,
and DuckDB SQL stating the same result in its most direct form, which the
tests compare against.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.functions.columns import line_revenue
from basketry.operators.cleaning import cleaned_customers, cleaned_items, cleaned_orders
from basketry.operators.joins import active_line_pairs, active_spend_per_customer, \
    customer_order_pairs
from basketry.operators.ranking import top_k

TOP_K = 50


def item_order() -> tuple:
    """Report order of item rows: revenue descending, then the group keys."""
    return (F.desc_nulls_last("total_revenue"), F.asc_nulls_last("item_name"),
            F.asc_nulls_last("SKU"))


def customer_order() -> tuple:
    """Report order of customer rows: orders, then spend, then the group keys."""
    return (F.desc_nulls_last("order_count"), F.desc_nulls_last("total_spent"),
            F.asc_nulls_last("customer_id"), F.asc_nulls_last("customer_email"))


def category_order() -> tuple:
    """Report order of SKU rows: revenue descending, then the SKU."""
    return (F.desc_nulls_last("total_revenue"), F.asc_nulls_last("SKU"))


def order_line_revenue(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Every (line, active order row) pair with the revenue the reports sum."""
    pairs = active_line_pairs(items, orders, carry=(F.col("customer__id").alias("customer_id"),))
    return pairs.select(
        F.col("id").alias("line_id"), "order_id", "customer_id",
        "name", "sku", "price", "quantity",
        line_revenue().alias("revenue"))


def customer_orders(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Every (customer row, active order row) pair: the customer report's input."""
    pairs = customer_order_pairs(customers, orders)
    return pairs.select(
        F.col("id").alias("customer_id"), F.col("email").alias("customer_email"),
        "order_id", "total_price_usd", F.col("order_created_at").alias("created_at"))


def item_sales(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Revenue and units of every (name, SKU) group on active orders, no limit."""
    lines = active_line_pairs(items, orders)
    return (lines.groupBy(F.col("name").alias("item_name"), F.col("sku").alias("SKU"))
                 .agg(F.sum(line_revenue()).alias("total_revenue"),
                      F.sum("quantity").alias("total_quantity_sold")))


def customer_purchases(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Distinct active orders and spend of every (customer id, e-mail), no limit.

    Pairs multiply: a (id, e-mail) present on ``m`` customer rows counts
    each matching order row ``m`` times in ``total_spent``, while the
    distinct order count is unaffected. The orders are reduced per customer
    id first, and the customer rows per (id, e-mail), so the join is
    one-to-one per id however many orders a customer holds.
    """
    spend = active_spend_per_customer(orders)
    people = (customers.filter(F.col("id").isNotNull())
                       .groupBy("id", "email").agg(F.count(F.lit(1)).alias("_rows")))
    joined = people.join(spend, people["id"] == spend["_customer_key"], "inner")
    return joined.select(
        F.col("id").alias("customer_id"), F.col("email").alias("customer_email"),
        F.col("order_ids").alias("order_count"),
        (F.col("spent") * F.col("_rows")).cast("decimal(28,2)").alias("total_spent"))


def sku_revenue(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Revenue per SKU on active orders, unordered."""
    lines = active_line_pairs(items, orders)
    return (lines.groupBy(F.col("sku").alias("SKU"))
                 .agg(F.sum(line_revenue()).alias("total_revenue")))


def item_reports(sales: DataFrame) -> dict[str, DataFrame]:
    """``top_selling_items`` and ``total_revenue_by_category`` from the rows of ``item_sales``."""
    by_sku = sales.groupBy("SKU").agg(F.sum("total_revenue").alias("total_revenue"))
    return {"top_selling_items": top_k(sales, TOP_K, item_order()),
            "total_revenue_by_category": by_sku.orderBy(*category_order())}


def top_selling_items(items: DataFrame, orders: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` (name, SKU) pairs with most revenue, revenue descending."""
    return top_k(item_sales(items, orders), k, item_order())


def most_purchased_customers(customers: DataFrame, orders: DataFrame,
                             k: int = TOP_K) -> DataFrame:
    """The ``k`` customers with most distinct active orders; spend breaks ties."""
    return top_k(customer_purchases(customers, orders), k, customer_order())


def total_revenue_by_category(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Revenue of every SKU on active orders, highest first, no limit."""
    return sku_revenue(items, orders).orderBy(*category_order())


def top_selling_items_cleaned(items: DataFrame, orders: DataFrame, k: int = TOP_K) -> DataFrame:
    """``top_selling_items`` over cleaned items and cleaned orders."""
    return top_selling_items(cleaned_items(items), cleaned_orders(orders), k)


def most_purchased_customers_cleaned(customers: DataFrame, orders: DataFrame,
                                     k: int = TOP_K) -> DataFrame:
    """``most_purchased_customers`` over cleaned customers and cleaned orders."""
    return most_purchased_customers(cleaned_customers(customers), cleaned_orders(orders), k)


def total_revenue_by_category_cleaned(items: DataFrame, orders: DataFrame) -> DataFrame:
    """``total_revenue_by_category`` over cleaned items and cleaned orders."""
    return total_revenue_by_category(cleaned_items(items), cleaned_orders(orders))


# Spark SQL used to publish the reports as catalog views. ``{items}``,
# ``{orders}`` and ``{customers}`` are replaced by qualified table names.
# The text mirrors the DataFrame plans above.
TOP_SELLING_ITEMS_VIEW = """
SELECT i.name AS item_name, i.sku AS SKU,
       SUM(i.price * i.quantity) AS total_revenue,
       SUM(i.quantity) AS total_quantity_sold
FROM {items} i JOIN {orders} o ON i.order_id = o.id
WHERE o.cancelled_at IS NULL
GROUP BY i.name, i.sku
ORDER BY total_revenue DESC NULLS LAST, item_name ASC NULLS LAST, SKU ASC NULLS LAST
LIMIT 50
"""

MOST_PURCHASED_CUSTOMERS_VIEW = """
SELECT c.id AS customer_id, c.email AS customer_email,
       s.order_ids AS order_count,
       CAST(s.spent * c.n AS DECIMAL(28,2)) AS total_spent
FROM (SELECT id, email, COUNT(1) AS n FROM {customers}
      WHERE id IS NOT NULL GROUP BY id, email) c
JOIN (SELECT customer__id, COUNT(DISTINCT id) AS order_ids, SUM(total_price_usd) AS spent
      FROM {orders} WHERE cancelled_at IS NULL AND customer__id IS NOT NULL
      GROUP BY customer__id) s
  ON c.id = s.customer__id
ORDER BY order_count DESC NULLS LAST, total_spent DESC NULLS LAST,
         customer_id ASC NULLS LAST, customer_email ASC NULLS LAST
LIMIT 50
"""

TOTAL_REVENUE_BY_CATEGORY_VIEW = """
SELECT i.sku AS SKU, SUM(i.price * i.quantity) AS total_revenue
FROM {items} i JOIN {orders} o ON i.order_id = o.id
WHERE o.cancelled_at IS NULL
GROUP BY i.sku
ORDER BY total_revenue DESC NULLS LAST, SKU ASC NULLS LAST
"""

# DuckDB SQL over the exports (views ``shoppers``, ``order_headers``,
# ``order_lines``) stating each result directly as a join of pairs.
TOP_SELLING_ITEMS_SQL = """
SELECT i.name AS item_name, i.sku AS SKU,
       CAST(SUM(i.price * i.quantity) AS DECIMAL(38,2)) AS total_revenue,
       CAST(SUM(i.quantity) AS BIGINT) AS total_quantity_sold
FROM order_lines i JOIN order_headers o ON i.order_id = o.id
WHERE o.cancelled_at IS NULL
GROUP BY i.name, i.sku
ORDER BY total_revenue DESC NULLS LAST, item_name ASC NULLS LAST, SKU ASC NULLS LAST
LIMIT 50
"""

TOP_SELLING_ITEMS_CLEANED_SQL = """
SELECT i.name AS item_name, i.sku AS SKU,
       CAST(SUM(i.price * i.quantity) AS DECIMAL(38,2)) AS total_revenue,
       CAST(SUM(i.quantity) AS BIGINT) AS total_quantity_sold
FROM order_lines i JOIN order_headers o ON i.order_id = o.id
WHERE o.cancelled_at IS NULL
  AND i.order_id IS NOT NULL AND i.id IS NOT NULL AND i.gift_card IS NOT NULL
  AND o.id IS NOT NULL AND o.customer__id IS NOT NULL
GROUP BY i.name, i.sku
ORDER BY total_revenue DESC NULLS LAST, item_name ASC NULLS LAST, SKU ASC NULLS LAST
LIMIT 50
"""

ITEM_SALES_SQL = """
SELECT i.name AS item_name, i.sku AS SKU,
       CAST(SUM(i.price * i.quantity) AS DECIMAL(38,2)) AS total_revenue,
       CAST(SUM(i.quantity) AS BIGINT) AS total_quantity_sold
FROM order_lines i JOIN order_headers o ON i.order_id = o.id
WHERE o.cancelled_at IS NULL
GROUP BY i.name, i.sku
"""

MOST_PURCHASED_CUSTOMERS_SQL = """
SELECT c.id AS customer_id, c.email AS customer_email,
       CAST(COUNT(DISTINCT o.id) AS BIGINT) AS order_count,
       CAST(SUM(o.total_price_usd) AS DECIMAL(28,2)) AS total_spent
FROM shoppers c JOIN order_headers o ON c.id = o.customer__id
WHERE o.cancelled_at IS NULL
GROUP BY c.id, c.email
ORDER BY order_count DESC NULLS LAST, total_spent DESC NULLS LAST,
         customer_id ASC NULLS LAST, customer_email ASC NULLS LAST
LIMIT 50
"""

MOST_PURCHASED_CUSTOMERS_CLEANED_SQL = """
SELECT c.id AS customer_id, c.email AS customer_email,
       CAST(COUNT(DISTINCT o.id) AS BIGINT) AS order_count,
       CAST(SUM(o.total_price_usd) AS DECIMAL(28,2)) AS total_spent
FROM shoppers c JOIN order_headers o ON c.id = o.customer__id
WHERE o.cancelled_at IS NULL AND c.email IS NOT NULL AND o.id IS NOT NULL
GROUP BY c.id, c.email
ORDER BY order_count DESC NULLS LAST, total_spent DESC NULLS LAST,
         customer_id ASC NULLS LAST, customer_email ASC NULLS LAST
LIMIT 50
"""

CUSTOMER_PURCHASES_SQL = """
SELECT c.id AS customer_id, c.email AS customer_email,
       CAST(COUNT(DISTINCT o.id) AS BIGINT) AS order_count,
       CAST(SUM(o.total_price_usd) AS DECIMAL(28,2)) AS total_spent
FROM shoppers c JOIN order_headers o ON c.id = o.customer__id
WHERE o.cancelled_at IS NULL
GROUP BY c.id, c.email
"""

TOTAL_REVENUE_BY_CATEGORY_SQL = """
SELECT i.sku AS SKU, CAST(SUM(i.price * i.quantity) AS DECIMAL(38,2)) AS total_revenue
FROM order_lines i JOIN order_headers o ON i.order_id = o.id
WHERE o.cancelled_at IS NULL
GROUP BY i.sku
ORDER BY total_revenue DESC NULLS LAST, SKU ASC NULLS LAST
"""

TOTAL_REVENUE_BY_CATEGORY_CLEANED_SQL = """
SELECT i.sku AS SKU, CAST(SUM(i.price * i.quantity) AS DECIMAL(38,2)) AS total_revenue
FROM order_lines i JOIN order_headers o ON i.order_id = o.id
WHERE o.cancelled_at IS NULL
  AND i.order_id IS NOT NULL AND i.id IS NOT NULL AND i.gift_card IS NOT NULL
  AND o.id IS NOT NULL AND o.customer__id IS NOT NULL
GROUP BY i.sku
ORDER BY total_revenue DESC NULLS LAST, SKU ASC NULLS LAST
"""

ORDER_LINE_REVENUE_SQL = """
SELECT i.id AS line_id, i.order_id, o.customer__id AS customer_id, i.name, i.sku,
       i.price, i.quantity, CAST(i.price * i.quantity AS DECIMAL(38,2)) AS revenue
FROM order_lines i JOIN order_headers o ON i.order_id = o.id
WHERE o.cancelled_at IS NULL
"""

CUSTOMER_ORDERS_SQL = """
SELECT c.id AS customer_id, c.email AS customer_email, o.id AS order_id,
       o.total_price_usd, o.created_at
FROM shoppers c JOIN order_headers o ON c.id = o.customer__id
WHERE o.cancelled_at IS NULL
"""

ACTIVE_ORDERS_SQL = "SELECT * FROM order_headers WHERE cancelled_at IS NULL"

CLEANED_CUSTOMERS_SQL = "SELECT * FROM shoppers WHERE id IS NOT NULL AND email IS NOT NULL"

CLEANED_ORDERS_SQL = \
    "SELECT * FROM order_headers WHERE id IS NOT NULL AND customer__id IS NOT NULL"

CLEANED_ITEMS_SQL = ("SELECT * FROM order_lines "
                     "WHERE order_id IS NOT NULL AND id IS NOT NULL AND gift_card IS NOT NULL")
