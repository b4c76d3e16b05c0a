"""One master record per product, made from order lines, since no export lists products."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.operators.cleaning import active_orders


def product_master(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Per SKU: its usual name, price and gift-card flag, and when it first and last sold.

    Exact repeats of a line count once. Names are compared trimmed and lower-cased; the most
    frequent one is shown in its most frequent spelling, and ties go to the smallest text. Ties
    between prices go to the higher one, and between flags to true. Lines without a SKU are left
    out, and a value is null where no line has one. Sales are those on orders not cancelled.
    """
    lines = items.filter(F.col("sku").isNotNull()).distinct()
    spelling = F.regexp_replace("name", r"^\s+|\s+$", "")
    values = lines.select("sku", F.nullif(F.lower(spelling), F.lit("")).alias("compared"),
                          spelling.alias("spelling"), "price", "gift_card")
    # One pass counts the lines of every spelling, price and flag. A count of prices has no name,
    # and one of names no price, so the steps below can tell them apart by their nulls.
    counts = values.groupingSets(
        [["sku", "compared", "spelling"], ["sku", "price"], ["sku", "gift_card"]],
        "sku", "compared", "spelling", "price", "gift_card").agg(F.count("*").alias("n"))
    names = counts.groupBy("sku", "compared").agg(
        F.sum("n").alias("n"), F.min(F.struct(-F.col("n"), "spelling"))["spelling"].alias("spelling"),
        F.max(F.when(F.col("price").isNotNull(), F.struct("n", "price"))).alias("price"),
        F.max(F.when(F.col("gift_card").isNotNull(), F.struct("n", "gift_card"))).alias("gift_card"))
    usual = names.groupBy("sku").agg(
        F.min(F.when(F.col("compared").isNotNull(), F.struct(-F.col("n"), "compared", "spelling")))
        ["spelling"].alias("name"),
        F.max("price")["price"].alias("price"), F.max("gift_card")["gift_card"].alias("gift_card"))
    times = active_orders(orders).groupBy(F.col("id").alias("order_id")).agg(
        F.min("created_at").alias("first"), F.max("created_at").alias("last"))
    sold = (lines.select("sku", "order_id").distinct().join(times, "order_id").groupBy("sku")
            .agg(F.min("first").alias("first_sold_at"), F.max("last").alias("last_sold_at")))
    return usual.join(sold, "sku", "left").select(
        F.col("sku").alias("SKU"), "name", "price", "gift_card", "first_sold_at", "last_sold_at")


PRODUCT_MASTER_SQL = r"""
WITH lines AS (SELECT DISTINCT * FROM order_lines WHERE sku IS NOT NULL),
spellings AS (
  SELECT sku, lower(spelling) AS compared, spelling, COUNT(*) AS n
  FROM (SELECT sku, regexp_replace(name, '^\s+|\s+$', '', 'g') AS spelling FROM lines)
  WHERE spelling <> '' GROUP BY ALL),
names AS (
  SELECT sku, spelling AS name
  FROM (SELECT *, SUM(n) OVER (PARTITION BY sku, compared) AS total FROM spellings)
  QUALIFY ROW_NUMBER() OVER (PARTITION BY sku ORDER BY total DESC, compared, n DESC, spelling) = 1),
prices AS (
  SELECT sku, price FROM lines WHERE price IS NOT NULL GROUP BY sku, price
  QUALIFY ROW_NUMBER() OVER (PARTITION BY sku ORDER BY COUNT(*) DESC, price DESC) = 1),
flags AS (
  SELECT sku, gift_card FROM lines WHERE gift_card IS NOT NULL GROUP BY sku, gift_card
  QUALIFY ROW_NUMBER() OVER (PARTITION BY sku ORDER BY COUNT(*) DESC, gift_card DESC) = 1),
sold AS (
  SELECT sku, MIN(o.created_at) AS first_sold_at, MAX(o.created_at) AS last_sold_at
  FROM lines JOIN order_headers o ON order_id = o.id WHERE o.cancelled_at IS NULL GROUP BY sku)
SELECT s.sku AS SKU, name, price, gift_card, first_sold_at, last_sold_at
FROM (SELECT DISTINCT sku FROM lines) s LEFT JOIN names USING (sku) LEFT JOIN prices USING (sku)
LEFT JOIN flags USING (sku) LEFT JOIN sold USING (sku)
"""
