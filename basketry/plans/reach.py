"""Exact numbers of distinct customers for any range of days, without reading the orders again.

A customer who orders several times in a range is counted on the first of these days: the day
whose previous ordering day lies before the range. So it is enough to store how many customers
ordered on a day for every previous ordering day of theirs (``returns``). That table has at most
one row for each pair of days, however many customers there are, and answers every range exactly.

New orders may also fall between days already stored. The customers' days are kept as well
(``customer_days``); for customers with new days, the old pairs are taken back and the new ones
added, as signed counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.functions.columns import utc_date
from basketry.operators.cleaning import active_orders
from basketry.sources import commits
from basketry.sources.catalog import qualified


def _ordering_days(orders: DataFrame) -> DataFrame:
    return (active_orders(orders).filter(F.col("customer__id").isNotNull())
            .select(F.col("customer__id").alias("customer_id"), utc_date("created_at").alias("day"))
            .distinct())


def _returns(days: DataFrame, sign: int) -> DataFrame:
    """Customers by day and previous ordering day, null on their first day."""
    # A customer has at most one row a day here, so even the busiest one fits a window.
    previous = F.lag("day").over(Window.partitionBy("customer_id").orderBy("day"))
    return (days.withColumn("previous_day", previous).groupBy("day", "previous_day")
            .agg((F.count("*") * sign).alias("customers")))


def start_days(spark: SparkSession, orders: DataFrame, database: str) -> None:
    """Store the ordering days of a first set of orders."""
    days = _ordering_days(orders)
    commits.commit(spark, database, begin={"customer_days": days, "returns": _returns(days, 1)})


def add_orders(spark: SparkSession, orders: DataFrame, database: str) -> None:
    """Add newly arrived orders; those already stored change nothing."""
    commits.recover(spark, database)
    stored = spark.table(qualified(database, "customer_days")).select("customer_id", "day")
    fresh = _ordering_days(orders).join(stored, ["customer_id", "day"], "left_anti")
    earlier = stored.join(fresh.select("customer_id").distinct(), "customer_id", "left_semi")
    changed = _returns(earlier.unionByName(fresh), 1).unionByName(_returns(earlier, -1))
    sums = changed.groupBy("day", "previous_day").agg(F.sum("customers").alias("customers"))
    commits.commit(spark, database, append={"customer_days": fresh,
                                            "returns": sums.filter("customers <> 0")})


def month_ranges(spark: SparkSession, database: str) -> DataFrame:
    """Every range of whole months between the first and the last stored day."""
    ends = spark.table(qualified(database, "returns")).agg(
        F.trunc(F.min("day"), "month").alias("first"), F.trunc(F.max("day"), "month").alias("last"))
    month = F.expr("INTERVAL 1 MONTH")
    starts = ends.select("last", F.explode(F.sequence("first", "last", month)).alias("from_day"))
    return starts.select("from_day", F.explode(F.sequence("from_day", "last", month)).alias("to_month")) \
                 .select("from_day", F.last_day("to_month").alias("to_day"))


def distinct_customers(spark: SparkSession, database: str, ranges: DataFrame | None = None) -> DataFrame:
    """Distinct ordering customers of each range (``from_day`` and ``to_day``, both included)."""
    commits.recover(spark, database)
    ranges = (ranges if ranges is not None else month_ranges(spark, database)).select(
        "from_day", "to_day").distinct()
    returns = (spark.table(qualified(database, "returns")).groupBy("day", "previous_day")
               .agg(F.sum("customers").alias("customers")))
    days = ranges.filter("from_day <= to_day").select(
        "from_day", "to_day", F.explode(F.sequence("from_day", "to_day")).alias("day"))
    counted = (days.join(returns, "day")
               .filter(F.col("previous_day").isNull() | (F.col("previous_day") < F.col("from_day")))
               .groupBy("from_day", "to_day").agg(F.sum("customers").alias("customers")))
    return ranges.join(counted, ["from_day", "to_day"], "left").select(
        "from_day", "to_day", F.coalesce("customers", F.lit(0)).cast("long").alias("customers"))


DISTINCT_CUSTOMERS_BY_RANGE_SQL = """
WITH o AS (SELECT customer__id AS c, CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day
           FROM order_headers WHERE cancelled_at IS NULL AND customer__id IS NOT NULL),
m AS (SELECT CAST(UNNEST(generate_series(date_trunc('month', MIN(day)), date_trunc('month', MAX(day)),
                                         INTERVAL 1 MONTH)) AS DATE) AS month FROM o)
SELECT a.month AS from_day, last_day(b.month) AS to_day, CAST(COUNT(DISTINCT c) AS BIGINT) AS customers
FROM m a JOIN m b ON a.month <= b.month LEFT JOIN o ON day BETWEEN a.month AND last_day(b.month)
GROUP BY 1, 2
"""
