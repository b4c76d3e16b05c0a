"""Revenue per SKU that is corrected, not recounted, as late order changes arrive.

Two tables are stored: ``sku_totals`` (the sums and the number of order lines behind them) and
``order_states`` (whether each order counts, and since which change). A part of the change feed
touches few orders. Only those whose state flips matter: the revenue of their lines is added to
or taken from the totals. Both tables change in one commit, and a change that was applied before
is passed over, so a stopped run can be started again with all its parts.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions.columns import line_revenue
from basketry.operators import versions
from basketry.plans.orders import APPLY_ORDER_UPDATES_SQL, LATEST_ORDER_VERSIONS_SQL
from basketry.session import scratch_path
from basketry.sources import catalog, commits
from basketry.sources.catalog import qualified

SUMS = ("revenue", "priced_lines", "lines")


def _sums(lines: DataFrame, sign: int | str = 1) -> DataFrame:
    """Signed revenue, lines with a revenue, and all lines of each SKU."""
    factor = F.col(sign) if isinstance(sign, str) else F.lit(sign)
    valued = line_revenue()
    return lines.groupBy("sku").agg(
        F.sum(F.coalesce(valued, F.lit(0)) * factor).cast("decimal(38,2)").alias("revenue"),
        F.sum(F.when(valued.isNotNull(), factor).otherwise(0)).cast("long").alias("priced_lines"),
        F.sum(factor).cast("long").alias("lines"))


def _totals(sums: DataFrame, name: str) -> DataFrame:
    """Revenue per SKU that has lines; null if none of them has a price and a quantity."""
    return sums.filter(F.col("lines") > 0).select(
        "sku", F.when(F.col("priced_lines") > 0, F.col("revenue")).alias(name))


def arrange_lines(spark: SparkSession, items: DataFrame, database: str) -> DataFrame:
    """Store what the totals need of each order line, in buckets by order id.

    The lines are moved once here. Each later join on the order id moves the orders only, as long
    as there are no fewer buckets than shuffle partitions.
    """
    lines = items.select("order_id", "sku", "price", "quantity").filter("order_id IS NOT NULL")
    buckets = max(catalog.buckets_for(items), int(spark.conf.get("spark.sql.shuffle.partitions")))
    stored = catalog.write_snapshot(lines, database, "lines_by_order", "order_id", buckets)
    catalog.point_table(spark, database, "lines_by_order", stored.location, "order_id", buckets)
    return spark.table(qualified(database, "lines_by_order"))


def start_totals(spark: SparkSession, items: DataFrame, orders: DataFrame, database: str) -> None:
    """Store the totals over the current version of every order, before any change."""
    states = versions.latest_order_versions(orders, ("id", "cancelled_at")).select(
        "id", F.lit(None).cast("long").alias("change_seq"), F.col("cancelled_at").isNull().alias("counts"))
    counting = states.filter("counts").select(F.col("id").alias("order_id"))
    path = scratch_path(spark, "sku-totals")
    _sums(items.join(counting, "order_id")).write.parquet(path)
    sums = spark.read.parquet(path)
    commits.commit(spark, database, replace={"sku_totals": sums, "sku_totals_before": sums},
                   begin={"order_states": states})


def correct_totals(spark: SparkSession, items: DataFrame, changes: DataFrame, database: str) -> None:
    """Correct the stored totals by one part of the change feed.

    Changes older than the last one applied to their order, and repeats, alter nothing.
    """
    commits.recover(spark, database)
    last = versions.last_change_per_order(changes).select(
        "id", "change_seq",
        ((F.col("change_type") == "upsert") & F.col("cancelled_at").isNull()).alias("counts"))
    known = spark.table(qualified(database, "order_states")).join(last.select("id"), "id", "left_semi")
    before = (known.groupBy("id").agg(F.max(F.struct("change_seq", "counts")).alias("was"))
              .select("id", "was.*").toDF("id", "applied", "counted"))
    fresh = (last.join(before, "id", "left")
             .filter(F.col("applied").isNull() | (F.col("change_seq") > F.col("applied"))))
    flipped = fresh.withColumn("sign", F.col("counts").cast("int")
                               - F.coalesce("counted", F.lit(False)).cast("int"))
    lines = items.join(flipped.filter("sign <> 0").select(F.col("id").alias("order_id"), "sign"), "order_id")
    totals = spark.table(qualified(database, "sku_totals")).select("sku", *SUMS)
    corrected = totals.unionByName(_sums(lines, "sign")).groupBy("sku").agg(
        *[F.sum(c).cast(totals.schema[c].dataType).alias(c) for c in SUMS])
    commits.commit(spark, database, replace={"sku_totals": corrected},
                   append={"order_states": fresh.select("id", "change_seq", "counts")})


def parts_in_order(changes: DataFrame, parts: int) -> Iterator[DataFrame]:
    """The change feed cut into ranges of ``change_seq`` of equal width."""
    first, last = changes.agg(F.min("change_seq"), F.max("change_seq")).first()
    if first is None:
        return
    width = -(-(last - first + 1) // parts)
    for start in range(first, last + 1, width):
        yield changes.filter(F.col("change_seq").between(start, start + width - 1))


def restated_revenue(spark: SparkSession, database: str) -> DataFrame:
    """Revenue per SKU at the start and now, and how far it moved."""
    commits.recover(spark, database)
    before = _totals(spark.table(qualified(database, "sku_totals_before")), "revenue_before")
    now = _totals(spark.table(qualified(database, "sku_totals")), "total_revenue").withColumnRenamed(
        "sku", "now_sku")
    zero = F.lit(0).cast("decimal(38,2)")
    return before.join(now, before["sku"].eqNullSafe(now["now_sku"]), "full_outer").select(
        F.coalesce("sku", "now_sku").alias("SKU"), "revenue_before", "total_revenue",
        (F.coalesce("total_revenue", zero) - F.coalesce("revenue_before", zero))
        .cast("decimal(38,2)").alias("revenue_change"))


# DuckDB SQL for the restated figures: both ends counted in full.
RESTATED_REVENUE_SQL = """
WITH first AS ({latest}), merged AS ({merged}),
a AS (SELECT sku, SUM(price * quantity) AS total FROM order_lines l JOIN first o ON l.order_id = o.id
      WHERE o.cancelled_at IS NULL GROUP BY sku),
b AS (SELECT sku, SUM(price * quantity) AS total FROM order_lines l JOIN merged o ON l.order_id = o.id
      WHERE o.cancelled_at IS NULL GROUP BY sku)
SELECT COALESCE(a.sku, b.sku) AS SKU, CAST(a.total AS DECIMAL(38,2)) AS revenue_before,
       CAST(b.total AS DECIMAL(38,2)) AS total_revenue,
       CAST(COALESCE(b.total, 0) - COALESCE(a.total, 0) AS DECIMAL(38,2)) AS revenue_change
FROM a FULL OUTER JOIN b ON a.sku IS NOT DISTINCT FROM b.sku
""".format(latest=LATEST_ORDER_VERSIONS_SQL, merged=APPLY_ORDER_UPDATES_SQL)
