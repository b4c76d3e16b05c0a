"""Keeping the stored tables fit for joins, and their storage small.

Orders and items are stored in buckets by order id, customers by customer id. Rows of one order
then lie in the same bucket of both tables, and a join on the order id moves no row of either.
Copies that later loads have superseded are removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.sources import catalog

ARRANGED_BY = {"customers": "id", "orders": "id", "items": "order_id"}


def arrange_tables(spark: SparkSession, database: str, buckets: int | None = None) -> DataFrame:
    """Rewrite the tables in ``buckets`` buckets and remove superseded copies; no row changes.

    One task sorts a bucket, so by default their number grows with the largest table. Returns
    each table's rows and distinct keys. Each table is switched to its new copy once that is
    complete, so a stopped run loses nothing.
    """
    buckets = buckets or catalog.buckets_for(
        *[spark.table(catalog.qualified(database, name)) for name in ARRANGED_BY])
    counted = []
    for name, key in ARRANGED_BY.items():
        rows = spark.table(catalog.qualified(database, name))
        copy = catalog.write_snapshot(rows, database, name, key, buckets)
        catalog.point_table(spark, database, name, copy.location, key, buckets)
        keys = spark.table(catalog.qualified(database, name)).agg(F.count_distinct(key)).first()[0]
        counted.append((name, copy.row_count, keys))
    catalog.remove_superseded(spark, database)
    return spark.createDataFrame(counted, "table_name string, row_count long, key_count long")


MAINTAINED_TABLES_SQL = """
SELECT 'customers' AS table_name, COUNT(*) AS row_count, COUNT(DISTINCT id) AS key_count FROM shoppers
UNION ALL SELECT 'orders', COUNT(*), COUNT(DISTINCT id) FROM order_headers
UNION ALL SELECT 'items', COUNT(*), COUNT(DISTINCT order_id) FROM order_lines
"""
