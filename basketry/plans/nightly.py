"""The nightly run: landed item files and order changes join the stored tables.

Besides the shop's own tables, the database keeps two ledgers: ``loaded_files`` names every
landed file that was loaded, and ``applied_changes`` the last change applied to each order.
Deleted orders are kept in ``removed_orders``, since a later change may bring one back with the
values that only its first export had. The tables and the ledgers change in one commit. So a
run that stops can simply be started again: it either finds nothing done or everything, and
loads no file and applies no change twice.

Items grow by the landed rows; the rows already stored are not rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators import versions
from basketry.plans import refresh
from basketry.session import scratch_path
from basketry.sources import commits, landing
from basketry.sources.catalog import qualified

QUARANTINED = ("file_name", "line_no", "line", "reason")


def _none(spark: SparkSession, columns: str) -> DataFrame:
    return spark.createDataFrame([], columns)


def growing_tables(spark: SparkSession, items: DataFrame) -> dict[str, DataFrame]:
    """The tables that landed files add to, as they are before any file has landed."""
    return {"items": items, "loaded_files": _none(spark, "file_name string"),
            "quarantined_lines": _none(spark, "file_name string, line_no long, line string, reason string")}


def load_exports(spark: SparkSession, customers: DataFrame, orders: DataFrame, items: DataFrame,
                 database: str) -> None:
    """Start from full exports: nothing has landed and no change was applied since."""
    commits.commit(spark, database, replace={
        "customers": customers, "orders": orders, "removed_orders": orders.limit(0),
        "applied_changes": _none(spark, "id long, change_seq long")}, begin=growing_tables(spark, items))


def _read_new_files(spark: SparkSession, landed_lines: DataFrame,
                    database: str) -> tuple[DataFrame, dict[str, DataFrame]]:
    """The item rows of files not loaded before, and what these files add to each growing table.

    The lines are parsed once; three tables are made from them.
    """
    path = scratch_path(spark, "landed-lines")
    fresh = landed_lines.join(spark.table(qualified(database, "loaded_files")), "file_name", "left_anti")
    landing.classify_lines(fresh).write.parquet(path)
    lines = spark.read.parquet(path)
    loaded, stored = lines.filter(F.col("status") == "loaded"), spark.table(qualified(database, "items"))
    items = loaded.select(*[
        F.col(c) if c in landing.ITEM_FIELDS else F.lit(None).cast(stored.schema[c].dataType).alias(c)
        for c in stored.columns if c != "load"])
    return loaded.select(*landing.ITEM_COLUMNS), {
        "items": items, "loaded_files": fresh.select("file_name").distinct(),
        "quarantined_lines": lines.filter(F.col("status") == "quarantined").select(*QUARANTINED)}


def load_landed_files(spark: SparkSession, landed_lines: DataFrame, database: str) -> DataFrame:
    """Add the rows of new files to the stored items, and their bad lines to the quarantined ones.

    Returns the added item rows with their file and line. Derived datasets stay as they are.
    """
    commits.recover(spark, database)
    items, added = _read_new_files(spark, landed_lines, database)
    commits.commit(spark, database, append=added)
    return items


def _stored(rows: DataFrame, purpose: str) -> DataFrame:
    """The same rows, read from a folder they are written to; Spark then knows how small they are."""
    path = scratch_path(rows.sparkSession, purpose)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _new_changes(updates: DataFrame, applied: DataFrame) -> DataFrame:
    """The changes that come after the last one applied to their order."""
    known = applied.select(F.col("id").alias("_id"), F.col("change_seq").alias("_applied"))
    joined = updates.join(known, updates["id"] == known["_id"], "left")
    return joined.filter(F.col("_applied").isNull() | (F.col("change_seq") > F.col("_applied"))) \
                 .select(updates.columns)


def nightly_refresh(spark: SparkSession, landed_lines: DataFrame, updates: DataFrame, database: str,
                    preview_rows: int = refresh.PREVIEW_ROWS) -> refresh.RefreshResult:
    """Load new files, merge new changes and rebuild the nine datasets.

    ``landed_lines`` and ``updates`` may hold what earlier runs have handled. A file counts as
    loaded once any of its lines was seen, so a run should start when no file is half landed.
    """
    commits.recover(spark, database)

    def table(name: str) -> DataFrame:
        return spark.table(qualified(database, name))

    _, added = _read_new_files(spark, landed_lines, database)
    last = _stored(versions.last_change_per_order(_new_changes(updates, table("applied_changes"))),
                   "last-changes")
    deleted = _stored(last.filter("change_type = 'delete'").select("id"), "deleted-orders")
    removed = table("removed_orders")
    named = last.select("id")
    known = table("orders").unionByName(removed.join(named, "id", "left_semi"))
    orders = versions.apply_changes(versions.latest_order_versions(known), last)
    removed = removed.join(named, "id", "left_anti").unionByName(
        versions.latest_order_versions(known.join(deleted, "id", "left_semi")),
        allowMissingColumns=True)
    applied = (table("applied_changes").unionByName(last.select("id", "change_seq"))
               .groupBy("id").agg(F.max("change_seq").alias("change_seq")))
    commits.commit(
        spark, database, replace={"orders": orders, "removed_orders": removed, "applied_changes": applied},
        append=added)
    return refresh.publish_derived(spark, database, preview_rows=preview_rows)
