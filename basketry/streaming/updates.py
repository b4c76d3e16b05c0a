"""Applying the order change feed continuously to the orders table.

No stored file is ever changed, so a run may stop at any point without losing an order:

- ``start/``: the orders before the first change;
- ``changes/``: per micro-batch, the last change of every order in it;
- ``merged/``: now and then, the last change of every order in all batches so far, so that
  readers need not open every batch.

Readers merge the starting orders with the change that has the largest ``change_seq``. Repeated
and late changes, and batches written twice after a restart, therefore make no difference. An
order deleted by a change stays in ``merged/`` with it, so an older change cannot bring it back.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from basketry.operators.versions import ORDER_COLUMNS, apply_changes, last_change_per_order, \
    latest_order_versions
from basketry.streaming.folders import complete_folders, new_folder

MERGE_EVERY = 50


def initialise_orders_table(orders: DataFrame, table_path: str) -> None:
    """Write the current version of every order as the starting table, unless there is one."""
    if not complete_folders(orders.sparkSession, f"{table_path}/start"):
        latest_order_versions(orders).write.parquet(new_folder(f"{table_path}/start", 0))


def _stored_changes(spark: SparkSession, table_path: str) -> DataFrame | None:
    """The changes that count: those merged last, and all batches after them."""
    merged = complete_folders(spark, f"{table_path}/merged")[-1:]
    through = merged[0].split("-")[0] if merged else ""
    later = [name for name in complete_folders(spark, f"{table_path}/changes")
             if name.split("-")[0] > through]
    paths = [f"{table_path}/merged/{name}" for name in merged] + [
        f"{table_path}/changes/{name}" for name in later]
    return reduce(DataFrame.unionByName, map(spark.read.parquet, paths)) if paths else None


def apply_batch(table_path: str, merge_every: int = MERGE_EVERY):
    """A function that stores one micro-batch of changes, given the batch and its number."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        last_change_per_order(batch).write.parquet(new_folder(f"{table_path}/changes", batch_id))
        if (batch_id + 1) % merge_every == 0:
            changes = last_change_per_order(_stored_changes(batch.sparkSession, table_path))
            changes.write.parquet(new_folder(f"{table_path}/merged", batch_id))
    return apply


def start_apply_order_updates(updates_stream: DataFrame, table_path: str, checkpoint_path: str,
                              merge_every: int = MERGE_EVERY,
                              trigger: dict | None = None) -> StreamingQuery:
    """Add each micro-batch of changes to the orders table at ``table_path``."""
    return (updates_stream.writeStream.queryName("apply_order_updates")
            .option("checkpointLocation", checkpoint_path)
            .trigger(**(trigger or {"availableNow": True}))
            .foreachBatch(apply_batch(table_path, merge_every)).start())


def read_orders_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The orders with all stored changes applied."""
    start = spark.read.parquet(f"{table_path}/start/{complete_folders(spark, f'{table_path}/start')[0]}")
    changes = _stored_changes(spark, table_path)
    return (start if changes is None else apply_changes(start, changes)).select(*ORDER_COLUMNS)
