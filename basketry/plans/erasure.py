"""Erasing customers who ask for it, without changing any revenue figure.

A request for one id covers the whole person: all ids that share an e-mail address with it,
directly or through others. The person's customer rows go. Orders, order changes and club
purchases stay, since revenue is counted from them, but lose the customer's id and note.

All tables change in one commit. Had the customer rows gone first and the run then stopped, the
next run could no longer tell which other ids belong to the person. After the commit the copies
that held the erased data are removed.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.plans.customers import customer_identity_resolution
from basketry.sources import catalog, commits

log = logging.getLogger(__name__)

#: Per table: the column with the customer's id, and what else is personal in a row that stays.
CUSTOMER_COLUMNS = {"order_headers": ("customer__id", ("note",)), "order_updates": ("customer__id", ()),
                    "club_purchases": ("customer_id", ())}


@dataclass
class Erasure:
    """Rows removed and blanked per table, and older copies that another process has to remove."""

    summary: DataFrame
    copies_left: list[str]


def covered_ids(customers: DataFrame, requested: DataFrame) -> DataFrame:
    """All ids (``covered``) of the persons to whom the requested ids belong."""
    asked = requested.select(F.col("id").alias("covered")).dropna().distinct()
    persons = customer_identity_resolution(customers)
    meant = persons.join(asked, persons["customer_id"] == asked["covered"], "left_semi")
    whole = persons.join(meant.select("person_id").distinct(), "person_id", "left_semi")
    return whole.select(F.col("customer_id").alias("covered")).unionByName(asked).distinct()


def erase_customers(spark: SparkSession, requested: DataFrame, database: str) -> Erasure:
    """Erase the persons behind the requested ``id`` values from the stored tables.

    The tables are those of ``CUSTOMER_COLUMNS`` and ``shoppers``. Rows without a customer id are
    never covered. Running it again with the same ids removes and blanks nothing.
    """
    commits.recover(spark, database)
    stored = {name: spark.table(catalog.qualified(database, name)) for name in ("shoppers", *CUSTOMER_COLUMNS)}
    covered = covered_ids(stored["shoppers"], requested).persist(StorageLevel.MEMORY_AND_DISK)
    shoppers = stored["shoppers"]
    changed = {"shoppers": shoppers.join(covered, shoppers["id"] == covered["covered"], "left_anti")}
    for name, (key, personal) in CUSTOMER_COLUMNS.items():
        rows = stored[name]
        marked = rows.join(covered, rows[key] == covered["covered"], "left")
        changed[name] = marked.select(*[
            F.when(F.col("covered").isNull(), F.col(c)).alias(c) if c in (key, *personal) else c
            for c in rows.columns])

    def counts(rows: DataFrame, key: str) -> tuple[int, int]:
        return tuple(rows.agg(F.count("*"), F.count(key)).first())

    keys = {"shoppers": "id"} | {name: key for name, (key, _) in CUSTOMER_COLUMNS.items()}
    before = {name: counts(stored[name], key) for name, key in keys.items()}
    commits.commit(spark, database, replace=changed)
    covered.unpersist()
    rows = []
    for name, key in keys.items():
        n_rows, n_named = counts(spark.table(catalog.qualified(database, name)), key)
        removed = before[name][0] - n_rows
        rows.append((name, before[name][0], removed, before[name][1] - n_named - removed))
    left = commits.remove_superseded(spark, database)
    if left:
        log.warning("%d older copies written by other runs may hold erased data: %s", len(left), left)
    return Erasure(spark.createDataFrame(
        rows, "table_name string, rows_before long, rows_removed long, rows_blanked long"), left)
