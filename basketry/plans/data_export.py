"""Everything stored about the customers who ask for their data.

A request for one id covers the whole person: all ids that share an e-mail address with it,
directly or through others.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.plans.customers import customer_identity_resolution
from basketry.session import checkpoint_root

#: The column with the customer's id in each table that has one.
CUSTOMER_COLUMNS = {"shoppers": "id", "order_headers": "customer__id", "order_updates": "customer__id",
                    "club_purchases": "customer_id"}

JSON_OPTIONS = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
SCHEMA = "person_id long, table_name string, row_id long, copies long, record string"


def requested_persons(customers: DataFrame, requested: DataFrame) -> DataFrame:
    """All ids of the persons behind the requested ``id`` values: (``covered``, ``person_id``).

    A requested id without a customer row is a person of its own.
    """
    asked = requested.select(F.col("id").alias("covered")).dropna().distinct()
    known = customer_identity_resolution(customers).select(
        F.col("customer_id").alias("covered"), "person_id")
    unknown = asked.join(known, "covered", "left_anti").withColumn("person_id", F.col("covered"))
    meant = known.join(asked, "covered", "left_semi").select("person_id").distinct()
    return known.join(meant, "person_id", "left_semi").select("covered", "person_id").unionByName(unknown)


def customer_data(tables: dict[str, DataFrame], requested: DataFrame) -> DataFrame:
    """The stored rows of every requested person, each distinct row once with its ``copies``.

    ``tables`` are those of ``CUSTOMER_COLUMNS`` and ``order_lines``, whose rows belong to every
    person who has an order of that id. ``row_id`` is the first column of a row, and ``record``
    the whole row as a JSON object. Rows without a customer id belong to nobody.
    """
    checkpoint_root(requested.sparkSession)
    persons = requested_persons(tables["shoppers"], requested).checkpoint()

    def records(name: str, owners: DataFrame, key: str) -> DataFrame:
        rows = tables[name]
        stored = rows.select(F.col(key).alias("covered"), F.struct("*").alias("stored"))
        return (stored.join(owners, "covered").groupBy("person_id", "stored").agg(F.count("*").alias("copies"))
                .select("person_id", F.lit(name).alias("table_name"),
                        F.col("stored")[rows.columns[0]].cast("long").alias("row_id"), "copies",
                        F.to_json("stored", JSON_OPTIONS).alias("record")))

    found = [records(name, persons, key) for name, key in CUSTOMER_COLUMNS.items()]
    orders = (tables["order_headers"].select(F.col("customer__id").alias("covered"), F.col("id").alias("order"))
              .join(persons, "covered").select(F.col("order").alias("covered"), "person_id").distinct())
    return reduce(DataFrame.unionByName, [*found, records("order_lines", orders, "order_id")])


def write_customer_data(data: DataFrame, path: str) -> DataFrame:
    """Write each person's rows as JSON lines in a folder of their own under ``path``; return all.

    A person with very many rows gets several files, written by several tasks.
    """
    data.hint("rebalance", "person_id").write.partitionBy("person_id").json(path)
    return data.sparkSession.read.schema(SCHEMA).json(path).select(data.columns)
