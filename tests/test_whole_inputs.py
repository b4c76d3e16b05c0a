"""Long fields, new columns, null keys and small inputs keep their rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from basketry import jobs
from basketry.plans import baskets
from basketry.sources import catalog
from basketry.sources.csv import read_csv_export


def test_loads_keep_new_source_columns(spark, tmp_path):
    spark.sql("select 1L id, 2L order_id, 'EUR' CURRENCY").write.parquet(
        str(tmp_path / "order_lines.parquet"))
    loaded = jobs.ingest_items(spark, str(tmp_path))
    assert loaded.select("id", "order_id", "currency").collect() == [(1, 2, "EUR")]


def _sales(spark, units):
    """One order per month with a line that has no SKU."""
    orders = [(n, 1, None, dt.datetime(2024, n, 5)) for n in range(1, len(units) + 1)]
    items = [(n, n, None, count) for n, count in enumerate(units, 1)]
    return (spark.createDataFrame(items, "id long, order_id long, sku string, quantity long"),
            spark.createDataFrame(orders, "id long, customer__id long, cancelled_at timestamp, "
                                          "created_at timestamp"))


def test_few_baskets_have_no_frequent_sets(spark):
    items, orders = _sales(spark, [1, 1, 1])
    items = items.withColumn("sku", F.lit("A"))
    assert baskets.frequent_itemsets(items, orders).count() == 0
    assert baskets.association_rules(items, orders).count() == 0


def test_csv_without_a_required_column_is_refused(spark, tmp_path):
    (tmp_path / "customers.csv").write_text("ID,COUNTRY\n1,DE\n")
    with pytest.raises(ValueError, match="email"):
        read_csv_export(spark, str(tmp_path / "customers.csv"), "shoppers")


def test_schema_change_keeps_the_table_readable(spark):
    catalog.replace_table(spark.range(3), "changed", "numbers")
    catalog.replace_table(spark.range(4).withColumn("more", F.lit(1)), "changed", "numbers")
    assert spark.table("changed.numbers").columns == ["id", "more"]
    assert spark.table("changed.numbers").count() == 4
