"""Row filters: cleaning rules and the cancellation filter.

Only SQL NULL removes a row. ``dropna`` is not used because it also drops
floating NaN, and nothing here trims, case-folds or de-duplicates: the
strings '', ' ' and 'NULL' are values. Each filter is a plain ``Filter``
over the scan, so Catalyst pushes ``IsNotNull`` / ``IsNull`` into the
Parquet reader and no shuffle is involved.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Columns each cleaning rule requires to be present.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "customers": ("id", "email"),
    "orders": ("id", "customer__id"),
    "items": ("order_id", "id", "gift_card"),
}


def all_present(*columns: str) -> Column:
    """True when every named column is not null."""
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns])


def keep_complete(df: DataFrame, *columns: str) -> DataFrame:
    """Rows in which every named column is present, all columns unchanged."""
    return df.filter(all_present(*columns))


def cleaned_customers(customers: DataFrame) -> DataFrame:
    """Customer rows with an id and an e-mail."""
    return keep_complete(customers, *REQUIRED_COLUMNS["customers"])


def cleaned_orders(orders: DataFrame) -> DataFrame:
    """Order rows with an id and a customer id; cancelled orders stay."""
    return keep_complete(orders, *REQUIRED_COLUMNS["orders"])


def cleaned_items(items: DataFrame) -> DataFrame:
    """Order-line rows with an order id, a line id and a gift-card flag."""
    return keep_complete(items, *REQUIRED_COLUMNS["items"])


def active_orders(orders: DataFrame) -> DataFrame:
    """Order rows that are not cancelled: any non-null ``cancelled_at`` cancels."""
    return orders.filter(F.col("cancelled_at").isNull())


def cancelled_orders(orders: DataFrame) -> DataFrame:
    """Order rows with ``cancelled_at`` set."""
    return orders.filter(F.col("cancelled_at").isNotNull())
