"""Top-k, dense ranking within groups, and bounded previews.

``top_k`` is ``orderBy(...).limit(k)``, which Catalyst turns into
``TakeOrderedAndProject``: every task keeps its own best ``k`` rows and
only those reach the final merge, so the cost does not depend on the
number of groups. Ties are broken by the caller's trailing key columns, so
the kept set is the same under any partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, order: Sequence[Column]) -> DataFrame:
    """The first ``k`` rows of ``df`` in ``order``."""
    return df.orderBy(*order).limit(k)


def rank_within(df: DataFrame, partition_by: Sequence[str], order: Sequence[Column],
                name: str = "rank") -> DataFrame:
    """Add ``rank`` = 1 + number of rows in the partition strictly before.

    The window is partitioned by ``partition_by``; callers use it on
    aggregated rows (one per group), where each partition is small.
    """
    w = Window.partitionBy(*partition_by).orderBy(*order)
    return df.withColumn(name, F.rank().over(w))


def preview(df: DataFrame, n: int = 10, order: Sequence[Column] | None = None) -> DataFrame:
    """Up to ``n`` rows, optionally in ``order``; the rows are a bounded sample."""
    return (df.orderBy(*order) if order else df).limit(n)
