"""Approximate aggregates with bounded memory, built on Spark's sketches.

All three are ordinary aggregate functions, so they are computed partially
inside every task and merged after the shuffle: each task keeps a sketch of
fixed size whatever the number of rows, and a key holding a third of all
rows costs no more than any other.

* distinct counts - HyperLogLog++ (``approx_count_distinct``); relative
  standard deviation ``rsd`` (1% by default, so a 5% bound is five
  standard deviations).
* quantiles - Greenwald-Khanna summaries (``percentile_approx``); with
  ``accuracy`` A the rank error is at most n / A, and every answer is a
  value of the input.
* heavy hitters - the frequent-items sketch behind ``approx_top_k``
  (Misra-Gries style counters, error about n / ``max_items_tracked``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def approx_distinct(col: str, rsd: float = 0.01) -> Column:
    """Estimated number of distinct non-null values, as a double."""
    return F.approx_count_distinct(col, rsd).cast("double")


def approx_quantiles(col: str, quantiles: Sequence[float], accuracy: int = 10_000) -> Column:
    """Array of approximate quantiles, each an actual input value."""
    return F.percentile_approx(col, list(quantiles), accuracy)


def heavy_hitters(df: DataFrame, col: str, min_share: float, error_share: float,
                  max_items_tracked: int = 10_000) -> DataFrame:
    """Values whose share of non-null rows is at least ``min_share``, in one pass.

    Reported: every value with share >= ``min_share``; never one with share
    below ``min_share - error_share``. ``max_items_tracked`` bounds the
    sketch size; the sketch's count error (about 3.5 / max_items_tracked of
    the rows) must stay below half of ``error_share``, which the defaults
    satisfy for error shares down to 0.1%.
    Output: (value, count_est, rows) with ``rows`` the exact non-null count.
    """
    k = int(1.0 / (min_share - error_share)) + 1
    threshold = min_share - error_share / 2.0
    sketch = F.expr(f"approx_top_k(`{col}`, {k}, {max_items_tracked})")
    agg = df.filter(F.col(col).isNotNull()).agg(F.count(F.lit(1)).alias("rows"),
                                                sketch.alias("_top"))
    items = agg.select("rows", F.explode("_top").alias("_hit"))
    return (items.select(F.col("_hit.item").alias("value"),
                         F.col("_hit.count").cast("double").alias("count_est"), "rows")
                 .filter(F.col("count_est") >= F.lit(threshold) * F.col("rows")))
