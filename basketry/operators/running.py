"""Running positions and running sums per key, safe for very hot keys.

A window partitioned by the key alone sends every row of a key to one
task; with one customer holding a third of all orders that task would hold
a third of the table. Here rows are first grouped by (key, time bucket):

1. per (key, bucket): row count and value sum (a grouped aggregate,
   combined map-side);
2. per key, over those bucket rows in time order: counts and sums of all
   earlier buckets (a window over at most one row per bucket);
3. per (key, bucket), over the raw rows: position and running sum inside
   the bucket (a window whose partitions are one key's rows in one bucket).

The two parts are added. Buckets are whole UTC hours of the time column,
so their order agrees with the row order (time, then tie-breaker).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.columns import MICROS_PER_HOUR


def running_totals(df: DataFrame, key: str, time_col: str, tie_col: str,
                   value_col: str | None = None, bucket_micros: int = MICROS_PER_HOUR,
                   seq_name: str = "seq", sum_name: str = "running_sum") -> DataFrame:
    """Add ``seq_name`` (1-based position) and, with ``value_col``, ``sum_name``.

    Rows are ordered by ``time_col`` then ``tie_col`` within ``key``. The
    running sum skips nulls and stays null while every value so far is null.
    """
    micros = F.unix_micros(time_col)
    bucketed = df.withColumn("_bucket", micros - F.pmod(micros, F.lit(bucket_micros)))
    aggs = [F.count(F.lit(1)).alias("_n")]
    if value_col:
        aggs.append(F.sum(value_col).alias("_s"))
    per_bucket = bucketed.groupBy(key, "_bucket").agg(*aggs)
    before = (Window.partitionBy(key).orderBy("_bucket")
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = [F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_prior_n")]
    if value_col:
        offsets.append(F.sum("_s").over(before).alias("_prior_s"))
    offsets_df = per_bucket.select(key, "_bucket", *offsets)
    joined = bucketed.join(offsets_df, [key, "_bucket"])
    inside = Window.partitionBy(key, "_bucket").orderBy(time_col, tie_col)
    out = joined.withColumn(seq_name, (F.col("_prior_n") + F.row_number().over(inside))
                            .cast("int"))
    if value_col:
        local = F.sum(value_col).over(inside.rowsBetween(Window.unboundedPreceding,
                                                         Window.currentRow))
        prior = F.col("_prior_s")
        out = out.withColumn(sum_name, F.when(prior.isNull() & local.isNull(), F.lit(None))
                             .otherwise(F.coalesce(prior, F.lit(0)) + F.coalesce(local, F.lit(0))))
    drop = ["_bucket", "_prior_n"] + (["_prior_s"] if value_col else [])
    return out.drop(*drop)
