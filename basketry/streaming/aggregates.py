"""Streaming aggregates over the orders and order-line streams.

* ``orders_per_hour``               - every row counts however late: the
                                      aggregate keeps one state row per hour
                                      and is re-published in full each batch.
* ``orders_per_hour_watermarked``   - bounded state: an event-time watermark
                                      lets Spark finalise and forget an hour
                                      once rows that late are no longer
                                      accepted; later rows are dropped.
* ``revenue_by_category``           - order lines streamed against the
                                      orders table as it stands (a
                                      stream-static join), with running
                                      revenue per SKU.
* ``dedup_order_rows``              - exact repeated rows dropped, with the
                                      distinct rows kept in the state store.

Complete-mode results are written with ``foreachBatch`` as a whole new
snapshot folder per batch id; re-running a batch after a failure rewrites
the same folder, so the published result is exactly once. Append-mode
results use the file sink, whose commit log gives the same guarantee.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from basketry.functions.columns import line_revenue, utc_hour_start
from basketry.operators.cleaning import active_orders
from basketry.operators.joins import active_line_pairs
from basketry.streaming.folders import complete_folders


def hourly_orders(orders: DataFrame) -> DataFrame:
    """Active rows per UTC hour of ``created_at``: row count and amount."""
    return (active_orders(orders)
            .groupBy(utc_hour_start("created_at").alias("window_start"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.sum("total_price_usd").cast("decimal(28,2)").alias("amount")))


def _snapshot_writer(output_path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output_path}/batch={batch_id:012d}")
    return write


def read_latest_snapshot(spark: SparkSession, output_path: str) -> DataFrame:
    """The newest complete snapshot written by a complete-mode stream."""
    done = complete_folders(spark, output_path)
    if not done:
        raise FileNotFoundError(f"no complete snapshot under {output_path}")
    return spark.read.parquet(f"{output_path}/{max(done)}")


def _start(df: DataFrame, mode: str, checkpoint_path: str, trigger: dict,
           output_path: str, name: str) -> StreamingQuery:
    writer = (df.writeStream.outputMode(mode).queryName(name)
                .option("checkpointLocation", checkpoint_path).trigger(**trigger))
    if mode == "complete":
        return writer.foreachBatch(_snapshot_writer(output_path)).start()
    return writer.format("parquet").option("path", output_path).start()


def start_orders_per_hour(orders_stream: DataFrame, output_path: str, checkpoint_path: str,
                          trigger: dict | None = None) -> StreamingQuery:
    """Hourly active orders and amount, every late row included."""
    return _start(hourly_orders(orders_stream), "complete", checkpoint_path,
                  trigger or {"availableNow": True}, output_path, "orders_per_hour")


def start_orders_per_hour_watermarked(orders_stream: DataFrame, output_path: str,
                                      checkpoint_path: str, delay: str = "1 day",
                                      trigger: dict | None = None) -> StreamingQuery:
    """Hourly active order counts with bounded state.

    Rows whose ``created_at`` is more than ``delay`` behind the latest seen
    are dropped; an hour is written once the watermark passes its end.
    """
    active = active_orders(orders_stream).withWatermark("created_at", delay)
    hourly = (active.groupBy(F.window("created_at", "1 hour"))
                    .agg(F.count(F.lit(1)).alias("orders"),
                         F.sum("total_price_usd").cast("decimal(28,2)").alias("amount"))
                    .select(F.col("window.start").alias("window_start"), "orders", "amount"))
    return _start(hourly, "append", checkpoint_path, trigger or {"availableNow": True},
                  output_path, "orders_per_hour_watermarked")


def start_dedup_order_rows(orders_stream: DataFrame, output_path: str, checkpoint_path: str,
                           trigger: dict | None = None) -> StreamingQuery:
    """Each distinct order row once; later exact repeats are dropped."""
    return _start(orders_stream.dropDuplicates(), "append", checkpoint_path,
                  trigger or {"availableNow": True}, output_path, "dedup_order_rows")


def start_revenue_by_category(lines_stream: DataFrame, orders: DataFrame, output_path: str,
                              checkpoint_path: str,
                              trigger: dict | None = None) -> StreamingQuery:
    """Revenue per SKU kept current as order lines arrive.

    Each streamed line is joined to the active rows of the static orders
    table (a stream-static join needs no join state); the aggregation state
    is one row per SKU.
    """
    joined = active_line_pairs(lines_stream, orders)
    revenue = (joined.groupBy(F.col("sku").alias("SKU"))
                     .agg(F.sum(line_revenue("price", "quantity")).alias("total_revenue")))
    return _start(revenue, "complete", checkpoint_path, trigger or {"availableNow": True},
                  output_path, "revenue_by_category")


# DuckDB SQL over the exports stating the final results of the streams
# that must equal a batch computation.
STREAM_ORDERS_PER_HOUR_SQL = """
SELECT date_trunc('hour', created_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS window_start, CAST(COUNT(*) AS BIGINT) AS orders,
       CAST(SUM(total_price_usd) AS DECIMAL(28,2)) AS amount
FROM order_headers WHERE cancelled_at IS NULL
GROUP BY 1
"""

STREAM_DEDUP_ORDER_ROWS_SQL = "SELECT DISTINCT * FROM order_headers"

STREAM_REVENUE_BY_CATEGORY_SQL = """
SELECT i.sku AS SKU, CAST(SUM(i.price * i.quantity) AS DECIMAL(38,2)) AS total_revenue
FROM order_lines i JOIN order_headers o ON i.order_id = o.id
WHERE o.cancelled_at IS NULL
GROUP BY i.sku
"""
