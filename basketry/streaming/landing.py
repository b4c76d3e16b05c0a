"""Loading landing files continuously, without losing or repeating a line.

A file's lines can arrive in any number of micro-batches, in any order, and
its header may come last. Each batch therefore stores its raw lines in a
``batch=<id>`` partition; a replayed batch overwrites its own partition.
Readers parse all stored lines by the rules of ``sources.landing``, so the
loaded items always equal the batch parse of everything that has arrived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from basketry.sources.exports import EXPORT_SCHEMAS
from basketry.sources.landing import parsed_items, quarantined_lines


def _store_batch(output_path: str):
    def store(batch: DataFrame, batch_id: int) -> None:
        (batch.select("file_name", "line_no", "line", "landed_at")
              .withColumn("batch", F.lit(batch_id)).write.mode("overwrite")
              .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(output_path))
    return store


def start_landing_ingest(lines_stream: DataFrame, output_path: str, checkpoint_path: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """Store landing lines under ``output_path`` as they arrive."""
    return (lines_stream.writeStream.queryName("landing_ingest")
            .option("checkpointLocation", checkpoint_path)
            .trigger(**(trigger or {"availableNow": True}))
            .foreachBatch(_store_batch(output_path)).start())


def _arrived_lines(spark: SparkSession, output_path: str) -> DataFrame:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(output_path)
    if not path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
        return spark.createDataFrame([], EXPORT_SCHEMAS["landing_files"])
    return spark.read.schema(EXPORT_SCHEMAS["landing_files"]).parquet(output_path)


def read_loaded_items(spark: SparkSession, output_path: str) -> DataFrame:
    """All item rows loaded so far."""
    return parsed_items(_arrived_lines(spark, output_path))


def read_quarantine(spark: SparkSession, output_path: str) -> DataFrame:
    """All quarantined landing lines so far."""
    return quarantined_lines(_arrived_lines(spark, output_path))
