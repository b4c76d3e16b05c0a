"""Session helpers: building a session and finding the shared work folder.

Jobs that cut lineage (iterative graph algorithms) or keep streaming
progress need a folder every executor can reach. On a cluster that is the
folder named by ``spark.checkpoint.dir``; the helpers below read it from the
session and never fall back to a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(app_name: str = "basketry", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with settings suited to these jobs.

    Adaptive execution re-plans joins and aggregations from runtime sizes,
    coalesces small shuffle partitions and splits skewed join partitions,
    which matters here because one guest-checkout customer and one SKU hold
    a large share of all rows.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.ui.enabled": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    That is ``spark.checkpoint.dir`` or, where it is unset, the folder already set on the
    SparkContext, or else ``_checkpoints`` in the warehouse, which all executors share, too.
    """
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if configured:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse").rstrip("/")
    return ensure_checkpoint_dir(spark, f"{warehouse}/_checkpoints")


def ensure_checkpoint_dir(spark: SparkSession, default: str) -> str:
    """Use the session's checkpoint folder, or ``default`` when none is set.

    Only for sessions the caller owns (tests, local runs); on a cluster the
    setting is always present and ``default`` is ignored.
    """
    configured = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not configured:
        # The setting itself is fixed when the context starts; the context's
        # checkpoint folder can still be set, and checkpoint_root reads it.
        spark.sparkContext.setCheckpointDir(default)
        configured = spark.sparkContext.getCheckpointDir() or default
    return configured.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex}"
