"""Result folders that are written once, never changed, and read only when complete."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def new_folder(path: str, number: int) -> str:
    """A folder under ``path`` that no other write uses; names sort by ``number``."""
    return f"{path}/{number:012d}-{uuid.uuid4().hex}"


def complete_folders(spark: SparkSession, path: str) -> list[str]:
    """Sorted names of the folders under ``path`` whose write ended well."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    root = hadoop.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(root)
                  if s.isDirectory() and fs.exists(hadoop.Path(s.getPath(), "_SUCCESS")))
