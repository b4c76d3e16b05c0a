"""Reading the shop's exports.

Each export is a Parquet file ``<source_dir>/<table>.parquet`` (or a folder
of them). Column names are matched case-insensitively: they are the
lower-case forms of the export headers (``ID``, ``EMAIL``, ``CUSTOMER__ID``
...). Known exports are read with their declared schema, bound to the
Parquet columns by name; columns come out lower-cased. Parquet column
pruning stays intact, and filters written later are pushed into the scan
by Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Spark DDL types of the exports: the schema every read binds by name.
EXPORT_SCHEMAS: dict[str, str] = {
    "shoppers": ("id BIGINT, email STRING, country STRING, accepts_marketing BOOLEAN, "
                 "tags ARRAY<STRING>, created_at TIMESTAMP"),
    "order_headers": ("id BIGINT, customer__id BIGINT, total_price_usd DECIMAL(18,2), "
                      "cancelled_at TIMESTAMP, created_at TIMESTAMP, updated_at TIMESTAMP, "
                      "source_name STRING, note STRING"),
    "order_lines": ("id BIGINT, order_id BIGINT, name STRING, sku STRING, "
                    "price DECIMAL(18,2), quantity BIGINT, gift_card BOOLEAN, "
                    "total_discount DECIMAL(18,2)"),
    "landing_files": "file_name STRING, line_no BIGINT, line STRING, landed_at TIMESTAMP",
    "order_updates": ("change_seq BIGINT, id BIGINT, change_type STRING, customer__id BIGINT, "
                      "total_price_usd DECIMAL(18,2), cancelled_at TIMESTAMP, "
                      "updated_at TIMESTAMP"),
    "club_purchases": ("id BIGINT, customer_id BIGINT, sku STRING, quantity BIGINT, "
                       "bought_at TIMESTAMP"),
}


def export_path(source_dir: str, table: str) -> str:
    """Location of one export under ``source_dir``."""
    return f"{source_dir.rstrip('/')}/{table}.parquet"


def lower_case_columns(df: DataFrame) -> DataFrame:
    """Rename every column to its lower-case form (headers bind by name, any case)."""
    renamed = [F.col(f"`{name}`").alias(name.lower()) for name in df.columns]
    return df.select(*renamed)


def read_export(spark: SparkSession, source_dir: str, table: str,
                with_row_position: bool = False, every_column: bool = False) -> DataFrame:
    """Read one export with its columns bound by name.

    Known exports are read with their declared schema: Parquet columns are
    matched to it by name (case-insensitively) and planning needs no footer
    scan. Other tables are read as stored, with lower-cased column names.

    ``with_row_position`` adds ``_source_file`` and ``_source_row``, the file
    name and 0-based row index of each physical row, taken from Parquet's
    hidden metadata column. They give every row a stable identity that does
    not depend on how the scan is split into tasks.

    ``every_column`` also reads the stored columns that the schema does not
    declare, with their own types, after the declared ones.
    """
    path = export_path(source_dir, table)
    declared = EXPORT_SCHEMAS.get(table)
    if declared and every_column:
        schema = StructType.fromDDL(declared)
        known = {field.name for field in schema}
        for field in spark.read.parquet(path).schema:
            if field.name.lower() not in known:
                schema.add(field)
        raw = spark.read.schema(schema).parquet(path)
    else:
        raw = spark.read.schema(declared).parquet(path) if declared else spark.read.parquet(path)
    df = lower_case_columns(raw)
    if with_row_position:
        df = df.withColumn("_source_file", raw["_metadata.file_name"]) \
               .withColumn("_source_row", raw["_metadata.row_index"])
    return df


def read_stream_export(spark: SparkSession, source_dir: str, table: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one export as a stream of files, with its declared schema.

    The path may be a single file or a folder that new files land in; a
    single file is matched through a one-file glob because the file stream
    source watches folders.
    """
    path = export_path(source_dir, table)
    base = path.rstrip("/")
    pattern = base[:-1] + "[" + base[-1] + "]"
    reader = spark.readStream.schema(EXPORT_SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(pattern)
