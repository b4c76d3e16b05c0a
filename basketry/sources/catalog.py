"""Publishing datasets in the catalog: snapshot tables and live views.

Tables
    ``replace_table`` writes every load to a new folder under the database
    location and only then points the table at it. Readers keep seeing the
    previous complete snapshot while the load runs, a load that fails
    leaves the table as it was (the half-written folder is removed by the
    same call that made it), and a rerun replaces rather than appends. When
    the schema is unchanged the switch is a single ``ALTER TABLE ... SET
    LOCATION``; a changed schema re-creates the table entry. The row count
    is taken with ``observe`` during the write, so counting costs no second
    scan.

Views
    ``replace_view`` stores SQL text with ``WITH SCHEMA EVOLUTION``, so a
    view follows later loads of its base tables, new columns included.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Published:
    """Where a table snapshot was written and how many rows it holds."""

    name: str
    location: str
    row_count: int


def qualified(database: str, name: str) -> str:
    return f"`{database}`.`{name}`"


def ensure_database(spark: SparkSession, database: str) -> str:
    """Create the database if needed and return its location."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    return spark.catalog.getDatabase(database).locationUri.rstrip("/")


def table_exists(spark: SparkSession, database: str, name: str) -> bool:
    return spark.catalog.tableExists(f"{database}.{name}")


def _delete_own_folder(spark: SparkSession, location: str) -> None:
    """Remove a folder this module created in the same call."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(location)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(path):
        fs.delete(path, True)


def _same_columns(a, b) -> bool:
    """Same column names and types, in order; nullability is ignored."""
    return [(f.name.lower(), f.dataType) for f in a.fields] == \
           [(f.name.lower(), f.dataType) for f in b.fields]


def _new_version_location(root: str, name: str) -> str:
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{root}/_snapshots/{name}/v{stamp}-{uuid.uuid4().hex[:12]}"


# Stored bytes of a table in one bucket; sorted in memory, its rows take about ten times as much.
BUCKET_BYTES = 32 * 1024 * 1024


def buckets_for(*tables: DataFrame) -> int:
    """How many buckets keep the largest of ``tables``, which are read from files, in small parts."""
    jvm = tables[0].sparkSession.sparkContext._jvm
    conf = tables[0].sparkSession.sparkContext._jsc.hadoopConfiguration()
    largest = 0
    for table in tables:
        paths = [jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(file)) for file in table.inputFiles()]
        largest = max(largest, sum(p.getFileSystem(conf).getFileStatus(p).getLen() for p in paths))
    return max(8, -(-largest // BUCKET_BYTES))


# Snapshot folders written by this process, by database: the only ones it may remove.
_written: dict[str, list[str]] = {}


def write_snapshot(df: DataFrame, database: str, name: str, arranged_by: str | None = None,
                   buckets: int = 0) -> Published:
    """Write ``df`` to a new folder; no table changes. A failed write removes its folder.

    ``arranged_by`` names a column by whose hash the rows are stored in ``buckets`` sorted
    buckets.
    """
    spark = df.sparkSession
    root = ensure_database(spark, database)
    location = _new_version_location(root, name)
    observation = Observation(f"rows_{uuid.uuid4().hex}")
    counted = df.observe(observation, F.count(F.lit(1)).alias("rows"))
    try:
        if arranged_by:
            # Only a table can be written in buckets; dropping its entry leaves the folder.
            entry = f"{database}.{name}_{uuid.uuid4().hex[:12]}"
            (counted.repartition(buckets, arranged_by).write.format("parquet")
             .bucketBy(buckets, arranged_by).sortBy(arranged_by).option("path", location)
             .saveAsTable(entry))
            spark.sql(f"DROP TABLE {entry}")
        else:
            counted.write.mode("errorifexists").parquet(location)
    except Exception:
        _delete_own_folder(spark, location)
        raise
    _written.setdefault(database, []).append(location)
    return Published(name=name, location=location,
                     row_count=int(observation.get.get("rows", 0) or 0))


def _drop_view(spark: SparkSession, database: str, name: str) -> None:
    if table_exists(spark, database, name) and \
            spark.catalog.getTable(f"{database}.{name}").tableType == "VIEW":
        spark.sql(f"DROP VIEW {qualified(database, name)}")


def swap_table(spark: SparkSession, database: str, name: str, definition: str,
               then: str | None = None) -> None:
    """Put a table defined by ``definition`` (and altered by ``then``) in place of the current one."""
    # The new entry must exist before the old one goes.
    staged, target = qualified(database, f"{name}_{uuid.uuid4().hex[:12]}"), qualified(database, name)
    spark.sql(f"CREATE TABLE {staged} {definition}")
    if then:
        spark.sql(f"ALTER TABLE {staged} {then}")
    spark.sql(f"DROP TABLE IF EXISTS {target}")
    spark.sql(f"ALTER TABLE {staged} RENAME TO {target}")


def _details(spark: SparkSession, database: str, name: str) -> dict[str, str]:
    """What the catalog says about a table, such as its ``Location`` and ``Num Buckets``."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {qualified(database, name)}").collect()
    return {row["col_name"]: row["data_type"] for row in rows}


def point_table(spark: SparkSession, database: str, name: str, location: str,
                arranged_by: str | None = None, buckets: int = 0) -> None:
    """Make table ``database.name`` show the snapshot stored at ``location``."""
    _drop_view(spark, database, name)
    target = qualified(database, name)
    schema = spark.read.parquet(location).schema
    known = _details(spark, database, name) if table_exists(spark, database, name) else {}
    if known and int(known.get("Num Buckets", 0)) == buckets and \
            known.get("Bucket Columns", "[]").strip("[]`") == (arranged_by or "") and \
            _same_columns(spark.table(target).schema, schema):
        spark.sql(f"ALTER TABLE {target} SET LOCATION '{location}'")
    else:
        columns = ", ".join(f"`{c.name}` {c.dataType.simpleString()}" for c in schema)
        arranged = (f"CLUSTERED BY ({arranged_by}) SORTED BY ({arranged_by}) INTO {buckets} BUCKETS "
                    if arranged_by else "")
        swap_table(spark, database, name, f"({columns}) USING parquet {arranged}LOCATION '{location}'")
    spark.sql(f"REFRESH TABLE {target}")


def replace_table(df: DataFrame, database: str, name: str) -> Published:
    """Store ``df`` as the new snapshot of table ``database.name``."""
    published = write_snapshot(df, database, name)
    point_table(df.sparkSession, database, name, published.location)
    return published


def _plain(location: str) -> str:
    return re.sub("^file:/*", "/", location).rstrip("/")


def remove_superseded(spark: SparkSession, database: str, in_use: set[str] = frozenset()) -> list[str]:
    """Remove the snapshots that this process wrote and no table shows; return those left.

    ``in_use`` names further folders to keep. What other processes wrote is never removed here:
    the returned folders are theirs, to be removed by whoever owns the storage.
    """
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{ensure_database(spark, database)}/_snapshots/*/*")
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    used = {_plain(location) for location in in_use} | {
        _plain(_details(spark, database, table.name).get("Location", ""))
        for table in spark.catalog.listTables(database) if table.tableType != "VIEW"}
    own = {_plain(location) for location in _written.get(database, [])}
    left = []
    for status in fs.globStatus(pattern) or []:
        location = status.getPath().toString()
        if _plain(location) in used:
            continue
        if _plain(location) in own:
            _delete_own_folder(spark, location)
        else:
            left.append(location)
    return left


def append_rows(df: DataFrame, database: str, name: str) -> None:
    """Add rows to a log table kept in one folder under the database location.

    The folder outlives a session whose catalog is kept in memory: a later session finds the
    earlier rows there and only has to name the table again.
    """
    spark = df.sparkSession
    location = f"{ensure_database(spark, database)}/{name}"
    df.write.mode("append").parquet(location)
    target = qualified(database, name)
    if table_exists(spark, database, name):
        spark.sql(f"REFRESH TABLE {target}")
    else:
        spark.sql(f"CREATE TABLE {target} USING parquet LOCATION '{location}'")


def replace_view(spark: SparkSession, database: str, name: str, sql: str) -> None:
    """Publish ``sql`` as view ``database.name``, replacing any earlier definition."""
    ensure_database(spark, database)
    target = qualified(database, name)
    if table_exists(spark, database, name):
        kind = spark.catalog.getTable(f"{database}.{name}").tableType
        if kind != "VIEW":
            spark.sql(f"DROP TABLE {target}")
    spark.sql(f"CREATE OR REPLACE VIEW {target} WITH SCHEMA EVOLUTION AS {sql}")


def read_snapshot(spark: SparkSession, published: Published) -> DataFrame:
    """The stored rows of one snapshot; unaffected by later loads."""
    return spark.read.parquet(published.location)
