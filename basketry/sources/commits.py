"""Changing several stored tables in one step.

A run first writes all its new data to folders of their own, which nobody reads yet. Then it
stores the new state of all tables as one small file: the commit. Last, the catalog's tables are
pointed to the committed folders. A run that stops before its commit has changed nothing; one
that stops after it is finished by ``recover``, which every run calls first and which also names
the tables again in a session whose catalog is new.

A table is either replaced, so that it shows one folder, or it grows: each commit then adds a
folder as a partition and leaves the rows before it untouched. The partition column ``load``
tells which commit brought a row.

One run at a time may change a database.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.sources import catalog

STATE = "number long, name string, growing boolean, load long, location string"


@dataclass
class State:
    """The folders of each table, by the number of the commit that added them."""

    number: int = 0
    replaced: dict[str, tuple[int, str]] = field(default_factory=dict)
    growing: dict[str, dict[int, str]] = field(default_factory=dict)

    def locations(self) -> set[str]:
        return {location for _, location in self.replaced.values()} | {
            location for loads in self.growing.values() for location in loads.values()}


def _log(spark: SparkSession, database: str) -> str:
    return f"{catalog.ensure_database(spark, database)}/_commits"


def latest(spark: SparkSession, database: str) -> State:
    """The state after the last commit; without any commit, one without tables."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(_log(spark, database))
    if not path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
        return State()
    log = spark.read.schema(STATE).parquet(_log(spark, database))
    last = log.agg(F.max("number")).first()[0]
    state = State(last or 0)
    for row in log.filter(F.col("number") == last).collect():
        if row["growing"]:
            state.growing.setdefault(row["name"], {})[row["load"]] = row["location"]
        else:
            state.replaced[row["name"]] = (row["load"], row["location"])
    return state


def _point_growing(spark: SparkSession, database: str, name: str, loads: dict[int, str]) -> None:
    target = catalog.qualified(database, name)
    present = set()
    if catalog.table_exists(spark, database, name):
        present = {int(row[0].split("=")[1])
                   for row in spark.sql(f"SHOW PARTITIONS {target}").collect()}

    def adding(numbers: set[int]) -> str:
        return "ADD IF NOT EXISTS " + " ".join(
            f"PARTITION (load={number}) LOCATION '{loads[number]}'" for number in sorted(numbers))

    if not present or present - set(loads):
        stored = spark.read.parquet(loads[min(loads)]).schema
        columns = ", ".join(f"`{c.name}` {c.dataType.simpleString()}" for c in stored)
        root = f"{catalog.ensure_database(spark, database)}/_snapshots/{name}"
        catalog.swap_table(spark, database, name, f"({columns}, load BIGINT) USING parquet "
                           f"PARTITIONED BY (load) LOCATION '{root}'", adding(set(loads)))
    elif set(loads) - present:
        spark.sql(f"ALTER TABLE {target} {adding(set(loads) - present)}")
    spark.sql(f"REFRESH TABLE {target}")


def recover(spark: SparkSession, database: str) -> State:
    """Make the catalog show the last committed state."""
    state = latest(spark, database)
    for name, (_, location) in state.replaced.items():
        catalog.point_table(spark, database, name, location)
    for name, loads in state.growing.items():
        _point_growing(spark, database, name, loads)
    return state


def commit(spark: SparkSession, database: str, replace: dict[str, DataFrame] | None = None,
           begin: dict[str, DataFrame] | None = None,
           append: dict[str, DataFrame] | None = None) -> dict[str, catalog.Published]:
    """Store new contents of several tables, then show all of them together.

    ``replace`` gives tables their whole contents, ``begin`` does so for tables that later
    commits ``append`` to. Tables not named stay as they are. Returns what was written.
    """
    state = latest(spark, database)
    number = state.number + 1
    written = {name: catalog.write_snapshot(rows, database, name)
               for part in (replace, begin, append) for name, rows in (part or {}).items()}
    for name in replace or {}:
        state.growing.pop(name, None)
        state.replaced[name] = (number, written[name].location)
    for name in begin or {}:
        state.replaced.pop(name, None)
        state.growing[name] = {number: written[name].location}
    for name in append or {}:
        state.growing[name][number] = written[name].location
    store(spark, database, state, number)
    recover(spark, database)
    return written


def store(spark: SparkSession, database: str, state: State, number: int) -> None:
    """Write the commit itself: one file, which readers of the log see as a whole or not at all."""
    rows = [(number, name, False, load, location) for name, (load, location) in state.replaced.items()]
    rows += [(number, name, True, load, location) for name, loads in state.growing.items()
             for load, location in loads.items()]
    spark.createDataFrame(rows, STATE).coalesce(1).write.mode("append").parquet(_log(spark, database))


def remove_superseded(spark: SparkSession, database: str) -> list[str]:
    """Remove this process's copies that the last commit no longer uses; return other old copies."""
    return catalog.remove_superseded(spark, database, latest(spark, database).locations())
