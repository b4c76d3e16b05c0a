"""Rebuilding the nine published datasets, stage by stage.

    ingestion  customers, orders, items            tables (snapshots of the exports)
    cleaning   cleaned_customers                   table  (snapshot of the filter)
               cleaned_orders, cleaned_items       views  (follow later loads)
    analysis   top_selling_items,
               most_purchased_customers,
               total_revenue_by_category           views

Cleaning starts after every load has been published, and the reports are
defined after cleaning, so each stage sees the complete previous one. Each
dataset reports its row count (after any limit) and a preview of up to ten
rows. Because tables are replaced by switching to a freshly written
snapshot and views are replaced in place, running the refresh again, also
after a run that stopped or failed midway, leaves the same nine datasets
as one clean run and never appends.

``dataset_row_counts`` and ``dataset_previews`` compute the same counts and
previews straight from the exports, without publishing anything, as one
Spark job each.
"""

from __future__ import annotations

import datetime as dt
import logging
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from basketry.operators.cleaning import cleaned_customers, cleaned_items, cleaned_orders
from basketry.plans import reports
from basketry.session import scratch_path
from basketry.sources.csv import read_csv_export
from basketry.sources.catalog import Published, append_rows, ensure_database, qualified, \
    replace_table, replace_view

log = logging.getLogger(__name__)

PREVIEW_ROWS = 10


@dataclass(frozen=True)
class Dataset:
    name: str
    stage: str
    kind: str


DATASETS: tuple[Dataset, ...] = (
    Dataset("customers", "ingestion", "table"),
    Dataset("orders", "ingestion", "table"),
    Dataset("items", "ingestion", "table"),
    Dataset("cleaned_customers", "cleaning", "table"),
    Dataset("cleaned_orders", "cleaning", "view"),
    Dataset("cleaned_items", "cleaning", "view"),
    Dataset("top_selling_items", "analysis", "view"),
    Dataset("most_purchased_customers", "analysis", "view"),
    Dataset("total_revenue_by_category", "analysis", "view"),
)

# The datasets each one is built after.
UPSTREAM: dict[str, tuple[str, ...]] = {
    "customers": (), "orders": (), "items": (),
    "cleaned_customers": ("customers",),
    "cleaned_orders": ("orders",),
    "cleaned_items": ("items",),
    "top_selling_items": ("cleaned_orders", "cleaned_items"),
    "most_purchased_customers": ("cleaned_customers", "cleaned_orders"),
    "total_revenue_by_category": ("cleaned_orders", "cleaned_items"),
}

# Spark SQL of the two cleaning views; ``{orders}`` / ``{items}`` are table names.
CLEANED_ORDERS_VIEW = "SELECT * FROM {orders} WHERE id IS NOT NULL AND customer__id IS NOT NULL"
CLEANED_ITEMS_VIEW = ("SELECT * FROM {items} "
                      "WHERE order_id IS NOT NULL AND id IS NOT NULL AND gift_card IS NOT NULL")

# Spark SQL of every view; the names in braces are the tables it reads.
VIEWS = {
    "cleaned_orders": CLEANED_ORDERS_VIEW,
    "cleaned_items": CLEANED_ITEMS_VIEW,
    "top_selling_items": reports.TOP_SELLING_ITEMS_VIEW,
    "most_purchased_customers": reports.MOST_PURCHASED_CUSTOMERS_VIEW,
    "total_revenue_by_category": reports.TOTAL_REVENUE_BY_CATEGORY_VIEW,
}

# The reports that are computed together, from one join of order lines to orders.
ITEM_REPORTS = {"top_selling_items", "total_revenue_by_category"}

SUMMARY_SCHEMA = StructType([
    StructField("dataset", StringType(), False), StructField("stage", StringType(), False),
    StructField("kind", StringType(), False), StructField("row_count", LongType(), False)])


@dataclass
class RefreshResult:
    """Outcome of one refresh: a summary frame and the preview rows per dataset.

    ``reports`` has the rows of the item reports as of this refresh, when both were rebuilt.
    """

    summary: DataFrame
    row_counts: dict[str, int]
    previews: dict[str, list[str]] = field(default_factory=dict)
    snapshots: dict[str, Published] = field(default_factory=dict)
    reports: dict[str, DataFrame] = field(default_factory=dict)


def with_upstream(name: str) -> set[str]:
    """A dataset's name with those of all datasets it depends on, directly or through others."""
    if name not in UPSTREAM:
        raise ValueError(f"unknown dataset {name}; known are {', '.join(UPSTREAM)}")
    return {name}.union(*map(with_upstream, UPSTREAM[name]))


def json_row(df: DataFrame) -> Column:
    """A row of ``df`` as a JSON object, nulls included."""
    return F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns]),
                     {"ignoreNullFields": "false"})


def report_order(name: str) -> tuple | None:
    """Row order of a report dataset, or None for tables and cleaning views."""
    return {"top_selling_items": reports.item_order,
            "most_purchased_customers": reports.customer_order,
            "total_revenue_by_category": reports.category_order}.get(name, lambda: None)()


def _preview_frame(name: str, df: DataFrame, n: int) -> DataFrame:
    """Up to ``n`` rows of one dataset as (dataset, row_no, row_json)."""
    order = report_order(name)
    if order:
        top = df.orderBy(*order).limit(n)
        numbered = top.withColumn("row_no", F.row_number().over(Window.orderBy(*order)))
        return numbered.select(F.lit(name).alias("dataset"), F.col("row_no").cast("int"),
                               json_row(df).alias("row_json"))
    sample = df.limit(n).select(json_row(df).alias("row_json"))
    return sample.select(F.lit(name).alias("dataset"),
                         F.row_number().over(Window.orderBy("row_json")).cast("int")
                         .alias("row_no"), "row_json")


def nine_datasets(customers: DataFrame, orders: DataFrame, items: DataFrame,
                  source: str = "raw") -> dict[str, DataFrame]:
    """The nine datasets as DataFrames over the exports, in refresh order."""
    cc, co, ci = cleaned_customers(customers), cleaned_orders(orders), cleaned_items(items)
    r_customers, r_orders, r_items = (customers, orders, items) if source == "raw" else (cc, co, ci)
    return {
        "customers": customers, "orders": orders, "items": items,
        "cleaned_customers": cc, "cleaned_orders": co, "cleaned_items": ci,
        "top_selling_items": reports.top_selling_items(r_items, r_orders),
        "most_purchased_customers": reports.most_purchased_customers(r_customers, r_orders),
        "total_revenue_by_category": reports.total_revenue_by_category(r_items, r_orders),
    }


def dataset_row_counts(customers: DataFrame, orders: DataFrame, items: DataFrame,
                       source: str = "raw") -> DataFrame:
    """Row count of each of the nine datasets, as one union of global counts."""
    frames = nine_datasets(customers, orders, items, source)
    counts = [df.agg(F.count(F.lit(1)).alias("row_count"))
                .select(F.lit(name).alias("dataset"), "row_count")
              for name, df in frames.items()]
    return reduce(DataFrame.unionByName, counts)


def dataset_previews(customers: DataFrame, orders: DataFrame, items: DataFrame,
                     source: str = "raw", n: int = PREVIEW_ROWS) -> DataFrame:
    """Up to ``n`` rows of each dataset as JSON objects (reports in report order)."""
    frames = nine_datasets(customers, orders, items, source)
    return reduce(DataFrame.unionByName,
                  [_preview_frame(name, df, n) for name, df in frames.items()])


def _item_reports(items: DataFrame, orders: DataFrame) -> dict[str, DataFrame]:
    """Both item reports over sales per (name, SKU), which are computed and stored once.

    Order lines are the largest table, and joining them to their orders moves all of them.
    """
    spark = items.sparkSession
    path = scratch_path(spark, "item-sales")
    sales = reports.item_sales(items, orders)
    sales.write.parquet(path)
    return reports.item_reports(spark.read.schema(sales.schema).parquet(path))


def _measure(spark: SparkSession, database: str, dataset: Dataset, snapshot: Published | None,
             preview_rows: int, item_reports: Future | None = None) -> tuple[int, list[str]]:
    """Row count and preview of one published dataset.

    Tables take their count from the write and their preview from the
    snapshot files. A report view is computed once, kept in memory and on
    disk while its count and its first rows (in report order) are taken,
    then released; cleaning views are a filtered scan for the count and a
    limited scan for the preview. ``item_reports`` gives the rows of the item
    reports where they are computed together.
    """
    if snapshot is not None:
        stored = spark.read.parquet(snapshot.location)
        rows = stored.limit(preview_rows).select(json_row(stored)).collect() \
            if preview_rows else []
        return snapshot.row_count, [r[0] for r in rows]
    df = item_reports.result()[dataset.name] if item_reports and dataset.name in ITEM_REPORTS \
        else spark.table(qualified(database, dataset.name))
    if report_order(dataset.name):
        df = df.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            count = df.count()
            rows = df.limit(preview_rows).select(json_row(df)).collect() if preview_rows else []
        finally:
            df.unpersist()
        return count, [r[0] for r in rows]
    count = df.agg(F.count(F.lit(1))).first()[0]
    rows = df.limit(preview_rows).select(json_row(df)).collect() if preview_rows else []
    return count, [r[0] for r in rows]


def refresh_all(spark: SparkSession, customers: DataFrame, orders: DataFrame, items: DataFrame,
                database: str = "shop", source: str = "raw",
                preview_rows: int = PREVIEW_ROWS, only: str | None = None) -> RefreshResult:
    """Materialize the nine datasets in ``database`` and report each one.

    ``source='cleaned'`` makes the three reports read the cleaned datasets
    instead of the raw tables, under the same report names. ``only`` names one
    dataset to rebuild with all it depends on; the others stay as they are.
    """
    if source not in ("raw", "cleaned"):
        raise ValueError("source must be 'raw' or 'cleaned'")
    chosen = with_upstream(only) if only else set(UPSTREAM)
    ensure_database(spark, database)
    loads = [(name, df) for name, df in
             (("customers", customers), ("orders", orders), ("items", items)) if name in chosen]
    # The three loads are independent Spark jobs; submitting them together
    # lets the scheduler fill the cluster while the smaller ones finish.
    with ThreadPoolExecutor(max_workers=len(loads)) as pool:
        futures = {name: pool.submit(replace_table, df, database, name) for name, df in loads}
        snapshots: dict[str, Published] = {name: f.result() for name, f in futures.items()}

    return publish_derived(spark, database, source, preview_rows, chosen, snapshots)


def publish_derived(spark: SparkSession, database: str, source: str = "raw",
                    preview_rows: int = PREVIEW_ROWS, chosen: set[str] | None = None,
                    snapshots: dict[str, Published] | None = None) -> RefreshResult:
    """Rebuild the datasets that follow from the tables customers, orders and items.

    ``chosen`` limits this to some datasets; ``snapshots`` are tables just written, whose row
    counts are known.
    """
    chosen, snapshots = chosen or set(UPSTREAM), dict(snapshots or {})

    def t(name: str) -> str:
        return qualified(database, name)

    if "cleaned_customers" in chosen:
        snapshots["cleaned_customers"] = replace_table(
            cleaned_customers(spark.table(t("customers"))), database, "cleaned_customers")
    prefix = "" if source == "raw" else "cleaned_"
    tables = {name: t(name) for name in ("items", "orders", "customers")}
    inputs = {name: t(prefix + name) for name in tables}
    for name, sql in VIEWS.items():
        if name in chosen:
            replace_view(spark, database, name,
                         sql.format(**(tables if name.startswith("cleaned_") else inputs)))

    rebuilt = [d for d in DATASETS if d.name in chosen]
    with ThreadPoolExecutor(max_workers=len(rebuilt) + 1) as pool:
        item_reports = pool.submit(_item_reports, spark.table(inputs["items"]), spark.table(inputs["orders"])) \
            if ITEM_REPORTS <= chosen else None
        measured = {d.name: pool.submit(_measure, spark, database, d, snapshots.get(d.name),
                                        preview_rows, item_reports) for d in rebuilt}
        results = {name: f.result() for name, f in measured.items()}
    counts = {name: r[0] for name, r in results.items()}
    previews = {name: r[1] for name, r in results.items()} if preview_rows else {}
    for d in rebuilt:
        log.info("%s (%s %s): %d rows", d.name, d.stage, d.kind, counts[d.name])
    summary = spark.createDataFrame(
        [(d.name, d.stage, d.kind, counts[d.name]) for d in rebuilt], SUMMARY_SCHEMA)
    return RefreshResult(summary=summary, row_counts=counts, previews=previews,
                         snapshots=snapshots, reports=item_reports.result() if item_reports else {})


def store_report(spark: SparkSession, result: RefreshResult, database: str) -> None:
    """Append a refresh's row counts and preview rows to table ``database.run_reports``."""
    store_counts(spark, database, {name: (count, result.previews.get(name, []))
                                   for name, count in result.row_counts.items()})


def store_counts(spark: SparkSession, database: str, measured: dict[str, tuple[int, list[str]]]) -> None:
    """Append row counts and preview rows of datasets to table ``database.run_reports``."""
    now = dt.datetime.now(dt.timezone.utc)
    rows = [(d.name, d.stage, d.kind, *measured[d.name], now) for d in DATASETS if d.name in measured]
    if not rows:
        return
    append_rows(spark.createDataFrame(
        rows, "dataset string, stage string, kind string, row_count long, preview array<string>, "
        "reported_at timestamp").coalesce(1), database, "run_reports")


def first_rows(df: DataFrame, rows: int = PREVIEW_ROWS) -> list[str]:
    """The first rows of a frame as JSON objects."""
    return [r[0] for r in df.limit(rows).select(json_row(df)).collect()]


def load_table(df: DataFrame, database: str, name: str,
               preview_rows: int = PREVIEW_ROWS) -> tuple[Published, list[str]]:
    """Replace one table with ``df`` and return its snapshot and a preview."""
    published = replace_table(df, database, name)
    stored = df.sparkSession.read.parquet(published.location)
    preview = first_rows(stored, preview_rows)
    log.info("%s: %d rows stored at %s", name, published.row_count, published.location)
    return published, preview


# DuckDB SQL over the exports stating the loads, counts and refresh summary.
INGEST_CUSTOMERS_SQL = "SELECT * FROM shoppers"
INGEST_ORDERS_SQL = "SELECT * FROM order_headers"
INGEST_ITEMS_SQL = "SELECT * FROM order_lines"


def _count_sql(source: str) -> str:
    if source == "raw":
        top_items, top_customers, by_sku = (reports.TOP_SELLING_ITEMS_SQL,
                                            reports.MOST_PURCHASED_CUSTOMERS_SQL,
                                            reports.TOTAL_REVENUE_BY_CATEGORY_SQL)
    else:
        top_items, top_customers, by_sku = (reports.TOP_SELLING_ITEMS_CLEANED_SQL,
                                            reports.MOST_PURCHASED_CUSTOMERS_CLEANED_SQL,
                                            reports.TOTAL_REVENUE_BY_CATEGORY_CLEANED_SQL)
    bodies = {
        "customers": "SELECT * FROM shoppers",
        "orders": "SELECT * FROM order_headers",
        "items": "SELECT * FROM order_lines",
        "cleaned_customers": reports.CLEANED_CUSTOMERS_SQL,
        "cleaned_orders": reports.CLEANED_ORDERS_SQL,
        "cleaned_items": reports.CLEANED_ITEMS_SQL,
        "top_selling_items": top_items,
        "most_purchased_customers": top_customers,
        "total_revenue_by_category": by_sku,
    }
    parts = [f"SELECT '{d.name}' AS dataset, '{d.stage}' AS stage, '{d.kind}' AS kind, "
             f"CAST(COUNT(*) AS BIGINT) AS row_count FROM ({bodies[d.name]})" for d in DATASETS]
    return "\nUNION ALL\n".join(parts)


REFRESH_ALL_SQL = _count_sql("raw")
REFRESH_ALL_CLEANED_SQL = _count_sql("cleaned")
DATASET_ROW_COUNTS_SQL = f"SELECT dataset, row_count FROM ({REFRESH_ALL_SQL})"


def refresh_from_csv(spark: SparkSession, customers_path: str, orders_path: str,
                     items_path: str, database: str = "shop", source: str = "raw",
                     preview_rows: int = PREVIEW_ROWS) -> RefreshResult:
    """``refresh_all`` fed by CSV exports (file, folder or glob per entity).

    Each file is read with its header binding columns by name to the
    declared export types, so extra columns pass through to the tables. All
    three headers are checked before any table changes. Records may span
    lines, so a file is one task's work: large exports should come as folders
    of files.
    """
    exports = [read_csv_export(spark, path, table, multi_line=True) for path, table in (
        (customers_path, "shoppers"), (orders_path, "order_headers"), (items_path, "order_lines"))]
    return refresh_all(spark, *exports, database=database, source=source, preview_rows=preview_rows)
