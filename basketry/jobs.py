"""Every job bound to a folder of Parquet exports.

Each function takes ``(spark, source_dir)``, reads the exports it needs
from ``source_dir`` (``shoppers``, ``order_headers``, ``order_lines``,
``landing_files``, ``order_updates``, ``club_purchases``) and returns the job's result as a
DataFrame. Jobs that publish tables or views do so in the session catalog
and return a small summary of what they published.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from basketry.operators import cleaning
from basketry.plans import approximate, baskets, models, nightly, quality, reach, refresh, reports
from basketry.plans import products, restatement, sales
from basketry.plans import customers as customers_plans
from basketry.plans import orders as orders_plans
from basketry.session import scratch_path
from basketry.sources import catalog, commits, landing
from basketry.sources.exports import export_path, read_export, read_stream_export
from basketry.streaming import aggregates as stream_aggregates
from basketry.streaming import landing as stream_landing
from basketry.streaming import updates as stream_updates


def _customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_export(spark, source_dir, "shoppers")


def _orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_export(spark, source_dir, "order_headers")


def _items(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_export(spark, source_dir, "order_lines")


# Reports and the datasets under them.

# Each publishes itself as a view over the exports, and its row count and first
# rows are kept in ``REPORTS_DATABASE.run_reports``.

def _publish_view(spark: SparkSession, source_dir: str, name: str) -> None:
    exports = {"customers": "shoppers", "orders": "order_headers", "items": "order_lines"}
    catalog.replace_view(spark, DATABASE, name, refresh.VIEWS[name].format(
        **{table: f"parquet.`{export_path(source_dir, export)}`" for table, export in exports.items()}))


def _top_report(spark: SparkSession, source_dir: str, name: str, report: DataFrame) -> DataFrame:
    """Publish a report of at most 50 rows, which is computed once."""
    _publish_view(spark, source_dir, name)
    rows = report.select("*", refresh.json_row(report).alias("_json")).collect()
    refresh.store_counts(spark, REPORTS_DATABASE, {
        name: (len(rows), [row["_json"] for row in rows[:refresh.PREVIEW_ROWS]])})
    return spark.createDataFrame([tuple(row)[:-1] for row in rows], report.schema)


def top_selling_items(spark: SparkSession, source_dir: str) -> DataFrame:
    return _top_report(spark, source_dir, "top_selling_items", reports.top_selling_items(
        _items(spark, source_dir), _orders(spark, source_dir)))


def most_purchased_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return _top_report(spark, source_dir, "most_purchased_customers", reports.most_purchased_customers(
        _customers(spark, source_dir), _orders(spark, source_dir)))


def total_revenue_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue of every SKU; it is stored once, since there may be any number of them."""
    name = "total_revenue_by_category"
    _publish_view(spark, source_dir, name)
    report = reports.total_revenue_by_category(_items(spark, source_dir), _orders(spark, source_dir))
    path = scratch_path(spark, name)
    report.write.parquet(path)
    stored = spark.read.schema(report.schema).parquet(path).orderBy(*refresh.report_order(name))
    refresh.store_counts(spark, REPORTS_DATABASE, {name: (stored.count(), refresh.first_rows(stored))})
    return stored


def top_selling_items_cleaned(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.top_selling_items_cleaned(_items(spark, source_dir),
                                             _orders(spark, source_dir))


def most_purchased_customers_cleaned(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.most_purchased_customers_cleaned(_customers(spark, source_dir),
                                                    _orders(spark, source_dir))


def total_revenue_by_category_cleaned(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.total_revenue_by_category_cleaned(_items(spark, source_dir),
                                                     _orders(spark, source_dir))


def item_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.item_sales(_items(spark, source_dir), _orders(spark, source_dir))


def customer_purchases(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.customer_purchases(_customers(spark, source_dir), _orders(spark, source_dir))


def order_line_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.order_line_revenue(_items(spark, source_dir), _orders(spark, source_dir))


def customer_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.customer_orders(_customers(spark, source_dir), _orders(spark, source_dir))


# Cleaning.

def active_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.active_orders(_orders(spark, source_dir))


def _cleaned_view(spark: SparkSession, source_dir: str, name: str, rows: DataFrame) -> DataFrame:
    _publish_view(spark, source_dir, name)
    refresh.store_counts(spark, REPORTS_DATABASE, {name: (rows.count(), refresh.first_rows(rows))})
    return rows


def cleaned_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return _cleaned_view(spark, source_dir, "cleaned_orders",
                         cleaning.cleaned_orders(_orders(spark, source_dir)))


def cleaned_items(spark: SparkSession, source_dir: str) -> DataFrame:
    return _cleaned_view(spark, source_dir, "cleaned_items",
                         cleaning.cleaned_items(_items(spark, source_dir)))


# Sales analytics.

def daily_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.daily_revenue(_items(spark, source_dir), _orders(spark, source_dir))


def monthly_revenue_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.monthly_revenue_by_category(_items(spark, source_dir),
                                             _orders(spark, source_dir))


def top_categories_per_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.top_categories_per_month(_items(spark, source_dir), _orders(spark, source_dir))


def rolling_7day_revenue_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.rolling_7day_revenue_by_category(_items(spark, source_dir),
                                                  _orders(spark, source_dir))


def net_revenue_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.net_revenue_by_category(_items(spark, source_dir), _orders(spark, source_dir))


def cancelled_revenue_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.cancelled_revenue_by_category(_items(spark, source_dir),
                                               _orders(spark, source_dir))


def gift_card_sales_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.gift_card_sales_by_month(_items(spark, source_dir), _orders(spark, source_dir))


def refund_lines_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.refund_lines_by_category(_items(spark, source_dir), _orders(spark, source_dir))


def revenue_by_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.revenue_by_channel(_orders(spark, source_dir))


def cancellation_rate_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.cancellation_rate_by_month(_orders(spark, source_dir))


def revenue_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.revenue_by_country(_customers(spark, source_dir), _orders(spark, source_dir))


def revenue_by_customer_tag(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.revenue_by_customer_tag(_customers(spark, source_dir),
                                         _orders(spark, source_dir))


def price_outliers_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.price_outliers_by_category(_items(spark, source_dir))


def revenue_subtotals_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.revenue_subtotals_by_category(_items(spark, source_dir), _orders(spark, source_dir))


def _updates(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_export(spark, source_dir, "order_updates")


# Order versions, change feed, reconciliation.

def latest_order_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    return orders_plans.latest_order_versions(_orders(spark, source_dir))


def apply_order_updates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the change feed and store the result in place of the orders table."""
    return _store(orders_plans.apply_order_updates(_orders(spark, source_dir),
                                                   _updates(spark, source_dir)), "orders")


def order_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return orders_plans.order_history(_orders(spark, source_dir), _updates(spark, source_dir))


def reports_after_order_updates(spark: SparkSession, source_dir: str) -> DataFrame:
    return orders_plans.reports_after_order_updates(
        _items(spark, source_dir), _orders(spark, source_dir), _updates(spark, source_dir))


def order_total_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    return orders_plans.order_total_reconciliation(_orders(spark, source_dir),
                                                   _items(spark, source_dir))


def basket_size_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return orders_plans.basket_size_distribution(_orders(spark, source_dir),
                                                 _items(spark, source_dir))


def average_order_value_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return orders_plans.average_order_value_by_month(_orders(spark, source_dir))


def sampled_orders_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    rows = read_export(spark, source_dir, "order_headers", with_row_position=True)
    return orders_plans.sampled_orders_by_month(
        rows, fraction=0.01, seed=42, row_identity=["_source_file", "_source_row"])


# Customers.

def customer_first_last_order(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers_plans.customer_first_last_order(_orders(spark, source_dir))


def repeat_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers_plans.repeat_customers(_orders(spark, source_dir))


def customer_rfm(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers_plans.customer_rfm(_orders(spark, source_dir))


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers_plans.cohort_retention(_orders(spark, source_dir))


def running_spend_per_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers_plans.running_spend_per_customer(_orders(spark, source_dir))


def customer_email_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers_plans.customer_email_conflicts(_customers(spark, source_dir))


def customer_identity_resolution(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers_plans.customer_identity_resolution(_customers(spark, source_dir))


def customer_master(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers_plans.customer_master(_customers(spark, source_dir))


def most_purchased_persons(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers_plans.most_purchased_persons(_customers(spark, source_dir),
                                                  _orders(spark, source_dir))


def customer_order_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers_plans.customer_order_sessions(_orders(spark, source_dir))


def club_purchases_after_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers_plans.club_purchases_after_orders(
        read_export(spark, source_dir, "club_purchases"), _orders(spark, source_dir))


def distinct_customers_by_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct ordering customers of every range of months, from stored daily figures."""
    reach.start_days(spark, _orders(spark, source_dir), REACH_DATABASE)
    return reach.distinct_customers(spark, REACH_DATABASE)


def product_master(spark: SparkSession, source_dir: str) -> DataFrame:
    """One record per SKU, stored in table ``products`` for reports to join."""
    return _store(products.product_master(read_export(spark, source_dir, "order_lines", every_column=True),
                                          _orders(spark, source_dir)), "products")


# Data quality.

def data_quality_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.data_quality_profile(_customers(spark, source_dir),
                                        _orders(spark, source_dir), _items(spark, source_dir))


def duplicate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.duplicate_keys(_customers(spark, source_dir), _orders(spark, source_dir),
                                  _items(spark, source_dir))


def orphan_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.orphan_rows(_items(spark, source_dir), _orders(spark, source_dir),
                               _customers(spark, source_dir))


# Loads, refresh and catalog publishing. Published datasets live in the
# catalog database ``DATABASE`` under the session's warehouse folder.

DATABASE = "shop"
REPORTS_DATABASE = "shop_runs"

# Databases whose tables change together, by commits.
NIGHTLY_DATABASE = "shop_nightly"
LANDING_DATABASE = "shop_landing"
TOTALS_DATABASE = "shop_totals"
REACH_DATABASE = "shop_reach"


def _store(rows: DataFrame, table: str) -> DataFrame:
    """Replace a table of ``DATABASE``, keep its row count and first rows, and return its rows."""
    published, preview = refresh.load_table(rows, DATABASE, table)
    refresh.store_counts(rows.sparkSession, REPORTS_DATABASE, {table: (published.row_count, preview)})
    return rows.sparkSession.read.parquet(published.location)


def _load(spark: SparkSession, source_dir: str, export: str, table: str) -> DataFrame:
    return _store(read_export(spark, source_dir, export, every_column=True), table)


def ingest_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return _load(spark, source_dir, "shoppers", "customers")


def ingest_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return _load(spark, source_dir, "order_headers", "orders")


def ingest_items(spark: SparkSession, source_dir: str) -> DataFrame:
    return _load(spark, source_dir, "order_lines", "items")


def cleaned_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return _store(cleaning.cleaned_customers(_customers(spark, source_dir)), "cleaned_customers")


def _refresh(spark: SparkSession, source_dir: str, **options: str) -> DataFrame:
    """Rebuild datasets; their counts and first rows are kept in ``REPORTS_DATABASE.run_reports``."""
    result = refresh.refresh_all(spark, _customers(spark, source_dir), _orders(spark, source_dir),
                                 _items(spark, source_dir), database=DATABASE, **options)
    refresh.store_report(spark, result, REPORTS_DATABASE)
    return result.summary


def refresh_all(spark: SparkSession, source_dir: str) -> DataFrame:
    return _refresh(spark, source_dir)


def refresh_all_cleaned(spark: SparkSession, source_dir: str) -> DataFrame:
    return _refresh(spark, source_dir, source="cleaned")


def rebuild_with_upstream(spark: SparkSession, source_dir: str,
                          dataset: str = "most_purchased_customers") -> DataFrame:
    """Rebuild one dataset and all it depends on; the other datasets stay as they are."""
    return _refresh(spark, source_dir, only=dataset)


def nightly_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first nightly run after a full load of the exports; returns the new revenue per SKU."""
    nightly.load_exports(spark, _customers(spark, source_dir), _orders(spark, source_dir),
                         _items(spark, source_dir), NIGHTLY_DATABASE)
    result = nightly.nightly_refresh(spark, _landing(spark, source_dir), _updates(spark, source_dir),
                                     NIGHTLY_DATABASE)
    refresh.store_report(spark, result, REPORTS_DATABASE)
    return result.reports["total_revenue_by_category"]


def restated_revenue_by_category(spark: SparkSession, source_dir: str, parts: int = 10) -> DataFrame:
    """Revenue per SKU, corrected part by part as the change feed arrives."""
    items = restatement.arrange_lines(spark, _items(spark, source_dir), TOTALS_DATABASE)
    restatement.start_totals(spark, items, _orders(spark, source_dir), TOTALS_DATABASE)
    for part in restatement.parts_in_order(_updates(spark, source_dir), parts):
        restatement.correct_totals(spark, items, part, TOTALS_DATABASE)
    return restatement.restated_revenue(spark, TOTALS_DATABASE)


def dataset_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return refresh.dataset_row_counts(_customers(spark, source_dir), _orders(spark, source_dir),
                                      _items(spark, source_dir))


def dataset_previews(spark: SparkSession, source_dir: str) -> DataFrame:
    return refresh.dataset_previews(_customers(spark, source_dir), _orders(spark, source_dir),
                                    _items(spark, source_dir))


# Landing files.

def _landing(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_export(spark, source_dir, "landing_files")


def ingest_items_from_landing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Add the rows of all landed files to the exported items; returns the added rows.

    Lines that cannot be loaded go to ``quarantined_lines`` in the same database.
    """
    commits.commit(spark, LANDING_DATABASE, begin=nightly.growing_tables(spark, _items(spark, source_dir)))
    return nightly.load_landed_files(spark, _landing(spark, source_dir), LANDING_DATABASE)


def quarantine_bad_landing_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the lines that cannot be loaded in table ``quarantined_lines``."""
    return _store(landing.quarantined_lines(_landing(spark, source_dir)), "quarantined_lines")


def landing_file_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return landing.landing_file_audit(_landing(spark, source_dir))


# Approximate statistics and basket analysis.

def approx_distinct_customers_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return approximate.approx_distinct_customers_by_month(_orders(spark, source_dir))


def approx_order_total_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return approximate.approx_order_total_quantiles(_orders(spark, source_dir))


def approx_heavy_hitter_skus(spark: SparkSession, source_dir: str) -> DataFrame:
    return approximate.approx_heavy_hitter_skus(_items(spark, source_dir))


def frequent_itemsets(spark: SparkSession, source_dir: str) -> DataFrame:
    return baskets.frequent_itemsets(_items(spark, source_dir), _orders(spark, source_dir))


def association_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    return baskets.association_rules(_items(spark, source_dir), _orders(spark, source_dir))


# Predictive jobs.

def cancellation_model(spark: SparkSession, source_dir: str) -> DataFrame:
    model_path = f"{catalog.ensure_database(spark, DATABASE)}/_models/cancellation_model"
    trained = models.train_cancellation_model(_orders(spark, source_dir),
                                              _items(spark, source_dir),
                                              _customers(spark, source_dir),
                                              model_path=model_path)
    catalog.append_rows(spark.createDataFrame(
        [("cancellation_model", trained.holdout_auc, dt.datetime.now(dt.timezone.utc))],
        "model string, holdout_auc double, reported_at timestamp"), REPORTS_DATABASE, "model_reports")
    return trained.scores


def customer_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.customer_segments(_orders(spark, source_dir))


def product_recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.product_recommendations(_items(spark, source_dir), _orders(spark, source_dir))


def demand_forecast_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.demand_forecast_by_category(_items(spark, source_dir),
                                              _orders(spark, source_dir))


# Streaming jobs. Each run reads the export as a file stream to the end
# (``availableNow``) and returns the published result. Given a folder for
# ``progress``, a job keeps its results and its place in the stream there, and
# the next run with this folder reads only files that are new; without one, it
# starts over in a fresh folder.

def _stream_paths(spark: SparkSession, name: str, progress: str | None) -> tuple[str, str]:
    root = f"{progress.rstrip('/')}/{name}" if progress else scratch_path(spark, f"stream-{name}")
    return f"{root}/output", f"{root}/checkpoint"


def stream_orders_per_hour(spark: SparkSession, source_dir: str,
                           progress: str | None = None) -> DataFrame:
    out, ck = _stream_paths(spark, "orders-per-hour", progress)
    stream_aggregates.start_orders_per_hour(
        read_stream_export(spark, source_dir, "order_headers"), out, ck).awaitTermination()
    return stream_aggregates.read_latest_snapshot(spark, out)


def stream_orders_per_hour_watermarked(spark: SparkSession, source_dir: str,
                                       progress: str | None = None) -> DataFrame:
    out, ck = _stream_paths(spark, "orders-per-hour-watermarked", progress)
    stream_aggregates.start_orders_per_hour_watermarked(
        read_stream_export(spark, source_dir, "order_headers"), out, ck).awaitTermination()
    return spark.read.parquet(out)


def stream_dedup_order_rows(spark: SparkSession, source_dir: str,
                            progress: str | None = None) -> DataFrame:
    out, ck = _stream_paths(spark, "dedup-order-rows", progress)
    stream_aggregates.start_dedup_order_rows(
        read_stream_export(spark, source_dir, "order_headers"), out, ck).awaitTermination()
    return spark.read.parquet(out)


def stream_revenue_by_category(spark: SparkSession, source_dir: str,
                               progress: str | None = None) -> DataFrame:
    out, ck = _stream_paths(spark, "revenue-by-category", progress)
    stream_aggregates.start_revenue_by_category(
        read_stream_export(spark, source_dir, "order_lines"), _orders(spark, source_dir),
        out, ck).awaitTermination()
    return stream_aggregates.read_latest_snapshot(spark, out)


def stream_apply_order_updates(spark: SparkSession, source_dir: str,
                               progress: str | None = None) -> DataFrame:
    table, ck = _stream_paths(spark, "apply-order-updates", progress)
    stream_updates.initialise_orders_table(_orders(spark, source_dir), table)
    stream_updates.start_apply_order_updates(
        read_stream_export(spark, source_dir, "order_updates"), table, ck).awaitTermination()
    return stream_updates.read_orders_table(spark, table)


def stream_ingest_landing_files(spark: SparkSession, source_dir: str,
                                progress: str | None = None) -> DataFrame:
    out, ck = _stream_paths(spark, "ingest-landing-files", progress)
    stream_landing.start_landing_ingest(
        read_stream_export(spark, source_dir, "landing_files"), out, ck).awaitTermination()
    return stream_landing.read_loaded_items(spark, out)


def sku_name_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.sku_name_variants(_items(spark, source_dir))
