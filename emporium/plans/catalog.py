"""The query catalog: every check, report and analysis as a function of
``(spark, location)``, where ``location`` holds the raw tables as
``<table>.parquet``.

Jobs that write (loading, building, running, applying changes, streams)
write into a fresh folder under the session's ``spark.checkpoint.dir`` —
shared storage every executor can reach — and return what they wrote, read
back.  Model queries live in :mod:`emporium.plans.model_queries`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from emporium.operators import analytics as A
from emporium.operators import approx as X
from emporium.operators import changes as C
from emporium.operators import graph as G
from emporium.operators import ml as L
from emporium.operators import planning as N
from emporium.operators import quality as Q
from emporium.operators import reports as R
from emporium.operators import text as W
from emporium.operators.allocation import allocate_payments_to_items as _allocate_payments
from emporium.operators.proximity import nearest_seller_distance as _nearest_seller_distance
from emporium.operators.seller_history import seller_record_at_purchase as _seller_record
from emporium.plans.models import ModelSet
from emporium.plans.pipeline import build_marts as _build_marts
from emporium.plans.pipeline import run_elt as _run_elt
from emporium.plans.quarantine import quarantine_report, quarantine_sources
from emporium.plans.refresh import refresh_marts
from emporium.session import scratch_location
from emporium.sources import read_order_changes, read_sources
from emporium.sources.load import load_sources as _load_sources
from emporium.sources.publish import new_run_id, publish, run_location, write_table
from emporium.sources.tables import read_source, stream_source_path
from emporium.streaming import aggregates as SA
from emporium.streaming import order_changes as SO


def _models(spark: SparkSession, location: str) -> ModelSet:
    return ModelSet.from_location(spark, location)


# --- loading, building and running -----------------------------------------


def load_sources(spark: SparkSession, location: str) -> DataFrame:
    """Load the nine tables into a new published run; per-table row counts."""
    return _load_sources(spark, location, scratch_location(spark, "sources")).counts


def build_marts(spark: SparkSession, location: str) -> DataFrame:
    """Build every model and write the eight marts; per-mart row counts."""
    return _build_marts(spark, location, scratch_location(spark, "marts")).counts


def refresh_marts_after_sync(spark: SparkSession, location: str) -> DataFrame:
    """Build the marts, apply the change feed of orders, and bring the marts up to
    date by recomputing what the changes touch; the days whose sales change."""
    root = scratch_location(spark, "marts")
    _build_marts(spark, location, root)
    return refresh_marts(spark, read_sources(spark, location), read_order_changes(spark, location), root)


def run_elt(spark: SparkSession, location: str) -> DataFrame:
    """Load, build, test, publish on success; the 110 test results."""
    return _run_elt(spark, location, scratch_location(spark, "elt")).report


# --- source checks -----------------------------------------------------------


def source_constraint_violations(spark: SparkSession, location: str) -> DataFrame:
    return Q.source_constraint_violations(read_sources(spark, location))


def source_validation_report(spark: SparkSession, location: str) -> DataFrame:
    return Q.source_validation_report(read_sources(spark, location))


def quarantine_source_rows(spark: SparkSession, location: str) -> DataFrame:
    """Write clean and quarantined rows apart; every check that a row fails."""
    root = scratch_location(spark, "quarantine")
    quarantine_sources(spark, read_sources(spark, location), root)
    return quarantine_report(spark, root)


# --- model tests ---------------------------------------------------------------


def _tested_models(spark: SparkSession, location: str) -> ModelSet:
    """The models with their marts written, but not published."""
    return _build_marts(spark, location, scratch_location(spark, "marts"), publish_run=False).models.tested()


def quality_report(spark: SparkSession, location: str) -> DataFrame:
    return Q.quality_report(_tested_models(spark, location))


def not_null_violations(spark: SparkSession, location: str) -> DataFrame:
    return Q.not_null_violations(_tested_models(spark, location))


def unique_violations(spark: SparkSession, location: str) -> DataFrame:
    return Q.unique_violations(_tested_models(spark, location))


def accepted_values_violations(spark: SparkSession, location: str) -> DataFrame:
    return Q.accepted_values_violations(_models(spark, location))


def relationship_violations(spark: SparkSession, location: str) -> DataFrame:
    return Q.relationship_violations(_tested_models(spark, location))


def reconcile_payment_totals(spark: SparkSession, location: str) -> DataFrame:
    m = _models(spark, location)
    return Q.reconcile_payment_totals(m.stg_order_payments, m.fct_orders)


# --- change feed -----------------------------------------------------------------


def apply_order_changes(spark: SparkSession, location: str) -> DataFrame:
    """Apply the change feed and publish the replica as a new table version."""
    root = scratch_location(spark, "orders-replica")
    run_id = new_run_id()
    updated = C.apply_order_changes(read_source(spark, location, "market_orders"), read_order_changes(spark, location))
    path = write_table(updated, run_location(root, run_id), "market_orders")
    publish(spark, root, run_id, "replica")
    return spark.read.parquet(path)


def snapshot_diff_orders(spark: SparkSession, location: str) -> DataFrame:
    orders = read_source(spark, location, "market_orders")
    return C.change_types(C.match_changes(orders, read_order_changes(spark, location)))


def order_status_history(spark: SparkSession, location: str) -> DataFrame:
    return C.order_status_history(read_source(spark, location, "market_orders"), read_order_changes(spark, location))


def duplicate_reviews(spark: SparkSession, location: str) -> DataFrame:
    return C.duplicate_reviews(read_source(spark, location, "order_reviews"))


def geolocation_dedup(spark: SparkSession, location: str) -> DataFrame:
    return C.geolocation_dedup(_models(spark, location).stg_geolocation)


# --- dashboard ---------------------------------------------------------------------


def sales_overview(spark: SparkSession, location: str) -> DataFrame:
    return R.sales_overview(_models(spark, location).mart_daily_sales)


def sales_trend(spark: SparkSession, location: str) -> DataFrame:
    return R.sales_trend(_models(spark, location).mart_daily_sales)


def category_comparison(spark: SparkSession, location: str) -> DataFrame:
    return R.category_comparison(_models(spark, location).mart_product_category_performance, 10)


def customer_acquisition(spark: SparkSession, location: str) -> DataFrame:
    return R.customer_acquisition(_models(spark, location).mart_customer_summary)


def customer_segments(spark: SparkSession, location: str) -> DataFrame:
    return R.customer_segments(_models(spark, location).mart_customer_summary)


def lapsed_customers(spark: SparkSession, location: str) -> DataFrame:
    m = _models(spark, location)
    return R.lapsed_customers(m.mart_customer_summary, m.stg_orders)


def top_customers(spark: SparkSession, location: str) -> DataFrame:
    return R.top_customers(_models(spark, location).mart_customer_summary, 10)


def sales_by_city(spark: SparkSession, location: str) -> DataFrame:
    return R.sales_by_city(_models(spark, location).int_orders_enriched)


def sales_subtotals(spark: SparkSession, location: str) -> DataFrame:
    m = _models(spark, location)
    return R.sales_subtotals(m.int_order_items_enriched, m.dim_products)


def daily_order_backlog(spark: SparkSession, location: str) -> DataFrame:
    return N.daily_order_backlog(_models(spark, location).stg_orders)


def category_demand_forecast(spark: SparkSession, location: str) -> DataFrame:
    """Items ordered per category in each week of the quarter from July 2018."""
    m = _models(spark, location)
    return N.demand_forecast(N.weekly_demand(m.stg_order_items, m.stg_orders, m.stg_products), dt.date(2018, 7, 2))


# --- analyses ------------------------------------------------------------------------


def seller_performance(spark: SparkSession, location: str) -> DataFrame:
    m = _models(spark, location)
    return A.seller_performance(m.stg_order_items, m.stg_orders, m.int_order_reviews_aggregated)


def delivery_performance_by_state(spark: SparkSession, location: str) -> DataFrame:
    m = _models(spark, location)
    return A.delivery_performance_by_state(m.stg_orders, m.stg_customers)


def monthly_cohort_retention(spark: SparkSession, location: str) -> DataFrame:
    m = _models(spark, location)
    return A.monthly_cohort_retention(m.stg_orders, m.stg_customers)


def payment_type_mix(spark: SparkSession, location: str) -> DataFrame:
    return A.payment_type_mix(_models(spark, location).stg_order_payments)


def category_review_scores(spark: SparkSession, location: str) -> DataFrame:
    m = _models(spark, location)
    return A.category_review_scores(m.stg_order_items, m.int_products_enriched, m.int_order_reviews_aggregated)


def daily_sales_rolling_7d(spark: SparkSession, location: str) -> DataFrame:
    return A.daily_sales_rolling_7d(_models(spark, location).mart_daily_sales)


def top_products_per_category(spark: SparkSession, location: str) -> DataFrame:
    m = _models(spark, location)
    return A.top_products_per_category(m.stg_order_items, m.stg_orders, m.stg_products, 5)


def customer_order_sequence(spark: SparkSession, location: str) -> DataFrame:
    return A.customer_order_sequence(_models(spark, location).fct_orders)


def zip_code_centroids(spark: SparkSession, location: str) -> DataFrame:
    return A.zip_code_centroids(_models(spark, location).stg_geolocation)


def seller_customer_distance(spark: SparkSession, location: str) -> DataFrame:
    m = _models(spark, location)
    return A.seller_customer_distance(
        m.stg_order_items, m.stg_orders, m.stg_customers, m.stg_sellers, A.zip_code_centroids(m.stg_geolocation)
    )


def nearest_seller_distance(spark: SparkSession, location: str) -> DataFrame:
    m = _models(spark, location)
    centroids = A.zip_code_centroids(m.stg_geolocation)
    return _nearest_seller_distance(m.stg_order_items, m.stg_orders, m.stg_customers, m.stg_products, m.stg_sellers, centroids)


def allocate_payments_to_items(spark: SparkSession, location: str) -> DataFrame:
    return _allocate_payments(read_source(spark, location, "order_items"), read_source(spark, location, "order_payments"))


def seller_record_at_purchase(spark: SparkSession, location: str) -> DataFrame:
    tables = ("order_items", "market_orders", "order_reviews")
    return _seller_record(*[read_source(spark, location, t) for t in tables])


def order_status_funnel(spark: SparkSession, location: str) -> DataFrame:
    return A.order_status_funnel(_models(spark, location).stg_orders)


def state_flow_matrix(spark: SparkSession, location: str) -> DataFrame:
    m = _models(spark, location)
    return A.state_flow_matrix(m.stg_order_items, m.stg_orders, m.stg_customers, m.stg_sellers)


def review_response_times(spark: SparkSession, location: str) -> DataFrame:
    return A.review_response_times(_models(spark, location).stg_order_reviews)


def review_term_frequency(spark: SparkSession, location: str) -> DataFrame:
    return W.review_term_frequency(read_source(spark, location, "order_reviews"))


def category_pairs_in_orders(spark: SparkSession, location: str) -> DataFrame:
    m = _models(spark, location)
    return A.category_pairs_in_orders(m.stg_order_items, m.stg_products)


def freight_share_by_state(spark: SparkSession, location: str) -> DataFrame:
    m = _models(spark, location)
    return A.freight_share_by_state(m.stg_order_items, m.stg_orders, m.stg_customers)


def seller_monthly_rank(spark: SparkSession, location: str) -> DataFrame:
    m = _models(spark, location)
    return A.seller_monthly_rank(m.stg_order_items, m.stg_orders)


def delivery_time_percentiles_by_state(spark: SparkSession, location: str) -> DataFrame:
    m = _models(spark, location)
    return A.delivery_time_percentiles_by_state(m.stg_orders, m.stg_customers)


# --- approximate -------------------------------------------------------------------------


def approx_daily_distinct_customers(spark: SparkSession, location: str) -> DataFrame:
    m = _models(spark, location)
    return X.approx_daily_distinct_customers(m.stg_orders, m.stg_customers)


def approx_price_quantiles_by_category(spark: SparkSession, location: str) -> DataFrame:
    m = _models(spark, location)
    return X.approx_price_quantiles_by_category(m.stg_order_items, m.stg_orders, m.stg_products)


def approx_top_sellers(spark: SparkSession, location: str) -> DataFrame:
    return X.approx_top_sellers(read_source(spark, location, "order_items"))


# --- graph and learning ------------------------------------------------------------------


def customer_seller_components(spark: SparkSession, location: str) -> DataFrame:
    m = _models(spark, location)
    return G.customer_seller_components(m.stg_order_items, m.stg_orders, m.stg_customers)


def _order_features(spark: SparkSession, location: str) -> DataFrame:
    m = _models(spark, location)
    return L.order_features(
        m.stg_orders,
        m.stg_customers,
        m.stg_order_items,
        m.stg_products,
        m.stg_sellers,
    )


def delivery_days_regression(spark: SparkSession, location: str) -> DataFrame:
    return L.delivery_days_regression(_order_features(spark, location))


def late_delivery_classifier(spark: SparkSession, location: str) -> DataFrame:
    return L.late_delivery_classifier(_order_features(spark, location))


def review_sentiment_classifier(spark: SparkSession, location: str) -> DataFrame:
    return L.review_sentiment_classifier(read_source(spark, location, "order_reviews"))


def geo_kmeans_clusters(spark: SparkSession, location: str) -> DataFrame:
    return L.geo_kmeans_clusters(A.zip_code_centroids(_models(spark, location).stg_geolocation))


# --- streams -------------------------------------------------------------------------------


def stream_apply_order_changes(spark: SparkSession, location: str) -> DataFrame:
    """Consume the change feed as a stream into the replica."""
    root = scratch_location(spark, "stream-replica")
    orders = read_source(spark, location, "market_orders")
    query = SO.start_apply_order_changes(
        spark, orders, stream_source_path(location, "order_changes"), f"{root}/replica", f"{root}/checkpoint"
    )
    query.awaitTermination()
    return SO.current_replica(spark, f"{root}/replica")


def stream_order_changes_dedup(spark: SparkSession, location: str) -> DataFrame:
    root = scratch_location(spark, "stream-dedup")
    query = SO.start_dedup_order_changes(
        spark, stream_source_path(location, "order_changes"), f"{root}/output", f"{root}/checkpoint"
    )
    query.awaitTermination()
    return spark.read.schema(read_order_changes(spark, location).schema).parquet(f"{root}/output")


def stream_hourly_order_counts(spark: SparkSession, location: str) -> DataFrame:
    root = scratch_location(spark, "stream-hourly")
    query = SA.start_hourly_order_counts(
        spark, stream_source_path(location, "market_orders"), f"{root}/table", f"{root}/checkpoint"
    )
    query.awaitTermination()
    return SA.read_hourly_order_counts(spark, f"{root}/table")


def stream_low_review_alerts(spark: SparkSession, location: str) -> DataFrame:
    root = scratch_location(spark, "stream-alerts")
    items = read_source(spark, location, "order_items")
    query = SA.start_low_review_alerts(
        spark, stream_source_path(location, "order_reviews"), items, f"{root}/table", f"{root}/checkpoint"
    )
    query.awaitTermination()
    return SA.read_low_review_alerts(spark, f"{root}/table")


def order_lifecycle_durations(spark: SparkSession, location: str) -> DataFrame:
    m = _models(spark, location)
    return A.order_lifecycle_durations(m.stg_orders, m.stg_customers)


def seller_shipping_compliance(spark: SparkSession, location: str) -> DataFrame:
    m = _models(spark, location)
    return A.seller_shipping_compliance(m.stg_order_items, m.stg_orders)


def repeat_purchase_interval(spark: SparkSession, location: str) -> DataFrame:
    return A.repeat_purchase_interval(_models(spark, location).fct_orders)


def seller_review_trend(spark: SparkSession, location: str) -> DataFrame:
    m = _models(spark, location)
    return A.seller_review_trend(m.stg_order_items, m.stg_orders, m.int_order_reviews_aggregated)
