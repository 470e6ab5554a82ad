"""Invariants that hold whatever the data: row counts carried into facts,
revenue agreeing across reports, and results independent of partitioning
and of the session time zone."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from emporium.plans import catalog
from emporium.plans.models import ModelSet
from tests.compare import normalized, spark_rows


@pytest.fixture(params=["odd", "sf01"])
def location(request):
    return request.getfixturevalue(request.param)


def test_facts_keep_source_rows(spark, location):
    m = ModelSet.from_location(spark, location)
    assert m.fct_orders.count() == m.raw["market_orders"].count()
    assert m.fct_orders.select("order_id").distinct().count() == m.fct_orders.count()
    assert m.fct_order_items.count() == m.int_order_items_enriched.count() >= m.raw["order_items"].count()
    assert m.dim_customers.count() == m.raw["customers"].count()


def test_daily_and_customer_revenue_agree(spark, location):
    m = ModelSet.from_location(spark, location)
    daily = m.mart_daily_sales.agg(F.sum("total_revenue")).first()[0]
    people = m.mart_customer_summary.agg(F.sum("lifetime_revenue")).first()[0]
    assert daily == people
    orders = m.mart_daily_sales.agg(F.sum("order_count")).first()[0]
    delivered = m.mart_customer_summary.agg(F.sum("delivered_order_count")).first()[0]
    assert orders == delivered


QUERIES = [
    "mart_daily_sales",
    "mart_customer_summary",
    "fct_orders",
    "quality_report",
    "order_status_history",
    "customer_order_sequence",
    "top_products_per_category",
    "daily_sales_rolling_7d",
]


def _run(spark, name, location):
    from emporium.plans import model_queries

    fn = getattr(model_queries, name, None) or getattr(catalog, name)
    return normalized(spark_rows(fn(spark, location)))


def test_partition_count_does_not_matter(spark, odd):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = {q: _run(spark, q, odd) for q in QUERIES}
        spark.conf.set("spark.sql.shuffle.partitions", "37")
        many = {q: _run(spark, q, odd) for q in QUERIES}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    for q in QUERIES:
        assert one[q] == many[q], q


def test_session_time_zone_does_not_matter(spark, odd):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        local = {
            q: _run(spark, q, odd)
            for q in QUERIES[:3] + ["review_response_times", "order_lifecycle_durations", "stream_hourly_order_counts"]
        }
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        other = {q: _run(spark, q, odd) for q in local}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    for q in local:
        assert local[q] == other[q], q
