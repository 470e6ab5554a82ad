"""Model queries: each builds one model from the raw tables at a location.

Every function takes ``(spark, location)``, where ``location`` holds the raw
replica tables as ``<table>.parquet``, and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emporium.plans.models import ModelSet


def _models(spark: SparkSession, location: str) -> ModelSet:
    return ModelSet.from_location(spark, location)


def stg_customers(spark: SparkSession, location: str) -> DataFrame:
    return _models(spark, location).stg_customers


def stg_geolocation(spark: SparkSession, location: str) -> DataFrame:
    return _models(spark, location).stg_geolocation


def stg_orders(spark: SparkSession, location: str) -> DataFrame:
    return _models(spark, location).stg_orders


def stg_order_items(spark: SparkSession, location: str) -> DataFrame:
    return _models(spark, location).stg_order_items


def stg_order_payments(spark: SparkSession, location: str) -> DataFrame:
    return _models(spark, location).stg_order_payments


def stg_order_reviews(spark: SparkSession, location: str) -> DataFrame:
    return _models(spark, location).stg_order_reviews


def stg_products(spark: SparkSession, location: str) -> DataFrame:
    return _models(spark, location).stg_products


def stg_product_category_translation(spark: SparkSession, location: str) -> DataFrame:
    return _models(spark, location).stg_product_category_translation


def stg_sellers(spark: SparkSession, location: str) -> DataFrame:
    return _models(spark, location).stg_sellers


def int_products_enriched(spark: SparkSession, location: str) -> DataFrame:
    return _models(spark, location).int_products_enriched


def int_order_items_enriched(spark: SparkSession, location: str) -> DataFrame:
    return _models(spark, location).int_order_items_enriched


def int_order_items_aggregated(spark: SparkSession, location: str) -> DataFrame:
    return _models(spark, location).int_order_items_aggregated


def int_order_payments_aggregated(spark: SparkSession, location: str) -> DataFrame:
    return _models(spark, location).int_order_payments_aggregated


def int_order_reviews_aggregated(spark: SparkSession, location: str) -> DataFrame:
    return _models(spark, location).int_order_reviews_aggregated


def int_orders_enriched(spark: SparkSession, location: str) -> DataFrame:
    return _models(spark, location).int_orders_enriched


def dim_customers(spark: SparkSession, location: str) -> DataFrame:
    return _models(spark, location).dim_customers


def dim_products(spark: SparkSession, location: str) -> DataFrame:
    return _models(spark, location).dim_products


def dim_sellers(spark: SparkSession, location: str) -> DataFrame:
    return _models(spark, location).dim_sellers


def fct_orders(spark: SparkSession, location: str) -> DataFrame:
    return _models(spark, location).fct_orders


def fct_order_items(spark: SparkSession, location: str) -> DataFrame:
    return _models(spark, location).fct_order_items


def mart_daily_sales(spark: SparkSession, location: str) -> DataFrame:
    return _models(spark, location).mart_daily_sales


def mart_customer_summary(spark: SparkSession, location: str) -> DataFrame:
    return _models(spark, location).mart_customer_summary


def mart_product_category_performance(spark: SparkSession, location: str) -> DataFrame:
    return _models(spark, location).mart_product_category_performance
