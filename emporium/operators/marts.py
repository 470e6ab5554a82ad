"""Marts: the star schema (three dimensions, two facts) and three reports.

Reports aggregate with partial (map-side) aggregation, so a hot key such as
one very active person is combined inside each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.functions import is_delivered
from emporium.operators.intermediate import ITEM_MEASURES, LIFECYCLE, PAYMENT_MEASURES, REVIEW_MEASURES


def dim_customers(customers: DataFrame) -> DataFrame:
    return customers.select(
        "customer_id", "customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state"
    )


def dim_products(products_enriched: DataFrame) -> DataFrame:
    return products_enriched.select(
        "product_id",
        "product_category_name",
        "product_category_name_english",
        "product_name_length",
        "product_description_length",
        "product_photos_qty",
        "product_weight_g",
        "product_length_cm",
        "product_height_cm",
        "product_width_cm",
    )


def dim_sellers(sellers: DataFrame) -> DataFrame:
    return sellers.select("seller_id", "seller_zip_code_prefix", "seller_city", "seller_state")


def fct_orders(orders_enriched: DataFrame) -> DataFrame:
    return orders_enriched.select(
        "order_id",
        "customer_id",
        "customer_unique_id",
        "order_status",
        "order_purchase_timestamp",
        "order_purchase_date",
        *LIFECYCLE[1:],
        "delivery_days",
        "delivery_delay_days",
        "is_late_delivery",
        *ITEM_MEASURES,
        *PAYMENT_MEASURES,
        *REVIEW_MEASURES,
    )


def fct_order_items(items_enriched: DataFrame) -> DataFrame:
    return items_enriched.select(
        "order_item_key",
        "order_id",
        "order_item_id",
        "customer_id",
        "customer_unique_id",
        "product_id",
        "seller_id",
        "order_status",
        *LIFECYCLE,
        "shipping_limit_date",
        "price",
        "freight_value",
        "total_item_value",
    )


def mart_daily_sales(fct: DataFrame) -> DataFrame:
    """Delivered orders per purchase date; orders without payment count as 0."""
    return (
        fct.where(is_delivered())
        .groupBy("order_purchase_date")
        .agg(
            F.count(F.lit(1)).alias("order_count"),
            F.count_distinct("customer_unique_id").alias("customer_count"),
            F.sum("item_count").alias("item_count"),
            F.sum("total_payment_value").alias("total_revenue"),
            F.avg("total_payment_value").alias("average_order_value"),
            F.sum("total_freight_value").alias("total_freight_value"),
            F.avg("delivery_days").alias("average_delivery_days"),
            F.avg("average_review_score").alias("average_review_score"),
            F.count_if(F.col("is_late_delivery")).alias("late_delivery_count"),
        )
    )


def mart_customer_summary(fct: DataFrame) -> DataFrame:
    """Per person, over orders of every status; only revenue and order value
    are limited to delivered orders."""
    delivered = is_delivered()
    return fct.groupBy("customer_unique_id").agg(
        F.min("order_purchase_date").alias("first_order_date"),
        F.max("order_purchase_date").alias("latest_order_date"),
        F.count(F.lit(1)).alias("total_order_count"),
        F.count_if(delivered).alias("delivered_order_count"),
        F.sum(F.when(delivered, F.col("total_payment_value")).otherwise(F.lit(0))).alias("lifetime_revenue"),
        F.avg(F.when(delivered, F.col("total_payment_value"))).alias("average_delivered_order_value"),
        F.avg("average_review_score").alias("average_review_score"),
        F.count_if(F.col("is_late_delivery")).alias("late_delivery_count"),
    )


def mart_product_category_performance(fct_items: DataFrame, products: DataFrame) -> DataFrame:
    """Delivered item sales per English category; items whose product is
    missing form a null category, distinct from ``'unknown'``."""
    p = products.select("product_id", "product_category_name_english")
    return (
        fct_items.where(is_delivered())
        .join(p, "product_id", "left")
        .groupBy("product_category_name_english")
        .agg(
            F.count(F.lit(1)).alias("item_count"),
            F.count_distinct("order_id").alias("order_count"),
            F.count_distinct("product_id").alias("product_count"),
            F.count_distinct("seller_id").alias("seller_count"),
            F.sum("price").alias("total_product_revenue"),
            F.sum("freight_value").alias("total_freight_value"),
            F.sum("total_item_value").alias("total_item_value"),
            F.avg("price").alias("average_item_price"),
        )
    )
