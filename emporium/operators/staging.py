"""Staging models: one cleaning projection per raw table.

Each is a single ``select`` — no filter, no deduplication — so it fuses into
whatever scan or join reads it and never adds a stage of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.functions import clean_lower, clean_upper, text_key, trim_spaces


def stg_customers(customers: DataFrame) -> DataFrame:
    return customers.select(
        "customer_id",
        "customer_unique_id",
        "customer_zip_code_prefix",
        trim_spaces("customer_city").alias("customer_city"),
        clean_upper("customer_state").alias("customer_state"),
    )


def stg_geolocation(geolocation: DataFrame) -> DataFrame:
    return geolocation.select(
        "geolocation_zip_code_prefix",
        F.col("geolocation_lat").alias("geolocation_latitude"),
        F.col("geolocation_lng").alias("geolocation_longitude"),
        trim_spaces("geolocation_city").alias("geolocation_city"),
        clean_upper("geolocation_state").alias("geolocation_state"),
    )


def stg_orders(orders: DataFrame) -> DataFrame:
    return orders.select(
        "order_id",
        "customer_id",
        clean_lower("order_status").alias("order_status"),
        "order_purchase_timestamp",
        "order_approved_at",
        "order_delivered_carrier_date",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
    )


def stg_order_items(items: DataFrame) -> DataFrame:
    return items.select(
        text_key("order_id", "order_item_id").alias("order_item_key"),
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        "shipping_limit_date",
        "price",
        "freight_value",
    )


def stg_order_payments(payments: DataFrame) -> DataFrame:
    return payments.select(
        text_key("order_id", "payment_sequential").alias("order_payment_key"),
        "order_id",
        "payment_sequential",
        clean_lower("payment_type").alias("payment_type"),
        "payment_installments",
        "payment_value",
    )


def stg_order_reviews(reviews: DataFrame) -> DataFrame:
    return reviews.select(
        text_key("review_id", "order_id").alias("order_review_key"),
        "review_id",
        "order_id",
        "review_score",
        trim_spaces("review_comment_title").alias("review_comment_title"),
        trim_spaces("review_comment_message").alias("review_comment_message"),
        "review_creation_date",
        "review_answer_timestamp",
    )


def stg_products(products: DataFrame) -> DataFrame:
    return products.select(
        "product_id",
        clean_lower("product_category_name").alias("product_category_name"),
        F.col("product_name_lenght").alias("product_name_length"),
        F.col("product_description_lenght").alias("product_description_length"),
        "product_photos_qty",
        "product_weight_g",
        "product_length_cm",
        "product_height_cm",
        "product_width_cm",
    )


def stg_product_category_translation(translation: DataFrame) -> DataFrame:
    return translation.select(
        clean_lower("product_category_name").alias("product_category_name"),
        clean_lower("product_category_name_english").alias("product_category_name_english"),
    )


def stg_sellers(sellers: DataFrame) -> DataFrame:
    return sellers.select(
        "seller_id",
        "seller_zip_code_prefix",
        trim_spaces("seller_city").alias("seller_city"),
        clean_upper("seller_state").alias("seller_state"),
    )
