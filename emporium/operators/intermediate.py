"""Intermediate models: enrichment joins and per-order rollups.

Join order is chosen for the cluster, not copied from the SQL text:

* orders meet customers first (both keyed per order), so the widest table,
  order items, is shuffled only once — on ``order_id`` — and the per-order
  item rollup then groups on the partitioning that join already produced;
* rollups of items, payments and reviews are aggregated *before* they meet
  the orders, so one order's items, payments and reviews never multiply;
* product and seller lookups are plain left joins; Spark broadcasts them
  when their measured size is under the broadcast threshold and falls back
  to a shuffle join (with adaptive skew splitting for hot sellers) when not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.functions import calendar_days, is_late_delivery

LIFECYCLE = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)

ITEM_MEASURES = (
    "item_count",
    "distinct_product_count",
    "distinct_seller_count",
    "total_product_value",
    "total_freight_value",
    "total_order_item_value",
)
PAYMENT_MEASURES = (
    "payment_record_count",
    "payment_type_count",
    "max_payment_installments",
    "total_payment_value",
)
REVIEW_MEASURES = (
    "review_count",
    "average_review_score",
    "minimum_review_score",
    "maximum_review_score",
    "latest_review_date",
    "latest_review_answer_timestamp",
)


def int_products_enriched(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Cleaned products with the English category, ``'unknown'`` when the
    category is null, untranslated or translated to null.

    Inputs are the staging models.  Translation keys that collide after
    cleaning multiply the product, exactly as an equi-join does."""
    t = translation.select(
        F.col("product_category_name").alias("_category"),
        F.col("product_category_name_english").alias("_english"),
    )
    joined = products.join(t, products["product_category_name"] == t["_category"], "left")
    return joined.select(
        "product_id",
        "product_category_name",
        F.coalesce(F.col("_english"), F.lit("unknown")).alias("product_category_name_english"),
        "product_name_length",
        "product_description_length",
        "product_photos_qty",
        "product_weight_g",
        "product_length_cm",
        "product_height_cm",
        "product_width_cm",
    )


def orders_with_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Cleaned orders with their customer record's person, city and state."""
    c = customers.select("customer_id", "customer_unique_id", "customer_city", "customer_state")
    return orders.join(c, "customer_id", "left")


def int_order_items_enriched(
    items: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    products_enriched: DataFrame,
    sellers: DataFrame,
) -> DataFrame:
    """One row per staged item with its order, customer, category and seller
    attributes, and ``total_item_value`` = price + freight (null if either is)."""
    p = products_enriched.select("product_id", "product_category_name", "product_category_name_english")
    s = sellers.select("seller_id", "seller_city", "seller_state")
    oc = orders_with_customers(orders, customers)
    joined = items.join(p, "product_id", "left").join(s, "seller_id", "left").join(oc, "order_id", "left")
    return joined.select(
        "order_item_key",
        "order_id",
        "order_item_id",
        "customer_id",
        "customer_unique_id",
        "customer_city",
        "customer_state",
        "product_id",
        "product_category_name",
        "product_category_name_english",
        "seller_id",
        "seller_city",
        "seller_state",
        "order_status",
        *LIFECYCLE,
        "shipping_limit_date",
        "price",
        "freight_value",
        (F.col("price") + F.col("freight_value")).alias("total_item_value"),
    )


def items_with_product_rows(items: DataFrame, products_enriched: DataFrame) -> DataFrame:
    """Staged items repeated once per matching enriched product row, with
    ``total_item_value``: the rows of the enriched items whenever orders,
    customers and sellers are unique on their keys."""
    p = products_enriched.select("product_id")
    return items.join(p, "product_id", "left").select(
        "order_id",
        "product_id",
        "seller_id",
        "price",
        "freight_value",
        (F.col("price") + F.col("freight_value")).alias("total_item_value"),
    )


def int_order_items_aggregated(items_enriched: DataFrame) -> DataFrame:
    """Per order: item rows, distinct products and sellers, summed money.  Sets
    count the distinct ones, as several distinct counts would multiply the rows."""
    return items_enriched.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("item_count"),
        F.size(F.collect_set("product_id")).cast("long").alias("distinct_product_count"),
        F.size(F.collect_set("seller_id")).cast("long").alias("distinct_seller_count"),
        F.sum("price").alias("total_product_value"),
        F.sum("freight_value").alias("total_freight_value"),
        F.sum("total_item_value").alias("total_order_item_value"),
    )


def int_order_payments_aggregated(payments: DataFrame) -> DataFrame:
    """Per order: payment rows, distinct cleaned types, largest installment
    count and total paid (negatives included)."""
    return payments.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("payment_record_count"),
        F.count_distinct("payment_type").alias("payment_type_count"),
        F.max("payment_installments").alias("max_payment_installments"),
        F.sum("payment_value").alias("total_payment_value"),
    )


def int_order_reviews_aggregated(reviews: DataFrame) -> DataFrame:
    """Per order: review rows and score statistics; the two "latest" maxima
    are independent and may come from different reviews."""
    return reviews.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("review_count"),
        F.avg("review_score").alias("average_review_score"),
        F.min("review_score").alias("minimum_review_score"),
        F.max("review_score").alias("maximum_review_score"),
        F.max("review_creation_date").alias("latest_review_date"),
        F.max("review_answer_timestamp").alias("latest_review_answer_timestamp"),
    )


def order_delivery_measures() -> list:
    """The purchase date and the three delivery measures of an order row."""
    return [
        F.col("order_purchase_timestamp").cast("date").alias("order_purchase_date"),
        calendar_days("order_purchase_timestamp", "order_delivered_customer_date").alias("delivery_days"),
        calendar_days("order_estimated_delivery_date", "order_delivered_customer_date").alias(
            "delivery_delay_days"
        ),
        is_late_delivery("order_delivered_customer_date", "order_estimated_delivery_date").alias(
            "is_late_delivery"
        ),
    ]


def int_orders_enriched(
    orders: DataFrame,
    customers: DataFrame,
    item_agg: DataFrame,
    payment_agg: DataFrame,
    review_agg: DataFrame,
) -> DataFrame:
    """One row per order: customer attributes, delivery measures, item and
    payment rollups (0 when missing) and review rollups (null when missing)."""
    oc = orders_with_customers(orders, customers)
    joined = (
        oc.join(item_agg, "order_id", "left")
        .join(payment_agg, "order_id", "left")
        .join(review_agg, "order_id", "left")
    )
    purchase_date, delivery_days, delay_days, late = order_delivery_measures()
    return joined.select(
        "order_id",
        "customer_id",
        "customer_unique_id",
        "customer_city",
        "customer_state",
        "order_status",
        "order_purchase_timestamp",
        purchase_date,
        "order_approved_at",
        "order_delivered_carrier_date",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
        delivery_days,
        delay_days,
        late,
        *[F.coalesce(F.col(m), F.lit(0)).alias(m) for m in ITEM_MEASURES + PAYMENT_MEASURES],
        *REVIEW_MEASURES,
    )
