"""Approximate aggregates: mergeable sketches that Spark combines inside
each task and across tasks, so memory per group stays fixed however large
the group grows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.operators.analytics import delivered_items, delivered_orders

#: log2 of the HLL sketch size: about 0.4% standard error.  Small groups are
#: kept as exact coupon lists by the sketch, so counts up to a few hundred
#: are exact.
HLL_LG_K = 16

#: ``percentile_approx`` accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_daily_distinct_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Estimated distinct persons with a delivered order per purchase day."""
    c = customers.select("customer_id", "customer_unique_id")
    d = delivered_orders(orders).join(c, "customer_id", "left")
    sketches = d.groupBy(F.col("order_purchase_timestamp").cast("date").alias("order_purchase_date")).agg(
        F.hll_sketch_agg("customer_unique_id", HLL_LG_K).alias("_sketch")
    )
    return sketches.select("order_purchase_date", F.hll_sketch_estimate("_sketch").alias("approx_customers"))


def approx_price_quantiles_by_category(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Approximate median and 90th-percentile delivered item price per
    cleaned category, from a mergeable quantile summary."""
    p = products.select("product_id", "product_category_name")
    d = delivered_items(items.where(F.col("price").isNotNull()), orders).join(p, "product_id", "left")
    q = F.percentile_approx("price", [0.5, 0.9], QUANTILE_ACCURACY)
    agg = d.groupBy("product_category_name").agg(F.count(F.lit(1)).alias("item_count"), q.alias("_q"))
    return agg.select(
        "product_category_name",
        "item_count",
        F.col("_q")[0].cast("decimal(12,2)").alias("price_p50"),
        F.col("_q")[1].cast("decimal(12,2)").alias("price_p90"),
    )


def approx_top_sellers(items: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Sellers carrying at least ``min_share`` of all items with a seller.

    Per-seller counts are combined inside each task before the shuffle (one
    pass over the items, memory bounded by the sellers a task sees), and the
    total comes from the same pass; sellers under half the threshold are
    never returned."""
    counted = items.where(F.col("seller_id").isNotNull()).groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("approx_items")
    )
    total = counted.agg(F.sum("approx_items").alias("_n")).withColumn("_one", F.lit(1))
    joined = counted.withColumn("_one", F.lit(1)).join(total, "_one")
    return joined.where(F.col("approx_items") >= F.lit(min_share) * F.col("_n")).select(
        "seller_id", "approx_items", (F.col("approx_items") / F.col("_n")).alias("share")
    )
