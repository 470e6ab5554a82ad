"""Streaming aggregates: hourly order counts and poor-review alerts.

Neither uses a watermark, because no late row may be dropped: window state
is kept in the checkpointed state store (one small row per hour, or per day
and seller).  Each micro-batch appends the groups it changed, with its number, to a
plain table, and readers take the latest row of each group.  So a batch costs what
it touches, and one that is repeated after a failure changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.functions import clean_lower
from emporium.schemas import ORDER_REVIEWS, ORDERS
from emporium.session import store


def hourly_order_counts(orders: DataFrame) -> DataFrame:
    """Orders and delivered orders per purchase hour (batch or stream)."""
    return (
        orders.where(F.col("order_purchase_timestamp").isNotNull())
        .groupBy(F.window("order_purchase_timestamp", "1 hour").alias("w"))
        .agg(
            F.count(F.lit(1)).alias("order_count"),
            F.count_if(clean_lower("order_status") == "delivered").alias("delivered_count"),
        )
        .select(F.col("w.start").alias("window_start"), "order_count", "delivered_count")
    )


def order_sellers(items: DataFrame) -> DataFrame:
    """Distinct (order, seller) pairs with a seller."""
    return items.where(F.col("seller_id").isNotNull() & F.col("order_id").isNotNull()).select(
        "order_id", "seller_id"
    ).distinct()


def low_review_alerts(reviews: DataFrame, items: DataFrame) -> DataFrame:
    """Poor reviews (score 1 or 2) per review date and seller of the order."""
    return _count_poor(reviews, order_sellers(items))


def _count_poor(reviews: DataFrame, pairs: DataFrame) -> DataFrame:
    poor = reviews.where(F.col("review_score").isin(1, 2)).select(
        "order_id", F.col("review_creation_date").cast("date").alias("review_date")
    )
    return (
        poor.join(pairs, "order_id", "inner")
        .groupBy("review_date", "seller_id")
        .agg(F.count(F.lit(1)).alias("poor_reviews"))
    )


HOURLY_SCHEMA = "window_start timestamp_ntz, order_count bigint, delivered_count bigint"
ALERT_SCHEMA = "review_date date, seller_id string, poor_reviews bigint"


def _append_changed_groups(agg: DataFrame, table: str, checkpoint: str, schema: str):
    spark = agg.sparkSession
    spark.createDataFrame([], f"{schema}, batch_id bigint").write.mode("append").parquet(table)  # readable from the start

    def append(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(table)

    return (
        agg.writeStream.outputMode("update")
        .foreachBatch(append)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def _latest_groups(spark: SparkSession, table: str, schema: str, keys: list[str]) -> DataFrame:
    rows = spark.read.schema(f"{schema}, batch_id bigint").parquet(table)
    values = [c for c in rows.columns if c not in (*keys, "batch_id")]
    return rows.groupBy(*keys).agg(*[F.max_by(c, "batch_id").alias(c) for c in values])


def read_hourly_order_counts(spark: SparkSession, table: str) -> DataFrame:
    return _latest_groups(spark, table, HOURLY_SCHEMA, ["window_start"])


def read_low_review_alerts(spark: SparkSession, table: str) -> DataFrame:
    return _latest_groups(spark, table, ALERT_SCHEMA, ["review_date", "seller_id"])


def start_hourly_order_counts(
    spark: SparkSession,
    orders_path: str,
    table: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
):
    reader = spark.readStream.schema(ORDERS.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return _append_changed_groups(hourly_order_counts(reader.parquet(orders_path)), table, checkpoint, HOURLY_SCHEMA)


def start_low_review_alerts(
    spark: SparkSession,
    reviews_path: str,
    items: DataFrame,
    table: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
):
    reader = spark.readStream.schema(ORDER_REVIEWS.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    pairs = store(order_sellers(items), "order-sellers")  # once, not in every batch
    return _append_changed_groups(_count_poor(reader.parquet(reviews_path), pairs), table, checkpoint, ALERT_SCHEMA)
