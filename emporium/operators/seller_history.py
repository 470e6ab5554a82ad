"""What was known about a seller at the moment of each purchase.

Purchases, deliveries and reviews are events in a seller's history, and a
purchase sees the running sums of all events before it.  The sums run within one
day of a seller, on top of the totals of earlier days, so that even a seller with
a large share of all orders is spread over as many groups as there are days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporium.functions import is_late_delivery
from emporium.session import store

MEASURES = ("earlier_orders", "delivered_orders", "late_orders", "review_count", "score_sum")


def _seller_orders(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Each order once for each of its sellers."""
    pairs = items.where(F.col("seller_id").isNotNull()).select("order_id", "seller_id").distinct()
    late = is_late_delivery("order_delivered_customer_date", "order_estimated_delivery_date")
    return pairs.join(
        orders.select(
            "order_id",
            F.col("order_purchase_timestamp").alias("purchased"),
            F.col("order_delivered_customer_date").alias("delivered"),
            late.cast("long").alias("late"),
        ),
        "order_id",
    )


def _event(at: str, **measures) -> F.Column:
    """Something that happened to a seller, and what it adds to each measure."""
    values = [F.coalesce(measures.get(m, F.lit(0)).cast("long"), F.lit(0).cast("long")).alias(m) for m in MEASURES]
    return F.struct(F.col(at).alias("at"), *values)


def seller_record_at_purchase(items: DataFrame, orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per order with a purchase time and seller: the seller's other orders that
    were purchased, delivered, late and reviewed strictly before the purchase,
    and the mean of those reviews' scores."""
    one = F.lit(1)
    pairs = store(_seller_orders(items, orders), "seller-orders")
    scores = reviews.where(F.col("review_score").isNotNull() & F.col("review_answer_timestamp").isNotNull()).select(
        "order_id", F.col("review_answer_timestamp").alias("answered"), F.col("review_score").alias("score")
    )
    reviewed = pairs.join(scores, "order_id")

    happened = pairs.select(
        "seller_id",
        F.inline(F.array(
            _event("purchased", earlier_orders=one),
            _event("delivered", delivered_orders=one, late_orders=F.col("late")),
        )),
    ).unionByName(
        reviewed.select("seller_id", _event("answered", review_count=one, score_sum=F.col("score")).alias("e")).select("seller_id", "e.*")
    )
    events = happened.where(F.col("at").isNotNull()).withColumn("day", F.to_date("at"))

    # An order's own early events, such as a review dated before the purchase, don't count.
    own_reviews = (
        reviewed.where(F.col("answered") < F.col("purchased"))
        .groupBy("order_id", "seller_id")
        .agg(F.count(one).alias("review_count"), F.sum("score").alias("score_sum"))
    )
    early = F.coalesce(F.col("delivered") < F.col("purchased"), F.lit(False)).cast("long")
    own = {"earlier_orders": F.lit(0), "delivered_orders": early, "late_orders": early * F.coalesce("late", F.lit(0)),
           "review_count": F.col("review_count"), "score_sum": F.col("score_sum")}
    purchases = (
        pairs.where(F.col("purchased").isNotNull())
        .join(own_reviews, ["order_id", "seller_id"], "left")
        .select("seller_id", "order_id", F.col("purchased").alias("at"), F.to_date("purchased").alias("day"),
                *[F.coalesce(v.cast("long"), F.lit(0)).alias(f"own_{m}") for m, v in own.items()])
    )

    # At equal times a purchase comes before the events, so it sees earlier ones only.
    rows = purchases.unionByName(events, allowMissingColumns=True)
    so_far = (
        Window.partitionBy("seller_id", "day")
        .orderBy("at", F.col("order_id").isNull())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    within_day = rows.select("seller_id", "day", "order_id", *[f"own_{m}" for m in MEASURES],
                             *[F.coalesce(F.sum(m).over(so_far), F.lit(0)).alias(m) for m in MEASURES])
    days_before = Window.partitionBy("seller_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    daily = purchases.select("seller_id", "day").unionByName(
        events.select("seller_id", "day", *MEASURES), allowMissingColumns=True
    ).groupBy("seller_id", "day").agg(*[F.sum(m).alias(m) for m in MEASURES])
    before = daily.select("seller_id", "day", *[F.coalesce(F.sum(m).over(days_before), F.lit(0)).alias(f"before_{m}") for m in MEASURES])

    known = within_day.where(F.col("order_id").isNotNull()).join(before, ["seller_id", "day"]).select(
        "order_id", "seller_id", *[(F.col(m) + F.col(f"before_{m}") - F.col(f"own_{m}")).alias(m) for m in MEASURES]
    )
    mean = F.try_divide(F.col("score_sum").cast("double"), F.col("review_count").cast("double"))
    return known.select("order_id", "seller_id", *MEASURES[:4], mean.alias("average_review_score"))
