"""Payments split among the items they paid for."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Whole cents of one order; the product of two still fits a decimal exactly.
CENTS = "decimal(18,0)"


def _cents(amount: Column) -> Column:
    return (amount * 100).cast(CENTS)


def allocate_payments_to_items(items: DataFrame, payments: DataFrame) -> DataFrame:
    """What each item's share of its order's payments is, to the cent.

    Shares follow price plus freight (missing or negative sums count as 0; if all
    are 0, the shares are equal).  Each is rounded down, and the cents that this
    leaves go to the items that lost most by it, so the shares of an order add up
    to its payments exactly.  An order without items keeps its total in one row
    without an item number.

    Everything about an order happens in one window over its items, which follows
    from the shuffle of the join.  An order has few items, so no window grows.
    """
    totals = (
        payments.groupBy("order_id")
        .agg(F.sum("payment_value").alias("_total"))
        .where(F.col("_total").isNotNull())
        .select("order_id", _cents(F.col("_total")).alias("_total"))
    )
    worth = F.coalesce("price", F.lit(0)) + F.coalesce("freight_value", F.lit(0))
    weighed = items.select("order_id", "order_item_id", _cents(F.greatest(worth, F.lit(0))).alias("_weight"))
    order = Window.partitionBy("order_id")
    joined = totals.join(weighed, "order_id", "left").withColumn("_all", F.sum("_weight").over(order))
    equal = F.coalesce(F.col("_all"), F.lit(0)) == 0
    parts = joined.select(
        "order_id",
        "order_item_id",
        "_total",
        F.when(equal, F.lit(1)).otherwise(F.col("_weight")).cast(CENTS).alias("_weight"),
        F.when(equal, F.count(F.lit(1)).over(order)).otherwise(F.col("_all")).cast(CENTS).alias("_all"),
    )
    exact = F.col("_total") * F.col("_weight")
    lost = parts.withColumn("_lost", F.pmod(exact, F.col("_all")))
    down = lost.withColumn("_cents", F.expr("(_total * _weight - _lost) div _all"))
    most_lost = order.orderBy(F.col("_lost").desc(), "order_item_id")
    left = F.col("_total") - F.sum("_cents").over(order)
    cents = F.col("_cents") + (F.row_number().over(most_lost) <= left).cast("long")
    return down.select(
        "order_id", "order_item_id", (cents.cast(CENTS) * F.lit(Decimal("0.01"))).cast("decimal(22,2)").alias("paid_amount")
    )
