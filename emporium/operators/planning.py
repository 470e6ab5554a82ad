"""Planning ahead: the backlog of open orders, and expected demand."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Statuses of orders that are on their way to the customer, or have arrived.
FULFILLED = ("approved", "created", "delivered", "invoiced", "processing", "shipped")


def daily_order_backlog(orders: DataFrame) -> DataFrame:
    """Orders open at the end of each calendar day, those in transit and those
    overdue, from the first to the last purchase date; ``orders`` is the staging
    model.

    An order is open from its purchase date to the day before its delivery.  It adds
    one to each count on the first day that it is part of it, and takes one away on
    the day of its delivery.  Only these events are summed by day, whatever the time
    an order stays open, and the running totals over the calendar are the counts."""
    date = lambda c: F.col(c).cast("date")
    delivered = date("order_delivered_customer_date")
    kept = orders.where(
        F.col("order_purchase_timestamp").isNotNull()
        & F.col("order_status").isin(*FULFILLED)
        & ((F.col("order_status") != "delivered") | delivered.isNotNull())
    ).select(
        date("order_purchase_timestamp").alias("purchased"),
        delivered.alias("delivered"),
        date("order_delivered_carrier_date").alias("shipped"),
        F.date_add(date("order_estimated_delivery_date"), 1).alias("late"),
    )
    starts = [F.when(F.col(c).isNotNull(), F.greatest("purchased", c)) for c in ("purchased", "shipped", "late")]
    names = ["open_orders", "in_transit_orders", "overdue_orders"]
    counts = [(s.isNotNull() & (F.col("delivered").isNull() | (s < F.col("delivered")))).cast("long") for s in starts]

    def event(day: Column, values: list[Column]) -> Column:
        return F.struct(day.alias("day"), *[v.alias(n) for v, n in zip(values, names)])

    none = F.lit(0).cast("long")
    events = [event(s, [c if i == k else none for k in range(3)]) for i, (s, c) in enumerate(zip(starts, counts))]
    events.append(event(F.col("delivered"), [-c for c in counts]))
    changes = kept.select(F.explode(F.array(*events)).alias("e")).select("e.*").where("day IS NOT NULL")
    by_day = changes.groupBy("day").agg(*[F.sum(n).alias(n) for n in names])
    days = kept.agg(F.min("purchased").alias("a"), F.max("purchased").alias("b")).where("a IS NOT NULL")
    calendar = days.select(F.explode(F.sequence("a", "b")).alias("day"))
    # One row for each day of the calendar, so a single ordered window is small.
    until = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return calendar.join(by_day, "day", "left").select("day", *[F.sum(F.coalesce(n, none)).over(until).alias(n) for n in names])


#: Weeks that tell a category's share of all demand.
SHARE_WEEKS = 26
#: How much of last year's departure from the trend is expected again.  One year
#: does not tell a season from chance.
SEASON_WEIGHT = 0.5


def weekly_demand(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """``product_category_name``, ``week_start`` (a Monday) and ``items`` ordered,
    from the staging models; items without a category or purchase time are left out."""
    week = F.trunc(F.col("order_purchase_timestamp").cast("date"), "week")
    return (
        items.join(orders.where("order_purchase_timestamp IS NOT NULL").select("order_id", week.alias("week_start")), "order_id")
        .join(products.where("product_category_name IS NOT NULL").select("product_id", "product_category_name"), "product_id")
        .groupBy("product_category_name", "week_start")
        .agg(F.count(F.lit(1)).alias("items"))
    )


def demand_forecast(weekly: DataFrame, first_week: dt.date, weeks: int = 13) -> DataFrame:
    """``predicted_items`` for each category and each of ``weeks`` weeks from
    ``first_week``, a Monday; demand from then on is not looked at.

    All categories together follow a straight line, fitted to the weeks before, and
    half of the season by which demand departed from that line a year earlier.  A
    category gets the share that it had in the last half year."""
    start = F.lit(first_week)
    past = weekly.where(F.col("week_start") < start)
    span = past.agg(F.min("week_start").alias("a"), F.max("week_start").alias("b")).where("a IS NOT NULL")
    calendar = span.select(F.explode(F.expr("sequence(a, b, interval 7 days)")).alias("week_start"))
    totals = calendar.join(past.groupBy("week_start").agg(F.sum("items").alias("n")), "week_start", "left")
    number = (F.datediff("week_start", start) / 7).alias("week")
    totals = totals.select(number, F.coalesce("n", F.lit(0)).alias("n"))
    slope = F.coalesce(F.regr_slope("n", "week"), F.lit(0.0))
    line = totals.agg(slope.alias("slope"), (F.avg("n") - slope * F.avg("week")).alias("level"), F.collect_list(F.struct("week", "n")).alias("weeks"))

    trend = lambda week: F.greatest(F.col("level") + F.col("slope") * week, F.lit(0.0))
    ahead = line.select("*", F.explode(F.sequence(F.lit(0), F.lit(weeks - 1))).alias("ahead"))
    around = F.filter("weeks", lambda w: F.abs(w["week"] - F.col("ahead") + 52) <= 2)
    total = lambda value: F.aggregate(around, F.lit(0.0), lambda sum_, w: sum_ + value(w))
    expected = total(lambda w: trend(w["week"]))
    season = F.when(expected > 0, F.least(total(lambda w: w["n"]) / expected, F.lit(2.0))).otherwise(1.0)
    level = trend(F.col("ahead")) * (1 + SEASON_WEIGHT * (season - 1))
    levels = ahead.select(F.date_add(start, F.col("ahead") * 7).alias("week_start"), level.alias("total"))

    recent = F.sum(F.when(F.datediff(start, "week_start") <= 7 * SHARE_WEEKS, F.col("items")).otherwise(0))
    shares = past.groupBy("product_category_name").agg(recent.alias("recent"))
    shares = shares.withColumn("all", F.sum("recent").over(Window.partitionBy()))  # one row for each category
    ahead = F.explode(F.transform(F.sequence(F.lit(0), F.lit(weeks - 1)), lambda i: F.date_add(start, i * 7)))
    return (
        shares.select("product_category_name", F.coalesce(F.try_divide("recent", "all"), F.lit(0.0)).alias("share"), ahead.alias("week_start"))
        .join(levels, "week_start")
        .select("product_category_name", "week_start", (F.col("share") * F.col("total")).alias("predicted_items"))
    )
