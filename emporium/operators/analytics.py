"""Analyses over the cleaned models: sellers, states, cohorts, payments,
categories, geography and review text.

Averages "over distinct orders" use two-level aggregation (first per group
and order, then per group) instead of windows, so a hot seller or state is
combined inside each task before the shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporium.functions import calendar_days, hours_between, is_delivered, is_late_delivery, month_start
from emporium.operators.sequences import ordered_scan
from emporium.schemas import ORDER_STATUSES

EARTH_RADIUS_KM = 6371.0


def _ratio(num: Column, den: Column) -> Column:
    return F.try_divide(num.cast("double"), den.cast("double"))


def delivered_orders(orders: DataFrame) -> DataFrame:
    """Staged orders whose cleaned status is ``delivered``, with their
    delivery measures."""
    return orders.where(is_delivered()).select(
        "order_id",
        "customer_id",
        "order_purchase_timestamp",
        calendar_days("order_purchase_timestamp", "order_delivered_customer_date").alias("delivery_days"),
        calendar_days("order_estimated_delivery_date", "order_delivered_customer_date").alias("delivery_delay_days"),
        is_late_delivery("order_delivered_customer_date", "order_estimated_delivery_date").alias("is_late_delivery"),
    )


def delivered_items(items: DataFrame, orders: DataFrame, customers: DataFrame | None = None,
                    customer_cols: tuple[str, ...] = ()) -> DataFrame:
    """Staged items whose order exists with status ``delivered``.

    Customer attributes, when asked for, are attached to the (smaller)
    orders before they meet the items, so item rows are shuffled once, on
    ``order_id``, rather than again on ``customer_id``."""
    d = delivered_orders(orders)
    if customers is not None:
        d = d.join(customers.select("customer_id", *customer_cols), "customer_id", "left")
    return items.join(d, "order_id", "inner")


def seller_performance(items: DataFrame, orders: DataFrame, review_agg: DataFrame) -> DataFrame:
    """Per seller: delivered items and orders, revenue, freight, late orders
    and the mean of its orders' average review scores."""
    reviews = review_agg.select("order_id", "average_review_score")
    per_order = (
        delivered_items(items.where(F.col("seller_id").isNotNull()), orders)
        .groupBy("seller_id", "order_id")
        .agg(
            F.count(F.lit(1)).alias("_items"),
            F.sum("price").alias("_revenue"),
            F.sum("freight_value").alias("_freight"),
            F.max("is_late_delivery").alias("_late"),
        )
        .join(reviews, "order_id", "left")
    )
    return per_order.groupBy("seller_id").agg(
        F.sum("_items").alias("item_count"),
        F.count(F.lit(1)).alias("order_count"),
        F.sum("_revenue").cast("decimal(22,2)").alias("item_revenue"),
        F.sum("_freight").cast("decimal(22,2)").alias("freight_value"),
        F.count_if(F.col("_late")).alias("late_order_count"),
        F.avg("average_review_score").alias("average_review_score"),
    )


def delivery_performance_by_state(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Delivered orders, late orders and rate, mean delivery days and delay
    per customer state."""
    c = customers.select("customer_id", "customer_state")
    d = delivered_orders(orders).join(c, "customer_id", "left")
    late = F.col("is_late_delivery")
    return d.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        F.count_if(late).alias("late_orders"),
        _ratio(F.count_if(late), F.count(late)).alias("late_rate"),
        F.avg("delivery_days").alias("average_delivery_days"),
        F.avg("delivery_delay_days").alias("average_delay_days"),
    )


def monthly_cohort_retention(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Share of each monthly first-purchase cohort ordering k months later.

    Orders are reduced to distinct (person, month) pairs first, so the
    per-person window holds at most one row per month however active the
    person is."""
    c = customers.select("customer_id", "customer_unique_id")
    active = (
        orders.where(F.col("order_purchase_timestamp").isNotNull())
        .join(c, "customer_id", "inner")
        .where(F.col("customer_unique_id").isNotNull())
        .select("customer_unique_id", month_start("order_purchase_timestamp").alias("month"))
        .distinct()
    )
    cohort = F.min("month").over(Window.partitionBy("customer_unique_id"))
    offsets = active.select(
        cohort.alias("cohort_month"),
        F.months_between("month", cohort).cast("int").alias("month_offset"),
    )
    counts = offsets.groupBy("cohort_month", "month_offset").agg(F.count(F.lit(1)).alias("active_customers"))
    size = F.max(F.when(F.col("month_offset") == 0, F.col("active_customers"))).over(
        Window.partitionBy("cohort_month")
    )
    return counts.select(
        "cohort_month",
        "month_offset",
        "active_customers",
        size.alias("cohort_size"),
        _ratio(F.col("active_customers"), size).alias("retention"),
    )


def payment_type_mix(payments: DataFrame) -> DataFrame:
    """Records, orders, value, value share and mean installments per
    cleaned payment type."""
    per_type = payments.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("payment_count"),
        F.count_distinct("order_id").alias("order_count"),
        F.sum("payment_value").alias("total_value"),
        F.avg("payment_installments").alias("average_installments"),
    )
    # One row per payment type is left here, so a window over all of them is small.
    everything = F.sum("total_value").over(Window.partitionBy())
    return per_type.select(
        "payment_type",
        "payment_count",
        "order_count",
        "total_value",
        _ratio(F.col("total_value"), everything).alias("value_share"),
        "average_installments",
    )


def category_review_scores(items: DataFrame, products_enriched: DataFrame, review_agg: DataFrame) -> DataFrame:
    """Reviewed orders, mean order score and share of poor scores per
    English category; an order counts once per category it contains."""
    p = products_enriched.select("product_id", "product_category_name_english")
    order_categories = items.join(p, "product_id", "left").select("order_id", "product_category_name_english").distinct()
    scored = review_agg.where(F.col("average_review_score").isNotNull()).select("order_id", "average_review_score")
    joined = order_categories.join(scored, "order_id", "inner")
    return joined.groupBy("product_category_name_english").agg(
        F.count(F.lit(1)).alias("reviewed_orders"),
        F.avg("average_review_score").alias("average_score"),
        F.avg(F.when(F.col("average_review_score") <= 2, F.lit(1.0)).otherwise(F.lit(0.0))).alias("low_score_share"),
    )


def daily_sales_rolling_7d(daily: DataFrame) -> DataFrame:
    """Each day's revenue and orders with trailing seven-day totals.

    Each day contributes to itself and the six following days; grouping by
    that target day gives the trailing sums without a single-partition
    window over all days."""
    days = daily.where(F.col("order_purchase_date").isNotNull()).select(
        "order_purchase_date", "total_revenue", "order_count"
    )
    spread = days.select(
        "order_purchase_date",
        F.explode(F.sequence(F.lit(0), F.lit(6))).alias("_lag"),
        F.col("total_revenue").alias("_revenue"),
        F.col("order_count").alias("_orders"),
    ).select(
        F.date_add("order_purchase_date", F.col("_lag")).alias("order_purchase_date"), "_revenue", "_orders"
    )
    trailing = spread.groupBy("order_purchase_date").agg(
        F.sum("_revenue").cast("decimal(38,2)").alias("revenue_7d"),
        F.sum("_orders").alias("order_count_7d"),
    )
    return days.join(trailing, "order_purchase_date", "inner").select(
        "order_purchase_date", "total_revenue", "order_count", "revenue_7d", "order_count_7d"
    )


def top_k_per_group(
    df: DataFrame, group: list[str], order: list[Column], k: int, rank_name: str = "rank", spread: int = 32,
    spread_key: str | None = None,
) -> DataFrame:
    """The first ``k`` rows of each group by ``order``, with their 1-based rank.

    Rows are first ranked within (group, hash bucket of ``spread_key``) and
    cut to ``k`` there, so one group holding most rows is split over
    ``spread`` tasks; the final ranking sees at most ``k * spread`` rows per
    group."""
    if spread_key is not None and spread > 1:
        bucket = F.pmod(F.hash(F.col(spread_key)), F.lit(spread))
        local = Window.partitionBy(*group, bucket).orderBy(*order)
        df = df.withColumn("_local_rank", F.row_number().over(local)).where(F.col("_local_rank") <= k).drop(
            "_local_rank"
        )
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w).cast("int")).where(F.col(rank_name) <= k)


def top_products_per_category(items: DataFrame, orders: DataFrame, products: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` products with the highest delivered item revenue in each
    cleaned category (null category included), ties by product id."""
    p = products.select("product_id", "product_category_name")
    per_product = (
        delivered_items(items.where(F.col("product_id").isNotNull()), orders)
        .groupBy("product_id")
        .agg(F.sum("price").alias("revenue"), F.count(F.lit(1)).alias("item_count"))
        .join(p, "product_id", "left")
    )
    ranked = top_k_per_group(
        per_product,
        ["product_category_name"],
        [F.col("revenue").desc_nulls_last(), F.col("product_id").asc()],
        k,
        spread_key="product_id",
    )
    return ranked.select("product_category_name", "rank", "product_id", "revenue", "item_count")


def customer_order_sequence(fct: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Each person's orders in purchase order with order number, days since
    the previous order and running delivered revenue.

    Uses a range-partitioned ordered scan instead of a per-person window, so
    a person with a large share of all orders is spread over several tasks."""
    orders = fct.where(
        F.col("customer_unique_id").isNotNull() & F.col("order_purchase_timestamp").isNotNull()
    ).select(
        "order_id",
        "customer_unique_id",
        "order_purchase_timestamp",
        "order_purchase_date",
        # Running sums are kept in exact cents as a long.
        (F.when(is_delivered(), F.col("total_payment_value")).otherwise(F.lit(0)) * 100).cast("long").alias("_cents"),
    )
    scanned = ordered_scan(
        orders,
        "customer_unique_id",
        ["order_purchase_timestamp", "order_id"],
        prev_cols=["order_purchase_date"],
        sum_col="_cents",
        num_partitions=num_partitions,
    )
    return scanned.select(
        "order_id",
        "customer_unique_id",
        F.col("_seq").cast("int").alias("order_number"),
        F.datediff(F.col("order_purchase_date"), F.col("_prev_order_purchase_date")).alias("days_since_previous_order"),
        (F.col("_run").cast("decimal(38,0)") / F.lit(100)).cast("decimal(32,2)").alias("cumulative_delivered_revenue"),
    )


def zip_code_centroids(geolocation: DataFrame) -> DataFrame:
    """Mean coordinate, reading count and most frequent state per zip prefix."""
    readings = geolocation.where(
        F.col("geolocation_zip_code_prefix").isNotNull()
        & F.col("geolocation_latitude").isNotNull()
        & F.col("geolocation_longitude").isNotNull()
    )
    per_state = readings.groupBy("geolocation_zip_code_prefix", "geolocation_state").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("geolocation_latitude").alias("_lat"),
        F.sum("geolocation_longitude").alias("_lng"),
    )
    state_known = F.col("geolocation_state").isNotNull()
    return per_state.groupBy(F.col("geolocation_zip_code_prefix").alias("zip_code_prefix")).agg(
        (F.sum("_lat") / F.sum("_n")).alias("latitude"),
        (F.sum("_lng") / F.sum("_n")).alias("longitude"),
        F.sum("_n").alias("reading_count"),
        F.min_by(
            F.when(state_known, F.col("geolocation_state")),
            F.when(state_known, F.struct((-F.col("_n")).alias("n"), F.col("geolocation_state").alias("s"))),
        ).alias("state"),
    )


def haversine_km(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """Great-circle distance on a sphere of radius 6371 km; null if a coordinate is."""
    rad = math.pi / 180.0
    dlat = (lat2 - lat1) * rad
    dlng = (lng2 - lng1) * rad
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(lat1 * rad) * F.cos(lat2 * rad) * F.pow(F.sin(dlng / 2), 2)
    # Rounding may carry it past 1.  ``least`` would turn an unknown distance into 1.
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(F.when(a > 1, F.lit(1.0)).otherwise(a)))


def seller_customer_distance(
    items: DataFrame, orders: DataFrame, customers: DataFrame, sellers: DataFrame, centroids: DataFrame
) -> DataFrame:
    """Seller-to-customer distance of every delivered item, with its freight.

    Orders get their customer's coordinate and sellers theirs before either
    meets the items, so item rows are shuffled once, on ``order_id``."""
    cen = centroids.select("zip_code_prefix", "latitude", "longitude")
    c = customers.select("customer_id", F.col("customer_zip_code_prefix").alias("zip_code_prefix")).join(
        cen, "zip_code_prefix", "left"
    ).select("customer_id", F.col("latitude").alias("_c_lat"), F.col("longitude").alias("_c_lng"))
    s = sellers.select("seller_id", F.col("seller_zip_code_prefix").alias("zip_code_prefix")).join(
        cen, "zip_code_prefix", "left"
    ).select("seller_id", F.col("latitude").alias("_s_lat"), F.col("longitude").alias("_s_lng"))
    d = delivered_items(items, orders, c, ("_c_lat", "_c_lng")).join(s, "seller_id", "left")
    return d.select(
        "order_id",
        "order_item_id",
        haversine_km(F.col("_s_lat"), F.col("_s_lng"), F.col("_c_lat"), F.col("_c_lng")).alias("distance_km"),
        "freight_value",
        "price",
    )


def order_status_funnel(orders: DataFrame) -> DataFrame:
    """Orders per purchase month, one column per accepted status plus other."""
    status = F.col("order_status")
    listed = status.isin(list(ORDER_STATUSES))
    return (
        orders.where(F.col("order_purchase_timestamp").isNotNull())
        .groupBy(month_start("order_purchase_timestamp").alias("month"))
        .agg(
            *[F.count_if(status == F.lit(s)).alias(s) for s in ORDER_STATUSES],
            F.count_if(status.isNull() | ~listed).alias("other"),
            F.count(F.lit(1)).alias("total"),
        )
    )


def state_flow_matrix(items: DataFrame, orders: DataFrame, customers: DataFrame, sellers: DataFrame) -> DataFrame:
    """Delivered item flows from seller state to customer state."""
    s = sellers.select("seller_id", "seller_state")
    per_order = (
        delivered_items(items, orders, customers, ("customer_state",))
        .join(s, "seller_id", "left")
        .groupBy("seller_state", "customer_state", "order_id")
        .agg(
            F.count(F.lit(1)).alias("_items"),
            F.sum(F.col("price") + F.col("freight_value")).alias("_value"),
            F.first("delivery_days").alias("_days"),
        )
    )
    return per_order.groupBy("seller_state", "customer_state").agg(
        F.sum("_items").alias("item_count"),
        F.count(F.lit(1)).alias("order_count"),
        F.sum("_value").cast("decimal(23,2)").alias("item_value"),
        F.avg("_days").alias("average_delivery_days"),
    )


def review_response_times(reviews: DataFrame) -> DataFrame:
    """Review counts and hours to answer per review score."""
    answered = F.col("review_creation_date").isNotNull() & F.col("review_answer_timestamp").isNotNull()
    hours = hours_between("review_creation_date", "review_answer_timestamp")
    return reviews.groupBy("review_score").agg(
        F.count(F.lit(1)).alias("review_count"),
        F.count_if(answered).alias("answered_count"),
        F.avg(hours).alias("average_hours_to_answer"),
        F.max(hours).alias("max_hours_to_answer"),
    )


def category_pairs_in_orders(items: DataFrame, products: DataFrame) -> DataFrame:
    """Pairs of categories bought in the same order, with counts and lift.

    Orders are first collapsed to their distinct category sets and counted,
    so the pairs are expanded once per distinct set (weighted by its order
    count) rather than once per order."""
    p = products.select("product_id", "product_category_name").where(F.col("product_category_name").isNotNull())
    order_cats = items.join(p, "product_id", "inner").select("order_id", "product_category_name").distinct()
    sets = (
        order_cats.groupBy("order_id")
        .agg(F.array_sort(F.collect_list("product_category_name")).alias("cats"))
        .groupBy("cats")
        .agg(F.count(F.lit(1)).alias("orders"))
    )
    singles = sets.select(F.explode("cats").alias("category"), "orders").groupBy("category").agg(
        F.sum("orders").alias("category_orders")
    )
    total = sets.agg(F.sum("orders").alias("_n"))
    pairs = (
        sets.select(F.posexplode("cats").alias("_i", "category_a"), "cats", "orders")
        .select("category_a", F.explode(F.slice("cats", F.col("_i") + 2, F.size("cats"))).alias("category_b"), "orders")
        .groupBy("category_a", "category_b")
        .agg(F.sum("orders").alias("pair_orders"))
    )
    a = singles.select(F.col("category").alias("category_a"), F.col("category_orders").alias("orders_a"))
    b = singles.select(F.col("category").alias("category_b"), F.col("category_orders").alias("orders_b"))
    joined = pairs.join(a, "category_a").join(b, "category_b").crossJoin(F.broadcast(total))  # one row
    return joined.select(
        "category_a",
        "category_b",
        "pair_orders",
        "orders_a",
        "orders_b",
        # As doubles: the products of counts outgrow 64 bits.
        _ratio(
            F.col("pair_orders").cast("double") * F.col("_n"), F.col("orders_a").cast("double") * F.col("orders_b")
        ).alias("lift"),
    )


def freight_share_by_state(items: DataFrame, orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Share of freight in delivered item value per customer state."""
    d = delivered_items(
        items.where(F.col("price").isNotNull() & F.col("freight_value").isNotNull()),
        orders,
        customers,
        ("customer_state",),
    )
    agg = d.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("item_count"),
        F.sum("price").alias("total_price"),
        F.sum("freight_value").alias("total_freight"),
    )
    return agg.select(
        "customer_state",
        "item_count",
        "total_price",
        "total_freight",
        _ratio(F.col("total_freight"), F.col("total_price") + F.col("total_freight")).alias("freight_share"),
    )


def seller_monthly_rank(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Each seller's delivered revenue per month, its dense rank in the
    month, and its revenue in its previous active month."""
    per_month = (
        delivered_items(items.where(F.col("seller_id").isNotNull()), orders)
        .where(F.col("order_purchase_timestamp").isNotNull())
        .groupBy(month_start("order_purchase_timestamp").alias("month"), "seller_id")
        .agg(F.sum("price").alias("revenue"))
    )
    in_month = Window.partitionBy("month").orderBy(F.col("revenue").desc_nulls_last())
    by_seller = Window.partitionBy("seller_id").orderBy("month")
    return per_month.select(
        "month",
        "seller_id",
        "revenue",
        F.dense_rank().over(in_month).cast("int").alias("revenue_rank"),
        F.lag("revenue").over(by_seller).alias("previous_revenue"),
    )


def delivery_time_percentiles_by_state(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Exact nearest-rank median and 90th percentile of delivery days per
    customer state.  ``percentile_disc`` keeps a count per distinct value,
    and delivery days take few distinct values, so even a huge state needs
    little memory and combines across tasks."""
    c = customers.select("customer_id", "customer_state")
    d = delivered_orders(orders).where(F.col("delivery_days").isNotNull()).join(c, "customer_id", "left")
    return d.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY delivery_days)").cast("int").alias("p50_days"),
        F.expr("percentile_disc(0.9) WITHIN GROUP (ORDER BY delivery_days)").cast("int").alias("p90_days"),
    )


def order_lifecycle_durations(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Where delivery time is spent: mean hours from purchase to approval,
    approval to carrier hand-over and hand-over to the customer, per purchase
    month and customer state, over delivered orders (each mean over orders
    with both timestamps; negative spans from inconsistent timestamps kept)."""
    c = customers.select("customer_id", "customer_state")
    d = (
        orders.where(is_delivered() & F.col("order_purchase_timestamp").isNotNull())
        .join(c, "customer_id", "left")
    )
    return d.groupBy(month_start("order_purchase_timestamp").alias("month"), "customer_state").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.avg(hours_between("order_purchase_timestamp", "order_approved_at")).alias("approval_hours"),
        F.avg(hours_between("order_approved_at", "order_delivered_carrier_date")).alias("handover_hours"),
        F.avg(hours_between("order_delivered_carrier_date", "order_delivered_customer_date")).alias("transit_hours"),
        F.avg(hours_between("order_purchase_timestamp", "order_delivered_customer_date")).alias("total_hours"),
    )


def seller_shipping_compliance(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Per seller and purchase month: delivered items, and the share handed to
    the carrier by the item's shipping limit (over items where both times
    are known)."""
    o = orders.where(is_delivered() & F.col("order_purchase_timestamp").isNotNull()).select(
        "order_id", "order_purchase_timestamp", F.col("order_delivered_carrier_date").alias("_handover")
    )
    d = items.where(F.col("seller_id").isNotNull()).join(o, "order_id", "inner")
    known = F.col("_handover").isNotNull() & F.col("shipping_limit_date").isNotNull()
    on_time = known & (F.col("_handover") <= F.col("shipping_limit_date"))
    return d.groupBy(month_start("order_purchase_timestamp").alias("month"), "seller_id").agg(
        F.count(F.lit(1)).alias("item_count"),
        F.count_if(known).alias("items_with_times"),
        F.count_if(on_time).alias("handed_over_on_time"),
        _ratio(F.count_if(on_time), F.count_if(known)).alias("on_time_share"),
    )


def repeat_purchase_interval(fct: DataFrame) -> DataFrame:
    """Days between a person's consecutive orders, per cohort (the month of
    the person's first order): repeat orders, and the nearest-rank median,
    90th percentile and mean of the days since the previous order."""
    seq = customer_order_sequence(fct)
    first = (
        fct.where(F.col("customer_unique_id").isNotNull() & F.col("order_purchase_timestamp").isNotNull())
        .groupBy("customer_unique_id")
        .agg(month_start(F.min("order_purchase_date")).alias("cohort_month"))
    )
    repeats = seq.where(F.col("order_number") > 1).join(first, "customer_unique_id", "inner")
    return repeats.groupBy("cohort_month").agg(
        F.count(F.lit(1)).alias("repeat_orders"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY days_since_previous_order)").cast("int").alias("p50_days"),
        F.expr("percentile_disc(0.9) WITHIN GROUP (ORDER BY days_since_previous_order)").cast("int").alias("p90_days"),
        F.avg("days_since_previous_order").alias("average_days"),
    )


def seller_review_trend(items: DataFrame, orders: DataFrame, review_agg: DataFrame) -> DataFrame:
    """Per seller and purchase month: delivered orders with a review, their
    mean order review score and the share of poor ones (mean 2 or less), to
    spot sellers whose customers are getting less satisfied.  Each order
    counts once per seller."""
    o = orders.where(is_delivered() & F.col("order_purchase_timestamp").isNotNull()).select(
        "order_id", month_start("order_purchase_timestamp").alias("month")
    )
    scored = review_agg.where(F.col("average_review_score").isNotNull()).select("order_id", "average_review_score")
    seller_orders = items.where(F.col("seller_id").isNotNull()).select("seller_id", "order_id").distinct()
    joined = seller_orders.join(o, "order_id", "inner").join(scored, "order_id", "inner")
    return joined.groupBy("seller_id", "month").agg(
        F.count(F.lit(1)).alias("reviewed_orders"),
        F.avg("average_review_score").alias("average_score"),
        F.avg(F.when(F.col("average_review_score") <= 2, F.lit(1.0)).otherwise(F.lit(0.0))).alias("poor_share"),
    )
