"""Nearest sellers, without comparing every customer with every seller.

Places are points on the unit sphere, sorted into cubic cells of several sizes.
One seller stands for each cell.  The nearest of those that share a cell with a
customer gives a first distance, and no seller that is farther away can be the
nearest.  Only the sellers in cells that reach within it are compared, few
wherever sellers are dense, and the result is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.operators.analytics import EARTH_RADIUS_KM, delivered_items, haversine_km
from emporium.session import store

#: Sides of the cells, in earth radii; one cell of the last size holds the sphere.
SIDES = [4.0**k / 10_000 for k in range(9)]


def _on_sphere(latitude: str, longitude: str) -> dict[str, Column]:
    """Coordinates from 0 to 2, in earth radii."""
    lat, lng = F.radians(latitude), F.radians(longitude)
    return {"x": F.cos(lat) * F.cos(lng) + 1, "y": F.cos(lat) * F.sin(lng) + 1, "z": F.sin(lat) + 1}


def _cell(coordinate: Column, side: Column) -> Column:
    return F.floor(coordinate / side).cast("int")


def _in_cells(places: DataFrame, latitude: str, longitude: str) -> DataFrame:
    """Each place once for each size of cell."""
    sizes = F.array(*[F.struct(F.lit(i).alias("size"), F.lit(s).alias("side")) for i, s in enumerate(SIDES)])
    cells = {axis: _cell(c, F.col("side")) for axis, c in _on_sphere(latitude, longitude).items()}
    return places.select("*", F.inline(sizes)).withColumns(cells).drop("side")


def _reached(places: DataFrame, latitude: str, longitude: str, km: str) -> DataFrame:
    """Each place once for each cell that reaches within ``km`` of it.  The cells
    are of the smallest size that is no smaller than this distance, so that there
    are two along each axis at most."""
    # A little more, as distances are rounded.
    radius = F.col(km) / EARTH_RADIUS_KM * (1 + 1e-9) + 1e-9
    size = F.lit(len(SIDES) - 1)
    for i in reversed(range(len(SIDES) - 1)):
        size = F.when(radius <= SIDES[i], F.lit(i)).otherwise(size)
    cells = places.withColumns({"_radius": radius, "size": size})
    side = F.element_at(F.array(*map(F.lit, SIDES)), F.col("size") + 1)
    for axis, c in _on_sphere(latitude, longitude).items():
        first, last = _cell(c - F.col("_radius"), side), _cell(c + F.col("_radius"), side)
        cells = cells.withColumn(axis, F.explode(F.sequence(first, last)))
    return cells.drop("_radius", km)


def nearest_places(wanted: DataFrame, offered: DataFrame, group: str) -> DataFrame:
    """Add ``nearest_km`` to ``wanted``: the great-circle distance from its
    ``latitude`` and ``longitude`` to the nearest row of ``offered`` with the same
    ``group``; null without one.  Rows of both should be distinct places."""
    cell, place = [group, "size", "x", "y", "z"], [group, "latitude", "longitude"]
    here = wanted.select(place).distinct()
    there = _in_cells(
        offered.select(group, F.col("latitude").alias("_lat"), F.col("longitude").alias("_lng")).distinct(), "_lat", "_lng"
    )
    distance = haversine_km(F.col("_lat"), F.col("_lng"), F.col("latitude"), F.col("longitude"))
    # Spark takes tables of cells for as small as the places that they are made
    # from, and would send them whole to every task.
    one_each = there.groupBy(cell).agg(F.min(F.struct("_lat", "_lng")).alias("_one")).select(*cell, "_one.*").hint("merge")
    bound = _in_cells(here, "latitude", "longitude").join(one_each, cell).groupBy(place).agg(F.min(distance).alias("_km"))
    reached = _reached(bound, "latitude", "longitude", "_km")
    nearest = reached.join(there.hint("merge"), cell).groupBy(place).agg(F.min(distance).alias("nearest_km"))
    return wanted.join(nearest, place, "left")


def nearest_seller_distance(
    items: DataFrame, orders: DataFrame, customers: DataFrame, products: DataFrame, sellers: DataFrame, centroids: DataFrame
) -> DataFrame:
    """Per category and customer zip prefix: delivered items, the distance to the
    nearest seller of the category, and the mean distance to the sellers that the
    items came from.  Prefixes without a coordinate are left out.

    Items are counted by category and pair of prefixes first; what follows grows
    with the number of prefixes, not of items."""
    category = products.where(F.col("product_category_name").isNotNull()).select("product_id", "product_category_name")
    sold = (
        delivered_items(items.select("order_id", "product_id", "seller_id"), orders, customers, ("customer_zip_code_prefix",))
        .join(category, "product_id")
        .join(sellers.select("seller_id", "seller_zip_code_prefix"), "seller_id", "left")
        .groupBy("product_category_name", "customer_zip_code_prefix", "seller_zip_code_prefix")
        .agg(F.count(F.lit(1)).alias("items"))
    )
    buyers = centroids.select(F.col("zip_code_prefix").alias("customer_zip_code_prefix"), "latitude", "longitude")
    senders = centroids.select(
        F.col("zip_code_prefix").alias("seller_zip_code_prefix"), F.col("latitude").alias("_lat"), F.col("longitude").alias("_lng")
    )
    flows = store(sold.join(buyers, "customer_zip_code_prefix", "left").join(senders, "seller_zip_code_prefix", "left"), "zip-flows")

    own = haversine_km(F.col("_lat"), F.col("_lng"), F.col("latitude"), F.col("longitude"))
    located = F.col("_lat").isNotNull()
    per_place = (
        flows.where(F.col("latitude").isNotNull())
        .groupBy("product_category_name", "customer_zip_code_prefix", "latitude", "longitude")
        .agg(
            F.sum("items").alias("item_count"),
            F.try_divide(F.sum(F.when(located, own * F.col("items"))), F.sum(F.when(located, F.col("items")))).alias("_mean"),
        )
    )
    offered = flows.where(located).select("product_category_name", F.col("_lat").alias("latitude"), F.col("_lng").alias("longitude"))
    found = nearest_places(per_place, offered, "product_category_name")
    # A mean of equal distances may round to less than one of them.
    mean = F.when(F.col("_mean").isNotNull(), F.greatest("_mean", "nearest_km"))
    return found.select(
        "product_category_name",
        "customer_zip_code_prefix",
        "item_count",
        F.col("nearest_km").alias("nearest_seller_km"),
        mean.alias("average_seller_km"),
    )
