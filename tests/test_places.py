"""Distances and nearest sellers, on places made up for the tests."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from emporium.operators.analytics import haversine_km
from emporium.operators.proximity import nearest_places


def km(a, b):
    (lat1, lng1), (lat2, lng2) = (tuple(map(math.radians, p)) for p in (a, b))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lng2 - lng1) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


def test_distance_needs_both_places(spark):
    rows = [(1, 0.0, 0.0, 0.0, 90.0), (2, None, 0.0, 0.0, 90.0), (3, 0.0, 0.0, 0.0, None), (4, 0.0, 0.0, 0.0, 180.0), (5, -23.5, -46.6, -23.5, -46.6)]
    places = spark.createDataFrame(rows, "id int, a double, b double, c double, d double")
    got = dict(places.select("id", haversine_km(*map(F.col, "abcd"))).collect())
    assert got[2] is None and got[3] is None and got[5] == 0
    assert got[1] == pytest.approx(math.pi * 6371 / 2) and got[4] == pytest.approx(math.pi * 6371)


def test_nearest_place_equals_a_full_search(spark):
    """Crowded and lonely places, both poles, and either side of the date line."""
    rnd = random.Random(5)
    city = [(-23.5 + rnd.gauss(0, 0.05), -46.6 + rnd.gauss(0, 0.05)) for _ in range(150)]
    world = [(rnd.uniform(-90, 90), rnd.uniform(-180, 180)) for _ in range(60)]
    edges = [(90.0, 0.0), (-90.0, 10.0), (0.0, 179.99), (0.0, -179.99), (0.0, 0.0), (23.5, 133.4)]
    offered = {"dense": city[:100], "sparse": world[:8], "one": [(0.0, 180.0)]}
    wanted = [(g, *p) for g in [*offered, "none"] for p in city[90:] + world + edges]
    columns = "category string, latitude double, longitude double"
    found = nearest_places(
        spark.createDataFrame(wanted, columns), spark.createDataFrame([(g, *p) for g, ps in offered.items() for p in ps], columns), "category"
    ).collect()
    assert len(found) == len(wanted)
    for row in found:
        here = row["latitude"], row["longitude"]
        if row["category"] == "none":
            assert row["nearest_km"] is None
        else:
            assert row["nearest_km"] == pytest.approx(min(km(here, p) for p in offered[row["category"]]), abs=1e-3)


def test_places_of_sellers_are_not_sent_whole_to_every_task(spark, capsys):
    """Their cells are many times as many rows as there are places, which Spark's
    own estimate does not show."""
    places = spark.range(500).selectExpr("id % 7 AS category", "double(id % 90) AS latitude", "double(id % 180) AS longitude")
    nearest_places(places, places, "category").explain()
    plan = capsys.readouterr().out
    assert plan.count("SortMergeJoin [category") >= 2
