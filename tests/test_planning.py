"""Backlog, demand forecast and city sales on hand-worked rows made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from emporium.operators import planning as N
from emporium.plans import catalog
from emporium.plans.models import ModelSet
from emporium.schemas import ORDERS


def at(day: int | None, hour: int = 12):
    return None if day is None else dt.datetime(2018, 3, 1, hour) + dt.timedelta(days=day - 1)


def test_daily_order_backlog(spark):
    # status, purchase, hand-over to the carrier, delivery and estimate, as days of March
    orders = [
        ("delivered", 1, 2, 4, 3),  # open on 1-3, in transit on 2-3, never overdue: it arrives the day after the estimate
        ("delivered", 1, 1, 6, 2),  # open on 1-5, in transit from the start, overdue from 3
        ("delivered", 2, 3, 2, 9),  # delivered on the day of its purchase
        ("delivered", 2, 3, 1, 1),  # delivered before its purchase
        ("delivered", 2, None, None, None),  # delivered at an unknown time: left out
        ("shipped", 5, 1, None, 1),  # handed over and due before its purchase: all three from 5 on
        ("created", 8, None, None, None),  # open on the last day
        ("canceled", 12, None, None, None),
        (None, 12, None, None, None),
        ("created", None, None, None, None),
    ]
    rows = [(f"o{i}", "c", status, at(p, 23), None, at(c), at(d, 1), at(e, 0)) for i, (status, p, c, d, e) in enumerate(orders)]
    staged = spark.createDataFrame(rows, ORDERS.schema)
    got = {r["day"].day: tuple(r[1:]) for r in N.daily_order_backlog(staged).collect()}
    assert got == {1: (2, 1, 0), 2: (2, 2, 0), 3: (2, 2, 1), 4: (1, 1, 1), 5: (2, 2, 2), 6: (1, 1, 1), 7: (1, 1, 1), 8: (2, 1, 1)}
    assert N.daily_order_backlog(staged.limit(0)).count() == 0


FIRST = dt.date(2018, 7, 2)


def weekly(spark, rows):
    rows = [(c, FIRST + dt.timedelta(days=7 * w), n) for c, w, n in rows]
    return spark.createDataFrame(rows, "product_category_name string, week_start date, items long")


def test_forecast_follows_trend_and_shares(spark):
    """Demand grows by 4 a week, a quarter of it in one category; what comes later
    must not matter."""
    past = [(c, w, k * (100 + w)) for w in range(-80, 0) for c, k in (("toys", 1), ("books", 3))]
    demand = weekly(spark, [*past, ("toys", 3, 10_000), ("new", 1, 5), ("old", -80, 0)])
    got = {(r[0], (r[1] - FIRST).days // 7): r[2] for r in N.demand_forecast(demand, FIRST).collect()}
    assert set(got) == {(c, w) for c in ("toys", "books", "old") for w in range(13)}
    for w in range(13):
        assert got["toys", w] == pytest.approx(100 + w) and got["books", w] == pytest.approx(3 * (100 + w))
        assert got["old", w] == 0


def test_forecast_of_little_history(spark):
    one = N.demand_forecast(weekly(spark, [("toys", -1, 6)]), FIRST, weeks=2).collect()
    assert [r["predicted_items"] for r in one] == [6.0, 6.0]
    assert N.demand_forecast(weekly(spark, [("toys", 0, 6)]), FIRST).count() == 0
    falling = N.demand_forecast(weekly(spark, [("toys", w, -w) for w in range(-9, 0)]), FIRST).collect()
    assert all(r["predicted_items"] >= 0 for r in falling)


@pytest.mark.parametrize("location_name", ["sf01", "odd"])
def test_forecast_beats_the_mean(spark, request, location_name):
    """Over 13 weeks that the forecast has not seen, its error is at most three
    quarters of what the mean of all earlier weeks gives."""
    location = request.getfixturevalue(location_name)
    m = ModelSet.from_location(spark, location)
    demand = N.weekly_demand(m.stg_order_items, m.stg_orders, m.stg_products).toPandas()
    past, later = demand[demand.week_start < FIRST], demand[(demand.week_start >= FIRST) & (demand.week_start < FIRST + dt.timedelta(weeks=13))]
    weeks = (past.week_start.max() - past.week_start.min()).days // 7 + 1
    mean = 13 * past.groupby("product_category_name")["items"].sum() / weeks
    actual = later.groupby("product_category_name")["items"].sum().reindex(mean.index).fillna(0)
    forecast = catalog.category_demand_forecast(spark, location).toPandas().groupby("product_category_name").predicted_items.sum()
    assert (forecast - actual).abs().sum() <= 0.75 * (mean - actual).abs().sum()
