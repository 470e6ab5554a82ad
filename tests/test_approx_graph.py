"""Approximate aggregates stay within their error bounds of exact answers,
and connected components agree with a union-find over the same edges."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from emporium.operators import analytics as A
from emporium.operators import graph as G
from emporium.plans import catalog
from emporium.plans.models import ModelSet


@pytest.fixture(params=["odd", "sf01"])
def location(request):
    return request.getfixturevalue(request.param)


def test_approx_daily_distinct_customers(spark, location):
    m = ModelSet.from_location(spark, location)
    c = m.stg_customers.select("customer_id", "customer_unique_id")
    exact = (
        A.delivered_orders(m.stg_orders)
        .join(c, "customer_id", "left")
        .groupBy(F.col("order_purchase_timestamp").cast("date").alias("order_purchase_date"))
        .agg(F.count_distinct("customer_unique_id").alias("exact"))
    )
    approx = catalog.approx_daily_distinct_customers(spark, location)
    joined = exact.join(approx, exact["order_purchase_date"].eqNullSafe(approx["order_purchase_date"]), "full_outer")
    rows = joined.collect()
    assert len(rows) == exact.count() == approx.count()
    for r in rows:
        e, a = r["exact"], r["approx_customers"]
        assert e is not None and a is not None
        assert (a == e) if e <= 10 else abs(a - e) <= 0.05 * e


def test_approx_price_quantiles_rank_error(spark, location):
    m = ModelSet.from_location(spark, location)
    p = m.stg_products.select("product_id", "product_category_name")
    items = A.delivered_items(m.stg_order_items.where(F.col("price").isNotNull()), m.stg_orders).join(
        p, "product_id", "left"
    )
    prices = {}
    for r in items.select("product_category_name", "price").collect():
        prices.setdefault(r[0], []).append(r[1])
    got = {r["product_category_name"]: r for r in catalog.approx_price_quantiles_by_category(spark, location).collect()}
    assert set(got) == set(prices)
    for cat, values in prices.items():
        values.sort()
        n = len(values)
        assert got[cat]["item_count"] == n
        slack = max(1, math.floor(0.01 * n))
        for col, q in (("price_p50", 0.5), ("price_p90", 0.9)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got[cat][col]]
            assert ranks and min(abs(k - target) for k in ranks) <= slack, (cat, col)


def test_approx_top_sellers(spark, location):
    items = spark.read.parquet(f"{location}/order_items.parquet").where(F.col("seller_id").isNotNull())
    n = items.count()
    exact = {r[0]: r[1] for r in items.groupBy("seller_id").count().collect()}
    got = {r["seller_id"]: r for r in catalog.approx_top_sellers(spark, location).collect()}
    for seller, count in exact.items():
        if count >= 0.01 * n:
            assert seller in got
        if count < 0.005 * n:
            assert seller not in got
    for seller, r in got.items():
        assert abs(r["approx_items"] - exact[seller]) <= 0.001 * n
        assert math.isclose(r["share"], r["approx_items"] / n)


def test_exact_percentiles_are_nearest_rank(spark, location):
    m = ModelSet.from_location(spark, location)
    c = m.stg_customers.select("customer_id", "customer_state")
    d = A.delivered_orders(m.stg_orders).where(F.col("delivery_days").isNotNull()).join(c, "customer_id", "left")
    days = {}
    for r in d.select("customer_state", "delivery_days").collect():
        days.setdefault(r[0], []).append(r[1])
    got = {r["customer_state"]: r for r in catalog.delivery_time_percentiles_by_state(spark, location).collect()}
    assert set(got) == set(days)
    for state, values in days.items():
        values.sort()
        n = len(values)
        assert got[state]["order_count"] == n
        assert got[state]["p50_days"] == values[math.ceil(0.5 * n) - 1]
        assert got[state]["p90_days"] == values[math.ceil(0.9 * n) - 1]


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for person, seller in edges:
        a, b = find(("person", person)), find(("seller", seller))
        if a != b:
            parent[a] = b
    groups = {}
    for node in list(parent):
        groups.setdefault(find(node), []).append(node)
    out = {}
    for members in groups.values():
        smallest = min(n[1] for n in members if n[0] == "seller")
        for node in members:
            out[node] = smallest
    return out


def test_components_match_union_find(spark, location):
    m = ModelSet.from_location(spark, location)
    # Edges straight from the tables, kept only when order and customer record
    # exist and the item names a seller (who need not be in the seller table).
    orders = {r[0]: r[1] for r in m.stg_orders.select("order_id", "customer_id").collect()}
    persons = {r[0]: r[1] for r in m.stg_customers.select("customer_id", "customer_unique_id").collect()}
    edges = set()
    for order_id, seller_id in m.stg_order_items.select("order_id", "seller_id").collect():
        if seller_id is not None and order_id in orders and orders[order_id] in persons:
            person = persons[orders[order_id]]
            if person is not None:
                edges.add((person, seller_id))
    want = _union_find(edges)
    got = {(r["node_type"], r["node_id"]): r["component_id"] for r in catalog.customer_seller_components(spark, location).collect()}
    assert got == want


def test_components_on_a_chain(spark, monkeypatch):
    rounds = []
    monkeypatch.setattr(G, "store", lambda df, name, keep=G.store: rounds.append(name) or keep(df, name))
    chain = [(i, i + 1) for i in range(1000)] + [(2000, 2001), (3000, 3000), (None, 1)]
    got = {r["node"]: r["component"] for r in G.connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(1001)}, 2000: 2000, 2001: 2000, 3000: 3000}
    assert rounds.count("links") <= 15


def test_rounds_of_few_links_make_few_files(spark, monkeypatch):
    stored = []
    monkeypatch.setattr(G, "store", lambda df, name, keep=G.store: stored.append((name, keep(df, name))) or stored[-1][1])
    settings = {"spark.sql.shuffle.partitions": "60", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        pairs = spark.createDataFrame([(2 * i, 2 * i + 1) for i in range(300)], "a long, b long")
        got = {r["node"]: r["component"] for r in G.connected_components(pairs).collect()}
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert got == {i: i - i % 2 for i in range(600)}
    files = [len(df.inputFiles()) for name, df in stored if name == "links"]
    assert files and max(files) <= spark.sparkContext.defaultParallelism


def test_components_keep_sellers_without_a_seller_record(spark):
    items = spark.createDataFrame([("o1", "s2"), ("o1", "s1"), ("o2", "s9"), ("o3", None), ("gone", "s1")], "order_id string, seller_id string")
    orders = spark.createDataFrame([("o1", "c1"), ("o2", "c2"), ("o3", "c1")], "order_id string, customer_id string")
    customers = spark.createDataFrame([("c1", "p1"), ("c2", "p2")], "customer_id string, customer_unique_id string")
    got = {tuple(r) for r in G.customer_seller_components(items, orders, customers).collect()}
    assert got == {("person", "p1", "s1"), ("seller", "s1", "s1"), ("seller", "s2", "s1"), ("person", "p2", "s9"), ("seller", "s9", "s9")}
