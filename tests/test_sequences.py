"""The range-partitioned ordered scan equals a plain per-key window, also
when one key holds most rows and spans many partitions."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from emporium.operators.analytics import customer_order_sequence
from emporium.operators.sequences import ordered_scan
from emporium.plans.models import ModelSet
from tests.compare import normalized, spark_rows


def _window_version(df, key, order, prev, total):
    w = Window.partitionBy(key).orderBy(*order)
    return df.select(
        *df.columns,
        F.row_number().over(w).cast("long").alias("_seq"),
        F.lag(prev).over(w).alias(f"_prev_{prev}"),
        F.sum(F.coalesce(F.col(total), F.lit(0))).over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("long").alias("_run"),
    )


@pytest.mark.parametrize("partitions", [1, 7, 64])
def test_hot_key_spanning_partitions(spark, partitions):
    base = dt.datetime(2018, 1, 1)
    rows = [("hot", base + dt.timedelta(minutes=i), f"o{i:05d}", i % 7 - 2) for i in range(3000)]
    rows += [(f"k{i % 50}", base + dt.timedelta(hours=i), f"p{i:05d}", i % 5) for i in range(500)]
    rows += [("hot", base, "o00000x", None)]  # same time as the first hot row: ties break by id
    df = spark.createDataFrame(rows, "k string, t timestamp_ntz, id string, v long")
    got = ordered_scan(df, "k", ["t", "id"], prev_cols=["t"], sum_col="v", num_partitions=partitions)
    want = _window_version(df, "k", ["t", "id"], "t", "v")
    assert normalized(spark_rows(got.select(*want.columns))) == normalized(spark_rows(want))


@pytest.mark.parametrize("location_name", ["odd", "sf01"])
def test_customer_order_sequence_any_partitioning(spark, request, location_name):
    fct = ModelSet.from_location(spark, request.getfixturevalue(location_name)).fct_orders
    a = customer_order_sequence(fct, num_partitions=3)
    b = customer_order_sequence(fct, num_partitions=50)
    assert normalized(spark_rows(a)) == normalized(spark_rows(b))


def test_status_history_with_a_hot_order(spark):
    from emporium.operators.changes import order_status_history
    from emporium.schemas import ORDER_CHANGES_SCHEMA, ORDERS

    t = dt.datetime(2018, 12, 1)
    orders = spark.createDataFrame(
        [("hot", "c1", " Shipped", t, None, None, None, None), ("o2", "c2", "created", t, None, None, None, None)],
        ORDERS.schema,
    )
    statuses = ["shipped", "Shipped ", "delivered", "delivered", "returned", "delivered"]
    feed = [
        ("hot", "c1", statuses[i % 6], t, None, None, None, None, i % 11 == 10, t + dt.timedelta(minutes=i))
        for i in range(600)
    ]
    feed += [("o2", "c2", "approved", t, None, None, None, None, False, t + dt.timedelta(days=1))] * 3
    changes = spark.createDataFrame(feed, ORDER_CHANGES_SCHEMA)
    a = order_status_history(orders, changes, num_partitions=1)
    b = order_status_history(orders, changes, num_partitions=29)
    assert normalized(spark_rows(a)) == normalized(spark_rows(b))
    rows = sorted((r for r in a.collect() if r["order_id"] == "hot"), key=lambda r: (r["valid_from"] is not None, r["valid_from"]))
    assert rows[0]["valid_from"] is None and rows[0]["order_status"] == "shipped"
    for prev, cur in zip(rows, rows[1:]):
        assert prev["valid_to"] == cur["valid_from"]
        assert (prev["order_status"], prev["is_deleted"]) != (cur["order_status"], cur["is_deleted"])
    assert [r["is_current"] for r in rows] == [False] * (len(rows) - 1) + [True]
    o2 = [(r["order_status"], r["valid_from"] is None, r["is_current"]) for r in a.collect() if r["order_id"] == "o2"]
    assert sorted(o2) == [("approved", False, True), ("created", True, False)]
