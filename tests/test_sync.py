"""Keeping replicas and marts current, on hand-worked rows and against full builds."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from emporium.operators import changes as C
from emporium.plans.models import MARTS, ModelSet
from emporium.plans.pipeline import build_marts
from emporium.plans.replicas import read_replica, start_replicas, sync_replicas, versions_schema
from emporium.sources.publish import current_run
from tests.compare import normalized, spark_rows


def day(n: int) -> dt.datetime:
    return dt.datetime(2018, 12, n)


def payment(order, number, value, synced, deleted=False):
    return (order, number, "boleto", 1, None if value is None else D(value), synced, deleted)


#: Changes made up for the test, each with what it says about the key (order, number).
FEED = [
    payment("o1", 1, "10.00", day(3)), payment("o1", 1, "9.00", day(2)),  # the later one wins
    payment("o1", 2, "5.00", day(4)), payment("o1", 2, None, day(4), True),  # deleted on a tie
    payment("o2", 1, None, day(2), True), payment("o2", 1, "7.00", day(1)),  # late news of a deleted row
    payment("o3", 1, None, day(1)),  # a new row without an amount
    payment("o9", 1, None, day(1), True),  # a deletion of what was never there
]
START = [payment("o1", 1, "1.00", None), payment("o1", 2, "2.00", None), payment("o2", 1, "3.00", None), payment("o2", 2, "4.00", None)]
EXPECTED = [("o1", 1, D("10.00"), day(3)), ("o2", 2, D("4.00"), None), ("o3", 1, None, day(1))]


@pytest.mark.parametrize("batches", [[FEED], [[c] for c in FEED], [[c] for c in reversed(FEED)], [FEED, FEED[:3], FEED + FEED]])
def test_replicas_do_not_depend_on_arrival(spark, scratch_dir, batches):
    frame = lambda rows: spark.createDataFrame(rows, versions_schema("order_payments"))
    start_replicas(spark, scratch_dir, {"order_payments": frame(START).drop("is_deleted")})
    for batch in batches:
        sync_replicas(spark, scratch_dir, {"order_payments": frame(batch)})
    replica = read_replica(spark, scratch_dir, "order_payments")
    rows = replica.select("order_id", "payment_sequential", "payment_value", "synced_at")
    assert sorted(map(tuple, rows.collect())) == EXPECTED
    assert set(replica.columns) == set(versions_schema("order_payments").names) - {"is_deleted"}


def test_failed_sync_keeps_replicas(spark, scratch_dir):
    frame = spark.createDataFrame(START, versions_schema("order_payments"))
    start_replicas(spark, scratch_dir, {"order_payments": frame.drop("is_deleted")})
    broken = frame.withColumn("payment_value", F.raise_error(F.lit("made up for the test")).cast("decimal(12,2)"))
    with pytest.raises(Exception, match="made up for the test"):
        sync_replicas(spark, scratch_dir, {"order_payments": broken})
    assert read_replica(spark, scratch_dir, "order_payments").count() == len(START)


def assert_marts_equal_full_build(spark, raw, changes, root):
    updated = ModelSet({**raw, "market_orders": C.apply_order_changes(raw["market_orders"], changes)})
    run = current_run(spark, root)
    for name in MARTS:
        assert normalized(spark_rows(spark.read.parquet(f"{run}/{name}.parquet")), 7) == normalized(spark_rows(updated.model(name)), 7), name
    orders = spark.read.parquet(f"{run}/market_orders.parquet")
    assert normalized(spark_rows(orders)) == normalized(spark_rows(updated.raw["market_orders"]))
