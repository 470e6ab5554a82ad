"""Streaming jobs: any batching, arrival order and restart gives the batch result."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from emporium.operators import changes as C
from emporium.schemas import ORDER_CHANGES_SCHEMA, ORDERS
from emporium.sources import read_order_changes, read_source
from emporium.streaming import aggregates as SA
from emporium.streaming import order_changes as SO
from tests.compare import normalized, spark_rows


def land_in_chunks(df, folder: str, chunks: int, seed: int) -> list[str]:
    """Write ``df`` as ``chunks`` files in a shuffled order, one sub-folder each,
    so a stream can be fed chunk by chunk."""
    shuffled = df.withColumn("_chunk", (F.rand(seed) * chunks).cast("int"))
    paths = []
    for i in range(chunks):
        path = f"{folder}/chunk={i:03d}"
        shuffled.where(F.col("_chunk") == i).drop("_chunk").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _stage(src: str, landing: str, upto: int):
    """Expose the first ``upto`` chunks to the stream's landing folder."""
    os.makedirs(landing, exist_ok=True)
    for i in range(upto):
        name = f"part-{i:03d}"
        target = f"{landing}/{name}.parquet"
        if not os.path.exists(target):
            files = [f for f in os.listdir(f"{src}/chunk={i:03d}") if f.endswith(".parquet")]
            os.symlink(f"{src}/chunk={i:03d}/{files[0]}", target)


def _same(a, b):
    assert normalized(spark_rows(a)) == normalized(spark_rows(b))


@pytest.fixture(params=["odd", "sf01"])
def location(request):
    return request.getfixturevalue(request.param)


def test_stream_apply_order_changes_with_restarts(spark, location, scratch_dir):
    orders = read_source(spark, location, "market_orders")
    feed = read_order_changes(spark, location)
    land_in_chunks(feed, f"{scratch_dir}/chunks", 6, seed=3)
    landing, state, cp = f"{scratch_dir}/landing", f"{scratch_dir}/state", f"{scratch_dir}/cp"
    for upto in (2, 5, 6):
        _stage(f"{scratch_dir}/chunks", landing, upto)
        q = SO.start_apply_order_changes(spark, orders, landing, state, cp, max_files_per_trigger=1)
        q.awaitTermination()
    _same(SO.current_replica(spark, state), C.apply_order_changes(orders, feed))


def test_stream_apply_ignores_late_older_versions(spark, scratch_dir):
    import datetime as dt

    t = dt.datetime(2018, 12, 1)
    orders = spark.createDataFrame([("o1", "c1", "shipped", t, None, None, None, None)], ORDERS.schema)
    newer = [("o1", "c1", "delivered", t, None, None, None, None, False, t + dt.timedelta(days=2)),
             ("o2", "c2", "created", t, None, None, None, None, True, t + dt.timedelta(days=3))]
    older = [("o1", "c1", "invoiced", t, None, None, None, None, False, t + dt.timedelta(days=1)),
             ("o2", "c2", "created", t, None, None, None, None, False, t + dt.timedelta(days=1)),
             ("o1", "c1", "delivered", t, None, None, None, None, False, t + dt.timedelta(days=2))]
    landing = f"{scratch_dir}/landing"
    spark.createDataFrame(newer, ORDER_CHANGES_SCHEMA).coalesce(1).write.parquet(f"{landing}/a")
    state, cp = f"{scratch_dir}/state", f"{scratch_dir}/cp"
    SO.start_apply_order_changes(spark, orders, f"{landing}/*", state, cp).awaitTermination()
    spark.createDataFrame(older, ORDER_CHANGES_SCHEMA).coalesce(1).write.parquet(f"{landing}/b")
    SO.start_apply_order_changes(spark, orders, f"{landing}/*", state, cp).awaitTermination()
    rows = [(r["order_id"], r["order_status"]) for r in SO.current_replica(spark, state).collect()]
    assert rows == [("o1", "delivered")]


def test_stream_dedup_order_changes(spark, location, scratch_dir):
    feed = read_order_changes(spark, location)
    doubled = feed.unionByName(feed.sample(fraction=0.3, seed=5))
    land_in_chunks(doubled, f"{scratch_dir}/chunks", 5, seed=9)
    landing, out, cp = f"{scratch_dir}/landing", f"{scratch_dir}/out", f"{scratch_dir}/cp"
    for upto in (3, 5):
        _stage(f"{scratch_dir}/chunks", landing, upto)
        SO.start_dedup_order_changes(spark, landing, out, cp, max_files_per_trigger=2).awaitTermination()
    _same(spark.read.schema(ORDER_CHANGES_SCHEMA).parquet(out), feed.distinct())


def test_stream_hourly_order_counts(spark, location, scratch_dir):
    orders = read_source(spark, location, "market_orders")
    land_in_chunks(orders, f"{scratch_dir}/chunks", 4, seed=1)
    landing, root, cp = f"{scratch_dir}/landing", f"{scratch_dir}/table", f"{scratch_dir}/cp"
    for upto in (1, 4):
        _stage(f"{scratch_dir}/chunks", landing, upto)
        SA.start_hourly_order_counts(spark, landing, root, cp, max_files_per_trigger=1).awaitTermination()
    got = SA.read_hourly_order_counts(spark, root)
    brute = (
        orders.where(F.col("order_purchase_timestamp").isNotNull())
        .groupBy(F.date_trunc("hour", "order_purchase_timestamp").cast("timestamp_ntz").alias("window_start"))
        .agg(
            F.count(F.lit(1)).alias("order_count"),
            F.count_if(F.lower(F.trim("order_status")) == "delivered").alias("delivered_count"),
        )
    )
    _same(got, brute)


def test_stream_low_review_alerts(spark, location, scratch_dir):
    reviews = read_source(spark, location, "order_reviews")
    items = read_source(spark, location, "order_items")
    land_in_chunks(reviews, f"{scratch_dir}/chunks", 3, seed=2)
    landing, root, cp = f"{scratch_dir}/landing", f"{scratch_dir}/table", f"{scratch_dir}/cp"
    for upto in (2, 3):
        _stage(f"{scratch_dir}/chunks", landing, upto)
        SA.start_low_review_alerts(spark, landing, items, root, cp, max_files_per_trigger=1).awaitTermination()
    _same(SA.read_low_review_alerts(spark, root), SA.low_review_alerts(reviews, items))


def test_replayed_batch_changes_nothing(spark, odd, scratch_dir):
    """A snapshot or batch applied twice (as after a crash before the stream commits
    it) leaves the same replica as applying it once."""
    orders = read_source(spark, odd, "market_orders")
    feed = read_order_changes(spark, odd)
    SO.start_replica(spark, orders, scratch_dir)
    SO.start_replica(spark, orders, scratch_dir)
    first, second = feed.randomSplit([0.5, 0.5], seed=4)
    for batch in (first, second, second, first):
        SO.append_versions(batch, scratch_dir)
    _same(SO.current_replica(spark, scratch_dir), C.apply_order_changes(orders, feed))
