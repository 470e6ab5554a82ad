"""Streaming application and deduplication of the orders change feed.

The replica is a table of versions.  It starts with the snapshot, whose versions are
older than any change, and every micro-batch appends the latest versions that it
brought, deletions included.  Readers take the newest version of each order.  So a
version that arrives after a newer one, or after the order's deletion, has no effect,
and neither has a batch that is repeated after a failure.  Progress lives in the
stream checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.operators.changes import latest_versions
from emporium.schemas import ORDER_CHANGES_SCHEMA, ORDER_COLUMN_NAMES
from emporium.sources.publish import current_run, publish


def append_versions(versions: DataFrame, root: str) -> None:
    versions.select(*ORDER_CHANGES_SCHEMA.names).write.mode("append").parquet(f"{root}/versions")


def start_replica(spark: SparkSession, orders: DataFrame, root: str) -> None:
    """Write the snapshot that changes apply to, unless that is done.  A snapshot
    that was cut off is written again, which readers don't notice."""
    if current_run(spark, root) is None:
        unsynced = orders.withColumn("is_deleted", F.lit(False)).withColumn("synced_at", F.lit(None).cast("timestamp_ntz"))
        append_versions(unsynced, root)
        publish(spark, root, "versions", "snapshot")


def current_replica(spark: SparkSession, root: str) -> DataFrame:
    versions = spark.read.schema(ORDER_CHANGES_SCHEMA).parquet(f"{root}/versions")
    return latest_versions(versions).where("NOT is_deleted").select(*ORDER_COLUMN_NAMES)


def start_apply_order_changes(
    spark: SparkSession,
    orders: DataFrame,
    changes_path: str,
    root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
):
    """Start the stream that keeps the replica under ``root``."""
    start_replica(spark, orders, root)
    reader = spark.readStream.schema(ORDER_CHANGES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return (
        reader.parquet(changes_path)
        .writeStream.foreachBatch(lambda batch, _: append_versions(latest_versions(batch), root))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def start_dedup_order_changes(
    spark: SparkSession, changes_path: str, output: str, checkpoint: str, max_files_per_trigger: int | None = None
):
    """Start the stream appending each distinct change row once to ``output``.

    Seen rows are kept in the stream's state store (all ten columns, nulls
    equal), so copies arriving in any later batch or after a restart are
    dropped; the file sink's own log makes the append exactly-once."""
    reader = spark.readStream.schema(ORDER_CHANGES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(changes_path)
    return (
        stream.dropDuplicates()
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
