"""Replicas of source tables, kept up to date from their change feeds.

A replica is one table of the newest known version of every key.  Deleted keys
stay in it as versions of their own, in a partition that readers skip, so that a
change which arrives after the deletion, but happened before it, does not bring
the row back.  All replicas of a run become current together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emporium.operators.changes import merge_versions
from emporium.schemas import SOURCES_BY_NAME
from emporium.session import run_concurrently
from emporium.sources.publish import current_run, new_run_id, publish, run_location


def versions_schema(table: str) -> T.StructType:
    """The table's columns with the time of the version and whether it deletes."""
    fields = [*SOURCES_BY_NAME[table].schema.fields, T.StructField("synced_at", T.TimestampNTZType()), T.StructField("is_deleted", T.BooleanType())]
    return T.StructType(fields)


def _versions(spark: SparkSession, run: str, table: str) -> DataFrame:
    return spark.read.schema(versions_schema(table)).parquet(f"{run}/{table}.parquet")


def read_replica(spark: SparkSession, root: str, table: str) -> DataFrame:
    """The current rows of a replica, with ``synced_at``."""
    return _versions(spark, current_run(spark, root), table).where("NOT is_deleted").drop("is_deleted")


def _publish_versions(spark: SparkSession, root: str, versions: dict[str, DataFrame]) -> None:
    run_id = new_run_id()
    target = run_location(root, run_id)

    def write(table: str) -> None:
        versions[table].select(*versions_schema(table).names).write.partitionBy("is_deleted").parquet(f"{target}/{table}.parquet")

    run_concurrently({table: (lambda table=table: write(table)) for table in versions})
    publish(spark, root, run_id, "replicas")


def start_replicas(spark: SparkSession, root: str, tables: dict[str, DataFrame]) -> None:
    """Publish the first state of replicas from tables with ``synced_at``, which
    is null for rows older than any change."""
    _publish_versions(spark, root, {name: df.withColumn("is_deleted", F.lit(False)) for name, df in tables.items()})


def sync_replicas(spark: SparkSession, root: str, changes: dict[str, DataFrame]) -> None:
    """Apply a change feed to each replica of ``root`` and publish them all.

    A feed has its table's columns, ``synced_at`` and ``is_deleted``.  For each
    value of the table's primary key the greatest ``synced_at`` wins, and a
    deletion wins a tie; so feeds may arrive in any order, overlap, or be applied
    again.  If anything fails, the former replicas stay current."""
    run = current_run(spark, root)
    keys = {table: SOURCES_BY_NAME[table].primary_key for table in changes}
    _publish_versions(spark, root, {t: merge_versions(_versions(spark, run, t), changes[t], keys[t]) for t in changes})
