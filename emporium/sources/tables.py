"""Typed scans of raw replica tables by logical name.

A raw replica is a Parquet table at ``<location>/<name>.parquet`` (a file or a
folder of part files).  Reads always bind the declared schema, so a column
whose stored type differs fails the scan instead of silently changing type,
and Catalyst can prune columns and push filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emporium.schemas import ORDER_CHANGES_SCHEMA, SOURCES, SOURCES_BY_NAME


def source_path(location: str, table: str) -> str:
    return f"{location.rstrip('/')}/{table}.parquet"


def read_source(spark: SparkSession, location: str, table: str) -> DataFrame:
    """Scan one raw table with its declared schema."""
    spec = SOURCES_BY_NAME[table]
    return spark.read.schema(spec.schema).parquet(source_path(location, table))


def read_sources(spark: SparkSession, location: str) -> dict[str, DataFrame]:
    """All nine raw tables, keyed by name."""
    return {t.name: read_source(spark, location, t.name) for t in SOURCES}


def read_order_changes(spark: SparkSession, location: str) -> DataFrame:
    """The replication change feed of orders."""
    return spark.read.schema(ORDER_CHANGES_SCHEMA).parquet(source_path(location, "order_changes"))


def stream_source_path(location: str, table: str) -> str:
    """A glob naming exactly one table, for the streaming file source (which
    accepts a folder or a glob but not a single-file path)."""
    return f"{location.rstrip('/')}/{table[:-1]}[{table[-1]}].parquet"
