"""Parallel extraction of source tables from an operational database.

Each table is read in several partitions at once: numeric keys by range
(``partitionColumn`` with bounds), text keys by a list of ``WHERE``
predicates that split the key space by its leading hex digit.  Every
partition is one task, so a lost executor re-reads only its slice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emporium.schemas import SOURCES, SOURCES_BY_NAME
from emporium.sources.publish import new_run_id, publish, run_location, write_table

HEX_DIGITS = "0123456789abcdef"


def hex_key_predicates(column: str) -> list[str]:
    """One predicate per leading hex digit of a lower-case hex text key, plus
    one for everything else (nulls and other text), so the slices cover every row."""
    preds = [f"substr({column}, 1, 1) = '{d}'" for d in HEX_DIGITS]
    listed = ", ".join(f"'{d}'" for d in HEX_DIGITS)
    preds.append(f"({column} IS NULL OR substr({column}, 1, 1) NOT IN ({listed}))")
    return preds


def key_bounds(spark: SparkSession, url: str, table: str, column: str, properties: dict) -> tuple[int, int]:
    """The smallest and largest value of a numeric key; zeros for an empty table."""
    query = f"(SELECT min({column}) AS low, max({column}) AS high FROM {table}) bounds"
    low, high = spark.read.jdbc(url, query, properties=properties).first()
    return (0, 0) if low is None else (int(low), int(high))


def extract_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict | None = None,
    num_partitions: int = 16,
    bounds: tuple[int, int] | None = None,
) -> DataFrame:
    """Read one source table in parallel partitions with its declared columns.

    Without ``bounds``, those of a numeric key are read from the table first.
    """
    spec = SOURCES_BY_NAME[table]
    props = dict(properties or {})
    if spec.identity:
        bounds = bounds or key_bounds(spark, url, table, spec.identity, props)
        df = spark.read.jdbc(
            url,
            table,
            column=spec.identity,
            lowerBound=bounds[0],
            upperBound=bounds[1],
            numPartitions=num_partitions,
            properties=props,
        )
    else:
        df = spark.read.jdbc(url, table, predicates=hex_key_predicates(spec.primary_key[0]), properties=props)
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in spec.schema.fields])


def extract_source_tables(
    spark: SparkSession, url: str, root: str, properties: dict | None = None, num_partitions: int = 16
) -> str:
    """Copy all nine tables into a new run folder and publish it."""
    run_id = new_run_id()
    location = run_location(root, run_id)
    for spec in SOURCES:
        write_table(extract_jdbc(spark, url, spec.name, properties, num_partitions), location, spec.name)
    publish(spark, root, run_id, "sources")
    return location
