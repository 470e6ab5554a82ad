"""Split the source tables into clean rows and a quarantine.

Each table is written once, in two partitions: the clean rows, with their
values unchanged, and the quarantined ones with the checks that they fail.
Readers take either part without scanning the other.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.operators.quarantine import FAILED, PARTNER_CHECKS, failures, with_failed_checks
from emporium.schemas import SOURCES_BY_NAME
from emporium.session import run_concurrently
from emporium.sources.publish import current_run, new_run_id, publish, run_location
from emporium.sources.tables import source_path

#: Tables that no check applies to, then orders, then what belongs to orders.
STEPS = (("customers", "products", "sellers"), ("market_orders",), ("order_items", "order_payments", "order_reviews"))
PART = "quarantined"


def _read(spark: SparkSession, run: str, table: str) -> DataFrame:
    names = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in SOURCES_BY_NAME[table].schema)
    return spark.read.schema(f"{names}, {FAILED} array<string>, {PART} boolean").parquet(source_path(run, table))


def _clean(spark: SparkSession, run: str, table: str) -> DataFrame:
    return _read(spark, run, table).where(~F.col(PART)).drop(FAILED, PART)


def _quarantined(spark: SparkSession, run: str, table: str) -> DataFrame:
    return _read(spark, run, table).where(PART).drop(PART)


def quarantine_sources(spark: SparkSession, raw: dict[str, DataFrame], root: str) -> None:
    """Write both parts of the seven tables as a new run under ``root``; it
    becomes current only once all of them are complete."""
    run_id = new_run_id()
    run = run_location(root, run_id)

    def write(table: str) -> None:
        partners = {p: _clean(spark, run, p) for _, p in PARTNER_CHECKS.get(table, {}).values()}
        checked = with_failed_checks(table, raw[table], partners)
        checked.withColumn(PART, F.size(FAILED) > 0).write.partitionBy(PART).parquet(source_path(run, table))

    for tables in STEPS:
        run_concurrently({t: lambda t=t: write(t) for t in tables})
    publish(spark, root, run_id, "quarantine")


def clean_sources(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The clean rows of the seven tables in the current run, ready for the models."""
    run = current_run(spark, root)
    return {t: _clean(spark, run, t) for tables in STEPS for t in tables}


def quarantined_sources(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The quarantined rows of each checked table, with ``failed_checks``."""
    run = current_run(spark, root)
    return {t: _quarantined(spark, run, t) for t in PARTNER_CHECKS}


def quarantine_report(spark: SparkSession, root: str) -> DataFrame:
    """``check_name``, ``row_id`` and ``line_number`` of every failure."""
    return reduce(DataFrame.unionByName, [failures(t, rows) for t, rows in quarantined_sources(spark, root).items()])
