"""Run folders and an append-only commit log.

Parquet has no transactions, so every run writes into its own new folder and
becomes current only when one small record naming it is appended to the
commit log.  Spark moves output files into place only when a write job
commits, so a run that fails or is stopped part-way leaves no record and the
previous run stays current; a rerun simply starts a new folder.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

COMMIT_SCHEMA = "run_id string, committed_at timestamp_ntz, kind string"


def new_run_id() -> str:
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{now}-{uuid.uuid4().hex[:8]}"


def run_location(root: str, run_id: str) -> str:
    return f"{root.rstrip('/')}/runs/{run_id}"


def commit_log(root: str) -> str:
    return f"{root.rstrip('/')}/_commits"


def publish(spark: SparkSession, root: str, run_id: str, kind: str) -> None:
    """Make ``run_id`` the current run of ``root`` by appending its record."""
    record = spark.createDataFrame(
        [(run_id, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), kind)], COMMIT_SCHEMA
    )
    record.coalesce(1).write.mode("append").parquet(commit_log(root))


def commits(spark: SparkSession, root: str) -> DataFrame | None:
    try:
        return spark.read.schema(COMMIT_SCHEMA).parquet(commit_log(root))
    except AnalysisException:
        return None


def current_run(spark: SparkSession, root: str) -> str | None:
    """Location of the latest committed run, or None before the first."""
    log = commits(spark, root)
    if log is None:
        return None
    latest = log.orderBy(F.col("committed_at").desc(), F.col("run_id").desc()).select("run_id").first()
    return run_location(root, latest["run_id"]) if latest else None


def write_table(df: DataFrame, location: str, name: str) -> str:
    """Write one table of a run (a fresh folder, so overwrite only ever
    replaces this run's own partial output on retry).  Ids are random digits, which
    zstd packs much closer than Parquet's usual snappy."""
    path = f"{location.rstrip('/')}/{name}.parquet"
    df.write.mode("overwrite").option("compression", "zstd").parquet(path)
    return path
