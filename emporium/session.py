"""Spark session defaults for marketplace jobs.

The settings matter at scale: adaptive execution re-plans joins from runtime
sizes (broadcasting only what really is small, splitting skewed partitions)
and coalesces small shuffle partitions, so one configuration serves a laptop
and a large cluster.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Streaming state (seen changes, open windows) lives in RocksDB on local
    # disk with checkpointed snapshots, so it may outgrow executor memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    # Skip capturing the Python call site of every column expression; it
    # only enriches error messages and costs a JVM round trip per call.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "emporium", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the marketplace defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Raises if the setting is absent: checkpoints must live on storage every
    executor can reach, so the job never guesses a machine-local folder.
    """
    value = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not value:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
    return value


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point ``SparkContext`` checkpoints at ``spark.checkpoint.dir``."""
    path = checkpoint_dir(spark)
    spark.sparkContext.setCheckpointDir(path)
    return path


def scratch_location(spark: SparkSession, name: str) -> str:
    """A fresh folder for a job's tables under the checkpoint folder."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex}"


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a fresh folder under the checkpoint folder and read
    it back: this cuts the lineage, survives lost executors, and keeps columns
    prunable."""
    path = scratch_location(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def run_concurrently(tasks: dict, max_workers: int = 8) -> dict:
    """Run independent Spark actions (such as table writes) from threads so
    their jobs share the cluster; returns each task's result by name and
    re-raises the first failure."""
    from concurrent.futures import ThreadPoolExecutor

    if not tasks:
        return {}
    with ThreadPoolExecutor(max_workers=min(max_workers, len(tasks))) as pool:
        futures = {name: pool.submit(fn) for name, fn in tasks.items()}
        return {name: f.result() for name, f in futures.items()}
