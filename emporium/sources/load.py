"""Loading the nine raw tables as one all-or-nothing set.

The input is read once with declared types and written into a new run
folder; the constraint checks then run on that columnar copy, and the run is
published only when every table is written and every constraint holds.
"""

from __future__ import annotations

from dataclasses import dataclass

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.operators.quality import source_constraint_violations
from emporium.schemas import SOURCES
from emporium.session import run_concurrently
from emporium.sources.csv_files import load_csv
from emporium.sources.publish import new_run_id, publish, run_location, write_table
from emporium.sources.tables import read_sources


class SourceLoadError(RuntimeError):
    """The input broke a declared key, not-null or state-length constraint."""

    def __init__(self, violations: list[tuple]):
        self.violations = violations
        detail = "; ".join(f"{t}.{c} {r}: {n}" for t, r, c, n in violations)
        super().__init__(f"source constraints violated: {detail}")


@dataclass
class LoadResult:
    run_id: str
    location: str
    counts: DataFrame


def read_input(spark: SparkSession, location: str, fmt: str = "parquet") -> dict[str, DataFrame]:
    """The nine input tables from Parquet replicas or from CSV files."""
    if fmt == "csv":
        return {t.name: load_csv(spark, f"{location.rstrip('/')}/{t.name}.csv", t.name) for t in SOURCES}
    return read_sources(spark, location)


def load_sources(spark: SparkSession, location: str, root: str, fmt: str = "parquet") -> LoadResult:
    """Replace the published raw tables under ``root`` with the input at
    ``location``, all nine or none.  Returns the per-table row counts."""
    run_id = new_run_id()
    target = run_location(root, run_id)
    inputs = read_input(spark, location, fmt)
    run_concurrently({table: (lambda df=df, table=table: write_table(df, target, table)) for table, df in inputs.items()})
    written = read_sources(spark, target)
    bad = [tuple(r) for r in source_constraint_violations(written).where("failed_rows > 0").collect()]
    if bad:
        raise SourceLoadError(bad)
    counted = [
        written[t.name].agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(t.name).alias("table_name"), "row_count")
        for t in SOURCES
    ]
    rows = [tuple(r) for r in reduce(DataFrame.unionByName, counted).collect()]
    counts = spark.createDataFrame(rows, "table_name string, row_count bigint")
    publish(spark, root, run_id, "sources")
    return LoadResult(run_id, target, counts)
