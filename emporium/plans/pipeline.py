"""The mart build and the end-to-end run.

``build_marts`` writes the five dimensions and facts into a new run folder, reads
them back, and builds the three reports from the written tables; staging and
intermediate models stay views and are never stored.
``run_elt`` loads the sources, builds the marts, runs all 110 tests against
what was built, and publishes the marts only when every test passes.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.operators.quality import quality_report, source_validation_report
from emporium.plans.models import DIMENSIONS_AND_FACTS, MARTS, REPORTS, ModelSet
from emporium.session import run_concurrently
from emporium.sources.load import load_sources
from emporium.sources.publish import new_run_id, publish, run_location, write_table
from emporium.sources.tables import read_sources

MART_COUNT_SCHEMA = "model_name string, row_count bigint"


@dataclass
class BuildResult:
    run_id: str
    location: str
    models: ModelSet
    counts: DataFrame


def _read_written(spark: SparkSession, location: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{location.rstrip('/')}/{name}.parquet")


def write_marts(models: ModelSet, location: str) -> tuple[ModelSet, dict[str, DataFrame]]:
    """Write the eight marts into ``location``: dimensions and the item fact first
    (concurrently), then the order fact, whose sums per order are built from the
    written items, then the three reports built from the written facts.
    Returns the model set reading the written marts, and the marts."""
    spark = next(iter(models.raw.values())).sparkSession
    written: dict[str, DataFrame] = {}
    first = tuple(name for name in DIMENSIONS_AND_FACTS if name != "fct_orders")
    for stage in (first, ("fct_orders",), REPORTS):
        # Tables of one stage are independent: write them concurrently.
        run_concurrently({name: (lambda df=models.model(name), name=name: write_table(df, location, name)) for name in stage})
        written.update({name: _read_written(spark, location, name) for name in stage})
        models = models.with_overrides({**written, "int_order_items_enriched": written["fct_order_items"]})
    return models, written


def build_marts(
    spark: SparkSession, sources_location: str, root: str, publish_run: bool = True
) -> BuildResult:
    """Build every model from the raw tables and write the eight marts."""
    run_id = new_run_id()
    target = run_location(root, run_id)
    models = ModelSet(read_sources(spark, sources_location))
    models.register_views()
    models, written = write_marts(models, target)
    counted = [
        written[name].agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("model_name"), "row_count")
        for name in MARTS
    ]
    rows = [tuple(r) for r in reduce(DataFrame.unionByName, counted).collect()]
    counts = spark.createDataFrame(rows, MART_COUNT_SCHEMA)
    if publish_run:
        publish(spark, root, run_id, "marts")
    return BuildResult(run_id, target, models, counts)


@dataclass
class RunResult:
    succeeded: bool
    sources_location: str
    marts_location: str
    report: DataFrame
    source_report: DataFrame


def run_elt(spark: SparkSession, input_location: str, root: str, fmt: str = "parquet") -> RunResult:
    """Load, build, test and (only if every test passes) publish.

    Raises ``SourceLoadError`` when the input breaks a source constraint, in
    which case nothing is built.  The advisory source validation report is
    written beside the marts and never decides success."""
    loaded = load_sources(spark, input_location, f"{root.rstrip('/')}/sources", fmt)
    built = build_marts(spark, loaded.location, f"{root.rstrip('/')}/marts", publish_run=False)
    paths = run_concurrently(
        {
            "source": lambda: write_table(source_validation_report(built.models.raw), built.location, "source_validation_report"),
            "quality": lambda: write_table(quality_report(built.models.tested()), built.location, "quality_report"),
        }
    )
    source_report, report_path = paths["source"], paths["quality"]
    report = spark.read.parquet(report_path)
    succeeded = report.where(F.col("failures") != 0).limit(1).count() == 0
    if succeeded:
        publish(spark, f"{root.rstrip('/')}/marts", built.run_id, "marts")
    return RunResult(succeeded, loaded.location, built.location, report, spark.read.parquet(source_report))
