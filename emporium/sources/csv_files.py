"""Typed CSV loads of the nine source tables.

Columns bind by position to the declared schema and the header is skipped;
with ``FAILFAST`` a value that does not fit its type fails the load.  Only
the review file has quoted multi-line comments, so only it is read with
``multiLine`` (which stops Spark splitting a file across tasks).  Identity
columns are not in the files and are generated on load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emporium.schemas import SOURCES_BY_NAME

#: A character that never occurs in the data, used as the null marker so that
#: a quoted empty string stays an empty string while an empty field is null.
NULL_MARKER = "\u0000"


def csv_schema(table: str) -> T.StructType:
    spec = SOURCES_BY_NAME[table]
    return T.StructType([f for f in spec.schema.fields if f.name != spec.identity])


def load_csv(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read one source CSV file (or folder) with its declared types."""
    spec = SOURCES_BY_NAME[table]
    df = spark.read.csv(
        path,
        schema=csv_schema(table),
        header=True,
        mode="FAILFAST",
        enforceSchema=True,
        multiLine=spec.multiline_text,
        quote='"',
        escape='"',
        nullValue=NULL_MARKER,
        emptyValue="",
        # Padding is data here; the staging models decide what to trim.
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        encoding="UTF-8",
    )
    if spec.identity:
        df = assign_row_ids(df, spec.identity)
    return df.select(*spec.columns)


def assign_row_ids(df: DataFrame, name: str) -> DataFrame:
    """Surrogate ids for a table without a natural key: unique, increasing
    within each input split, with gaps; stable when a lost task is recomputed
    because each split always yields the same rows in the same order."""
    return df.withColumn(name, F.monotonically_increasing_id() + F.lit(1))
