"""The corpus pipeline: from raw documents to token ids.

Each stage takes the session, the documents that the stage before it kept, and
the folder of tables; its result is stored and read again before the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm import bpe, decontamination, line_templates, near_duplicates, toxicity
from emporium.llm.queries import read_table
from emporium.session import store


def drop_toxic(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Documents that the toxicity model, trained on the labelled ones, accepts."""
    model = toxicity.train_on_tables(docs, read_table(spark, location, "labels"))
    return toxicity.drop_toxic(docs, model)


def drop_recurring_lines(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """All documents, without boilerplate and passages copied between them."""
    cleaned = line_templates.drop_recurring_lines(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """One document of each group of similar ones."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Documents without a notable share of benchmark passages."""
    return decontamination.drop_contaminated(docs, read_table(spark, location, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """The token ids of every remaining document."""
    return bpe.encode_texts(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line deduplication", drop_recurring_lines),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("token ids", encode),
]


def run(spark: SparkSession, location: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, location, "documents")
    for name, stage in STAGES[:-1]:
        docs = store(stage(spark, docs, location), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, location)
