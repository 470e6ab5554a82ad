"""Word statistics of review comments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.functions.text import nfc_lower, terms


def review_term_frequency(reviews: DataFrame) -> DataFrame:
    """Per review score and term: occurrences and the number of messages
    containing it, over messages of scores 1 to 5 (duplicates count)."""
    msgs = reviews.where(F.col("review_comment_message").isNotNull() & F.col("review_score").between(1, 5)).select(
        "review_row_id", "review_score", nfc_lower(F.col("review_comment_message")).alias("_text")
    )
    per_message = (
        msgs.select("review_row_id", "review_score", F.explode(terms(F.col("_text"))).alias("term"))
        .groupBy("review_row_id", "review_score", "term")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return per_message.groupBy("review_score", "term").agg(
        F.sum("_n").alias("term_count"), F.count(F.lit(1)).alias("review_count")
    )
