"""Learned models meet their quality bars on held-out orders and reviews."""

from __future__ import annotations

import unicodedata

import pandas as pd
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F
from pyspark.sql import types as T
from emporium.plans import catalog
from emporium.sources import read_source


def _auc(df, score, label):
    return BinaryClassificationEvaluator(rawPredictionCol=score, labelCol=label).evaluate(df)


@pytest.mark.parametrize("location_name", ["sf01", "odd"])
def test_review_sentiment_classifier_auc(spark, request, location_name):
    sf01 = request.getfixturevalue(location_name)
    scores = catalog.review_sentiment_classifier(spark, sf01)
    reviews = read_source(spark, sf01, "order_reviews").select(
        "review_row_id", F.col("review_score").isin(1, 2).cast("double").alias("label")
    )
    joined = scores.join(reviews, "review_row_id")
    assert scores.where(F.col("review_row_id") % 5 != 0).count() == 0
    assert _auc(joined, "poor_probability", "label") >= 0.75


@F.pandas_udf(T.StringType())
def _disguise(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: None if t is None else "  " + unicodedata.normalize("NFD", t).upper() + "   ")


def test_geo_kmeans_assigns_every_centroid(spark, sf01):
    clusters = catalog.geo_kmeans_clusters(spark, sf01)
    centroids = catalog.zip_code_centroids(spark, sf01)
    assert clusters.count() == centroids.count()
    assert clusters.select("zip_code_prefix").distinct().count() == clusters.count()
    assert clusters.where(F.col("cluster_id").isNull() | F.col("center_latitude").isNull()).count() == 0
