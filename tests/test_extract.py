"""The JDBC extract: text keys in slices that cover every row once, numeric keys by range."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrameReader
from pyspark.sql import functions as F

from emporium.schemas import SOURCES_BY_NAME
from emporium.sources.jdbc import extract_jdbc, hex_key_predicates


def test_hex_slices_partition_all_keys(spark):
    # Keys made up for the test: hex ids, upper case, other text, empty and null.
    keys = ["0a", "9f", "ab", "ff", "F0", "zz", "", None, "-1", "é"]
    df = spark.createDataFrame([(k,) for k in keys], "order_id string")
    hits = {}
    for pred in hex_key_predicates("order_id"):
        for r in df.where(F.expr(pred)).collect():
            hits[r[0]] = hits.get(r[0], 0) + 1
    assert set(hits) == set(keys)
    assert all(n == 1 for n in hits.values())


@pytest.mark.parametrize("low, high, expected", [(3, 90, (3, 90)), (None, None, (0, 0))])
def test_numeric_keys_are_read_by_range(spark, monkeypatch, low, high, expected):
    """The reader is replaced by one that records its arguments, so no database is needed."""
    calls = []

    def read(self, url, table, **options):
        calls.append(options)
        if "min(" in table:
            return spark.createDataFrame([(low, high)], "low long, high long")
        return spark.createDataFrame([], SOURCES_BY_NAME[table].schema)

    monkeypatch.setattr(DataFrameReader, "jdbc", read)
    extract_jdbc(spark, "jdbc:unused", "geolocation", num_partitions=4)
    assert (calls[1]["lowerBound"], calls[1]["upperBound"]) == expected
    assert calls[1]["column"] == SOURCES_BY_NAME["geolocation"].identity and "predicates" not in calls[1]
