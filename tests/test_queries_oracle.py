"""Checks, change-feed queries, reports and analyses equal their DuckDB
statements on regular and odd data."""

from __future__ import annotations

import pytest

from emporium.operators.oracle import available, query_sql
from emporium.plans import catalog
from tests.compare import assert_same_rows, duck

QUERIES = available()


@pytest.mark.parametrize("location_name", ["sf01", "odd"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_sql(spark, request, location_name, name):
    location = request.getfixturevalue(location_name)
    df = getattr(catalog, name)(spark, location)
    assert_same_rows(df, duck(location), query_sql(name))
