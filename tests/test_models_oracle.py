"""Every model equals its DuckDB statement on regular and odd data."""

from __future__ import annotations

import pytest

from emporium.operators.oracle import model_sql
from emporium.plans.models import ALL_MODELS, ModelSet
from tests.compare import assert_same_rows, duck


@pytest.mark.parametrize("location_name", ["sf01", "odd"])
@pytest.mark.parametrize("model", ALL_MODELS)
def test_model_matches_sql(spark, request, location_name, model):
    location = request.getfixturevalue(location_name)
    df = ModelSet.from_location(spark, location).model(model)
    assert_same_rows(df, duck(location), model_sql(model))
