"""Every exact query equals its reference SQL, on clean-ish and dirty tables."""

from __future__ import annotations

import os

import pytest
from compare import data_root, diff, duckdb_rows, normalised, spark_rows

from fhirlake.operators.sql import available, reference_sql
from fhirlake.plans import entrypoints

FOLDERS = ["sf0.001", "odd"]


def _folders():
    root = data_root()
    return [f for f in FOLDERS if os.path.isdir(os.path.join(root, f))]


@pytest.mark.parametrize("folder", _folders())
@pytest.mark.parametrize("name", available())
def test_query_matches_reference_sql(spark, name, folder):
    path = os.path.join(data_root(), folder)
    df = getattr(entrypoints, name)(spark, path)
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(path, reference_sql(name))
    assert s_cols == d_cols
    a, b = normalised(s_rows), normalised(d_rows)
    assert a == b, diff(a, b)
