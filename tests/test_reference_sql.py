"""Each catalog query against its reference SQL in DuckDB, on two table sets:
the smallest scale and a copy with nulls, repeated rows and repeated keys."""

import os

import pytest

from periodclose.plans import catalog
from periodclose.plans.catalog_sql import QUERIES

import compare

SETS = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=SETS)
def tables(request, data_dir):
    path = os.path.join(data_dir, request.param)
    return path, compare.duck(path)


@pytest.mark.parametrize("name", sorted(n for n in QUERIES if hasattr(catalog, n)))
def test_query_matches_reference_sql(spark, tables, name):
    path, con = tables
    got = compare.rows_of_spark(getattr(catalog, name)(spark, path))
    want = compare.rows_of_duck(con, QUERIES[name])
    assert compare.diff(got, want) == ""
