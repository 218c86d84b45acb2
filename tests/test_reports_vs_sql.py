"""Every query with reference SQL agrees with DuckDB over the same tables.

Run over the regular tables and over the small copy with NULLs, repeated
rows and repeated keys.
"""

import os

import pytest

from cimeter import entrypoints
from cimeter.reference_sql import available, reference_sql
from tests.compare import assert_same_rows, duckdb_result

NAMES = [n for n in available() if n != "jobs_table" and hasattr(entrypoints, n)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_query_matches_reference_sql(spark, data_root, folder, name):
    data = os.path.join(data_root, folder)
    got = getattr(entrypoints, name)(spark, data)
    expected = duckdb_result(data, reference_sql(name))
    assert_same_rows(got, expected)
