"""Compare every job that has a SQL definition with DuckDB's result on the sample tables."""

from __future__ import annotations

import duckdb
import pytest

from facetloom.plans.sql import get_statements
from facetloom.sources.inputs import SCHEMAS, table_path
from tests.support.data import as_tuples, assert_same_rows


@pytest.fixture(scope="module")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def duck(data_dir):
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            connection.read_parquet(table_path(data_dir, table_name)).create_view(
                table_name
            )
        yield connection


@pytest.mark.parametrize("job", get_statements())
def test_job_matches_duckdb(results, duck, job):
    result = results[job].result()
    expected = duck.sql(get_statements()[job]).to_arrow_table()
    assert result.column_names == expected.column_names
    assert_same_rows(result, as_tuples(expected))
