"""Tests that compare queries with their SQL equivalents, run in DuckDB on the sample tables."""

from importlib import import_module
from importlib.util import find_spec

import duckdb
import pytest

from pollwright.queries.index import all_queries
from pollwright.schemas import TABLES
from tests.support import assert_same_rows

QUERIES = all_queries()


def statement(name: str) -> str | None:
    module_name = f"{QUERIES[name].__module__}_sql"
    return (
        getattr(import_module(module_name), name.upper(), None)
        if find_spec(module_name)
        else None
    )


@pytest.fixture(scope="module")
def database(sample_dir):
    with duckdb.connect() as connection:
        connection.sql("SET timezone = 'UTC'")
        for table in TABLES:
            connection.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
        yield connection


@pytest.mark.parametrize("name", list(filter(statement, QUERIES)))
def test_query_matches_reference_sql(spark, sample_dir, database, name):
    result_df = QUERIES[name](spark, sample_dir)
    expected = database.sql(statement(name))
    assert result_df.columns == expected.columns
    assert_same_rows(result_df, expected.fetchall())
