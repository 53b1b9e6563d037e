"""Check the built-in queries against a Python reference on edge-case, sample and empty tables."""

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pollwright.llm import queries, queries_sql
from pollwright.llm.documents import use_small_batches
from tests.llm import brute_force
from tests.llm.corpus import write_tables
from tests.support import assert_same_rows

EXACT_QUERIES = [
    "decontamination",
    "quality_rules",
    "line_dedup",
    "near_dedup",
    "substring_dedup",
    "secret_scan",
    "warc_round_trip",
]


def assert_equals_brute_force(spark, name: str, data_dir: str, tables: dict) -> None:
    expected = getattr(brute_force, name)(tables)
    result = getattr(queries, name)(spark, data_dir)
    assert_same_rows(result.select(result.columns[: len(expected[0])]), expected)


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_matches_brute_force_on_edge_cases(spark, corpus, corpus_dir, name):
    assert_equals_brute_force(spark, name, corpus_dir, corpus)


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_matches_brute_force_on_sample_tables(spark, corpus, sample_dir, name):
    tables = {
        table: pq.read_table(f"{sample_dir}/{table}.parquet").to_pylist()
        for table in corpus
    }
    assert_equals_brute_force(spark, name, sample_dir, tables)


@pytest.mark.parametrize("name", [*EXACT_QUERIES, "language_id", "packing", "sharding"])
def test_empty_tables_produce_no_rows(spark, tmp_path, name):
    assert getattr(queries, name)(spark, write_tables(tmp_path, {})).collect() == []


def test_use_small_batches_limits_arrow_batch_size(spark):
    texts = spark.range(0, 200, 1, 1).selectExpr("repeat('a ', 100000) AS text")
    use_small_batches(spark)
    sizes = texts.mapInArrow(
        lambda batches: (pa.record_batch({"n": [batch.nbytes]}) for batch in batches),
        "n long",
    )
    assert max(size for (size,) in sizes.collect()) < 5_000_000


@pytest.mark.parametrize("name", ["decontamination", "near_dedup"])
def test_matches_duckdb_sql(spark, data_root, name):
    data_dir = data_root / "sf0.01"
    connection = duckdb.connect()
    for table in ("documents", "benchmark"):
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    expected = connection.sql(getattr(queries_sql, name.upper()))
    result = getattr(queries, name)(spark, str(data_dir))
    assert result.columns == expected.columns
    assert_same_rows(result, expected.fetchall())
