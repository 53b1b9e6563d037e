"""Tests for the Feistel permutation, shard assignment and shard files."""

import zlib
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from pollwright.llm import queries
from pollwright.llm.sharding import assign_shards, permute, read_shards, write_shards
from pollwright.workspace import get_shared_folder
from tests.llm.corpus import documents
from tests.support import assert_same_rows, collect_rows


@pytest.mark.parametrize("count", [1, 2, 5, 64, 65, 1000])
def test_permutation_is_bijective_and_inverse_restores_input(spark, count):
    permuted = spark.range(count).withColumn(
        "place", permute(F.col("id"), count, seed=3)
    )
    rows = permuted.withColumn(
        "back", permute(F.col("place"), count, 3, inverse=True)
    ).collect()
    assert sorted(row.place for row in rows) == list(range(count))
    assert all(row.back == row.id for row in rows)


def test_permutation_is_uncorrelated_with_input_and_across_seeds(spark):
    permuted = spark.range(5000).select(
        "id", *(permute(F.col("id"), 5000, seed) for seed in (1, 2))
    )
    assert (
        np.abs(np.corrcoef(np.array(collect_rows(permuted)).T) - np.eye(3)).max() < 0.05
    )


def test_shards_are_balanced_and_slots_are_contiguous(spark, corpus, corpus_dir):
    result = queries.sharding(spark, corpus_dir)
    texts = {row["doc_id"]: (row["text"] or "").encode() for row in corpus["documents"]}
    assert_same_rows(
        result.select("slot", "shard"), [divmod(n, 8) for n in range(len(texts))]
    )
    assert_same_rows(
        result.drop("shard", "slot"),
        [
            (doc_id, len(text) + 1, zlib.crc32(text), "rows", None)
            for doc_id, text in texts.items()
        ],
    )


def test_query_result_matches_written_shard_files(spark, corpus, corpus_dir):
    result, stored = queries.sharding(spark, corpus_dir), []
    for file in (Path(urlparse(uri).path) for uri in result.inputFiles()):
        assert file.is_relative_to(get_shared_folder(spark))
        shard = int(file.parts[-3].removeprefix("shard="))
        rows = pq.ParquetFile(file).read().to_pylist()
        stored += [
            (row["doc_id"], shard, slot, row["text"]) for slot, row in enumerate(rows)
        ]
    assert_same_rows(
        result.select("doc_id", "shard", "slot"), [row[:3] for row in stored]
    )
    texts = {row["doc_id"]: row["text"] for row in corpus["documents"]}
    assert {row[0]: row[3] for row in stored} == texts


def test_assignment_is_independent_of_partitioning_with_null_and_duplicate_ids(
    spark, corpus
):
    rows = (
        corpus["documents"]
        + corpus["documents"][:30]
        + [{"text": "a"}, {"text": "b"}, {}]
    )
    forward, backward = (
        assign_shards(documents(spark, rows[::step], 4 + step), 5) for step in (1, -1)
    )
    assert_same_rows(forward, collect_rows(backward))
    assert_same_rows(
        forward.select("slot", "shard"), [divmod(n, 5) for n in range(len(rows))]
    )


def test_slot_determines_file_and_row_offset(spark, corpus, tmp_path):
    sharded = assign_shards(documents(spark, corpus["documents"]), 3)
    write_shards(sharded, str(tmp_path / "out"), rows_per_file=20)
    for row in sharded.collect():
        (file,) = (tmp_path / f"out/shard={row.shard}/block={row.slot // 20}").glob(
            "*.parquet"
        )
        stored = pq.ParquetFile(file).read().slice(row.slot % 20, 1).to_pylist()[0]
        assert (stored["doc_id"], stored["text"]) == (row.doc_id, row.text)


def test_multi_file_shards_round_trip(spark, corpus, tmp_path):
    sharded = assign_shards(documents(spark, corpus["documents"]), 3)
    out_dir = str(tmp_path / "out")
    write_shards(sharded, out_dir, rows_per_file=20)
    stored = read_shards(spark, out_dir, sharded.schema, rows_per_file=20)
    assert_same_rows(stored.select(sharded.columns), collect_rows(sharded))


def test_shard_files_compress_better_than_default_parquet(spark, sample_dir, tmp_path):
    sharded = assign_shards(queries.read_table(spark, sample_dir, "documents"), 1)
    write_shards(sharded, str(tmp_path / "shards"))
    sharded.repartition(1).write.parquet(str(tmp_path / "plain"))
    shard_bytes, default_bytes = (
        sum(file.stat().st_size for file in (tmp_path / name).rglob("*.parquet"))
        for name in ("shards", "plain")
    )
    assert shard_bytes < 0.8 * default_bytes
