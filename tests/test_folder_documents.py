"""Tests that ``FolderDocumentStore`` avoids merging every document on each read."""

from pyspark.sql import functions as F

from pollwright.sources import versioned
from pollwright.sources.versioned import FolderDocumentStore
from tests.support import assert_same_rows, explain_plan

SCHEMA = "id bigint, name string, runs bigint"


def make_document_store(spark, store_dir) -> FolderDocumentStore:
    store = FolderDocumentStore(str(store_dir), SCHEMA, "id")
    store.replace(spark.range(500).selectExpr("id", "'old' AS name", "0L AS runs"))
    return store


def test_updated_documents_are_read_without_shuffle(spark, tmp_path):
    store = make_document_store(spark, tmp_path)
    store.update(spark.range(498, 502).selectExpr("id", "nullif(id, 499) AS runs"))
    result_df = store.read(spark, SCHEMA)
    assert "Exchange" not in explain_plan(result_df)
    unchanged_rows = [(n, "old", 0) for n in range(498)]
    assert_same_rows(
        result_df, [*unchanged_rows, (498, "old", 498), (499, "old", None)]
    )


def test_large_store_merges_only_edited_documents(spark, tmp_path, monkeypatch):
    store = make_document_store(spark, tmp_path)
    original_latest = versioned.latest
    merged_row_counts = []
    store.replace(spark.range(499, 501).withColumn("name", F.lit("new")))
    store.delete(spark.range(1))

    def latest_spy(df, *args):
        merged_row_counts.append(df.count())
        return original_latest(df, *args)

    monkeypatch.setattr(versioned, "is_small", lambda df: False, raising=False)
    monkeypatch.setattr(versioned, "latest", latest_spy)
    expected = [
        *((n, "old", 0) for n in range(1, 499)),
        (499, "new", None),
        (500, "new", None),
    ]
    assert_same_rows(store.read(spark, SCHEMA), expected)
    assert merged_row_counts == [5]
