"""Tests for the FM-index and the benchmark decontamination built on it."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from pollwright.llm.decontamination import find_contamination
from pollwright.llm.fm_index import FmIndex, WaveletTree, suffix_array
from tests.llm.corpus import BENCHMARK_SCHEMA, documents, to_document_rows
from tests.support import assert_same_rows, make_df, collect_rows

SEQUENCES = st.lists(st.integers(1, 3), max_size=200)


@given(SEQUENCES, st.integers(1, 4))
@settings(deadline=None)
def test_suffix_array_matches_naive_sort(symbols, repeats):
    text = [*symbols * repeats, 0]
    expected = sorted(range(len(text)), key=lambda start: text[start:])
    assert suffix_array(np.array(text)).tolist() == expected


@given(st.lists(st.integers(0, 300), min_size=1, max_size=200))
@settings(deadline=None)
def test_wavelet_tree_returns_symbols_and_ranks(symbols):
    actual_symbols, ranks = WaveletTree(np.array(symbols)).access_and_rank(
        np.arange(len(symbols))
    )
    assert actual_symbols.tolist() == symbols
    assert ranks.tolist() == [
        symbols[:i].count(symbol) for i, symbol in enumerate(symbols)
    ]


@given(SEQUENCES, st.lists(st.integers(1, 3), min_size=1, max_size=4))
@settings(deadline=None)
def test_fm_index_locates_all_occurrences(symbols, pattern):
    symbols = [1, 2, 3, *symbols]
    index = FmIndex(np.array(symbols))
    (row,), (count,) = index.search(
        np.array(pattern), np.array([0]), np.array([len(pattern)])
    )
    expected = [
        i for i in range(len(symbols)) if symbols[i : i + len(pattern)] == pattern
    ]
    assert sorted(index.locate(np.arange(row, row + count))) == expected


def test_merges_and_removes_spans_within_document_boundaries(spark):
    items = [
        {"item_id": 10, "text": "one two three four"},
        {"item_id": 9, "text": "Fünf"},
    ]
    texts = ["É ONE, two three-four; Fünf! Six fünf.", "so one two", "three four", None]
    result_df = find_contamination(
        documents(spark, to_document_rows(texts), 1),
        make_df(spark, BENCHMARK_SCHEMA, items),
        3,
    )
    assert_same_rows(
        result_df.select("doc_id", "n_hit", "item_ids", "spans", "clean_text"),
        [
            (0, 6, ["10", "9"], [(3, 29), (35, 40)], "É ! Six ."),
            (1, 0, [], [], "so one two"),
            (2, 0, [], [], "three four"),
            (3, 0, [], [], None),
        ],
    )


def test_handles_null_and_duplicate_item_ids(spark):
    items = [
        {"text": "alpha"},
        {"item_id": 1, "text": "beta"},
        {"item_id": 1, "text": "gamma"},
    ]
    docs_df = documents(spark, to_document_rows(["alpha x beta gamma"]))
    result_df = find_contamination(docs_df, make_df(spark, BENCHMARK_SCHEMA, items * 2))
    assert collect_rows(result_df.select("n_hit", "item_ids")) == [(3, ("1",))]


def test_empty_benchmark_flags_no_documents(spark):
    result_df = find_contamination(
        documents(spark, to_document_rows(["a b"])),
        make_df(spark, BENCHMARK_SCHEMA, []),
    )
    assert collect_rows(result_df.select("n_words", "contaminated")) == [(2, False)]


def test_result_is_independent_of_shard_and_block_size(spark, corpus):
    docs_df = documents(spark, corpus["documents"])
    benchmark_df = make_df(spark, BENCHMARK_SCHEMA, corpus["benchmark"])
    sharded_df = find_contamination(
        docs_df, benchmark_df, shard_bytes=3000, block_bytes=100
    )
    assert_same_rows(
        sharded_df, collect_rows(find_contamination(docs_df, benchmark_df))
    )
