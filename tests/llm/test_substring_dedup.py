"""Tests for two-stage suffix sorting and byte-level substring deduplication."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pollwright.llm import substring_dedup
from pollwright.llm.substring_dedup import remove_repeated_substrings
from pollwright.llm.two_stage_sort import SuffixSorter
from tests.llm import brute_force
from tests.llm.corpus import documents, to_document_rows
from tests.support import assert_same_rows

DIGEST_EXPRESSIONS = "doc_id", "n_bytes", "n_removed", "size(spans)", "sha2(kept, 256)"


@given(st.lists(st.text("abÿ", max_size=30), min_size=1, max_size=8), st.integers(1, 3))
@settings(deadline=None, max_examples=300)
def test_suffix_array_and_common_prefixes(strings, repeats):
    data = b"".join(
        string.encode("latin-1") * repeats + b"\0" for string in strings * repeats
    )
    suffixes = [data[start : data.index(0, start)] for start in range(len(data))]
    sorter = SuffixSorter(np.frombuffer(data, np.uint8))
    order = sorter.suffix_array()
    assert order.tolist() == sorted(range(len(data)), key=suffixes.__getitem__)
    expected_lcp = [
        brute_force.common(suffixes[a], suffixes[b]) for a, b in zip(order, order[1:])
    ]
    assert sorter.common_prefixes(order).tolist() == [0, *expected_lcp]


@pytest.mark.parametrize("fan_out", [512, 5])
def test_many_groups_and_frequent_signatures(spark, corpus, monkeypatch, fan_out):
    monkeypatch.setattr(substring_dedup, "FAN_OUT", fan_out)
    result = remove_repeated_substrings(
        documents(spark, corpus["documents"]), group_bytes=4000
    )
    assert_same_rows(
        result.selectExpr(*DIGEST_EXPRESSIONS), brute_force.substring_dedup(corpus)
    )


@pytest.mark.parametrize("length", [1, 12, 17, 100])
def test_custom_match_lengths_on_repetitive_random_texts(spark, length):
    rng = random.Random(length)
    blocks = ["a", "b", "ab" * 30, "é", "".join(rng.choices("abc", k=70))]
    rows = to_document_rows(
        "".join(rng.choices(blocks, [9, 9, 1, 1, 1], k=n % 60)) for n in range(120)
    )
    result = remove_repeated_substrings(
        documents(spark, rows), length, group_bytes=30_000
    )
    expected = brute_force.substring_dedup({"documents": rows}, length)
    assert_same_rows(result.selectExpr(*DIGEST_EXPRESSIONS), expected)


def test_equal_ids_are_not_deduplicated_against_each_other_and_nulls_sort_last(spark):
    rows = [{"doc_id": doc_id, "text": "abcabc"} for doc_id in (5, 5, None)]
    rows += [{"doc_id": 6, "text": "x-abc-cab"}]
    result = remove_repeated_substrings(documents(spark, rows), length=3)
    assert_same_rows(
        result.selectExpr("doc_id", "spans", "string(kept)"),
        [
            (5, [], "abcabc"),
            (5, [], "abcabc"),
            (None, [(0, 6)], ""),
            (6, [(2, 5), (6, 9)], "x--"),
        ],
    )


def test_texts_are_shuffled_once(spark, corpus_dir):
    result = remove_repeated_substrings(
        spark.read.parquet(f"{corpus_dir}/documents.parquet")
    )
    result.collect()
    final_plan = (
        result._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    )
    assert final_plan.count("FileScan") == 1
