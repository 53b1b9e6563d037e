"""Tests for odd sketches, connected components and near-duplicate clustering edge cases."""

import random

import numpy as np
import pyarrow as pa
import pytest

from pollwright.llm import near_dedup
from pollwright.llm.components import connected_components
from pollwright.llm.near_dedup import find_near_duplicates
from pollwright.llm.sketches import Sketcher, estimate_similarity
from tests.llm import brute_force
from tests.llm.corpus import documents, apply_random_edits, to_document_rows, words
from tests.support import assert_same_rows


@pytest.mark.parametrize("edits, tolerance", [(0, 0.0), (1, 0.015), (5, 0.03)])
def test_odd_sketches_are_most_accurate_at_high_similarity(edits, tolerance):
    rng, errors = random.Random(edits), []
    for _ in range(60):
        texts = [
            text := " ".join(words(rng, 400)),
            apply_random_edits(rng, text, edits),
        ]
        left, right = np.array(
            Sketcher(0.8, 5).sketch(pa.array(texts))["sketch"].to_pylist()
        )
        estimate = estimate_similarity(
            int(np.bitwise_count((left ^ right).view(np.uint64)).sum())
        )
        shingles_a, shingles_b = map(brute_force.shingles, texts)
        errors.append(
            estimate - len(shingles_a & shingles_b) / len(shingles_a | shingles_b)
        )
    assert np.sqrt(np.mean(np.square(errors))) <= tolerance


def test_connected_components_of_chain_and_star_with_high_id_hub(spark):
    chain = random.Random(0).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(100, 400)),
        (7, 7),
        (500, 500),
    ]
    result = connected_components(spark.createDataFrame(edges, "a long, b long"))
    expected = [(node, 0) for node in range(1, 60)] + [
        (n, 100) for n in (*range(101, 400), 999)
    ]
    assert_same_rows(result, expected)


def test_splitting_large_buckets_into_blocks_preserves_all_edges(spark):
    rng = random.Random(6)
    base = " ".join(words(rng, 120))
    texts = [apply_random_edits(rng, base, rng.randint(1, 4)) for _ in range(150)]
    texts += [apply_random_edits(rng, text, 1) for text in texts[:40]] + texts[:1] * 60
    revision = " ".join(words(rng, 150))
    texts += [revision := apply_random_edits(rng, revision, 2) for _ in range(25)]
    rng.shuffle(texts)
    result = find_near_duplicates(
        documents(spark, to_document_rows(texts)), block_weight=8000
    )
    assert_same_rows(
        result,
        brute_force.near_dedup({"documents": to_document_rows(texts)}, percent=80),
    )


def test_threshold_is_inclusive_and_null_or_duplicate_ids_are_grouped_by_text(spark):
    def make_text(prefix: str, num_shingles: int) -> str:
        return " ".join(f"{prefix}{i}" for i in range(num_shingles + 4))

    texts = [
        make_text("a", 100),
        make_text("A", 85),
        make_text("b", 100),
        make_text("b", 84),
    ]
    rows = [
        *to_document_rows(texts),
        {"doc_id": None, "text": texts[2]},
        {"doc_id": None, "text": "alone"},
        *[{"doc_id": 3, "text": texts[0]}] * 2,
    ]
    result = find_near_duplicates(documents(spark, rows), similarity=0.85)
    expected = [(0, 0), (1, 0), (2, 2), (3, 3), (None, 2), (None, None), (3, 0), (3, 0)]
    assert_same_rows(
        result.drop("n_shingles"),
        [(id_, group, id_ == group) for id_, group in expected],
    )


def test_many_texts_below_threshold_avoid_pairwise_expansion(spark, monkeypatch):
    rng = random.Random(8)
    original_look_up = near_dedup.look_up
    row_counts = []

    def look_up_spy(df, table, key, *args):
        if key == "node":
            row_counts.append(df.count())
        return original_look_up(df, table, key, *args)

    base = " ".join(words(rng, 150))
    texts = [apply_random_edits(rng, base, rng.randint(4, 6)) for _ in range(500)]
    texts += [apply_random_edits(rng, text, 1) for text in texts[:30]]
    texts += [" ".join(text.split()[: rng.randint(115, 130)]) for text in texts[30:60]]
    monkeypatch.setattr(near_dedup, "look_up", look_up_spy)
    result = find_near_duplicates(
        documents(spark, to_document_rows(texts)), block_weight=8000
    )
    assert_same_rows(
        result,
        brute_force.near_dedup({"documents": to_document_rows(texts)}, percent=80),
    )
    assert row_counts[-1] < 5 * len(texts)
