"""Tests for quality cascade ordering, short-circuiting and the default rules."""

import random

import numpy as np
import pyarrow as pa

from pollwright.llm import queries
from pollwright.llm.quality import DEFAULT_RULES, QualityRule, plan_cascade, run_cascade
from pollwright.llm.text_measures import Measures
from tests.llm.corpus import documents, to_document_rows, generate_prose


def test_each_default_rule_rejects_matching_text_and_accepts_prose():
    clean = generate_prose(random.Random(2), 10)
    # Synthetic texts, deliberately corrupted for this test.
    bad_texts = {
        "few_words": "Too short.",
        "repeated_words": "buy this one thing now " * 9,
        "repeated_lines": "Home\nAbout\n" * 5,
        "many_symbols": clean.replace(" ", " | "),
        "few_letters": " ".join(map(str, range(100, 150))),
        "many_capitals": clean.upper(),
        "short_words": " ".join(clean),
        "long_words": clean.replace(" ", ""),
    }
    for rule in DEFAULT_RULES:
        assert rule.rejects(
            Measures(pa.array([bad_texts[rule.name], clean]))
        ).tolist() == [True, False]


def test_later_rules_skip_rejected_texts():
    seen = []

    def rule_spy(batch: Measures) -> np.ndarray:
        seen.append(batch.texts.to_pylist())
        return batch["n_words"] > 2

    cascade = [
        QualityRule("short", lambda batch: batch["n_words"] < 2),
        QualityRule("long", rule_spy),
    ]
    result = run_cascade(cascade, (), pa.array(["a", "a b", "a b c"]))
    assert result["rejected_by"].to_pylist() == ["short", None, "long"]
    assert seen == [["a b", "a b c"]]


def test_rules_are_ordered_by_marginal_rejection_rate_per_cost(spark):
    def slow_predicate(batch):
        sum(range(3_000_000))
        return batch["n_words"] <= 70

    rules = [
        QualityRule("costly", slow_predicate),
        QualityRule("redundant", lambda batch: batch["n_words"] <= 1),
        QualityRule("cheap", lambda batch: batch["n_words"] <= 50),
    ]
    plan = plan_cascade(
        documents(spark, to_document_rows("w " * n for n in range(1, 101)), 1), rules
    )
    actual = [(step.rule.name, step.rejected) for step in plan]
    assert actual == [("cheap", 0.5), ("costly", 0.4), ("redundant", 0.0)]


def test_kept_flag_is_independent_of_rule_order(corpus):
    texts = pa.array([row["text"] or "" for row in corpus["documents"]])
    forward, backward = (
        run_cascade(DEFAULT_RULES[::step], (), texts) for step in (1, -1)
    )
    assert forward["kept"] == backward["kept"]


def test_rules_agree_with_sample_labels(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    labels = queries.read_table(spark, data_dir, "labels")
    rows = queries.quality_rules(spark, data_dir).join(labels, "doc_id").collect()
    assert (
        np.mean([row.kept for row in rows if row.quality and not row.base_failed])
        >= 0.99
    )
    assert np.mean([row.kept for row in rows if not row.quality]) <= 0.05
