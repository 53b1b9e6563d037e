"""Quality filtering with a short-circuit rule cascade, ordered by rejection rate per unit cost."""

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollwright.llm.documents import map_texts
from pollwright.llm.text_measures import Measures


@dataclass(frozen=True)
class QualityRule:
    """A named predicate that returns a boolean mask of the rejected texts in a batch."""

    name: str
    rejects: Callable[[Measures], np.ndarray]


@dataclass(frozen=True)
class RuleEstimate:
    """A rule's CPU seconds per document and rejection rate on documents that pass earlier rules."""

    rule: QualityRule
    seconds: float
    rejected: float


DEFAULT_RULES = (
    QualityRule("few_words", lambda text: text["n_words"] < 10),
    QualityRule(
        "repeated_words",
        lambda text: 100 * text["n_repeat_words"] > 20 * text["n_words"],
    ),
    QualityRule(
        "repeated_lines", lambda text: 2 * text["n_dup_lines"] > text["n_lines"]
    ),
    QualityRule("many_symbols", lambda text: 10 * text["n_symbols"] > text["n_words"]),
    QualityRule("few_letters", lambda text: 2 * text["n_letters"] < text["word_chars"]),
    QualityRule(
        "many_capitals", lambda text: 2 * text["n_capitals"] > text["n_letters"]
    ),
    QualityRule("short_words", lambda text: text["word_chars"] < 2 * text["n_words"]),
    QualityRule("long_words", lambda text: text["word_chars"] > 15 * text["n_words"]),
)


def plan_cascade(
    documents: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    sample_rows: int = 5000,
) -> list[RuleEstimate]:
    """Profile the rules on about ``sample_rows`` random documents and choose an evaluation order.

    Greedily selects the rule that rejects the most remaining sample documents per CPU second, so
    redundant rules run last. Ties, such as between rules that reject nothing, go to the cheaper
    rule. The given order is preserved if there are no documents.
    """
    fraction = min(1.0, sample_rows / max(1, documents.count()))
    sample = documents.select("text").sample(fraction, seed=0)
    profiled = map_texts(
        sample,
        partial(_profile_rules, rules),
        "verdicts array<boolean>, cost array<double>",
    )
    costs = F.array(*(F.sum(F.col("cost")[i]) for i in range(len(rules))))
    stats = profiled.groupBy("verdicts").agg(F.count("*"), costs).collect()

    shape = len(stats), len(rules)
    rejection_masks = np.array([row[0] for row in stats], bool).reshape(shape)
    counts = np.array([row[1] for row in stats], float)
    seconds = np.array([row[2] for row in stats]).reshape(shape).sum(axis=0) / max(
        1, counts.sum()
    )
    plan, candidates = [], list(range(len(rules)))
    while candidates:
        rejection_rates = counts @ rejection_masks / max(1, counts.sum())
        scores = rejection_rates / seconds.clip(min=1e-12)
        best = max(candidates, key=lambda i: (scores[i], -seconds[i]))
        plan.append(
            RuleEstimate(
                rules[best], float(seconds[best]), float(rejection_rates[best])
            )
        )
        candidates.remove(best)
        counts = counts * ~rejection_masks[:, best]
    return plan


def apply_quality_rules(
    documents: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    report: Sequence[str] = (),
    sample_rows: int = 5000,
) -> DataFrame:
    """Evaluate ``rules`` on each document's full text, in the order chosen by ``plan_cascade``.

    Evaluation short-circuits at the first rule that rejects a text. Adds ``kept``, ``rejected_by``
    and, for all rows, the measures named in ``report``. Sampling affects only the rule order:
    ``kept`` never depends on it, but ``rejected_by`` may name any rule that the text fails. Null
    text is treated as empty. Rows are evaluated independently.
    """
    cascade = [
        estimate.rule for estimate in plan_cascade(documents, rules, sample_rows)
    ]
    columns = [
        *(f"{name} long" for name in report),
        "kept boolean",
        "rejected_by string",
    ]
    return map_texts(
        documents, partial(run_cascade, cascade, report), ", ".join(columns)
    )


def run_cascade(
    cascade: Sequence[QualityRule], report: Sequence[str], texts: pa.Array
) -> dict:
    """Evaluate the rules of ``cascade`` in order on one batch of texts."""
    batch = Measures(texts)
    report_columns = {name: batch[name] for name in report}
    rejected_by = np.full(len(texts), None)
    remaining_indices = np.arange(len(texts))
    for rule in cascade:
        if not len(remaining_indices):
            break
        is_rejected = rule.rejects(batch)
        rejected_by[remaining_indices[is_rejected]] = rule.name
        batch, remaining_indices = (
            batch.keep(~is_rejected),
            remaining_indices[~is_rejected],
        )
    rejected_by = pa.array(rejected_by, pa.string())
    return {**report_columns, "kept": rejected_by.is_null(), "rejected_by": rejected_by}


def _profile_rules(rules: Sequence[QualityRule], texts: pa.Array) -> dict:
    rejection_masks = np.zeros((len(texts), len(rules)), bool)
    costs = []
    for i, rule in enumerate(rules):
        start_time = time.process_time()
        rejection_masks[:, i] = rule.rejects(Measures(texts))
        costs.append((time.process_time() - start_time) / len(texts))
    return {"verdicts": rejection_masks.tolist(), "cost": [costs] * len(texts)}
