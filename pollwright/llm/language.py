"""Language identification for documents that may mix several languages.

Each document is modelled as a mixture: every word is drawn from one language, and every language
has its own distribution of byte n-grams.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollwright.errors import ConfigurationError
from pollwright.llm import arrays
from pollwright.llm.documents import map_texts, use_small_batches

UNDETERMINED = "und"
LONGEST_NGRAM = 4
BUCKET_BITS = 16
# At four bytes per language and bucket, this caps the broadcast model at 64 MB.
MAX_LANGUAGES = 256

_LETTER_BYTES = arrays.build_byte_table(rb"[A-Za-z\x80-\xff]", lower=True)
_BUCKETS = 2**BUCKET_BITS
# Fraction of each language's probability mass that is spread uniformly to cover unseen n-grams.
_SMOOTHING = 0.01
# Floor on a word's likelihood relative to its best language, since names occur in any language.
_LOAN_WORD_ODDS = 1e-3
_EM_STEPS = 10
_MIXTURE_TYPE = "array<struct<lang: string, share: double>>"


@dataclass
class LanguageModel:
    """Log probabilities of hashed n-grams, one row per language."""

    languages: list[str]
    log_probabilities: np.ndarray


def train_language_model(labelled_docs: DataFrame) -> LanguageModel:
    """Train a model by counting n-grams per ``lang`` over the full ``text`` of each row.

    Rows with a null ``lang`` or no letters are ignored. Counts are pre-aggregated in each task, so
    the shuffle and the model have a fixed size per language.
    """
    labelled_docs = labelled_docs.select("lang", "text").where(
        r"lang IS NOT NULL AND text RLIKE '\\p{L}'"
    )
    language_rows = (
        labelled_docs.select("lang").distinct().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(language_rows) > MAX_LANGUAGES:
        raise ConfigurationError(
            f"a language model holds at most {MAX_LANGUAGES} languages"
        )
    languages = sorted(row.lang for row in language_rows)
    use_small_batches(labelled_docs.sparkSession)
    totals = (
        labelled_docs.mapInArrow(
            partial(_count_ngrams, languages), "cell int, count long"
        )
        .groupBy("cell")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    counts = np.zeros((len(languages), _BUCKETS))
    counts.flat[totals["cell"].to_numpy()] = totals["count"].to_numpy()
    frequencies = counts / counts.sum(axis=1, keepdims=True).clip(min=1)
    smoothed = (1 - _SMOOTHING) * frequencies + _SMOOTHING / _BUCKETS
    return LanguageModel(languages, np.log(smoothed).astype(np.float32))


def identify_languages(
    documents: DataFrame, model: LanguageModel, penalty: float = 2.0
) -> DataFrame:
    """Estimate each document's languages and their proportions, using only its full ``text``.

    Expectation-maximisation fits the proportions of all languages, plus a background component for
    unknown scripts. Languages are then selected greedily in descending order of share, as long as
    each raises the refitted log likelihood by more than ``penalty * log(1 + words)``.

    Adds ``languages`` (the selected languages and their word shares, the background as ``und``),
    ``lang_pred`` (the top trained language) and ``score`` (its share, from 0 to 1). A text that is
    null or has no letters gets no languages, ``und`` and 0, as do all texts if the model is empty.
    Ties go to the language that sorts first. Rows are scored independently.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(vars(model))
    return map_texts(
        documents,
        partial(_identify_batch, broadcast_model, penalty),
        f"lang_pred string, score double, languages {_MIXTURE_TYPE}",
        slice_bytes=2**22 // (len(model.languages) + 1),
    )


def _extract_ngrams(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return word ids with per-text offsets, and n-gram hash buckets with per-id offsets.

    The buckets have one row per n-gram length. N-grams that cross a word's end get bucket _BUCKETS.
    """
    words = arrays.split_words(texts, _LETTER_BYTES)
    lowercased = pc.utf8_lower(words.vocabulary.cast(pa.string()))
    letters = pc.replace_substring_regex(lowercased, r"\PL+", "")
    data, offsets = arrays.to_byte_buffer(
        pc.binary_join_element_wise(" ", letters, " ", "")
    )
    padded = np.pad(data, (0, LONGEST_NGRAM))
    buckets = np.empty((LONGEST_NGRAM, len(data)), np.intp)
    ngrams = np.zeros(len(data), np.uint32)
    for shift in range(LONGEST_NGRAM):
        ngrams = (ngrams << 8) | padded[shift : shift + len(data)]
        buckets[shift] = (ngrams * np.uint32(0x9E3779B1)) >> (32 - BUCKET_BITS)
        for from_end in range(1, shift + 1):
            buckets[shift, np.maximum(offsets[1:] - from_end, offsets[:-1])] = _BUCKETS
    has_letter = (pc.binary_length(letters).to_numpy() > 0)[words.ids]
    return (
        words.ids[has_letter],
        arrays.lengths_to_offsets(has_letter)[words.bounds],
        buckets,
        offsets,
    )


def _count_ngrams(
    languages: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((len(languages), _BUCKETS), np.int64)
    for batch in batches:
        for language in pc.unique(batch["lang"]):
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            lang_counts = counts[languages.index(language.as_py())]
            for chunk in arrays.iter_slices(arrays.to_byte_buffer(texts)[1], 2**20):
                word_ids, _, buckets, offsets = _extract_ngrams(texts[chunk])
                word_counts = np.bincount(word_ids, minlength=len(offsets) - 1).astype(
                    float
                )
                weights = np.repeat(word_counts, np.diff(offsets))
                for hashes in buckets:
                    lang_counts += np.bincount(hashes, weights, _BUCKETS + 1)[
                        :-1
                    ].astype(np.int64)
    cells = np.flatnonzero(counts)
    yield pa.record_batch({"cell": cells.astype(np.int32), "count": counts.flat[cells]})


def _compute_word_likelihoods(
    model: LanguageModel, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return a language-by-word likelihood matrix (background last) and per-text word offsets."""
    word_ids, word_offsets, buckets, offsets = _extract_ngrams(texts)
    background = np.full(_BUCKETS, -np.log(_BUCKETS), np.float32)
    scores = np.stack(
        [
            arrays.segment_sums(
                np.pad(log_probs, (0, 1))[buckets].sum(axis=0), offsets, np.float32
            )
            for log_probs in (*model.log_probabilities, background)
        ]
    )
    # N-grams of different lengths are highly correlated, so average their log likelihoods.
    odds = np.exp((scores - scores.max(axis=0)) / LONGEST_NGRAM)
    return (odds + _LOAN_WORD_ODDS).take(word_ids, axis=1), word_offsets


def _fit_mixture(
    likelihoods: np.ndarray, doc_lengths: np.ndarray, shares: np.ndarray, steps: int
) -> tuple[np.ndarray, np.ndarray]:
    """Update ``shares`` (language by document) with EM and return them with the log likelihoods.

    A share initialised to zero stays zero.
    """
    offsets = arrays.lengths_to_offsets(doc_lengths)
    shares = shares / shares.sum(axis=0)
    joint = likelihoods * np.repeat(shares, doc_lengths, axis=1)
    for _ in range(steps):
        joint /= joint.sum(axis=0)
        soft_counts = arrays.segment_sums(joint, offsets, np.float32)
        # Clamp shares to avoid subnormal floats, which are imprecise and slow.
        shares = np.where(
            shares > 0, np.maximum(soft_counts / soft_counts.sum(axis=0), 1e-20), 0
        )
        joint = np.repeat(shares, doc_lengths, axis=1)
        joint *= likelihoods
    return shares, arrays.segment_sums(np.log(joint.sum(axis=0)), offsets, np.float64)


def _select_languages(
    likelihoods: np.ndarray,
    doc_lengths: np.ndarray,
    full_shares: np.ndarray,
    penalty: float,
) -> np.ndarray:
    """Forward-select each document's languages by ``full_shares``; return the refitted shares."""
    ranks = np.argsort(np.argsort(-full_shares, axis=0, kind="stable"), axis=0)
    best_shares = np.zeros_like(full_shares)
    best_scores = np.full(len(doc_lengths), -np.inf)
    active = np.arange(len(doc_lengths))
    for k in range(1, len(full_shares) + 1):
        initial = np.where(ranks[:, active] < k, full_shares[:, active], 0)
        shares, scores = _fit_mixture(
            likelihoods, doc_lengths, initial, _EM_STEPS if k > 1 else 0
        )
        scores -= k * penalty * np.log1p(doc_lengths)
        improved = scores > best_scores
        likelihoods = likelihoods.compress(np.repeat(improved, doc_lengths), axis=1)
        active = active[improved]
        doc_lengths = doc_lengths[improved]
        best_scores = scores[improved]
        best_shares[:, active] = shares[:, improved]
        if not len(active):
            break
    return best_shares


def _identify_batch(shared: Broadcast, penalty: float, texts: pa.Array) -> dict:
    model = LanguageModel(**shared.value)
    labels = np.array([*model.languages, UNDETERMINED], object)
    shares = np.zeros((len(texts), len(labels)))
    top_lang = np.full(len(texts), len(labels) - 1)
    if model.languages:
        likelihoods, offsets = _compute_word_likelihoods(model, texts)
        nonempty = np.flatnonzero(np.diff(offsets))
        doc_lengths = np.diff(offsets)[nonempty]
        uniform_shares = np.ones((len(labels), len(doc_lengths)), np.float32)
        full_shares, _ = _fit_mixture(
            likelihoods, doc_lengths, uniform_shares, _EM_STEPS
        )
        selected = _select_languages(likelihoods, doc_lengths, full_shares, penalty)
        shares[nonempty] = selected.T
        top_lang[nonempty] = np.where(
            selected[:-1].any(axis=0), selected[:-1], full_shares[:-1]
        ).argmax(axis=0)
    doc_idx, lang_idx = np.nonzero(shares)
    mixture = pa.StructArray.from_arrays(
        [pa.array(labels[lang_idx], pa.string()), shares[doc_idx, lang_idx]],
        ["lang", "share"],
    )
    mixture_offsets = arrays.lengths_to_offsets(np.count_nonzero(shares, axis=1))
    return {
        "lang_pred": labels[top_lang],
        "score": shares[np.arange(len(texts)), top_lang],
        "languages": pa.ListArray.from_arrays(mixture_offsets, mixture),
    }
