"""Tests for language identification on held-out data and on known language mixtures."""

import random
import zlib

import numpy as np
import pytest

from pollwright.errors import ConfigurationError
from pollwright.llm import queries
from pollwright.llm.language import (
    MAX_LANGUAGES,
    identify_languages,
    train_language_model,
)
from tests.llm.corpus import documents, to_document_rows, words, write_tables
from tests.support import assert_same_rows, collect_rows


@pytest.fixture(scope="module")
def model(spark, corpus):
    return train_language_model(documents(spark, corpus["documents"]))


def collect_language_predictions(spark, model, texts):
    return (
        identify_languages(documents(spark, to_document_rows(texts)), model)
        .orderBy("doc_id")
        .collect()
    )


def test_held_out_accuracy_on_sample_data(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    labels_df = queries.read_table(spark, data_dir, "documents").select(
        "doc_id", "lang"
    )
    rows = queries.language_id(spark, data_dir).join(labels_df, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(0 <= row.score <= 1 for row in rows)
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) >= 0.98


def test_held_out_labels_do_not_leak_into_training(spark, corpus, corpus_dir, tmp_path):
    relabelled = [
        (
            row | {"lang": "zz"}
            if zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0
            else row
        )
        for row in corpus["documents"]
    ]
    result_df = queries.language_id(
        spark, write_tables(tmp_path, {"documents": relabelled})
    )
    assert_same_rows(result_df, collect_rows(queries.language_id(spark, corpus_dir)))


def test_recovers_mixture_proportions_and_ignores_single_foreign_word(spark, model):
    rng = random.Random(1)
    mixes = [
        {"aa": 700, "cc": 300},
        {"aa": 200, "bb": 500, "cc": 300},
        {"bb": 999, "aa": 1},
    ]
    texts = [
        " ".join(w for lang, n in mix.items() for w in words(rng, n, lang))
        for mix in mixes
    ]
    for row, mix in zip(collect_language_predictions(spark, model, texts), mixes):
        expected = {lang: count / 1000 for lang, count in mix.items() if count > 1}
        assert dict(row.languages) == pytest.approx(expected, abs=0.02)
        assert (row.lang_pred, row.score) == max(
            row.languages, key=lambda entry: entry.share
        )


def test_texts_without_letters_are_undetermined(spark, model):
    rows = collect_language_predictions(
        spark, model, [None, "", " \n", "12 + 3", "€ 😀   —"]
    )
    assert {(row.lang_pred, row.score, len(row.languages)) for row in rows} == {
        ("und", 0.0, 0)
    }


def test_unknown_script_predicts_known_language_with_zero_score(spark, model):
    (row,) = collect_language_predictions(
        spark, model, ["совсем другие буквы в этом тексте"]
    )
    assert row.lang_pred in model.languages
    assert (row.score, dict(row.languages)) == (0.0, {"und": 1.0})


def test_ties_break_alphabetically_and_unlabelled_model_predicts_undetermined(spark):
    tied_df = documents(
        spark, [{"text": "same words", "lang": lang} for lang in ("yy", "xx")]
    )
    assert (
        collect_language_predictions(spark, train_language_model(tied_df), ["same"])[
            0
        ].lang_pred
        == "xx"
    )
    unlabelled_model = train_language_model(
        documents(spark, to_document_rows(["same words"]))
    )
    assert (
        collect_language_predictions(spark, unlabelled_model, ["same"])[0].lang_pred
        == "und"
    )


def test_rejects_model_too_large_to_broadcast(spark):
    rows = [{"text": "word", "lang": str(i)} for i in range(MAX_LANGUAGES + 1)]
    with pytest.raises(ConfigurationError):
        train_language_model(documents(spark, rows))
