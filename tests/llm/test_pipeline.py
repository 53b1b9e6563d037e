"""End-to-end pipeline tests, plus edge-case inputs for every operator and stage."""

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES, run
from pollwright.llm.quality import apply_quality_rules
from pollwright.llm.queries import read_table
from pollwright.llm.secret_scan import scan_for_secrets
from pollwright.llm.sharding import assign_shards
from pollwright.llm.substring_dedup import remove_repeated_substrings
from pollwright.llm.warc import write_warc
from pollwright.workspace import materialize
from tests.llm import brute_force
from tests.llm.corpus import documents, to_document_rows, write_tables

CONFLICTING_COLUMNS = """given doc key node group bucket queue ids doc_tokens spans item_ids kept score runs
    lines n_hit n_words n_removed content blob place shard slot _salt payload original""".split()


def with_conflicting_columns(df):
    return df.withColumns(
        {name: F.lit("mine") for name in [*CONFLICTING_COLUMNS, "a.b"]}
    )


@pytest.fixture(scope="module")
def awkward(spark, corpus):
    rows = [row for row in corpus["documents"] if row["n_chars"] < 900]
    return with_conflicting_columns(
        documents(spark, [*rows, *rows[-5:], {}, {"text": rows[-1]["text"]}])
    )


def test_each_stage_processes_previous_stage_output(spark, corpus, corpus_dir):
    docs = read_table(spark, corpus_dir, "documents")
    outputs = {}
    for name, stage in STAGES[:-1]:
        result = materialize(stage(spark, docs, corpus_dir))
        assert result.schema == docs.schema
        docs, outputs[name] = result, corpus | {
            "documents": result.toArrow().to_pylist()
        }

    def get_texts(stage_name: str) -> dict:
        return {row["doc_id"]: row["text"] for row in outputs[stage_name]["documents"]}

    assert {row["doc_id"] for row in corpus["documents"] if row["lang"] == "aa"} <= set(
        get_texts("language_id")
    )
    assert all(
        any(map(str.isalpha, text)) for text in get_texts("language_id").values()
    )
    deduped_rows = brute_force.line_dedup(outputs["language_id"])
    assert get_texts("line_dedup") == {
        row[0]: row[-1] for row in deduped_rows if row[-1].strip()
    }
    assert all(
        row["n_chars"] == len(row["text"]) for row in outputs["line_dedup"]["documents"]
    )
    groups = brute_force.near_dedup(outputs["line_dedup"], percent=80)
    assert set(get_texts("near_dedup")) == {row[2] for row in groups}
    contamination_rows = brute_force.decontamination(outputs["near_dedup"])
    assert (
        set(get_texts("decontamination"))
        == {row[0] for row in contamination_rows if not row[2]}
        < set(get_texts("near_dedup"))
    )

    packed = (
        run(spark, corpus_dir).selectExpr("explode(pieces.doc_id)").distinct().collect()
    )
    assert {row[0] for row in packed} == set(get_texts("decontamination"))


def test_near_dedup_keeps_one_document_per_group(spark, corpus, corpus_dir):
    result = dict(STAGES)["near_dedup"](
        spark, documents(spark, corpus["documents"]), corpus_dir
    )
    expected = sorted({row[2] for row in brute_force.near_dedup(corpus, percent=80)})
    assert sorted(row.doc_id for row in result.collect()) == expected
    assert len(expected) < len(corpus["documents"]) - 10


def test_language_id_without_labels_drops_only_texts_without_letters(spark, corpus_dir):
    unlabelled = documents(spark, to_document_rows(["some words", "42", None]))
    result = dict(STAGES)["language_id"](spark, unlabelled, corpus_dir)
    assert [row.text for row in result.collect()] == ["some words"]


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert run(spark, write_tables(tmp_path, {})).collect() == []


@pytest.mark.parametrize("name, stage", STAGES)
def test_stages_accept_null_and_duplicate_ids_and_preserve_extra_columns(
    spark, awkward, corpus_dir, name, stage
):
    result = stage(spark, awkward, corpus_dir)
    rows = result.collect()
    assert rows
    if name != "packing":
        assert result.columns == awkward.columns
        assert {row[column] for row in rows for column in CONFLICTING_COLUMNS} == {
            "mine"
        }


def test_standalone_operators_preserve_row_count_on_edge_cases(
    spark, awkward, tmp_path
):
    count = awkward.count()
    assert len(apply_quality_rules(awkward, report=["n_words"]).collect()) == count
    assert len(remove_repeated_substrings(awkward).collect()) == count
    assert len(scan_for_secrets(awkward, str(tmp_path / "ledger")).collect()) == count
    assert len(assign_shards(awkward, 3).collect()) == count
    pages = awkward.withColumnsRenamed(
        {"doc_id": "page_id", "source": "url", "text": "html"}
    )
    assert write_warc(pages, str(tmp_path / "warc")) == count
