"""Shared synthetic corpus fixtures for the LLM tests."""

import pytest

from tests.llm.corpus import build_tables, write_tables


@pytest.fixture(scope="session")
def corpus() -> dict[str, list[dict]]:
    return build_tables()


@pytest.fixture(scope="session")
def corpus_dir(spark, corpus, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("corpus"), corpus)
