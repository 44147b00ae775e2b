"""Shared corpus fixtures."""

import pytest

from tests.llm.support import edge_case_tables, write_corpus


@pytest.fixture(scope="session")
def odd_corpus(spark, tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("odd_corpus"), **edge_case_tables())


@pytest.fixture(scope="session")
def empty_corpus(spark, tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty_corpus"))
