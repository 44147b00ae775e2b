"""Test the CLI and README for the corpus queries."""

from pathlib import Path

from faregate.llm import queries
from faregate.llm.__main__ import main
from tests.llm.support import edge_case_documents


def test_cli_writes_query_result(spark, odd_corpus, tmp_path):
    main(["document_licences", odd_corpus, str(tmp_path / "out")])
    assert spark.read.parquet(str(tmp_path / "out")).count() == len(
        edge_case_documents()
    )


def test_readme_lists_every_query():
    readme = Path(queries.__file__).with_name("README.md").read_text()
    assert [name for name in queries.QUERIES if f"| `{name}` |" not in readme] == []
