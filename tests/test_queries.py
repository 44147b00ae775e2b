"""Test every registered query on empty input tables."""

import pyarrow as pa
import pytest

from faregate.duckdb_sql import has_statement
from faregate.queries import QUERIES
from tests.support import run_concurrently

QUERIES_WITH_REFERENCE = [name for name in QUERIES if has_statement(name)]

# Queries whose row count does not depend on the input.
FIXED_ROW_COUNTS = {
    "quality_report": 8,
    "raw_field_profile": 12,
    "crime_effect_on_ridership": 1,
}


@pytest.fixture(scope="class")
def runs(request, spark):
    """Run the selected queries on the fixture named by the class's `tables`; yield futures by name."""
    data_dir = request.getfixturevalue(request.cls.tables)
    yield from run_concurrently(
        request, lambda name: QUERIES[name](spark, data_dir).toArrow()
    )


class TestEmptyTables:
    tables = "empty_dir"

    @pytest.mark.parametrize("name", QUERIES)
    def test_row_count_is_zero_or_fixed(self, runs, name):
        assert runs[name].result().num_rows == FIXED_ROW_COUNTS.get(name, 0)
