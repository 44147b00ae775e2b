"""Helpers for building small test inputs and comparing results."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import datetime
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from faregate.duckdb_sql import build_statement
from faregate.schemas import RAW_FIELDS, TABLE_SCHEMAS

HEADER = ",".join(RAW_FIELDS)

Rows = Iterable[Sequence | Mapping]


def make_raw_line(
    time="03/05/2024 08:15:00 AM", station="1", payment="tap", fare="Full", riders="5"
) -> str:
    """Build a synthetic CSV export line. The defaults produce a valid record."""
    return f'{time},subway,{station},"Main St (A,B)",North,{payment},{fare},{riders},0,45.3,-35.2,P'


def make_feed_row(
    time, riders=5, received=None, station="1", payment="tap", **overrides
) -> dict:
    """Build a synthetic live feed row. Timestamps are passed as ISO 8601 strings."""
    return {
        "transit_timestamp": datetime.fromisoformat(time),
        "station_complex_id": station,
        "payment_method": payment,
        "fare_class_category": "Full",
        "ridership": riders,
        "received_at": datetime.fromisoformat(received or time),
        **overrides,
    }


def make_arrow_table(schema: str, rows: Rows) -> pa.Table:
    """Build an Arrow table from a Spark DDL schema and rows given as tuples or mappings."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, Mapping) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark: SparkSession, schema: str, rows: Rows) -> DataFrame:
    """Build a DataFrame. `schema` is a DDL string or the name of an input table."""
    schema = TABLE_SCHEMAS.get(schema, schema)
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def make_lines_df(
    spark: SparkSession, lines: Iterable[str], landed="2024-06-01"
) -> DataFrame:
    """Build a `ridership_lines` DataFrame with all lines in a single source file."""
    landed_at = datetime.fromisoformat(landed)
    rows = [(line_id, "a.csv", landed_at, line) for line_id, line in enumerate(lines)]
    return make_df(spark, "ridership_lines", rows)


def evaluate(
    spark: SparkSession, expression: Column, values: Iterable, data_type="STRING"
) -> list:
    """Evaluate an expression on the `value` column for each of `values`, in input order."""
    indexed_df = make_df(spark, f"n INT, value {data_type}", enumerate(values))
    return [
        result for _, result in sorted(indexed_df.select("n", expression).collect())
    ]


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples, sorted with nulls first."""
    return sorted(
        map(tuple, df.collect()), key=lambda row: [(v is not None, v) for v in row]
    )


def write_tables(data_dir: Path, file_name: str = "part", **rows: Rows) -> str:
    """Write one Parquet file to each input table in `data_dir`, empty unless rows are given."""
    for name, schema in TABLE_SCHEMAS.items():
        table_dir = data_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table(schema, rows.get(name, ())),
            table_dir / f"{file_name}.parquet",
        )
    return str(data_dir)


def read_output_lines(output_dir: Path) -> list[str]:
    """Read the lines of a directory's part files in file name order."""
    parts = sorted(output_dir.glob("part-*"))
    return [line.decode() for part in parts for line in part.read_bytes().splitlines()]


def run_reference_query(name: str, data_dir: str) -> pa.Table:
    """Run the DuckDB reference query `name` on the tables in `data_dir`."""
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            connection.register(table, pq.read_table(f"{data_dir}/{table}.parquet"))
        return pa.table(connection.sql(build_statement(name)))


def assert_same_rows(result: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert equal columns and rows, ignoring row order. Only floats are compared with a tolerance."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    assert actual.column_names == expected.column_names
    expected = expected.cast(
        pa.schema(field.with_nullable(True) for field in actual.schema)
    )
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_columns = [name for name in actual.column_names if name not in float_columns]
    sort_keys = [(name, "ascending") for name in exact_columns + float_columns]
    left, right = (table.sort_by(sort_keys).to_pandas() for table in (actual, expected))
    pd.testing.assert_frame_equal(
        left[exact_columns], right[exact_columns], check_exact=True
    )
    pd.testing.assert_frame_equal(
        left[float_columns], right[float_columns], rtol=1e-9, atol=1e-9
    )


def run_concurrently(
    request, run: Callable[[str], object]
) -> Iterator[dict[str, Future]]:
    """Submit `run(name)` for each selected test in the class and yield the futures by name.

    Intended for class-scoped fixtures. Running one test at a time would leave cores idle.
    """
    selected_tests = [item for item in request.session.items if item.cls is request.cls]
    names = [item.callspec.params["name"] for item in selected_tests]
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(run, name) for name in names}
    pool.shutdown(cancel_futures=True)


def physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
