"""Helpers for comparing a Spark result with a DuckDB reference or another result, ignoring row order."""

import math
from collections.abc import Mapping
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from sensorlake.sources.tables import TABLE_SCHEMAS, table_path


def run_sql(sql: str, tables: Path | Mapping[str, pa.Table]) -> pa.Table:
    """Run a DuckDB query against a data directory or in-memory Arrow tables."""
    if isinstance(tables, Path):
        tables = {
            name: pq.read_table(table_path(str(tables), name)) for name in TABLE_SCHEMAS
        }
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name, table in tables.items():
            connection.from_arrow(table).create(name)
        return connection.sql(sql).to_arrow_table()


def _normalize_table(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    fields = [
        (f.name, pa.timestamp("us", "UTC") if pa.types.is_timestamp(f.type) else f.type)
        for f in table.schema
    ]
    return table.cast(pa.schema(fields))


def _to_sorted_rows(table: pa.Table) -> list[dict]:
    # Sort by floating-point columns last so rounding errors don't determine row order.
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by(
        [(field.name, "ascending") for field in sort_fields]
    ).to_pylist()


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both inputs have the same columns, types and rows, ignoring row order."""
    actual = _normalize_table(actual)
    expected = _normalize_table(expected)
    assert (
        actual.schema == expected.schema
    ), f"columns differ:\n{actual.schema}\n--- expected:\n{expected.schema}"
    for actual_row, expected_row in zip(
        _to_sorted_rows(actual), _to_sorted_rows(expected)
    ):
        assert all(
            map(_values_match, actual_row.values(), expected_row.values())
        ), f"found {actual_row},\nexpected {expected_row}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"found {actual.num_rows} rows, expected {expected.num_rows}"
