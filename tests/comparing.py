"""Helpers for comparing results regardless of row order."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

# A score's least significant bit can change the trade signal, so scores must match exactly.
EXACT_COLUMNS = ("Buy_Signals", "Sell_Signals")


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query with the Parquet tables in ``data_dir`` registered as views."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return pa.table(connection.sql(query))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal schemas and rows, ignoring row order. Doubles outside ``EXACT_COLUMNS`` are compared with a tolerance."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert _columns(actual) == _columns(
        expected
    ), f"{_columns(actual)} != {_columns(expected)}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"
    for actual_row, expected_row in zip(
        _to_sorted_rows(actual), _to_sorted_rows(expected)
    ):
        mismatched_columns = [
            name
            for name in actual_row
            if not _values_match(
                actual_row[name], expected_row[name], name in EXACT_COLUMNS
            )
        ]
        assert (
            not mismatched_columns
        ), f"{mismatched_columns} differ:\n{actual_row}\n{expected_row}"


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in table.schema]


def _to_sorted_rows(table: pa.Table) -> list[dict]:
    sortable_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    fields_doubles_last = sorted(
        sortable_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by(
        [(field.name, "ascending") for field in fields_doubles_last]
    ).to_pylist()


def _values_match(actual, expected, exact: bool) -> bool:
    if actual == expected or not (
        isinstance(actual, float) and isinstance(expected, float)
    ):
        return actual == expected
    both_nan = math.isnan(actual) and math.isnan(expected)
    return both_nan or (
        not exact and math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    )
