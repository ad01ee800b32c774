"""Helpers for comparing a job's output with the result of its SQL statement in DuckDB."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from echofall.sources.tables import SCHEMAS
from echofall.sql_statements import build_statement


def run_named_query(name: str, data_dir: str) -> pa.Table:
    """Run a named SQL statement in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            if path.exists():
                source = f"{path}/**/*.parquet" if path.is_dir() else path
                conn.read_parquet(str(source), hive_partitioning=False).create_view(
                    table
                )
        return conn.sql(build_statement(name)).to_arrow_table()


def _assert_same_values(
    name: str, actual: pa.Array, expected: pa.Array, tolerance: float
) -> None:
    assert actual.is_null().equals(expected.is_null()), f"{name}: nulls differ"
    if pa.types.is_list(actual.type):
        assert actual.value_lengths().equals(
            expected.value_lengths()
        ), f"{name}: lengths differ"
        _assert_same_values(name, actual.flatten(), expected.flatten(), tolerance)
        return
    assert actual.type == expected.type, f"{name}: {actual.type} is not {expected.type}"
    left, right = (
        pc.drop_null(arr).to_numpy(zero_copy_only=False) for arr in (actual, expected)
    )
    if pa.types.is_floating(actual.type):
        np.testing.assert_allclose(left, right, rtol=1e-9, atol=tolerance, err_msg=name)
    else:
        np.testing.assert_array_equal(left, right, err_msg=name)


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerances: dict[str, float] | None = None,
) -> None:
    """Assert that columns, types and rows match, ignoring row order.

    Floats use relative and absolute tolerances of 1e-9. ``tolerances`` overrides the absolute
    tolerance per column.
    """
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    scalar_fields = [
        field for field in actual.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in sort_fields]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        left = actual[name].combine_chunks()
        right = expected[name].combine_chunks()
        _assert_same_values(name, left, right, (tolerances or {}).get(name, 1e-9))


def assert_rows_match(actual: DataFrame, expected: list[dict]) -> None:
    """Assert that ``actual`` has exactly the expected rows, ignoring extra keys in ``expected``."""
    table = actual.toArrow()
    assert all(row.keys() >= set(table.column_names) for row in expected)
    assert_same_rows(table, pa.Table.from_pylist(expected, table.schema))
