"""Helpers for comparing results regardless of row order."""

from collections.abc import Iterable
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from quotemill.sources.archive import DATA_SETS


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the datasets in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in DATA_SETS:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(result: pa.Table, query: str, data_dir: str) -> None:
    """Assert that ``result`` has the same columns, types and rows as the query output."""
    _assert_tables_equal(result, run_sql(query, data_dir))


def assert_same_rows(actual: DataFrame, expected: DataFrame | Iterable[tuple]) -> None:
    """Assert that both inputs contain the same rows, within floating-point tolerance."""
    actual = actual.toArrow()
    if isinstance(expected, DataFrame):
        expected = expected.toArrow()
    else:
        schema = pa.schema(field.with_nullable(True) for field in actual.schema)
        rows = [dict(zip(schema.names, row, strict=True)) for row in expected]
        expected = pa.Table.from_pylist(rows, schema)
    _assert_tables_equal(actual, expected)


def _assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    num_compared = min(actual.num_rows, expected.num_rows)
    matches = np.ones(num_compared, bool)
    for actual_col, expected_col in zip(actual.columns, expected.columns, strict=True):
        matches &= _compare_values(
            actual_col[:num_compared], expected_col[:num_compared]
        )
    first_diff = np.r_[np.flatnonzero(~matches), num_compared][0]
    assert matches.all() and actual.num_rows == expected.num_rows, (
        f"{actual.num_rows} rows against {expected.num_rows} expected, {(~matches).sum()} differ:\n"
        f"{actual.slice(first_diff, 2).to_pylist()}\n{expected.slice(first_diff, 2).to_pylist()}"
    )


def _sort_table(table: pa.Table) -> pa.Table:
    # Sort by floating-point columns last so that rounding error cannot reorder distinct rows.
    sort_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields.sort(key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def _compare_values(actual: pa.ChunkedArray, expected: pa.ChunkedArray) -> np.ndarray:
    if pa.types.is_nested(actual.type):
        pairs = zip(actual.to_pylist(), expected.to_pylist(), strict=True)
        return np.array([left == right for left, right in pairs], bool)
    both_null = pc.and_(actual.is_null(), expected.is_null()).to_numpy()
    if pa.types.is_floating(actual.type):
        return both_null | np.isclose(
            actual.to_numpy(), expected.to_numpy(), 1e-11, 1e-10
        )
    return both_null | pc.equal(actual, expected).fill_null(False).to_numpy()
