"""Helpers for running reference SQL in DuckDB and comparing results against it."""

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa

from farelake.queries.expected import expected_sql
from farelake.queries.inputs import SCHEMAS


def run_sql(statement: str, folder: Path, **overrides: pa.Table) -> pa.Table:
    """Run a SQL statement against the input tables in `folder`. Keyword arguments override tables by name."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(str(folder / f"{name}.parquet")).create_view(name)
        for name, table in overrides.items():
            connection.from_arrow(table).create_view(name)
        return connection.sql(statement).to_arrow_table()


def expected_frame(query_name: str, folder: Path) -> pd.DataFrame:
    return run_sql(expected_sql(query_name), folder).to_pandas()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order. Floats use a tolerance of 1e-9."""
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert actual.num_rows == expected.num_rows
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=float_columns.__contains__)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if name in float_columns:
            assert actual[name].is_null().equals(expected[name].is_null()), name
            np.testing.assert_allclose(
                actual[name], expected[name], rtol=1e-9, atol=1e-9, err_msg=name
            )
        else:
            assert actual[name].to_pylist() == expected[name].to_pylist(), name
