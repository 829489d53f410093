"""Helpers for comparing job results with each other and with reference SQL output."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from haulmap.jobs.sql import load_query
from haulmap.sources.schemas import COLUMNS


def run_reference_sql(job: str, data_dir: str | Path) -> pa.Table:
    """Run the job's reference SQL query in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for table in COLUMNS:
            conn.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        return conn.sql(load_query(job)).to_arrow_table()


def assert_same_table(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-9
) -> None:
    """Assert that columns, types and rows match, ignoring row order and comparing floats within ``tolerance``."""
    assert actual.column_names == expected.column_names
    assert len(actual) == len(expected)
    float_columns = [
        field.name for field in expected.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(expected.column_names, key=float_columns.__contains__)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in expected.column_names:
        assert actual[name].type.id == expected[name].type.id, name
        if name in float_columns:
            assert pc.is_null(actual[name]).equals(pc.is_null(expected[name])), name
            np.testing.assert_allclose(
                actual[name], expected[name], tolerance, tolerance, err_msg=name
            )
        else:
            assert actual[name].to_pylist() == expected[name].to_pylist(), name


def rows(frame, *columns: str) -> list[tuple]:
    """Collect a DataFrame's rows as sorted tuples, with nulls first."""
    collected = (frame.select(*columns) if columns else frame).collect()
    return sorted(
        map(tuple, collected),
        key=lambda row: [(value is not None, value) for value in row],
    )
