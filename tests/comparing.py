"""Helpers for comparing results regardless of row order and running SQL over a directory of Parquet tables."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for table_path in Path(data_dir).glob("*.parquet"):
            conn.execute(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
        return pa.table(conn.sql(sql))


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that columns, types and rows match, ignoring row order and comparing floats within ``tolerance``."""
    actual, expected = (_sort_for_comparison(data) for data in (actual, expected))
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_list(actual_col.type):
            assert (
                pc.list_value_length(actual_col).to_pylist()
                == pc.list_value_length(expected_col).to_pylist()
            ), name
            actual_col = pc.list_flatten(actual_col)
            expected_col = pc.list_flatten(expected_col)
        assert actual_col.type == expected_col.type, name
        np.testing.assert_array_equal(
            actual_col.is_null(), expected_col.is_null(), err_msg=f"nulls in {name}"
        )
        if pa.types.is_floating(actual_col.type):
            np.testing.assert_allclose(
                actual_col.drop_null(),
                expected_col.drop_null(),
                tolerance,
                tolerance,
                err_msg=name,
            )
        else:
            np.testing.assert_array_equal(
                actual_col.drop_null(), expected_col.drop_null(), err_msg=name
            )


def _sort_for_comparison(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    scalar_fields = [
        field for field in table.schema if not pa.types.is_list(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])
