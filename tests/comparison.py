"""Helpers for comparing a job's result with a DuckDB reference query over the same tables."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Values limited to six decimal places may differ by one in the last digit, depending on summation order.
_SIX_DECIMAL_COLUMNS = {"confidence", "ks_p", "p_value"}


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run ``sql`` in DuckDB with every table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            source = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{source}')"
            )
        return pa.table(connection.sql(sql))


def _type_name(column_type: pa.DataType) -> str:
    return (
        f"list<{column_type.value_type}>"
        if pa.types.is_list(column_type)
        else str(column_type)
    )


def _sort_table(table: pa.Table) -> pa.Table:
    keys = [
        field
        for field in table.schema
        if not (pa.types.is_floating(field.type) or pa.types.is_list(field.type))
    ]
    return table.sort_by([(field.name, "ascending") for field in keys])


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and comparing floats within a tolerance."""
    assert [(f.name, _type_name(f.type)) for f in actual.schema] == [
        (f.name, _type_name(f.type)) for f in expected.schema
    ]
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    actual, expected = _sort_table(actual), _sort_table(expected)
    for name in actual.column_names:
        if pa.types.is_floating(actual[name].type):
            assert pc.is_null(actual[name]).equals(
                pc.is_null(expected[name])
            ), f"nulls of {name}"
            tolerance = 1.1e-6 if name in _SIX_DECIMAL_COLUMNS else 1e-9
            np.testing.assert_allclose(
                actual[name], expected[name], rtol=1e-9, atol=tolerance, err_msg=name
            )
        else:
            assert actual[name].cast(expected[name].type).equals(expected[name]), name
