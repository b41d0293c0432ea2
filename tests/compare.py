"""Assertions that compare a job's schema and rows with its reference SQL query, ignoring row order."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from hazegrid.sources.schemas import INPUT_SCHEMAS


def run_sql(sql: str, input_dir: str | Path) -> pa.Table:
    """Run a DuckDB query against the input tables in ``input_dir``."""
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            path = Path(input_dir) / f"{name}.parquet"
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def _sort_rows(table: pa.Table) -> pa.Table:
    """Sort by non-float columns first, so floating-point error cannot reorder rows that have a key."""
    exact_columns = [
        c
        for c in table.columns
        if not pa.types.is_floating(c.type) and not pa.types.is_nested(c.type)
    ]
    rounded_columns = [
        pc.round(c, 7) for c in table.columns if pa.types.is_floating(c.type)
    ]
    sort_keys = pa.table(
        {
            str(index): column
            for index, column in enumerate(exact_columns + rounded_columns)
        }
    )
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )


def _type_name(data_type: pa.DataType) -> str:
    return (
        f"list of {_type_name(data_type.value_type)}"
        if pa.types.is_list(data_type)
        else str(data_type)
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order. Floats use a tolerance of 1e-9."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    actual_schema, expected_schema = (
        [(field.name, _type_name(field.type)) for field in table.schema]
        for table in (actual, expected)
    )
    assert (
        actual_schema == expected_schema
    ), f"columns {actual_schema} instead of {expected_schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    actual, expected = _sort_rows(actual), _sort_rows(expected)
    for name in expected.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        assert actual_col.is_null().equals(
            expected_col.is_null()
        ), f"nulls differ in {name}"
        if pa.types.is_floating(expected_col.type):
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-9,
                err_msg=name,
            )
        else:
            assert actual_col.cast(expected_col.type).equals(
                expected_col
            ), f"values differ in {name}"


def assert_matches_sql(result_df: DataFrame, sql: str, input_dir: str | Path) -> None:
    """Assert that a job's result matches the reference query run on the same input directory."""
    assert_same_rows(result_df, run_sql(sql, input_dir))
