"""Test helpers for building small input tables and collecting results as Python values."""

import uuid
from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from hazegrid.sources.schemas import INPUT_SCHEMAS

NOON = datetime(2025, 1, 1, 12)


def day(number: int) -> date:
    """Return the date ``number`` days after 2024-01-01."""
    return date(2024, 1, 1) + timedelta(number)


def append_input_file(
    input_dir: Path, name: str, rows: Iterable[Mapping] | pa.Table
) -> str:
    """Append one Parquet file to an input table and return the input directory. Omitted columns are null."""
    schema = to_arrow_schema(INPUT_SCHEMAS[name])
    table = (
        rows if isinstance(rows, pa.Table) else pa.Table.from_pylist(list(rows), schema)
    )
    (input_dir / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
    pq.write_table(table, input_dir / f"{name}.parquet" / f"{uuid.uuid4().hex}.parquet")
    return str(input_dir)


def read_input_table(input_dir: str, name: str) -> pa.Table:
    """Read a raw input table as an Arrow table."""
    return pq.read_table(Path(input_dir) / f"{name}.parquet")


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def collect_column(df: DataFrame, column: str, *order_by: str) -> list:
    """Collect one column's values, sorted by ``order_by`` (the column itself by default)."""
    return [
        row[0] for row in df.orderBy(*order_by or [column]).select(column).collect()
    ]


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    """Return the modification time, in nanoseconds, of each data file under a directory."""
    return {path: path.stat().st_mtime_ns for path in directory.rglob("part-*")}


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
