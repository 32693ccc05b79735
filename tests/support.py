"""Test helpers for building small tables and comparing results with DuckDB."""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from pathlib import Path
from typing import Any
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DecimalType, TimestampNTZType

from latemile.schema import DECLARED_TABLES, SOURCE_TABLES, Field, Table
from latemile.sources.commits import Commit, CommitLog


def arrow_table(table: Table, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table with the declared schema, null-padding short rows and coercing timestamps and decimals."""
    records = [
        {
            field.name: _coerce_value(field, value)
            for field, value in zip(table.fields, row)
        }
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(table.schema))


def write_tables(folder: Path, rows_by_table: Mapping[str, Iterable[Sequence]]) -> str:
    """Write every declared table to a folder as Parquet. Tables missing from `rows_by_table` are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, table in DECLARED_TABLES.items():
        pq.write_table(
            arrow_table(table, rows_by_table.get(name, ())), folder / f"{name}.parquet"
        )
    return str(folder)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, Any]
) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def stop_before_publishing(folder_name: str) -> Iterator[None]:
    """Simulate a job crash just before a commit to `folder_name` is published, and assert that the block raises."""
    original_publish = CommitLog.publish

    def failing_publish(log: CommitLog, commit: Commit) -> None:
        if log.folder.endswith(f"/{folder_name}"):
            raise RuntimeError("stopped on purpose")
        original_publish(log, commit)

    with patch.object(CommitLog, "publish", failing_publish), pytest.raises(
        Exception, match="stopped on purpose"
    ):
        yield


def run_sql(folder: str, sql: str) -> pa.Table:
    """Run DuckDB SQL over the tables in a folder."""
    with _connect_duckdb(folder) as connection:
        return pa.table(connection.sql(sql))


def export_csv(folder: str, output_dir: Path) -> str:
    """Export the source tables in a folder to CSV files using DuckDB."""
    output_dir.mkdir()
    with _connect_duckdb(folder) as connection:
        for table in SOURCE_TABLES:
            connection.view(table.name).write_csv(str(output_dir / f"{table.name}.csv"))
    return str(output_dir)


def executed_plan(df: DataFrame) -> str:
    """Return the physical plan, including adaptive query execution changes if the DataFrame has been collected."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def watching_writes(watch: Callable[[DataFrame], None]) -> Iterator[None]:
    """Call `watch` on each DataFrame written as Parquet in the block, as a job's result does not expose their plans."""
    original_write = DataFrameWriter.parquet

    def spy_write(writer: DataFrameWriter, *args: Any, **kwargs: Any) -> None:
        watch(writer._df)
        original_write(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", spy_write):
        yield


def sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Return all rows as plain tuples in a deterministic order."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def rows_by_key(result: DataFrame | pa.Table, *key: str) -> dict[Any, dict]:
    """Return rows as dictionaries indexed by the key columns, asserting that the key is unique."""
    rows = (result.toArrow() if isinstance(result, DataFrame) else result).to_pylist()
    indexed_rows = {
        row[key[0]] if len(key) == 1 else tuple(row[name] for name in key): row
        for row in rows
    }
    assert len(indexed_rows) == len(rows), f"{key} is not unique"
    return indexed_rows


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match within floating-point tolerance, ignoring row order."""
    actual, expected = (
        result.toArrow() if isinstance(result, DataFrame) else result
        for result in (actual, expected)
    )
    assert _schema_signature(actual) == _schema_signature(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(sorted_rows(actual), sorted_rows(expected)):
        assert _is_close(actual_row, expected_row), f"{actual_row} != {expected_row}"


def _connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in DECLARED_TABLES:
        path = Path(folder) / f"{name}.parquet"
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return connection


def _coerce_value(field: Field, value: Any) -> Any:
    if isinstance(value, str) and isinstance(field.type, TimestampNTZType):
        return datetime.fromisoformat(value)
    if value is not None and isinstance(field.type, DecimalType):
        return round(Decimal(str(value)), field.type.scale)
    return value


def _schema_signature(table: pa.Table) -> list[tuple]:
    return [
        (field.name, getattr(field.type, "value_type", field.type))
        for field in table.schema
    ]


def _sort_key(row: tuple) -> tuple:
    """Sort by exact values first so that floating-point error does not change the row order."""
    exact_values = [value for value in row if not isinstance(value, float | list)]
    return repr(exact_values), repr(row)


def _is_close(got: Any, wanted: Any) -> bool:
    if isinstance(got, tuple | list) and isinstance(wanted, tuple | list):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
