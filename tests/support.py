"""Helpers for building small test extracts and comparing job results with their DuckDB reference queries."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from yardstar.model.operational import EXTRACTED_TABLES, FEED, with_extract_metadata
from yardstar.model.table import (
    DATE,
    BOOLEAN,
    ID,
    INTEGER,
    TIMESTAMP,
    MONEY,
    TEXT,
    Field,
    Table,
)

SOURCE_TABLES = {
    table.name: with_extract_metadata(table) for table in (*EXTRACTED_TABLES, FEED)
}
HOME_COMPANY = "Empresa Galeao"

_DEFAULT_VALUES = {
    ID: 1,
    INTEGER: 2020,
    TEXT: "x",
    BOOLEAN: True,
    DATE: "2030-01-01",
    TIMESTAMP: "2024-01-01",
    MONEY: "100",
}
_PARSERS = {DATE: date.fromisoformat, TIMESTAMP: datetime.fromisoformat, MONEY: Decimal}


def _get_field_value(field: Field, row: Mapping[str, object]) -> object:
    default = (
        HOME_COMPANY
        if field.name == "empresa_id"
        else (*field.allowed, _DEFAULT_VALUES[field.type])[0]
    )
    value = row.get(field.name, default if field.required else None)
    return (
        _PARSERS[field.type](value)
        if isinstance(value, str) and field.type in _PARSERS
        else value
    )


def write_table(path: Path, table: Table, rows: Iterable[Mapping[str, object]]) -> None:
    """Write rows to a single Parquet file, filling omitted required columns with valid defaults."""
    rows = list(rows)
    assert all(set(row) <= set(table.columns) for row in rows)
    filled_rows = [
        {field.name: _get_field_value(field, row) for field in table.fields}
        for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(filled_rows, to_arrow_schema(table.schema)), path
    )


def write_extracts(output_dir: Path, **rows: Iterable[Mapping[str, object]]) -> str:
    """Write all twelve extracts, leaving unspecified tables empty."""
    assert set(rows) <= set(SOURCE_TABLES)
    for name, table in SOURCE_TABLES.items():
        write_table(output_dir / f"{name}.parquet", table, rows.get(name, ()))
    return str(output_dir)


def connect_duckdb(source: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in SOURCE_TABLES:
        connection.execute(f"CREATE VIEW {name} AS FROM '{source}/{name}.parquet'")
    return connection


def collect_sorted_tuples(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as plain tuples, sorted with nulls first."""
    tuples = [
        tuple(row) for row in (rows.select(*columns) if columns else rows).collect()
    ]
    return sorted(tuples, key=lambda row: [(value is not None, value) for value in row])


def _to_multiset(rows: Iterable[tuple]) -> Counter:
    return Counter(
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in rows
    )


def assert_matches_sql(result_df: DataFrame, source: str, sql: str) -> None:
    """Assert that the result has exactly the rows returned by the DuckDB query, in any order.

    Only surrogate keys may appear as extra columns, and the first of them must be unique and non-null.
    """
    cursor = connect_duckdb(source).execute(sql)
    sql_columns = [column[0] for column in cursor.description]
    assert sql_columns == [
        name
        for name in result_df.columns
        if name in sql_columns or not name.startswith("sk")
    ]
    rows = result_df.collect()
    expected = _to_multiset(cursor.fetchall())
    actual = _to_multiset(tuple(row[name] for name in sql_columns) for row in rows)
    missing = list(expected - actual)
    unexpected = list(actual - expected)
    assert (
        not missing and not unexpected
    ), f"{len(missing)} missing: {missing[:2]}; unexpected: {unexpected[:2]}"
    for surrogate_key in [
        name for name in result_df.columns if name not in sql_columns
    ][:1]:
        assert len({row[surrogate_key] for row in rows} - {None}) == len(rows)
