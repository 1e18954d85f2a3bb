"""Readers for the companies' extracts: one Parquet file or folder per table, with every delivered row version."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from yardstar.functions.time import timestamp_ntz_literal
from yardstar.model.operational import (
    EXTRACTED_TABLES,
    GROUPS,
    OPERATIONAL_TABLES,
    with_extract_metadata,
    staged,
)
from yardstar.model.table import Table
from yardstar.operators.versions import latest
from yardstar.settings import DEFAULTS, Settings
from yardstar.sources.footers import read_file_schema
from yardstar.sources.warehouse import Warehouse


class SchemaMismatch(ValueError):
    """Raised when a source is missing a declared column."""


def extract_path(source: str, table: Table) -> str:
    return f"{str(source).rstrip('/')}/{table.name}.parquet"


def conform_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Select, reorder and cast columns to match the table's schema. A missing column or a lossy cast is an error."""
    source_columns = {name.lower() for name in df.columns}
    missing_columns = [name for name in table.columns if name not in source_columns]
    if missing_columns:
        raise SchemaMismatch(
            f"{table.name} lacks the columns {', '.join(missing_columns)}"
        )
    return df.to(table.schema)


def read_with_schema(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read Parquet conformed to the table's schema. Skips the schema inference job if the first file's footer matches."""
    df = spark.read.schema(table.schema).parquet(path)
    files = df._jdf.inputFiles()
    if (
        len(files)
        and read_file_schema(spark, files[0]).toNullable() == df.schema == table.schema
    ):
        return df
    return conform_to_schema(spark.read.parquet(path), table)


class Extracts:
    """The operational tables of all companies. File listings are cached, so all steps of a job see the same files."""

    def __init__(
        self,
        read_table: Callable[[Table], DataFrame],
        tables: Sequence[Table] = EXTRACTED_TABLES,
    ) -> None:
        self._read = cache(read_table)
        self.tables = tables

    @classmethod
    def in_staging(cls, warehouse: Warehouse) -> Extracts:
        return cls(lambda table: warehouse.read(staged(table)), OPERATIONAL_TABLES)

    def before(self, cutoff: datetime | None) -> Extracts:
        """Filter to rows extracted before `cutoff`."""
        return (
            self
            if cutoff is None
            else self.where(col("extraido_em") < timestamp_ntz_literal(cutoff))
        )

    def where(self, condition: Column) -> Extracts:
        return Extracts(lambda table: self.all(table).where(condition), self.tables)

    def all(self, table: Table) -> DataFrame:
        """Return all rows, including old versions and exact duplicates."""
        return self._read(table)

    def latest(self, table: Table) -> DataFrame:
        """Return the latest row for each entity. Vehicle group ids are unique only within a company."""
        key_columns = (*table.key, "empresa_id") if table is GROUPS else table.key
        return latest(self.all(table), *key_columns)


# Supported job inputs: a path to a folder of extracts, an `Extracts` instance or a warehouse.
Source = str | Extracts | Warehouse


def resolve_extracts(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> Extracts:
    """Resolve `source` to extracts filtered by the cutoff in `settings`. A warehouse resolves to its staging layer.

    Files in a folder are validated against the declared schemas, so a missing column is not silently read as nulls.
    """

    def read_table(table: Table) -> DataFrame:
        return read_with_schema(
            spark, extract_path(source, table), with_extract_metadata(table)
        )

    if isinstance(source, Warehouse):
        return Extracts.in_staging(source).before(settings.extracted_before)
    return (source if isinstance(source, Extracts) else Extracts(read_table)).before(
        settings.extracted_before
    )
