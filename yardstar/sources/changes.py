"""Merge-on-read for streaming tables: base data plus an append-only change log from later batches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from yardstar.operators.versions import first_per_key

BATCH = "_lote"
REMOVED = "_removida"


def change_schema(schema: StructType) -> StructType:
    return StructType(
        [*schema, StructField(BATCH, LongType()), StructField(REMOVED, BooleanType())]
    )


def get_latest_changes(changes: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    return first_per_key(changes, key_columns, [f"{BATCH} DESC"])


def apply_changes(
    base: DataFrame, changes: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Apply the latest upsert or delete for each key to `base`."""
    unchanged = base.join(changes.select(*key_columns), list(key_columns), "left_anti")
    return (
        get_latest_changes(changes, key_columns)
        .where(f"NOT {REMOVED}")
        .select(*base.columns)
        .unionByName(unchanged)
    )


def apply_changes_sql(
    base_query: str,
    changes_relation: str,
    columns: Sequence[str],
    key_columns: Sequence[str],
) -> str:
    """Build the SQL equivalent of `apply_changes` for use in a view definition."""
    columns_sql = ", ".join(columns)
    keys_sql = ", ".join(key_columns)
    ranked_query = f"SELECT *, row_number() OVER (PARTITION BY {keys_sql} ORDER BY {BATCH} DESC) AS _position FROM {changes_relation}"
    return (
        f"SELECT {columns_sql} FROM ({ranked_query}) WHERE _position = 1 AND NOT {REMOVED} "
        f"UNION ALL SELECT {columns_sql} FROM ({base_query}) LEFT ANTI JOIN {changes_relation} USING ({keys_sql})"
    )
