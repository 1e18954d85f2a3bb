"""Deduplicate rows from successive extracts to one version per entity."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

VERSION_COLUMNS = ("extraido_em", "empresa_id")


def top_per_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the top `limit` rows per key, numbered from 1 in `rank_col`.

    `order_by` takes SQL sort expressions such as "total DESC". Spark applies the limit map-side
    before the shuffle, so a hot key shuffles at most `limit` rows from each task.
    """
    row_number_expr = f"row_number() OVER (PARTITION BY {', '.join(key)} ORDER BY {', '.join(order_by)})"
    return df.selectExpr("*", f"{row_number_expr} AS {rank_col}").where(
        f"{rank_col} <= {limit}"
    )


def first_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    return top_per_key(df, key, order_by, 1, "_position").drop("_position")


def _get_version_columns(df: DataFrame) -> tuple[str, ...]:
    """Return the columns that order an entity's versions.

    Text records from the same company and night can differ; the one received later is the newer version.
    """
    return (
        (*VERSION_COLUMNS, "remessa_id")
        if "remessa_id" in df.columns
        else VERSION_COLUMNS
    )


def latest(df: DataFrame, *key: str) -> DataFrame:
    """Return the latest row per key by extraction time, breaking ties by highest company id."""
    return first_per_key(df, key, [f"{name} DESC" for name in _get_version_columns(df)])


def earliest_per_key(df: DataFrame, *key: str) -> DataFrame:
    """Return the earliest row per key by extraction time, breaking ties by lowest company id."""
    return first_per_key(df, key, _get_version_columns(df))
