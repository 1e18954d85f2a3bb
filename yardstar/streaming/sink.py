"""Incremental writes to a live table, with cost proportional to batch size rather than table size."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, floor, lit, log2

from yardstar.model.table import Table
from yardstar.operators.frames import can_broadcast, is_small, spill_and_aggregate
from yardstar.sources.changes import BATCH, REMOVED, change_schema, get_latest_changes
from yardstar.sources.warehouse import TableVersion, Warehouse

# Compact changes into the base once their row count exceeds both the base row count and this threshold.
FEWEST_ROWS_TO_FOLD = 100_000
MOST_CHANGE_FOLDERS = 32


def write_changes(
    warehouse: Warehouse,
    table: Table,
    changes_df: DataFrame,
    batch: int,
    keep: str = "true",
    surrogate: str | None = None,
) -> TableVersion:
    """Append a batch of changes, one row per key. Rows matching `keep` are upserts; the rest are deletes.

    The base is rewritten only when the changes exceed its size, which amortizes the compaction cost.
    Between rewrites, the smaller half of the change folders is compacted whenever there are too many.
    Every file is sorted by key so that `read_rows_by_keys` can skip most of its data.
    """

    def write_sorted(df: DataFrame) -> TableVersion:
        return warehouse.write(table, df.sortWithinPartitions(*table.key), surrogate)

    version = warehouse.version(table)
    if not version.rows and not version.changes:
        return version.plus(write_sorted(changes_df.where(keep).select(*table.columns)))

    changelog_df = changes_df.selectExpr(
        *table.columns, f"{batch}L AS {BATCH}", f"({keep}) IS NOT TRUE AS {REMOVED}"
    )
    version = _append_change_folder(
        replace(version, key=list(table.key)), write_sorted(changelog_df)
    )
    if sum(version.changes.values()) > max(version.rows, FEWEST_ROWS_TO_FOLD):
        return replace(write_sorted(warehouse.scan(version)), last_key=version.last_key)
    if len(version.changes) > MOST_CHANGE_FOLDERS:
        paths_to_compact = sorted(version.changes, key=version.changes.get)[
            : 1 + MOST_CHANGE_FOLDERS // 2
        ]
        compacted_df = get_latest_changes(
            warehouse.scan_folders(paths_to_compact, change_schema(table.schema)),
            table.key,
        )
        remaining_changes = {
            path: row_count
            for path, row_count in version.changes.items()
            if path not in paths_to_compact
        }
        return _append_change_folder(
            replace(version, changes=remaining_changes), write_sorted(compacted_df)
        )
    return version


def read_rows_by_keys(
    warehouse: Warehouse, table: Table, keys_df: DataFrame
) -> DataFrame:
    """Return the rows whose key is in `keys_df`. Small key sets are broadcast to avoid shuffling the table.

    Only pages overlapping the key ranges are read. Source IDs increase over time, so a batch of
    recent keys skips historical data, even if it also updates a few old rows.
    """
    stored_df = warehouse.read(table)
    keys_df = keys_df.toDF(*table.key)
    if not is_small(stored_df):
        leading_key = col(table.key[0])
        keys_df, max_key = spill_and_aggregate(keys_df.distinct(), F.max(leading_key))
        stored_df = stored_df.where(
            _build_key_range_filter(keys_df, leading_key, max_key)
        )
        keys_df = broadcast(keys_df) if can_broadcast(keys_df) else keys_df
    return stored_df.join(keys_df, list(table.key), "left_semi").select(*table.columns)


def _build_key_range_filter(
    keys_df: DataFrame, number: Column, max_key: int | None
) -> Column:
    """Build a filter covering all non-null keys: one range per log2 bucket of distance from `max_key` (at most 65)."""
    distance_bucket = floor(log2(lit(max_key).cast("double") - number + 1))
    ranges = (
        keys_df.where(number.isNotNull())
        .groupBy(distance_bucket)
        .agg(F.min(number), F.max(number))
        .collect()
    )
    return reduce(
        or_, (number.between(low, high) for _, low, high in ranges), lit(False)
    )


def _append_change_folder(version: TableVersion, added: TableVersion) -> TableVersion:
    changes = version.changes | dict.fromkeys(
        added.paths if added.rows else (), added.rows
    )
    return replace(
        version, changes=changes, last_key=max(version.last_key, added.last_key)
    )
