"""Skew-resistant running totals, lag/lead values and as-of joins over ordered groups.

A standard window processes each group in a single task. Here, large inputs are range-partitioned
into evenly sized slices, so a large group spans many tasks. The window is evaluated per slice, then
combined with a one-row aggregate of the same group from the other slices.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    greatest,
    isnotnull,
    last,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
)

from yardstar.operators.frames import is_small, spill, union_all, choose_partition_count
from yardstar.session import get_shuffle_partitions

# Use more slices than partitions so that hash partitioning stays balanced.
SLICES_PER_PARTITION = 4
MIN_SLICES = 32

_SLICE = "_slice"
_GROUP = "_group"


class WindowAggregate(NamedTuple):
    """An associative aggregate of one column over the rows preceding or following each row.

    Attributes:
        over_rows: the aggregate as a window function.
        over_slice: the aggregate over unordered rows, given their sort key.
        combine: merges the partial result for the farther rows with that for the nearer rows.
    """

    column: str
    over_rows: Callable[[str], Column]
    over_slice: Callable[[str, Column], Column]
    combine: Callable[[str, str], Column]
    looks_ahead: bool = False


def sum_before(column: str) -> WindowAggregate:
    """Build an aggregate for the sum of `column` over preceding rows."""
    return WindowAggregate(
        column,
        F.sum,
        lambda value, sort_key: F.sum(value),
        lambda carryover, local: coalesce(
            col(carryover) + col(local), carryover, local
        ),
    )


def max_before(column: str) -> WindowAggregate:
    """Build an aggregate for the maximum of `column` over preceding rows."""
    return WindowAggregate(
        column, F.max, lambda value, sort_key: F.max(value), greatest
    )


def previous_non_null(column: str) -> WindowAggregate:
    """Build an aggregate for the previous non-null value of `column`."""
    return _nearest_non_null(column, max_by, looks_ahead=False)


def next_non_null(column: str) -> WindowAggregate:
    """Build an aggregate for the next non-null value of `column`."""
    return _nearest_non_null(column, min_by, looks_ahead=True)


def _nearest_non_null(
    column: str, agg_fn: Callable[[str, Column], Column], looks_ahead: bool
) -> WindowAggregate:
    return WindowAggregate(
        column,
        lambda value: last(value, ignorenulls=True),
        lambda value, sort_key: agg_fn(value, when(isnotnull(value), sort_key)),
        lambda carryover, local: coalesce(local, carryover),
        looks_ahead,
    )


def with_window_aggregates(
    rows: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    **aggregates: WindowAggregate,
) -> DataFrame:
    """Add a column for each aggregate, partitioned by `key` and sorted ascending by `order_by`.

    Aggregates exclude the current row and are null when no other row contributes a value. Rows that
    tie on `order_by` land in the same slice, so its last column should be a unique tie-breaker.
    """
    if key and is_small(rows):
        return rows.withColumns(_build_window_columns(key, order_by, aggregates))

    max_slices = SLICES_PER_PARTITION * get_shuffle_partitions(rows.sparkSession)
    num_slices = max(
        min(MIN_SLICES, max_slices), choose_partition_count(rows, max_slices)
    )
    # Range boundaries come from a random sample, so materialize the slices to keep them stable.
    sliced = spill(
        rows.repartitionByRange(num_slices, *key, *order_by).withColumn(
            _SLICE, spark_partition_id()
        )
    )
    sliced = sliced.withColumn(_GROUP, struct(*key) if key else lit(0))
    return (
        sliced.withColumns(_build_window_columns([_SLICE, *key], order_by, aggregates))
        .join(
            broadcast(_compute_slice_carryover(sliced, order_by, aggregates)),
            [_SLICE, _GROUP],
            "left",
        )
        .select(
            *rows.columns,
            *(
                agg.combine(f"_far_{name}", name).alias(name)
                for name, agg in aggregates.items()
            ),
        )
    )


def _build_window_columns(
    key: Sequence[str], order_by: Sequence[str], aggregates: dict[str, WindowAggregate]
) -> dict[str, Column]:
    columns = {}
    for name, agg in aggregates.items():
        direction = desc if agg.looks_ahead else asc
        window = Window.partitionBy(*key).orderBy(*map(direction, order_by))
        columns[name] = agg.over_rows(agg.column).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
    return columns


def _compute_slice_carryover(
    sliced: DataFrame, order_by: Sequence[str], aggregates: dict[str, WindowAggregate]
) -> DataFrame:
    """Compute the partial aggregates that each slice carries over from the other slices.

    Returns at most two rows per slice, since only its first and last groups can cross a slice boundary.
    """
    slice_bounds = sliced.groupBy(_SLICE).agg(
        F.min(_GROUP).alias("_first"), F.max(_GROUP).alias("_last")
    )
    sort_key = struct(*order_by)
    partials = (
        sliced.join(broadcast(slice_bounds), _SLICE)
        .where((col(_GROUP) == col("_first")) | (col(_GROUP) == col("_last")))
        .groupBy(_SLICE, _GROUP)
        .agg(
            *(
                agg.over_slice(agg.column, sort_key).alias(name)
                for name, agg in aggregates.items()
            )
        )
    )
    carryover_aggs = {
        f"_far_{name}": agg._replace(column=name) for name, agg in aggregates.items()
    }
    return partials.withColumns(
        _build_window_columns([_GROUP], [_SLICE], carryover_aggs)
    ).drop(*aggregates)


def as_of_join(
    rows: DataFrame,
    history: DataFrame,
    *,
    on: Sequence[str],
    at: str,
    since: Sequence[str],
    row_id: str,
    name: str,
) -> DataFrame:
    """Add the struct column `name` with the latest `history` record at or before each row's timestamp.

    Both sides are unioned and sorted into one timeline per key, which avoids join fan-out. The
    struct is null if there is no match, or if the row's key or timestamp is null.

    Args:
        at: the timestamp column of `rows`.
        since: the timestamp column of `history`, followed by its tie-breaker columns.
        row_id: a tie-breaker column for rows with the same key and timestamp.
    """
    time_col, *tie_breakers = since
    tie_aliases = {f"_tie_{index}": column for index, column in enumerate(tie_breakers)}
    history_entries = history.dropna(subset=[*on, time_col]).select(
        *on,
        col(time_col).alias(at),
        lit(False).alias("_asks"),
        *(col(column).alias(alias) for alias, column in tie_aliases.items()),
        struct(*(column for column in history.columns if column not in on)).alias(
            "_entry"
        ),
    )
    timeline = union_all([rows.withColumn("_asks", lit(True)), history_entries])
    forward_filled = with_window_aggregates(
        timeline,
        on,
        [at, "_asks", *tie_aliases, row_id],
        **{name: previous_non_null("_entry")},
    )
    return forward_filled.where("_asks").select(*rows.columns, name)
