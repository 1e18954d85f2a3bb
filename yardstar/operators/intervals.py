"""Operators on half-open intervals, defined by the columns `inicio` (inclusive) and `fim` (exclusive)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, greatest, struct, zeroifnull

from yardstar.operators.ordered import with_window_aggregates, max_before, sum_before

RANKS_PER_BLOCK = 256


def find_overlapping_pairs(
    intervals: DataFrame, keys: Sequence[str], id_col: str
) -> DataFrame:
    """Return each pair of overlapping intervals within a key once, as the structs `earlier` and `later`.

    When a key's intervals are ranked by start, each overlaps exactly the contiguous range of later ranks
    that start before it ends. The cost of joining on blocks of ranks is therefore proportional to the
    number of overlapping pairs, regardless of interval length or the number of intervals per key.
    """
    interval = struct(id_col, "inicio", "fim").alias("period")
    endpoints = intervals.select(
        *keys,
        id_col,
        interval,
        expr("stack(2, fim, 0, inicio, 1) AS (instant, starts)"),
    )
    start_counts = with_window_aggregates(
        endpoints, keys, ["instant", "starts", id_col], started=sum_before("starts")
    ).fillna(0, ["started"])
    ranked = start_counts.groupBy(*keys, "period").agg(
        F.min("started").alias("rank"), F.max("started").alias("reach")
    )
    blocks_sql = (
        f"sequence((rank + 1) DIV {RANKS_PER_BLOCK}, (reach - 1) DIV {RANKS_PER_BLOCK})"
    )
    earlier = ranked.where("reach > rank + 1").selectExpr(
        *keys,
        "period AS earlier",
        "rank AS own_rank",
        "reach",
        f"explode({blocks_sql}) AS block",
    )
    later = start_counts.where("starts = 1").selectExpr(
        *keys,
        "period AS later",
        "started AS rank",
        f"started DIV {RANKS_PER_BLOCK} AS block",
    )
    pairs = earlier.join(later, [*keys, "block"]).where(
        "rank > own_rank AND rank < reach"
    )
    return pairs.select(*keys, "earlier", "later")


def with_non_overlapping_start(
    intervals: DataFrame, keys: Sequence[str], id_col: str
) -> DataFrame:
    """Add `fresh_start`, the interval's start after trimming any overlap with earlier intervals of the same key.

    The non-empty ranges from `fresh_start` to `fim` cover each occupied instant exactly once.
    """
    with_max_end = with_window_aggregates(
        intervals, keys, ["inicio", id_col], fresh_start=max_before("fim")
    )
    return with_max_end.withColumn("fresh_start", greatest("inicio", "fresh_start"))


def compute_running_total(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute `level`, the running total of `change` per key up to and including each `instant`.

    Changes at the same instant are applied together. `rises` counts the positive ones.
    """
    net_changes = changes.groupBy(*keys, "instant").agg(
        F.sum("change").alias("change"), count_if(col("change") > 0).alias("rises")
    )
    prior_totals = with_window_aggregates(
        net_changes, keys, ["instant"], level=sum_before("change")
    )
    return prior_totals.withColumn("level", zeroifnull("level") + col("change"))
