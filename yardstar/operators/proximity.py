"""A time-range semi-join, implemented as a many-to-one lookup."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor

from yardstar.functions.time import hours_interval, timestamp_ntz_literal
from yardstar.operators.lookup import Lookup, join_lookups


def flag_near_event(
    df: DataFrame,
    events: DataFrame,
    *,
    on: Sequence[str],
    at: str,
    within_hours: int,
    row_id: str,
    name: str,
    probe: DataFrame | None = None,
) -> DataFrame:
    """Add the flag `name`, true if an event with the same key occurs within `within_hours` of `at`, inclusive.

    Time buckets are as wide as the full search window, so each window covers the end of one bucket and
    the start of the next. Only the last event of the former and the first of the latter matter, so each
    row joins to at most one summary regardless of the event count. `probe` is passed to `join_lookups`.
    """
    timestamp = col(at)
    tolerance = hours_interval(within_hours)

    def with_time_bucket(input_df: DataFrame, instant: Column) -> DataFrame:
        return input_df.withColumn(
            "_slot",
            floor(
                (instant - timestamp_ntz_literal(datetime.min)).cast("long")
                / (within_hours * 7200)
            ),
        )

    bucket_summaries = (
        with_time_bucket(events, timestamp)
        .selectExpr(
            *on,
            f"stack(2, _slot, {at}, NULL, _slot - 1, NULL, {at}) AS (_slot, _last, _next)",
        )
        .groupBy(*on, "_slot")
        .agg(F.max("_last").alias("_last"), F.min("_next").alias("_next"))
    )
    bucketed, probe = (
        with_time_bucket(input_df, timestamp - tolerance)
        for input_df in (df, df if probe is None else probe)
    )
    joined = join_lookups(
        bucketed,
        Lookup(bucket_summaries, [*on, "_slot"]),
        spread_by=[row_id],
        probe=probe,
    )
    within_tolerance = (col("_last") >= timestamp - tolerance) | (
        col("_next") <= timestamp + tolerance
    )
    return joined.select(*df.columns, within_tolerance.eqNullSafe(True).alias(name))
