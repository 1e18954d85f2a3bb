"""Many-to-one joins that broadcast lookup tables verified to be small and salt hot keys otherwise."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from yardstar.operators.frames import can_broadcast, is_small
from yardstar.session import get_shuffle_partitions

# Keys with less than 1 / MAX_HOT_KEYS of the rows are left to AQE's skew join handling.
MAX_HOT_KEYS = 1000
# Use more salts than partitions so that hashing distributes rows evenly.
SALTS_PER_PARTITION = 4


class Lookup(NamedTuple):
    """A lookup table and its join keys, `on`. Duplicate keys in the table produce one match each.

    A `wide` table, such as one with long strings, may be far larger in memory than on disk and is never broadcast.
    """

    table: DataFrame
    on: Sequence[str]
    wide: bool = False


def role_lookup(role: str, table: DataFrame, **on: str) -> Lookup:
    """Build a lookup that returns each row of `table` as a struct column, so it can be joined in several roles.

    Each keyword argument maps a join key on the left side to a column of `table`.
    """
    key_exprs = [f"{right_col} AS {left_col}" for left_col, right_col in on.items()]
    return Lookup(table.selectExpr(*key_exprs, f"struct(*) AS {role}"), list(on))


def join_lookups(
    df: DataFrame,
    *lookups: Lookup,
    spread_by: Sequence[str],
    probe: DataFrame | None = None,
    keys_only: bool = False,
) -> DataFrame:
    """Left join each lookup to `df`. Lookup columns are null for unmatched rows.

    Small tables are broadcast and joined first, so filters on them apply before any shuffle. Large
    tables follow in the order given, so pass the most selective first. Rows with a hot key, including
    the null key, are salted by the hash of `spread_by`, which should distinguish them, and only the
    matching lookup row is replicated across those salts. Salts are derived from the data, so task
    retries are deterministic.

    If given, `probe` is scanned for hot keys instead of `df`. It should have similar keys and be cheaper
    to read, such as the extract before deduplication. It never affects the result.

    With `keys_only`, only the key columns are joined to the large tables, and the results are joined back
    on `spread_by`. It must then be unique, and rows where it is null get no match from the large tables.
    Small tables are joined last. `df` is read twice, and is not shuffled if partitioned by `spread_by`.
    """
    small_lookups = [
        lookup for lookup in lookups if not lookup.wide and can_broadcast(lookup.table)
    ]
    large_lookups = [lookup for lookup in lookups if lookup not in small_lookups]
    salts = (
        compute_hot_key_salts(
            df if probe is None else probe, [lookup.on for lookup in large_lookups]
        )
        if large_lookups
        else []
    )

    def join_small_lookups(result: DataFrame) -> DataFrame:
        for lookup in small_lookups:
            result = result.join(broadcast(lookup.table), list(lookup.on), "left")
        return result

    def join_large_lookups(result: DataFrame) -> DataFrame:
        for lookup, salt_counts in zip(large_lookups, salts):
            result = _salted_join(result, lookup, salt_counts, spread_by)
        return result

    if not (keys_only and large_lookups):
        return join_large_lookups(join_small_lookups(df))
    join_keys = dict.fromkeys(
        name for lookup in large_lookups for name in lookup.on if name not in spread_by
    )
    lookup_results = join_large_lookups(df.select(*spread_by, *join_keys)).drop(
        *join_keys
    )
    return join_small_lookups(
        df.join(lookup_results.hint("merge"), list(spread_by), "left")
    )


def compute_hot_key_salts(
    df: DataFrame, join_keys: Sequence[Sequence[str]]
) -> list[dict[int, int]]:
    """For each join key, map the hash of each hot value (one that would fill half a partition) to its salt count.

    Values are counted in a single pass with a frequent-items sketch, which reports no false positives.
    Salt counts are proportional to a value's share of the rows, so each join key gets about
    `SALTS_PER_PARTITION` salts per partition in total, regardless of how many values are hot.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    top_k = min(2 * num_partitions, MAX_HOT_KEYS)
    sketches = (
        call_function("approx_top_k", xxhash64(*key), lit(top_k), lit(3 * top_k))
        for key in join_keys
    )
    row_count, *frequent_items = df.agg(F.count("*"), *sketches).first()
    return [
        {
            key_hash: min(
                count,
                math.ceil(SALTS_PER_PARTITION * num_partitions * count / row_count),
            )
            for key_hash, count in hash_counts
            if count > max(1, row_count / top_k)
        }
        for hash_counts in frequent_items
    ]


def _salted_join(
    df: DataFrame,
    lookup: Lookup,
    salt_counts: Mapping[int, int],
    spread_by: Sequence[str],
) -> DataFrame:
    if not salt_counts:
        # Spark estimates from file size, so it would broadcast a table that is only large once decoded.
        force_merge_join = lookup.wide or is_small(lookup.table)
        return df.join(
            lookup.table.hint("merge") if force_merge_join else lookup.table,
            list(lookup.on),
            "left",
        )
    salt_map = expr(
        f"map({', '.join(f'{key_hash}L, {count}' for key_hash, count in salt_counts.items())})"
    )
    num_salts = coalesce(salt_map[xxhash64(*lookup.on)], lit(1))
    salted = df.withColumn("_salt", pmod(xxhash64(*spread_by), num_salts).cast("int"))
    replicated = lookup.table.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    # Spark's size estimate ignores the replicated rows, so force a sort-merge join to prevent a broadcast.
    return salted.join(replicated.hint("merge"), [*lookup.on, "_salt"], "left").drop(
        "_salt"
    )
