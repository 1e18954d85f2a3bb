"""Test the generic operators against brute-force results on skewed data."""

import random
from datetime import datetime, timedelta
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id, to_timestamp_ntz

from tests.support import collect_sorted_tuples
from yardstar.operators.components import connected_components
from yardstar.operators.frames import is_small, spill
from yardstar.operators.intervals import find_overlapping_pairs
from yardstar.operators.lookup import Lookup, compute_hot_key_salts, join_lookups
from yardstar.operators.matrix import multiply, find_reachable_pairs, solve_fixed_point
from yardstar.operators.ordered import (
    with_window_aggregates,
    as_of_join,
    next_non_null,
    max_before,
    previous_non_null,
    sum_before,
)
from yardstar.operators.proximity import flag_near_event
from yardstar.session import session_options

NO_COALESCE_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.shuffle.partitions": "16",
}


def make_spilled_df(spark, rows, schema):
    return spill(spark.createDataFrame(rows, schema).coalesce(2))


def get_max_partition_share(df):
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_is_small_uses_input_size(spark):
    small_df = spark.range(100_000)
    large_df = spark.range(10**9)
    assert is_small(small_df.join(small_df, "id").join(small_df, "id"))
    assert not is_small(large_df.where("id < 5"))


def test_lookup_preserves_unmatched_and_null_keys_without_duplicates(any_size):
    df = any_size.range(3000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 50 END AS key"
    )
    lookup_df = any_size.range(40).selectExpr("id AS key", "id * 10 AS value")
    keys = {row_id: (7, row_id % 50, None)[row_id % 3] for row_id in range(3000)}
    expected = [
        (row_id, key * 10 if key is not None and key < 40 else None)
        for row_id, key in keys.items()
    ]
    assert (
        collect_sorted_tuples(
            join_lookups(df, Lookup(lookup_df, ["key"]), spread_by=["id"]),
            "id",
            "value",
        )
        == expected
    )


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_lookup_distributes_hot_key_across_partitions(at_scale, hot_key):
    df = at_scale.range(20_000).selectExpr(
        "id", f"IF(id % 4 > 0, {hot_key}, id) AS key"
    )
    lookup_df = at_scale.range(20_000).selectExpr("id AS key", "id AS value")
    with session_options(at_scale, NO_COALESCE_CONF):
        assert get_max_partition_share(df.join(lookup_df, "key", "left")) > 0.75
        assert (
            get_max_partition_share(
                join_lookups(df, Lookup(lookup_df, ["key"]), spread_by=["id"])
            )
            < 0.2
        )


def test_salts_only_hot_keys_in_proportion_to_frequency(at_scale):
    df = at_scale.range(300_000).selectExpr(
        "id", "IF(id % 3 = 0, -1, IF(id % 9 = 1, -2, id)) AS k"
    )
    with session_options(at_scale, {"spark.sql.shuffle.partitions": "250"}):
        unique_key_salts, skewed_key_salts = compute_hot_key_salts(df, [["id"], ["k"]])
    assert unique_key_salts == {} and sorted(
        skewed_key_salts.values()
    ) == pytest.approx([112, 334], abs=2)


def test_salted_lookup_is_never_broadcast(spark, capsys):
    df = spark.range(30_000).selectExpr("id", "IF(id % 3 = 0, 7, id) AS key")
    lookup_df = (
        spark.range(10**6).where("id < 50").selectExpr("id AS key", "id AS value")
    )
    with session_options(spark, {"spark.sql.autoBroadcastJoinThreshold": "1m"}):
        joined_df = join_lookups(df, Lookup(lookup_df, ["key"]), spread_by=["id"])
        assert len(joined_df.collect()) == 30_000
        joined_df.explain()
    plan = capsys.readouterr().out
    assert "isFinalPlan=true" in plan and "explode" in plan and "Broadcast" not in plan


def test_window_aggregates_match_brute_force(any_size):
    rng = random.Random(1)
    rows = [
        (rng.choice([None, 1, 2, 2, 2, 2, 3]), position, rng.randint(-9, 9))
        for position in range(400)
    ]
    rows = [
        (key, position, None if 100 < position < 300 or position % 3 == 0 else value)
        for key, position, value in rows
    ]
    aggregates = {
        "a": sum_before("v"),
        "b": max_before("v"),
        "c": previous_non_null("v"),
        "d": next_non_null("v"),
    }
    actual_df = with_window_aggregates(
        make_spilled_df(any_size, rows, "key long, place long, v long"),
        ["key"],
        ["place"],
        **aggregates,
    )

    expected = []
    for key, position, _ in rows:
        preceding = [
            v for k, p, v in rows if k == key and p < position and v is not None
        ]
        following = [
            v for k, p, v in rows if k == key and p > position and v is not None
        ]
        preceding_aggregates = (
            (sum(preceding), max(preceding), preceding[-1])
            if preceding
            else (None, None, None)
        )
        expected.append(
            (position, *preceding_aggregates, following[0] if following else None)
        )
    assert collect_sorted_tuples(actual_df, "place", *aggregates) == expected


def test_window_aggregates_split_large_group_across_partitions(at_scale):
    df = at_scale.range(20_000).selectExpr("id", "1 AS key", "0 AS time")
    with session_options(at_scale, NO_COALESCE_CONF):
        running_sum_df = with_window_aggregates(
            df, ["key"], ["time", "id"], before=sum_before("key")
        )
        assert running_sum_df.where("zeroifnull(before) != id").isEmpty()
        assert get_max_partition_share(running_sum_df.where("before > 0")) < 0.25


def test_as_of_join_matches_latest_entry_at_or_before_row_time(any_size):
    history = [(1, 10, "a", "old"), (1, 10, "b", "tie"), (1, 20, "a", None)]
    history += [(1, None, "a", "undated"), (None, 0, "a", "keyless")]
    rows = [
        (0, 1, 9),
        (1, 1, 10),
        (2, 1, 19),
        (3, 1, 25),
        (4, 1, None),
        (5, None, 15),
        (6, 2, 15),
    ]
    joined_df = as_of_join(
        make_spilled_df(any_size, rows, "id long, key long, time long"),
        make_spilled_df(
            any_size, history, "key long, since long, tie string, value string"
        ),
        on=["key"],
        at="time",
        since=["since", "tie"],
        row_id="id",
        name="entry",
    )
    expected_matches = {1: (10, "tie"), 2: (10, "tie"), 3: (20, None)}
    assert collect_sorted_tuples(joined_df, "id", "entry.since", "entry.value") == [
        (i, *expected_matches.get(i, (None, None))) for i in range(7)
    ]


def test_flag_near_event_uses_inclusive_bounds(any_size):
    rng = random.Random(3)
    base_time = datetime(1969, 12, 25)

    def generate_timestamp():
        return base_time + timedelta(
            hours=rng.randrange(400), microseconds=rng.choice([-1, 0, 0, 1])
        )

    events = [
        (rng.choice([1, 1, 2, None]), generate_timestamp()) for _ in range(60)
    ] + [(1, None)]
    rows = [
        (row_id, rng.choice([1, 2, 3, None]), generate_timestamp() if row_id else None)
        for row_id in range(1500)
    ]

    def make_timestamped_df(records, schema):
        formatted_rows = [(*row[:-1], row[-1] and str(row[-1])) for row in records]
        return make_spilled_df(
            any_size, formatted_rows, f"{schema}, time string"
        ).withColumn("time", to_timestamp_ntz("time"))

    def is_near_event(key, time):
        event_times = [
            event_time
            for event_key, event_time in events
            if key and time and event_time and key == event_key
        ]
        return any(
            abs(event_time - time) <= timedelta(hours=3) for event_time in event_times
        )

    flagged_df = flag_near_event(
        make_timestamped_df(rows, "id long, key long"),
        make_timestamped_df(events, "key long"),
        on=["key"],
        at="time",
        within_hours=3,
        row_id="id",
        name="near",
    )
    assert collect_sorted_tuples(flagged_df, "id", "near") == [
        (row_id, is_near_event(key, time)) for row_id, key, time in rows
    ]


def test_finds_overlapping_pairs_across_rank_blocks(any_size):
    rng = random.Random(2)
    starts = [rng.randrange(2000) for _ in range(900)]
    lengths = [1, 2, 3] * 20 + [1500]
    intervals = [
        (int(i % 9 == 0), i, start, start + rng.choice(lengths))
        for i, start in enumerate(starts)
    ]
    pairs_df = find_overlapping_pairs(
        make_spilled_df(
            any_size, intervals, "key long, id long, inicio long, fim long"
        ),
        ["key"],
        "id",
    )
    expected = [
        (a[1], b[1])
        for a, b in combinations(intervals, 2)
        if a[0] == b[0] and a[2] < b[3] and b[2] < a[3]
    ]
    assert (
        collect_sorted_tuples(
            pairs_df.selectExpr(
                "least(earlier.id, later.id)", "greatest(earlier.id, later.id)"
            )
        )
        == expected
    )


def test_connected_components_of_long_chain_and_star(spark):
    chain_df = spark.range(500).selectExpr("id AS a", "id + 1 AS b")
    star_df = spark.range(1001, 1500).selectExpr("id AS a", "1000L AS b")
    members_df = connected_components(chain_df.union(star_df).union(star_df))
    components_df = (
        members_df.groupBy("leader")
        .agg(F.min("node"), F.max("node"), count("*"))
        .drop("leader")
    )
    assert collect_sorted_tuples(components_df) == [(0, 500, 501), (1000, 1499, 500)]


def make_matrix_df(spark, dense):
    entries = [(int(i), int(j), float(dense[i, j])) for i, j in zip(*np.nonzero(dense))]
    return make_spilled_df(spark, entries, "i long, j long, value double")


def test_multiply(any_size):
    dense = np.random.default_rng(1).integers(0, 3, (8, 8))
    matrix_df = make_matrix_df(any_size, dense)
    assert collect_sorted_tuples(
        multiply(matrix_df, matrix_df)
    ) == collect_sorted_tuples(make_matrix_df(any_size, dense @ dense))


@pytest.mark.parametrize("block_size", [500, 7])
def test_solve_fixed_point(spark, block_size):
    rng = np.random.default_rng(2)
    dense = rng.random((20, 20)) * (rng.random((20, 20)) < 0.2)
    dense /= dense.sum(axis=1, keepdims=True) + 0.01
    constant_df = spark.range(20).selectExpr("id AS i", "id + 1D AS value")
    solution = collect_sorted_tuples(
        solve_fixed_point(
            make_matrix_df(spark, dense), constant_df, block_size=block_size
        )
    )
    assert [value for _, value in solution] == pytest.approx(
        np.linalg.solve(np.eye(20) - dense, np.arange(1, 21))
    )


@pytest.mark.parametrize("block_size", [500, 8])
def test_find_reachable_pairs(spark, block_size):
    adjacency = np.eye(24, k=1) + np.eye(24, k=-5) * (np.arange(24) < 4)
    adjacency[15, 16] = 0
    expected = np.argwhere(np.linalg.matrix_power(adjacency + np.eye(24), 24) > 0)
    assert collect_sorted_tuples(
        find_reachable_pairs(make_matrix_df(spark, adjacency), block_size)
    ) == list(map(tuple, expected.tolist()))
