"""Tests for upserting changed rows into a stored table."""

from tests.support import collect_sorted_tuples
from yardstar.model.table import ID, TEXT, Table, optional, required
from yardstar.operators.merge import apply_upserts
from yardstar.session import session_options

NOTES = Table("test", "notes", ("id",), (required("id", ID), optional("note", TEXT)))


def test_unchanged_rows_are_not_shuffled_when_updates_exceed_broadcast_threshold(spark):
    target_df = spark.range(0, 4_000, numPartitions=4).selectExpr("id", "'old' AS note")
    updates_df = spark.range(3_000, 5_000).selectExpr("id", "'new' AS note")
    with session_options(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "2k",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        rows = collect_sorted_tuples(
            apply_upserts(target_df, updates_df, NOTES).selectExpr(
                "id", "note", "spark_partition_id()"
            )
        )
    assert [row[:2] for row in rows] == [
        (key, "old" if key < 3_000 else "new") for key in range(5_000)
    ]
    assert (
        len({(key // 1_000, partition_id) for key, _, partition_id in rows[:3_000]})
        == 3
    )
