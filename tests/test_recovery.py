"""Tests for the recovery drill's table snapshot comparison."""

from tests.support import collect_sorted_tuples
from yardstar.model.table import ID, Table, required
from yardstar.plans import recovery

KEYED = Table("test", "keyed", ("id",), (required("sk", ID), required("id", ID)))


def test_counts_changed_and_duplicate_keys_without_shuffling_by_surrogate_key(
    spark, capsys
):
    before_df = spark.range(100).selectExpr("id AS sk", "id")
    after_df = spark.range(1, 200).selectExpr("IF(id = 7, 8, id) AS sk", "id")
    comparison_df = recovery._compare_snapshots(KEYED, before_df, after_df)
    comparison_df.explain()
    assert "hashpartitioning(new_key" not in capsys.readouterr().out
    assert collect_sorted_tuples(comparison_df) == [("keyed", 100, 199, 198, 2)]
