"""Tests for the partition count of DataFrames cached during a load."""

from tests.example import ROWS, SETTINGS
from yardstar.model.star import DIM_YARD
from yardstar.plans import load
from yardstar.plans.tables import load_tables
from yardstar.session import session_options


def test_load_caches_small_table_at_default_parallelism_and_restores_session_conf(
    spark, extracts, monkeypatch
):
    partition_counts = []
    original_with_new_keys = load.with_new_keys

    def spy_with_new_keys(df, *args):
        partition_counts.append(df.rdd.getNumPartitions())
        return original_with_new_keys(df, *args)

    monkeypatch.setattr(load, "with_new_keys", spy_with_new_keys)
    with session_options(spark, {"spark.sql.shuffle.partitions": "500"}):
        original_conf = spark.conf.getAll
        assert (
            load_tables(spark, extracts(**ROWS), None, SETTINGS, DIM_YARD)
            .version(DIM_YARD)
            .rows
            == 2
        )
        assert spark.conf.getAll == original_conf
    assert partition_counts == [spark.sparkContext.defaultParallelism]
