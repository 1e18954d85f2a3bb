"""Tests for task sizing in the primary key check."""

from tests.support import collect_sorted_tuples
from yardstar.model.operational import RENTALS
from yardstar.operators import frames
from yardstar.quality.constraints import check_primary_keys
from yardstar.session import session_options
from yardstar.sources.extracts import Extracts


def test_large_input_uses_more_tasks_than_session_shuffle_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr(frames, "FULL_PARTITION_BYTES", 1_000, raising=False)
    rentals_df = spark.range(1_000).selectExpr(
        "id % 500 AS locacao_id", "'A' AS empresa_id", "0 AS extraido_em"
    )
    with session_options(
        spark, {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1"}
    ):
        conf_before = spark.conf.getAll
        violations_df = check_primary_keys(
            spark, Extracts(lambda _: rentals_df, [RENTALS])
        )
        assert spark.conf.getAll == conf_before
    assert collect_sorted_tuples(violations_df) == [
        ("locacoes", key, 2, 1, 1) for key in range(500)
    ]
    assert len(violations_df.inputFiles()) >= min(
        4, spark.sparkContext.defaultParallelism
    )
