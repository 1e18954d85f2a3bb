"""Tests for state store partition sizing in a streaming replay."""

from unittest.mock import Mock

from yardstar.model.operational import RENTALS
from yardstar.operators import frames
from yardstar.session import session_options
from yardstar.streaming.replay import replay


def test_state_partitions_are_capped_at_default_parallelism_for_small_input(
    spark, extracts, monkeypatch
):
    monkeypatch.setattr(frames, "SMALLEST_PARTITION_BYTES", 1)
    job = Mock()
    with session_options(spark, {"spark.sql.shuffle.partitions": "2000"}):
        replay(spark, extracts(locacoes=[{"locacao_id": 1}]), job, [RENTALS])
    assert {call.args[1].state_partitions for call in job.call_args_list} == {
        spark.sparkContext.defaultParallelism
    }
