"""Tests for the shuffle behavior of large loads and their output parity with small loads."""

import re
from datetime import datetime

from tests.example import ROWS, SETTINGS, with_incremental_extract
from tests.support import collect_sorted_tuples
from yardstar.model import star
from yardstar.operators.lookup import Lookup, join_lookups
from yardstar.plans.backfill import backfill


def test_keys_only_lookup_joins_shuffle_payload_once(at_scale, capsys):
    df = at_scale.range(300).selectExpr(
        "id", "nullif(id % 7, 0) AS a", "id % 50 AS b", "string(id) AS payload"
    )
    lookups = [
        Lookup(at_scale.range(40).selectExpr(f"id AS {key}", f"-id AS by_{key}"), [key])
        for key in "ab"
    ]
    baseline_df, keys_only_df = (
        join_lookups(df, *lookups, spread_by=["id"], keys_only=flag)
        for flag in (False, True)
    )
    keys_only_df.explain("formatted")
    exchange_inputs = re.findall(r"\) Exchange\nInput (.*)", capsys.readouterr().out)
    assert sum("payload" in columns for columns in exchange_inputs) == 1
    assert collect_sorted_tuples(
        keys_only_df, *baseline_df.columns
    ) == collect_sorted_tuples(baseline_df)


def test_prefiltered_loads_store_same_rows_keys_and_rejects(spark, extracts):
    updates = [
        {"locacao_id": 4, "devolucao_real": "2024-05-13"},
        {"locacao_id": 5, "motorista_id": 10},
    ]
    source = extracts(
        **with_incremental_extract(locacoes=[*updates, {"locacao_id": None}])
    )
    prefilter_session = spark.newSession()
    load_settings = [SETTINGS.back_at(datetime(2024, 5, 20)), SETTINGS]
    prefilter_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "64")
    baseline, prefiltered = (
        backfill(session, source, [star.FACT_RENTAL], load_settings, audited=False)[-1]
        for session in (spark, prefilter_session)
    )
    assert prefiltered.version(star.FACT_RENTAL).rows == 6
    for name in baseline.versions:
        assert collect_sorted_tuples(prefiltered.read(name)) == collect_sorted_tuples(
            baseline.read(name)
        ), name
